"""Value above replacement of a few hand-made deliveries, against exact fractions."""

from collections import defaultdict
from fractions import Fraction

from crease.plans.marts import value_above_replacement

SCHEMA = "batter string, season int, match_id long, match_phase string, wicket_bucket string, inning long, batsman_runs long"

# Invented players and balls: (batter, season, match, phase, wickets down, innings, runs off the bat).
BALLS = [
    ("Ash", 2020, 1, "death", "0-3", 1, 6), ("Ash", 2020, 1, "death", "0-3", 1, 1), ("Ash", 2020, 2, "middle", "0-3", 1, 4),
    ("Bay", 2020, 1, "death", "0-3", 1, 0), ("Bay", 2020, 2, "middle", "0-3", 1, 1), ("Bay", 2020, 2, "middle", "0-3", 1, None),
    ("Bay", 2021, 3, "death", "0-3", 1, 2), ("Bay", 2021, 3, "death", "0-3", 1, 3), ("Cole", 2021, 3, "death", "0-3", 1, 1),
]


def test_value_above_replacement_of_hand_made_deliveries(spark):
    known = defaultdict(list)
    for *_, phase, bucket, inning, runs in BALLS:
        if runs is not None:
            known[phase, bucket, inning].append(runs)
    exact, faced = defaultdict(Fraction), defaultdict(int)
    for batter, season, _, phase, bucket, inning, runs in BALLS:
        faced[batter, season] += 1
        if runs is not None:
            exact[batter, season] += runs - Fraction(sum(known[phase, bucket, inning]), len(known[phase, bucket, inning]))
    rows = value_above_replacement(spark.createDataFrame(BALLS, SCHEMA), min_balls=2).collect()
    assert {(r.batter, r.season): r.balls_faced for r in rows} == {k: n for k, n in faced.items() if n >= 2}
    assert all(abs(Fraction(str(r.var_runs)) - exact[r.batter, r.season]) <= Fraction(1, 20) for r in rows)
    career = {b: sum(Fraction(str(r.var_runs)) for r in rows if r.batter == b) for b in ("Ash", "Bay")}
    assert {r.batter: Fraction(str(r.career_var)) for r in rows} == career
    assert [(r.season, r.season_var_rank, r.batter) for r in rows] == [(2020, 1, "Ash"), (2020, 2, "Bay"), (2021, 1, "Bay")]
