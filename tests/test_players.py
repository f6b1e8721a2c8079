"""Player records on hand-made rows with exact results, and their laws on the test tables."""

from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from crease import jobs
from crease.operators import players

# Invented balls: (bowler, season, phase, wickets down, innings, runs).
BALLS = [
    ("Ash", 2020, "death", "0-3", 1, 6), ("Ash", 2020, "death", "0-3", 1, 0), ("Bay", 2020, "death", "0-3", 1, 1),
    ("Bay", 2021, "death", "0-3", 1, 4), ("Ash", 2021, "death", "0-3", 1, 5), ("Ash", 2020, "middle", "0-3", 1, None),
    ("Cole", None, "death", "0-3", 2, 3), (None, None, "death", "0-3", 2, 1), (None, 2020, "death", "0-3", 1, 2),
    ("Dee", 2020, "middle", "0-3", 1, None), ("Ash", 2020, None, "0-3", 1, 6), ("Ash", 2020, "death", None, 1, 6),
]
SCHEMA = "bowler string, season long, match_phase string, wicket_bucket string, inning long, total_runs long"


def test_runs_saved_against_exact_fractions(spark):
    situated = [b for b in BALLS if None not in b[2:5]]
    known, saved, conceded, balls = defaultdict(list), defaultdict(Fraction), defaultdict(list), defaultdict(int)
    for _, *situation, runs in situated:
        known[tuple(situation)] += [runs] if runs is not None else []
    for bowler, season, *rest, runs in situated:
        balls[bowler, season] += 1
        if runs is not None:
            mean = Fraction(sum(known[season, *rest]), len(known[season, *rest]))
            saved[bowler, season] += mean - runs
            conceded[bowler, season].append(runs)
    rows = players.bowling_var(spark.createDataFrame(BALLS, SCHEMA)).collect()
    assert {(r.bowler, r.season): (r.balls, r.runs_conceded) for r in rows} == {
        k: (n, sum(conceded[k]) if conceded[k] else None) for k, n in balls.items()}
    assert len(rows) == len(balls)
    assert all(abs(Fraction(str(r.runs_saved)) - saved[r.bowler, r.season]) <= Fraction(1, 20) for r in rows)


def test_one_more_run_on_every_ball_saves_the_same(spark, sf001):
    context = jobs.int_match_context(spark, sf001)
    before = players.bowling_var(context)
    after = players.bowling_var(context.withColumn("total_runs", F.col("total_runs") + 1))
    kept = ["bowler", "season", "balls", "runs_saved"]
    assert before.select(kept).exceptAll(after.select(kept)).isEmpty()
    totals = before.groupBy("season").agg(F.sum("runs_saved").alias("s"), F.count("*").alias("n")).collect()
    assert totals and all(abs(r.s) <= 0.05 * r.n + 1e-6 for r in totals)


def test_fielding_credit(spark):
    rows = [("caught", "F", "B"), ("caught", None, "B"), ("caught and bowled", "F", "B"), ("caught and bowled", None, None),
            ("stumped", "F", "B"), ("run out", "F", "B"), ("run out", "F", "B"), ("bowled", "F", "B"), ("Caught", "F", "B"), (None, "F", "B")]
    context = spark.createDataFrame([(*r, 2020) for r in rows] + [("caught", "F", "B", None)], "dismissal_kind string, fielder string, bowler string, season long")
    found = sorted((tuple(r) for r in players.fielding_record(context).collect()), key=str)
    assert found == [("B", 2020, 1, 0, 0, 1), ("F", 2020, 1, 1, 2, 4), ("F", None, 1, 0, 0, 1)]


def test_directory_joins_spellings_and_register_entries(spark):
    balls = spark.createDataFrame(
        [(1, "Ann", "Bo", "Cy", None, None), (1, "Ann ", "Bo", "Cy", "Ann ", "Di"), (2, " Ann", "", " ", None, "cy"), (None, "Bo", None, None, None, None), (9, "Di", None, None, None, None)],
        "match_id long, batter string, non_striker string, bowler string, player_dismissed string, fielder string")
    matches = spark.createDataFrame([(1, 2019), (2, 2021)], "match_id long, season int")
    register = spark.createDataFrame(
        [(7, "Ann ", "left", "NA"), (8, "Bo", "left", "leg break"), (9, "Bo", "right", None), (10, "Zed", "left", "NA"), (11, "Di", "NA", "leg break"), (12, "Di", "right", "leg break"), (13, None, "left", "NA")],
        "player_id long, name string, batting_hand string, bowling_style string")
    expected = [
        ("Ann", 3, 1, 7, "left", None, 2, 2019, 2021), ("Bo", 1, 2, None, None, "leg break", 1, 2019, 2019), ("Cy", 1, 0, None, None, None, 1, 2019, 2019),
        ("Di", 1, 2, None, "right", "leg break", 2, 2019, 2019), ("cy", 1, 0, None, None, None, 1, 2021, 2021)]
    for rows in (balls, balls.unionAll(balls)):
        assert sorted(tuple(r) for r in players.player_directory(rows, matches, register).collect()) == expected
