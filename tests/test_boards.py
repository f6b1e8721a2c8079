"""Order and ranks of the stored boards, the readouts on them, views and the accepted-values check."""

from itertools import pairwise

import pytest

from crease import jobs
from crease.operators import quality, readouts


@pytest.mark.parametrize(("mart", "measure", "key"), [
    (jobs.mart_death_bowling, lambda r: r.economy_rank, ["bowler"]),
    (jobs.mart_pressure_batting, lambda r: -r.pressure_index, ["batter"]),
    (jobs.mart_venue_bias, lambda r: -r.toss_win_pct, ["venue"]),
    (jobs.mart_partnerships, lambda r: -r.runs_together, ["player_a", "player_b"]),
])
def test_boards_come_in_order(spark, sf01, mart, measure, key):
    rows = mart(spark, sf01).collect()
    places = [(measure(r), [r[k] or "" for k in key]) for r in rows]
    assert len({p for p, _ in places}) > 1
    assert all(a < b for a, b in pairwise(places))


VAR = "batter string, season long, var_runs double, actual_runs long, career_var double, career_balls long, career_runs long, seasons_played long, season_var_rank long"


@pytest.fixture
def var(spark):
    return spark.createDataFrame([
        ("A", 2020, 9.0, 50, 7.5, 400, 90, 2, 1), ("A", 2021, -1.5, 40, 7.5, 400, 90, 2, 2), ("B", 2020, 3.0, 60, 3.0, 200, 60, 1, 2),
        ("C", 2020, 3.0, 50, 3.0, 200, 50, 1, 2), ("D", 2021, 0.0, 70, 0.0, 200, 70, 1, 1), ("E", 2020, -4.0, 10, -4.0, 200, 10, 1, 4),
    ], VAR)


def test_season_leaders_beside_their_rank_by_runs(var):
    assert {tuple(r) for r in readouts.season_var_leaders(var, k=2).collect()} == {
        (2020, "A", 9.0, 1, 50, 2), (2020, "B", 3.0, 2, 60, 1), (2020, "C", 3.0, 2, 50, 2), (2021, "D", 0.0, 1, 70, 1), (2021, "A", -1.5, 2, 40, 2)}


def test_career_board_has_each_batter_once(var):
    assert {(r.batter, r.var_sign, r.career_rank) for r in readouts.career_var_leaderboard(var).collect()} == {
        ("A", "positive", 1), ("B", "positive", 2), ("C", "positive", 2), ("D", "zero", 4), ("E", "negative", 5)}


def test_career_rank_counts_season_rows(spark, sf01):
    rows = jobs.mart_var(spark, sf01).collect()
    assert len(rows) > len({r.batter for r in rows}) > 1
    assert all(r.career_var_rank == 1 + sum(o.career_var > r.career_var for o in rows) for r in rows)


def test_models_as_views(spark, sf001):
    g = jobs.graph(spark, sf001)
    g.register_views("t_")
    counted = spark.sql("SELECT (SELECT count(*) FROM t_stg_matches), (SELECT count(*) FROM t_stg_deliveries), (SELECT count(DISTINCT delivery_id) FROM t_int_match_context)").first()
    assert tuple(counted) == (g.matches_raw.count(), g.deliveries_raw.count(), g.stg_deliveries.select("delivery_id").dropna().distinct().count())


def test_values_outside_the_accepted_ones(spark):
    rows = spark.createDataFrame([("death",), ("tea",), ("tea",), ("Death",), (None,)], "match_phase string")
    assert {tuple(r) for r in quality.check_accepted_phase(rows).collect()} == {("tea", 2), ("Death", 1)}
