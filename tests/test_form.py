"""Form and credit tables on hand-made rows with exact results, and their laws on the test tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.functions.fingerprint import fingerprint
from crease.operators import form


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_hand_of_a_batter_with_several_entries(spark, sf001):
    players = spark.createDataFrame(
        [("A", "left"), ("A", "left"), ("A", "NA"), ("B", "left"), ("B", "right"), ("C", "right"), (None, "left")], "name string, batting_hand string")
    balls = spark.createDataFrame(
        [("x", "A", 4, 0), ("x", "A", 1, 1), ("x", "B", 6, 0), ("x", "C ", None, None), ("x", None, 1, 0), ("x", "C", 0, 0), (None, "C", 1, 0)],
        "bowler string, batter string, total_runs long, is_wicket long")
    assert _rows(form.bowler_matchup_form(balls, players), "bowler", "batting_hand") == [
        (None, "right", 1, 1, 0, 6.0), ("x", None, 3, 7, 0, 14.0), ("x", "left", 2, 5, 1, 15.0), ("x", "right", 1, 0, 0, 0.0)]
    assert jobs.bowler_matchup_form(spark, sf001).agg(F.sum("balls")).first()[0] == jobs.stg_deliveries(spark, sf001).count()


def test_form_looks_back_over_the_last_innings_only(spark):
    day = lambda n: datetime.date(2020, 1, n)
    matches = spark.createDataFrame([(1, day(3)), (2, day(1)), (3, day(2)), (4, None)], "match_id long, date date")
    balls = [("A", 1, 1, 6, None), ("A", 1, 1, 0, "wides"), ("A", 2, 1, 1, "wides"), ("A", 3, 2, 4, "byes"), ("A", 3, 2, None, None), ("A", 4, 1, 6, None), (None, 1, 1, 6, None)]
    found = form.batter_form(spark.createDataFrame(balls, "batter string, match_id long, inning long, batsman_runs long, extras_type string"), matches, innings=2)
    assert _rows(found, "date") == [
        ("A", 2, 1, day(1), 1, 0, 1, 1, 0, None), ("A", 3, 2, day(2), 4, 2, 2, 5, 2, 250.0), ("A", 1, 1, day(3), 6, 1, 2, 10, 3, 333.3)]


@pytest.mark.parametrize("teams", [("P", "Q"), ("Q", "P")])
def test_net_run_rate_of_a_side_all_out(spark, teams):
    matches = spark.createDataFrame(
        [(1, 2020, "League", None, "runs", *teams, "P"), (2, 2020, "Final", None, "runs", *teams, "P"), (3, 2020, "League", "D/L", "runs", *teams, "Q"), (4, None, "League", None, "tie", *teams, "Q")],
        "match_id long, season long, match_type string, method string, result string, team1 string, team2 string, batting_first_team string")
    balls = [(1, 1, i, 2, 1, None) for i in range(10)] + [(1, 2, i, 1, 0, "") for i in range(6)] + [(1, 2, 6, 5, 0, "wides"), (1, 2, 6, 5, 0, "wides"), (2, 1, 0, 6, 0, None), (3, 1, 0, 6, 0, None)]
    found = form.net_run_rate(matches, spark.createDataFrame(balls, "match_id long, inning long, ball long, total_runs long, is_wicket long, extras_type string"))
    assert _rows(found, "season", "team") == [
        (None, "P", 0, 0, 0, 0, None), (None, "Q", 0, 0, 0, 0, None), (2020, "P", 20, 120, 11, 6, -10.0), (2020, "Q", 11, 6, 20, 120, 10.0)]


def test_changes_of_a_chase_add_up_to_its_outcome(spark):
    """Two chases share their first state; one is won, one is lost."""
    rows = [(1, 1, "A", 25, "P"), (1, 2, "B", 12, "P"), (1, 3, "A", 0, "P"), (2, 1, "A", 21, "Q"), (2, 2, "C", 20, "Q"), (3, 1, "D", 5, "NA"), (4, 1, "D", 5, "P")]
    context = spark.createDataFrame(
        [(m, 2, n, b, 2020, r, w, "P", 30, 1, 0) for m, n, b, r, w in rows],
        "match_id long, inning long, ball_number long, batter string, season long, runs_required long, winner string, batting_team string, target_runs long, over_num long, wicket_bucket long")
    matches = spark.createDataFrame([(1,), (2,), (3,)], "match_id long")
    found = {r.batter: (r.balls, round(r.win_added, 9)) for r in form.win_probability_added(context, matches).collect()}
    third = 1 / 3  # wins among the three balls with 20 to 29 runs required
    assert found == {"A": (3, round((third - 0.5) * 2, 9)), "B": (1, round(1 - third, 9)), "C": (1, round(-third, 9))}


def test_spellings_of_a_ground(spark):
    rows = [(1, "Hill Park"), (1, "Hill Park"), (2, "Hill Park, Orston"), (3, " HILL PARK , X, Y"), (None, "Hill Park"), (4, None), (5, "Hill  Park"), (6, ""), (2, "Hill Park")]
    found = form.venue_grounds(spark.createDataFrame(rows, "id long, venue string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", "", 1, 1), (" HILL PARK , X, Y", "HILL PARK", 1, 3), ("Hill  Park", "Hill  Park", 1, 1), ("Hill Park", "HILL PARK", 2, 3), ("Hill Park, Orston", "HILL PARK", 1, 3)]


def test_fingerprint_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("", "a")], "x string, y string")
    assert rows.select(*fingerprint(["x", "y"])).distinct().count() == 3
