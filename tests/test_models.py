"""The eight models and their inner steps against the DuckDB reference SQL."""

import pytest

from crease import jobs


def test_unparsable_season_fails_the_job(spark):
    from pyspark.sql import functions as F

    from crease.plans.staging import season_year

    # Made-up labels: two good ones and one broken.
    df = spark.createDataFrame([("2007/08",), ("2019",), ("2020/21",), (None,)], "season string")
    got = [r.y for r in df.select(season_year(F.col("season")).alias("y")).collect()]
    assert got == [2008, 2019, 2020, None]
    bad = spark.createDataFrame([("20x9",)], "season string")
    try:
        bad.select(season_year(F.col("season"))).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_ball_first_order_is_available(spark, sf001):
    from crease.plans.models import ModelGraph
    from crease.sources.raw import read_deliveries_raw, read_matches_raw

    g = ModelGraph(read_matches_raw(spark, sf001), read_deliveries_raw(spark, sf001), innings_order=("ball", "over_num"))
    default = jobs.int_match_context(spark, sf001)
    assert g.context.count() == default.count()
    last = g.context.groupBy("match_id", "inning").agg({"ball_number": "max"}).count()
    assert last == default.select("match_id", "inning").distinct().count()


def _state_by_one_window(deliveries, matches):
    """The running columns computed plainly: every copy joined, one window per innings."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from crease.plans import context

    joined = deliveries.join(matches.select("match_id", *context.MATCH_ATTRIBUTES), "match_id", "left")
    w = Window.partitionBy("match_id", "inning").orderBy(*[F.col(c).asc_nulls_first() for c in context.INNINGS_ORDER])
    return joined.select(
        "delivery_id", "match_id", "inning", "over_num", "ball", "batter", "season",
        F.sum("total_runs").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("runs_so_far"),
        F.sum("is_wicket").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("wickets_fallen"),
        F.row_number().over(w).cast("long").alias("ball_number"),
    )


def _assert_state(deliveries, matches):
    from crease.plans import context

    plain = _state_by_one_window(deliveries, matches)
    found = context.build_context(deliveries, matches).select(*plain.columns)
    assert plain.exceptAll(found).count() == 0 and found.exceptAll(plain).count() == 0
    return found


def test_context_equals_one_plain_window(spark, odd_dir):
    g = jobs.graph(spark, odd_dir)
    _assert_state(g.stg_deliveries, g.stg_matches)


def test_context_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("context", "building the context")
    jobs.graph(spark, sf001).context
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("context")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started


def test_repeated_match_rows_and_unknown_matches(spark):
    from crease.plans.staging import stage_deliveries, stage_matches
    from crease.sources.schemas import DELIVERIES_RAW, MATCHES_RAW

    # Made-up data: one match row repeated 50 times, a differing one, and innings without a match id.
    match = (7, "2019", None, None, "League", "V", "A", "B", "A", "bat", "A", "runs", "5", "NA", "20", "N", "", None, None, None)
    matches = spark.createDataFrame([match] * 50 + [(7, "2020", *match[2:])], MATCHES_RAW)
    balls = []
    for mid in (7, None):
        for over in (None, 0, 1, 2):
            for ball in (None, 1, 2, 3, 4, 5, 6):
                runs = None if over is None else (ball or 0) % 3
                balls.append((mid, 1, over, ball, "A", "B", f"p{over}", "q", "r",
                              runs, 0, runs, "", int(ball == 6), "NA", "NA", "NA"))
    balls += balls[:4] + balls[-4:]
    deliveries = spark.createDataFrame(balls, DELIVERIES_RAW)
    found = _assert_state(stage_deliveries(deliveries), stage_matches(matches))
    assert found.count() == (28 + 4) * 51 + 28 + 4
