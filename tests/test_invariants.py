"""Laws the models must obey whatever the data."""

from pyspark.sql import functions as F

from crease.plans import marts
from crease.plans.models import ModelGraph
from crease.sources.raw import read_deliveries_raw, read_matches_raw


def _graph(spark, data_dir, deliveries=None):
    d = deliveries if deliveries is not None else read_deliveries_raw(spark, data_dir)
    return ModelGraph(read_matches_raw(spark, data_dir), d)


def test_last_running_score_is_the_innings_total(spark, sf001):
    ctx = _graph(spark, sf001).context
    last = ctx.groupBy("match_id", "inning").agg(
        F.max_by("runs_so_far", "ball_number").alias("last"),
        F.sum("total_runs").alias("total"),
        F.max("ball_number").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )
    assert last.filter(~F.col("last").eqNullSafe(F.col("total"))).count() == 0
    assert last.filter(F.col("n") != F.col("rows")).count() == 0


def test_context_keeps_one_row_per_delivery_and_match_copy(spark, odd_dir):
    g = _graph(spark, odd_dir)
    copies = g.stg_matches.filter(F.col("match_id").isNotNull()).groupBy("match_id").count()
    expected = (
        g.stg_deliveries.join(copies, "match_id", "left")
        .agg(F.sum(F.coalesce(F.col("count"), F.lit(1)))).first()[0]
    )
    assert g.context.count() == expected


def test_residuals_sum_to_the_unknown_share_per_situation(spark, odd_dir):
    ctx = _graph(spark, odd_dir).context
    keys = ["match_phase", "wicket_bucket", "inning"]
    res = marts.delivery_runs_above_average(ctx)
    sums = res.groupBy(*keys).agg(F.sum("runs_above_avg").alias("s"))
    situated = ctx.filter(F.col("match_phase").isNotNull() & F.col("wicket_bucket").isNotNull()
                          & F.col("inning").isNotNull())
    parts = situated.groupBy(*keys).agg(
        F.sum("batsman_runs").alias("runs"), F.count(F.lit(1)).alias("n"), F.count("batsman_runs").alias("k")
    )
    # The baseline divides by all rows, so residuals of the rows with known
    # runs add up to the unknown rows' share of the runs: 0 when none is unknown.
    joined = sums.join(parts, keys).select(
        "s", (F.col("runs") * (F.col("n") - F.col("k")) / F.col("n")).alias("expected")
    )
    assert joined.count() == parts.count()
    assert joined.filter(F.abs(F.col("s") - F.col("expected")) > 1e-6).count() == 0


def test_swapping_striker_and_partner_changes_no_partnership(spark, sf001):
    raw = read_deliveries_raw(spark, sf001)
    swapped = raw.select(
        *[F.col("non_striker").alias("batter") if c == "batter"
          else F.col("batter").alias("non_striker") if c == "non_striker" else F.col(c) for c in raw.columns]
    )
    a = _graph(spark, sf001).partnerships(min_matches=2)
    b = _graph(spark, sf001, swapped).partnerships(min_matches=2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_the_input_changes_nothing(spark, odd_dir):
    raw = read_deliveries_raw(spark, odd_dir)
    a = _graph(spark, odd_dir).var()
    b = _graph(spark, odd_dir, raw.repartition(7, "batter")).var()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = _graph(spark, odd_dir).death_bowling()
    d = _graph(spark, odd_dir, raw.repartition(5)).death_bowling()
    assert c.exceptAll(d).count() == 0
