"""Held-out accuracy of the models; invariants of the rating jobs."""

import math
import os

from pyspark.sql import functions as F

from crease import jobs
from crease.operators import learning


def _scratch(spark, name):
    import tempfile

    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix=f"{name}-", dir=os.path.dirname(root))


def test_chase_model_beats_the_base_rate_on_later_seasons(spark, sf01):
    ctx = jobs.graph(spark, sf01).context
    out = _scratch(spark, "chase")
    scored = learning.chase_win_probability(ctx, out)
    examples = learning.chase_examples(ctx)
    test = examples.filter(F.col("season") > 2022)
    assert scored.count() == test.count()
    assert scored.filter((F.col("win_prob") < 0) | (F.col("win_prob") > 1)).count() == 0
    base = examples.filter(F.col("season") <= 2022).agg(F.avg("label")).first()[0]
    labels = test.select("delivery_id", "label").dropDuplicates(["delivery_id"])
    joined = scored.dropDuplicates(["delivery_id"]).join(labels, "delivery_id")
    p = F.least(F.greatest(F.col("win_prob"), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("label")
    row = joined.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll"),
        F.avg(-(y * math.log(base) + (1 - y) * math.log(1 - base))).alias("base_ll"),
    ).first()
    assert row.ll < row.base_ll - 0.1
    assert os.path.isdir(f"{out}/model")


def test_forecast_beats_the_training_mean_by_fifteen_percent(spark, sf01):
    ctx = jobs.graph(spark, sf01).context
    scored = learning.innings_total_forecast(ctx, _scratch(spark, "forecast"))
    examples = learning.innings_at_ten_overs(ctx)
    mean = examples.filter(F.col("season") <= 2022).agg(F.avg("label")).first()[0]
    joined = scored.join(examples.select("match_id", "label"), "match_id")
    row = joined.agg(
        F.avg(F.abs(F.col("forecast") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("base"),
    ).first()
    assert row.mae <= 0.85 * row.base


def test_equal_chase_examples_weigh_as_one(spark):
    row = (0.5, 7.0, 0.25, 0.1)
    examples = spark.createDataFrame([(*row, 1.0), (*row, 1.0), (*row, 0.0)], ", ".join(f"{c} double" for c in [*learning.CHASE_FEATURES, "label"]))
    assert {(r.label, r.balls) for r in learning.chase_states(examples).collect()} == {(1.0, 2.0), (0.0, 1.0)}
