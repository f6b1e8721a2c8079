"""Models learned from the context table with Spark ML.

Both models train on seasons up to ``last_train_season`` and score later
seasons; features are built with DataFrame expressions and the estimators
are Spark ML's distributed logistic regression (chases) and gradient-boosted
trees (first-innings totals).  Each job writes the
fitted pipeline and the scored rows under its output folder.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import count_if
from crease.sources.store import keep

# The chase state as four quantities: how hard the chase is (runs needed as a
# share of runs needed and balls left, 0 to 1), wickets in hand (0-10), the
# share of the innings left and the runs still needed (in units of 200 runs).
CHASE_FEATURES = ["difficulty", "wickets_in_hand", "share_left", "runs_needed"]


def chase_examples(ctx: DataFrame) -> DataFrame:
    """Chase balls with a known target and result; label 1 when the chasing side won."""
    rows = ctx.filter(
        (F.col("inning") == 2)
        & F.col("target_runs").isNotNull()
        & (F.col("balls_remaining") > 0)
        & F.col("winner").isNotNull()
        & (F.col("winner") != "NA")
    )
    need = F.coalesce(F.col("runs_required"), F.col("target_runs")).cast("double")
    open_runs = F.greatest(need, F.lit(0.0))
    left = F.col("balls_remaining").cast("double")
    wickets = F.coalesce(F.col("wickets_fallen"), F.lit(0)).cast("double")
    return rows.select(
        "delivery_id", "season",
        (open_runs / (open_runs + left)).alias("difficulty"),
        F.greatest(F.lit(0.0), F.least(F.lit(10.0), F.lit(10.0) - wickets)).alias("wickets_in_hand"),
        (left / 120.0).alias("share_left"),
        (need / 200.0).alias("runs_needed"),
        F.when(F.col("winner") == F.col("batting_team"), 1.0).otherwise(0.0).alias("label"),
    )


def chase_states(examples: DataFrame) -> DataFrame:
    """The examples with equal ones as one row, weighted by their number of ``balls``.

    Training passes over its examples many times; what it reads is so bounded
    by the states that a chase can be in.
    """
    return examples.groupBy(*CHASE_FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("balls"))


def chase_win_probability(ctx: DataFrame, output_root: str, last_train_season: int = 2022) -> DataFrame:
    """Train on early seasons, write the model, score later seasons' chase balls."""
    examples = keep(chase_examples(ctx), "chase-examples")
    train = examples.filter(F.col("season") <= last_train_season)
    test = examples.filter(F.col("season") > last_train_season)
    # A smooth surface over the state variables: logistic regression
    # on their standardised cubic expansion (all interactions up to degree 3).
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHASE_FEATURES, outputCol="state"),
        PolynomialExpansion(degree=3, inputCol="state", outputCol="expanded"),
        StandardScaler(inputCol="expanded", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="balls", regParam=0.001, maxIter=200),
    ])
    model = pipeline.fit(keep(chase_states(train), "chase-states"))
    model.write().overwrite().save(f"{output_root}/model")
    scored = model.transform(test).select(
        "delivery_id", "season",
        vector_to_array("probability")[1].alias("win_prob"),
        "label",
    )
    scored.write.mode("errorifexists").parquet(f"{output_root}/scored")
    return ctx.sparkSession.read.parquet(f"{output_root}/scored").select("delivery_id", "season", "win_prob")


FORECAST_FEATURES = [
    "runs_10", "wickets_10", "balls_10", "boundaries_10", "dots_10", "extras_10",
    "runs_last5", "wickets_last5", "season",
]


def innings_at_ten_overs(ctx: DataFrame) -> DataFrame:
    """First innings with at least 60 rows in overs 1-10 that reached the 20th over."""
    first = ctx.filter(F.col("inning") == 1)
    early = F.col("over_num") <= 10
    late5 = F.col("over_num").between(6, 10)
    agg = first.groupBy("match_id").agg(
        F.first("season", ignorenulls=True).alias("season"),
        count_if(early).alias("balls_10"),
        F.sum(F.when(early, F.col("total_runs"))).alias("runs_10"),
        F.sum(F.when(early, F.col("is_wicket"))).alias("wickets_10"),
        count_if(early & F.col("is_boundary")).alias("boundaries_10"),
        count_if(early & F.col("is_dot_ball")).alias("dots_10"),
        F.sum(F.when(early, F.col("extra_runs"))).alias("extras_10"),
        F.sum(F.when(late5, F.col("total_runs"))).alias("runs_last5"),
        F.sum(F.when(late5, F.col("is_wicket"))).alias("wickets_last5"),
        F.max_by(F.col("over_num"), F.col("ball_number")).alias("_last_over"),
        F.sum("total_runs").alias("label"),
    )
    ok = agg.filter((F.col("balls_10") >= 60) & (F.col("_last_over") == 20) & F.col("label").isNotNull())
    return ok.select(
        "match_id", "season",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FORECAST_FEATURES if c != "season"],
        F.col("season").cast("double").alias("season_value"),
        F.col("label").cast("double").alias("label"),
    )


def innings_total_forecast(ctx: DataFrame, output_root: str, last_train_season: int = 2022, seed: int = 7) -> DataFrame:
    """Forecast first-innings totals from the state after ten overs."""
    examples = keep(innings_at_ten_overs(ctx), "innings-examples")
    features = [c for c in FORECAST_FEATURES if c != "season"] + ["season_value"]
    train = examples.filter(F.col("season") <= last_train_season)
    test = examples.filter(F.col("season") > last_train_season)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=3, maxIter=40,
                     stepSize=0.1, subsamplingRate=0.8, lossType="absolute", seed=seed),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{output_root}/model")
    scored = model.transform(test).select("match_id", "season", F.col("prediction").alias("forecast"), "label")
    scored.write.mode("errorifexists").parquet(f"{output_root}/scored")
    return ctx.sparkSession.read.parquet(f"{output_root}/scored").select("match_id", "season", "forecast")
