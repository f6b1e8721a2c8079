"""Dashboard readouts over the marts: top-k lists and season leaders.

Top-k lists are ``orderBy(...).limit(k)``, which Spark runs as a
distributed partial top-k (TakeOrderedAndProject); k is the feature.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.ranking import with_rank
from crease.functions.rounding import ratio_round


def top_death_economy(death_bowling: DataFrame, k: int = 10) -> DataFrame:
    return death_bowling.orderBy(F.col("economy_rank").asc(), F.col("bowler").asc_nulls_first()).limit(k)


def top_pressure_index(pressure_batting: DataFrame, k: int = 10) -> DataFrame:
    return pressure_batting.orderBy(
        F.col("pressure_index").desc_nulls_last(), F.col("batter").asc_nulls_first()
    ).limit(k)


def top_toss_dependency(venue_bias: DataFrame, k: int = 10) -> DataFrame:
    return venue_bias.orderBy(F.col("toss_win_pct").desc(), F.col("venue").asc_nulls_first()).limit(k)


def top_partnerships(partnerships: DataFrame, k: int = 10) -> DataFrame:
    return partnerships.orderBy(
        F.col("runs_together").desc(),
        F.col("player_a").asc_nulls_first(),
        F.col("player_b").asc_nulls_first(),
    ).limit(k)


def season_var_leaders(var: DataFrame, k: int = 3) -> DataFrame:
    """Season VAR leaders (rank <= k, ties kept) beside their rank by raw runs."""
    ranked = with_rank(var, "actual_runs", "runs_rank", descending=True, partition_by=["season"])
    return ranked.filter(F.col("season_var_rank") <= k).select(
        "season", "batter", "var_runs", "season_var_rank", "actual_runs", "runs_rank"
    )


def toss_decision_share(matches: DataFrame) -> DataFrame:
    """Share of all match rows for each toss decision."""
    agg = matches.groupBy("toss_decision").agg(F.count(F.lit(1)).alias("matches"))
    # One row per distinct decision value, so the grand total is a window
    # over a handful of rows.
    total = F.sum("matches").over(Window.partitionBy())
    return agg.select(
        "toss_decision", "matches", ratio_round(F.col("matches") * 100, total, 1).alias("pct")
    )


def top_partnership_players(partnerships: DataFrame, k: int = 4) -> DataFrame:
    """How many of the top-k partnerships by runs (ties included) name each player."""
    top = partnerships.filter(F.col("runs_rank") <= k)
    names = top.select(F.explode(F.array_distinct(F.array("player_a", "player_b"))).alias("player"))
    return names.filter(F.col("player").isNotNull()).groupBy("player").agg(
        F.count(F.lit(1)).alias("appearances")
    )


def career_var_leaderboard(var: DataFrame) -> DataFrame:
    """One row per batter: career VAR, its sign and a rank among batters."""
    career = var.select("batter", "career_var", "career_balls", "career_runs", "seasons_played").distinct()
    cv = F.col("career_var")
    career = career.select(
        "*",
        F.when(cv > 0, "positive").when(cv < 0, "negative").otherwise("zero").alias("var_sign"),
    )
    return with_rank(career, "career_var", "career_rank", descending=True)
