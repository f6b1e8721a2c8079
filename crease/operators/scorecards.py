"""Per-innings and head-to-head cards built from the delivery rows.

All four are one hash aggregation each; partial aggregation runs before the
shuffle, so even a very busy key (a batter in a third of all rows) reaches
the final aggregate as one partial row per map task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import count_if, is_legal_ball
from crease.functions.rounding import ratio_round


def innings_summary(deliveries_raw: DataFrame) -> DataFrame:
    """Runs, wickets, deliveries, legal balls, extras, fours, sixes per innings."""
    raw = deliveries_raw
    return raw.groupBy("match_id", "inning").agg(
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"),
        count_if(is_legal_ball(F.col("extras_type"))).alias("legal_balls"),
        F.sum("extra_runs").alias("extras"),
        count_if(F.col("batsman_runs") == 4).alias("fours"),
        count_if(F.col("batsman_runs") == 6).alias("sixes"),
    )


def batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """Each batter's innings: runs, balls, boundaries and how they were out.

    Every delivery feeds two roles, the striker's and the dismissed
    player's, so one aggregation covers players who never faced a ball
    (a non-striker run out first ball).
    """
    roles = deliveries.select(
        "match_id", "inning",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("bat"), F.col("batter").alias("player")),
                F.struct(F.lit(False).alias("bat"), F.col("player_dismissed").alias("player")),
            )
        ).alias("role"),
        "over_num", "ball", "batsman_runs", "extras_type", "dismissal_kind",
    ).filter(F.col("role.player").isNotNull())
    bat = F.col("role.bat")
    faced = bat & (F.col("extras_type").isNull() | (F.col("extras_type") != "wides"))
    out_order = F.struct("over_num", "ball", "dismissal_kind")
    agg = roles.groupBy("match_id", "inning", F.col("role.player").alias("player")).agg(
        F.coalesce(F.sum(F.when(bat, F.col("batsman_runs"))), F.lit(0)).cast("long").alias("runs"),
        count_if(faced).alias("balls"),
        count_if(bat & (F.col("batsman_runs") == 4)).alias("fours"),
        count_if(bat & (F.col("batsman_runs") == 6)).alias("sixes"),
        F.min(F.when(~bat, out_order)).alias("_first_out"),
    )
    return agg.select(
        "match_id", "inning", "player", "runs", "balls", "fours", "sixes",
        F.col("_first_out").isNotNull().alias("out"),
        F.col("_first_out.dismissal_kind").alias("dismissal_kind"),
        ratio_round(F.col("runs") * 100, F.col("balls"), 2).alias("strike_rate"),
    )


def bowling_scorecard(deliveries: DataFrame) -> DataFrame:
    """Each bowler's innings: legal balls, runs (all extras charged), wickets, dots, economy."""
    agg = deliveries.groupBy("match_id", "inning", "bowler").agg(
        count_if(is_legal_ball(F.col("extras_type"))).alias("legal_balls"),
        F.sum("total_runs").alias("runs_conceded"),
        F.sum("is_wicket").alias("wickets"),
        count_if(F.col("is_dot_ball")).alias("dots"),
    )
    return agg.select(
        "*", ratio_round(F.col("runs_conceded") * 6, F.col("legal_balls"), 2).alias("economy")
    )


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Head-to-head record of every batter against every bowler over all matches."""
    kind = F.col("dismissal_kind")
    dismissed = (F.col("player_dismissed") == F.col("batter")) & (kind.isNull() | (kind != "run out"))
    agg = deliveries.groupBy("batter", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("batsman_runs").alias("runs"),
        count_if(F.col("is_dot_ball")).alias("dots"),
        count_if(F.col("is_boundary")).alias("boundaries"),
        count_if(dismissed).alias("dismissals"),
    )
    return agg.select("*", ratio_round(F.col("runs") * 100, F.col("balls"), 2).alias("strike_rate"))
