"""Staging: clean the raw match and delivery rows.

Both models are a single projection, so they stay inside one whole-stage
codegen span next to the Parquet scan and never shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import flag, phase_of_over

STG_MATCHES_COLUMNS = [
    "match_id", "season", "season_raw", "city", "date", "match_type", "venue",
    "team1", "team2", "toss_winner", "toss_decision", "winner", "result",
    "result_margin", "target_runs", "target_overs", "super_over", "method",
    "player_of_match", "umpire1", "umpire2", "batting_first_team", "toss_winner_won",
]

STG_DELIVERIES_COLUMNS = [
    "delivery_id", "match_id", "inning", "over_num", "ball", "batting_team",
    "bowling_team", "batter", "bowler", "non_striker", "batsman_runs",
    "extra_runs", "total_runs", "extras_type", "is_wicket", "player_dismissed",
    "dismissal_kind", "fielder", "match_phase", "is_dot_ball", "is_boundary",
    "is_six", "is_four",
]


# Staged columns that follow from the others of their row.
DELIVERY_LABELS = ["delivery_id", "match_phase", "is_dot_ball", "is_boundary", "is_six", "is_four"]


def season_year(label) -> "F.Column":
    """Season label to its year.

    '2020/21' is 2020; any other label with a '/' is 2000 + characters 6-7
    ('2007/08' is 2008); anything else is read as an integer, and an
    unparsable label fails the job (ANSI cast).
    """
    parsed = (
        F.when(label == "2020/21", F.lit(2020).cast("long"))
        .when(label.contains("/"), F.concat(F.lit("20"), F.substring(label, 6, 2)).try_cast("long"))
        .otherwise(label.try_cast("long"))
    )
    # Fail loudly whatever the session's ANSI setting: a bad label is a broken load.
    return F.when(
        label.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable season label: "), label)).cast("long"),
    ).otherwise(parsed)


def stage_matches(matches_raw: DataFrame) -> DataFrame:
    """One cleaned row per raw match row (repeats stay repeated)."""
    m = matches_raw
    decision = F.col("toss_decision")
    toss = F.col("toss_winner")
    batting_first = (
        F.when(decision == "bat", toss)
        .when(decision == "field", F.when(toss == F.col("team1"), F.col("team2")).otherwise(F.col("team1")))
    )
    return m.select(
        F.col("id").alias("match_id"),
        season_year(F.col("season")).alias("season"),
        F.col("season").alias("season_raw"),
        "city", "date", "match_type", "venue", "team1", "team2",
        "toss_winner", "toss_decision",
        F.nullif(F.col("winner"), F.lit("")).alias("winner"),
        F.nullif(F.col("result"), F.lit("")).alias("result"),
        F.col("result_margin").try_cast("double").alias("result_margin"),
        F.col("target_runs").try_cast("long").alias("target_runs"),
        F.col("target_overs").try_cast("double").alias("target_overs"),
        "super_over",
        F.nullif(F.col("method"), F.lit("")).alias("method"),
        "player_of_match", "umpire1", "umpire2",
        batting_first.alias("batting_first_team"),
        flag(F.col("winner") == toss).alias("toss_winner_won"),
    )


def delivery_id(match_id, inning, over, ball):
    """'match-inning-over-ball' with the raw 0-based over; null if any part is null."""
    parts = [match_id, inning, over, ball]
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


def stage_deliveries(deliveries_raw: DataFrame) -> DataFrame:
    """One cleaned row per raw delivery row (repeats stay repeated)."""
    over = F.col("over")
    bat = F.col("batsman_runs")
    return deliveries_raw.select(
        delivery_id(F.col("match_id"), F.col("inning"), over, F.col("ball")).alias("delivery_id"),
        "match_id", "inning",
        (over + 1).alias("over_num"),
        "ball", "batting_team", "bowling_team", "batter", "bowler", "non_striker",
        "batsman_runs", "extra_runs", "total_runs",
        F.nullif(F.col("extras_type"), F.lit("")).alias("extras_type"),
        "is_wicket",
        F.nullif(F.col("player_dismissed"), F.lit("NA")).alias("player_dismissed"),
        F.nullif(F.col("dismissal_kind"), F.lit("NA")).alias("dismissal_kind"),
        F.nullif(F.col("fielder"), F.lit("NA")).alias("fielder"),
        phase_of_over(over).alias("match_phase"),
        flag(F.col("total_runs") == 0).alias("is_dot_ball"),
        flag(bat.isin(4, 6)).alias("is_boundary"),
        flag(bat == 6).alias("is_six"),
        flag(bat == 4).alias("is_four"),
    )
