"""Declared schemas of the raw tables.

Raw tables are always read with these schemas, never inferred: the sentinel
strings (``''`` and ``'NA'``) and the numeric text columns of the match table
must arrive as text, exactly as in the source files.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec):
    return [StructField(name, dtype, True) for name, dtype in spec]


MATCHES_RAW = StructType(
    _fields(
        [
            ("id", LongType()),
            ("season", StringType()),
            ("city", StringType()),
            ("date", DateType()),
            ("match_type", StringType()),
            ("venue", StringType()),
            ("team1", StringType()),
            ("team2", StringType()),
            ("toss_winner", StringType()),
            ("toss_decision", StringType()),
            ("winner", StringType()),
            ("result", StringType()),
            ("result_margin", StringType()),
            ("target_runs", StringType()),
            ("target_overs", StringType()),
            ("super_over", StringType()),
            ("method", StringType()),
            ("player_of_match", StringType()),
            ("umpire1", StringType()),
            ("umpire2", StringType()),
        ]
    )
)

# The seventeen columns of one delivery, shared by the archive and the live feed.
DELIVERY_FIELDS = [
    ("match_id", LongType()),
    ("inning", LongType()),
    ("over", LongType()),
    ("ball", LongType()),
    ("batting_team", StringType()),
    ("bowling_team", StringType()),
    ("batter", StringType()),
    ("bowler", StringType()),
    ("non_striker", StringType()),
    ("batsman_runs", LongType()),
    ("extra_runs", LongType()),
    ("total_runs", LongType()),
    ("extras_type", StringType()),
    ("is_wicket", LongType()),
    ("player_dismissed", StringType()),
    ("dismissal_kind", StringType()),
    ("fielder", StringType()),
]

DELIVERIES_RAW = StructType(_fields(DELIVERY_FIELDS))

DELIVERY_FEED = StructType(
    _fields(
        [
            ("feed_id", LongType()),
            ("event_time", TimestampType()),
            ("received_at", TimestampType()),
        ]
        + DELIVERY_FIELDS
    )
)

PLAYERS = StructType(
    _fields([("player_id", LongType()), ("name", StringType()), ("batting_hand", StringType()), ("bowling_style", StringType())])
)

RAW_SCHEMAS = {
    "players": PLAYERS,
    "matches_raw": MATCHES_RAW,
    "deliveries_raw": DELIVERIES_RAW,
    "delivery_feed": DELIVERY_FEED,
}

# Key of one ball within a match, in both the archive and the feed.
BALL_KEY = ["match_id", "inning", "over", "ball"]

# The ball fields after the key: what a re-sent feed message repeats exactly.
BALL_FIELDS = [name for name, _ in DELIVERY_FIELDS[4:]]
