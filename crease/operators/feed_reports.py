"""Batch reports on the live ball feed: reliability and agreement with the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import count_if
from crease.functions.fingerprint import fingerprint
from crease.sources.schemas import BALL_FIELDS, BALL_KEY
from crease.sources.store import keep


def feed_lateness_report(feed: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per match: messages, distinct balls, re-sent copies, late messages, worst delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    agg = feed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("inning", "over", "ball").alias("balls"),
        count_if(delay_us > late_seconds * 1_000_000).alias("late"),
        F.max(delay_us).alias("_max_us"),
    )
    return agg.select(
        "match_id", "messages", "balls", (F.col("messages") - F.col("balls")).alias("resent"),
        "late", (F.col("_max_us") / 1e6).alias("max_delay_seconds"),
    )


def feed_archive_reconcile(feed: DataFrame, deliveries_raw: DataFrame) -> DataFrame:
    """Balls only in the feed, only in the archive, or with different ball fields."""
    # Contents are compared by fingerprint; the rows themselves stay where they are.
    feed_matches = keep(feed.select("match_id").distinct(), "feed-matches")
    live = feed.select(*BALL_KEY, *fingerprint(BALL_FIELDS), "feed_id")
    archive = deliveries_raw.dropna(subset=BALL_KEY).select(
        *BALL_KEY, *fingerprint(BALL_FIELDS), F.lit(None).cast("long").alias("feed_id")
    ).join(feed_matches, "match_id", "left_semi")
    contents = live.unionByName(archive).repartition(*BALL_KEY).groupBy(*BALL_KEY, "print_a", "print_b").agg(
        F.min("feed_id").alias("feed_id"), F.max(F.col("feed_id").isNull().cast("long")).alias("archived")
    )
    per_key = contents.groupBy(*BALL_KEY).agg(
        F.min("feed_id").alias("feed_id"),
        F.sum("archived").alias("archive_rows"),
        F.min_by("archived", "feed_id").alias("agreeing"),  # archive rows like the first message: one or none
    )
    status = (
        F.when(F.col("archive_rows") == 0, "feed_only")
        .when(F.col("feed_id").isNull(), "archive_only")
        .when(F.col("archive_rows") > F.col("agreeing"), "different")
    )
    return per_key.select(*BALL_KEY, status.alias("status"), "archive_rows").filter(F.col("status").isNotNull())
