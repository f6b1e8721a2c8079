"""The delivery archive completed from the feed: stops, late messages, and what a batch reads."""

import os
import shutil

from pyspark.sql import functions as F

from crease import jobs
from crease.sources.raw import read_deliveries_raw, read_delivery_feed
from crease.sources.schemas import BALL_KEY


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _expected(feed_rows, archive):
    first = feed_rows.groupBy(*BALL_KEY).agg(F.min_by(F.struct(*archive.columns), "feed_id").alias("m")).select("m.*")
    return archive.unionByName(first.join(archive.select(*BALL_KEY), BALL_KEY, "left_anti").select(*archive.columns))


def _gappy(archive):
    """The archive without the third ball of each over (left out for the test)."""
    return archive.filter("ball IS NULL OR ball != 3")


def test_full_archive_stays_as_it_is(spark, sf001):
    archive = read_deliveries_raw(spark, sf001)
    assert _same(jobs.archive_live_balls(spark, sf001), _expected(read_delivery_feed(spark, sf001), archive))
