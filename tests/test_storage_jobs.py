"""Stored jobs: full build, merge by match id, CSV ingest."""

import os
import tempfile

from pyspark.sql import functions as F

from crease import jobs
from crease.sources.csv_ingest import files_by_header, ingest_raw_csv, read_csv_by_header
from crease.sources.raw import read_deliveries_raw, read_matches_raw
from crease.sources.schemas import MATCHES_RAW
from crease.sources.store import VersionedTables, shared_root


def _fresh(spark, name):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix=f"{name}-", dir=os.path.dirname(root))


def write_csv(df, path):
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def test_csv_round_trip_keeps_every_value(spark, odd_dir):
    folder = _fresh(spark, "csv")
    matches = read_matches_raw(spark, odd_dir)
    deliveries = read_deliveries_raw(spark, odd_dir)
    # Made-up awkward text: quotes, commas, a line break, accents, trailing space.
    odd_text = spark.createDataFrame(
        [(999999999, 'He said "hi", then\nleft', "Zürich ", "")],
        "id long, city string, venue string, winner string",
    )
    extra = matches.limit(1).drop("id", "city", "venue", "winner").crossJoin(odd_text).select(*matches.columns)
    source = matches.unionByName(extra)
    shuffled = list(reversed(source.columns))
    write_csv(source.select(*shuffled), f"{folder}/m")
    write_csv(deliveries.select(*sorted(deliveries.columns)), f"{folder}/d")
    counts = {r.table: r.rows for r in ingest_raw_csv(spark, f"{folder}/m", f"{folder}/d", f"{folder}/out").collect()}
    assert counts == {"matches_raw": source.count(), "deliveries_raw": deliveries.count()}
    tables = VersionedTables(spark, f"{folder}/out")
    loaded = tables.read("matches_raw")

    def blank_to_null(df):
        return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                           if t == "string" else F.col(c) for c, t in df.dtypes])

    want = blank_to_null(source)
    assert loaded.exceptAll(want).count() == 0 and want.exceptAll(loaded).count() == 0
    got_d = tables.read("deliveries_raw")
    want_d = blank_to_null(deliveries)
    assert got_d.exceptAll(want_d).count() == 0 and want_d.exceptAll(got_d).count() == 0


def test_csv_files_may_order_their_columns_differently(spark, odd_dir):
    folder = _fresh(spark, "csv order")
    matches = read_matches_raw(spark, odd_dir).filter("id IS NOT NULL")
    even, uneven = matches.filter("id % 2 = 0"), matches.filter("id % 2 != 0")
    write_csv(even, f"{folder}/m/a")
    write_csv(uneven.select(*reversed(matches.columns)), f"{folder}/m/b")
    loaded = read_csv_by_header(spark, f"{folder}/m/*", MATCHES_RAW)
    assert loaded.count() == matches.count()
    key = ["id", "venue", "team1", "team2", "date"]
    assert loaded.select(*key).exceptAll(matches.select(*key)).count() == 0


def test_second_build_replaces_the_first(spark, sf001):
    tables = VersionedTables(spark, f"{shared_root(spark)}/crease/build_all_models")
    first = jobs.build_all_models(spark, sf001).collect()
    version = tables.latest()
    assert jobs.build_all_models(spark, sf001).collect() == first
    assert tables.latest() > version


def test_merge_keeps_the_raw_rows_it_sets_aside(spark, odd_dir):
    store = _fresh(spark, "merge-raw")
    table = jobs.merge_matches_by_id(spark, odd_dir, store)
    raw = read_matches_raw(spark, odd_dir)
    aside = VersionedTables(spark, store).read("quarantine_raw")
    merged = table.select(F.col("match_id").alias("id"))
    want = raw.join(merged, "id", "left_anti").select(*raw.columns).distinct()
    assert want.count() > 0
    assert aside.exceptAll(want).count() == 0 and want.exceptAll(aside).count() == 0


def test_stopped_feed_job_resumes_in_its_folder(spark, sf001):
    out = _fresh(spark, "feed")
    first = jobs.feed_dedupe(spark, sf001, out).count()
    read = [f for f in os.listdir(f"{out}/checkpoint/offsets") if f.isdigit()]
    assert first > 0
    assert jobs.feed_dedupe(spark, sf001, out).count() == first
    assert [f for f in os.listdir(f"{out}/checkpoint/offsets") if f.isdigit()] == read  # nothing was read again


def test_headers_are_read_without_a_pass_over_the_files(spark):
    folder = _fresh(spark, "headers")
    for name, columns in (("a", ["x", "y"]), ("b", ["y", "x"])):
        spark.range(9).selectExpr("id x", "id y").select(*columns).coalesce(1).write.option("header", True).option("compression", "gzip").csv(f"{folder}/{name}")
    spark.sparkContext.setJobGroup("headers", "finding the headers")
    groups = files_by_header(spark, f"{folder}/*")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [len(g) for g in groups] == [1, 1] and "/a/" in groups[0][0]
    assert not started
