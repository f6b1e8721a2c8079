"""Load the source CSV files into the raw tables under declared schemas.

Columns are matched by header name, in any order; nothing is inferred.
Every column is first read as text (so no value is guessed), then cast to
its declared type.  Quoted fields may hold commas, doubled quotes and line
breaks (RFC 4180), so the reader runs in multi-line mode: each file is one
read task, and a large load should arrive as many files.
"""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.schemas import DELIVERIES_RAW, MATCHES_RAW
from crease.sources.store import FileSystem, VersionedTables, new_version


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, grouped by their header line.

    Spark takes the columns of all files from the header of the first, so
    files that order them differently must be read apart.  Only the first line
    of each file is read for this.
    """
    groups: dict[str, list[str]] = {}
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        header = FileSystem(spark, file).first_line(file)
        if header is not None:
            groups.setdefault(header, []).append(file)
    return [groups[header] for header in sorted(groups)]


def read_csv_by_header(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files with a header row into ``schema``, matching each file's columns by name."""
    groups = files_by_header(spark, path)
    parts = [_read_alike(spark, files, schema) for files in groups] or [_read_alike(spark, path, schema)]
    return reduce(DataFrame.unionByName, parts)


def _read_alike(spark: SparkSession, path: str | list[str], schema) -> DataFrame:
    """As read_csv_by_header, for files that share one header."""
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_raw_csv(
    spark: SparkSession,
    matches_csv: str,
    deliveries_csv: str,
    output_root: str,
) -> DataFrame:
    """Write matches_raw and deliveries_raw from CSV; return (table, rows loaded)."""
    tables = VersionedTables(spark, output_root)
    version = new_version()
    tables.write(version, "matches_raw", read_csv_by_header(spark, matches_csv, MATCHES_RAW))
    tables.write(version, "deliveries_raw", read_csv_by_header(spark, deliveries_csv, DELIVERIES_RAW))
    tables.commit(version)
    counts = [(name, tables.read(name, version).count()) for name in ("matches_raw", "deliveries_raw")]
    return spark.createDataFrame(counts, "table string, rows bigint")
