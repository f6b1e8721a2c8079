"""Helpers shared by the corpus operators: stored intermediates, labelled samples, packed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.store import new_version, run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so later jobs neither recompute the plan nor depend on
    the executors that ran it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, *keys: str, grouped: bool = False) -> DataFrame:
    """As ``stored``, in one bucket a shuffle partition: joins on ``keys`` then move only the other side.

    ``grouped``: df comes from grouping by the keys, so it lies in place already.
    Spark records buckets in its catalog alone, so the table is entered there
    and taken out again once it is read; its files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}-{new_version()}".replace("-", "_")
    by_key = df if grouped else df.repartition(buckets, *keys)
    by_key.write.bucketBy(buckets, *keys).option("path", run_folder(spark, name)).saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return out


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of docs as one struct) and ``text`` (null: empty).

    With the original columns inside ``row``, working columns can have any
    name without clashing with them.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(own.alias("row"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, where: Column = None) -> DataFrame:
    """Rows of docs (id and text) with their ``label``, for at most ``limit`` labelled ids.

    The ids are taken in the order of their hash, so the sample is spread
    evenly and the same in every run.  Repeated labels of an id count once
    (the smallest).  Since the sample is bounded, it is broadcast and the
    documents are not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if where is not None:
        known = known.filter(where)
    picked = (
        known.groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select("doc_id", text).join(F.broadcast(picked), "doc_id")
