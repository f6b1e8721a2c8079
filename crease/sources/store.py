"""Table storage on any Hadoop-compatible file system.

Jobs never delete or overwrite earlier output.  Each run writes a new,
sortable version folder and marks it committed only after every table in
it is complete; readers take the newest committed version.  A failed or
stopped run leaves no committed partial version, and a rerun simply
commits a newer identical one.

Scratch and output locations live under the session's
``spark.checkpoint.dir`` (a folder every executor can reach on a cluster).
"""

import json
import tempfile
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Without the setting it is the folder given to ``setCheckpointDir``.  A
    local-mode session that has neither gets a fresh local folder, once; a
    cluster session is refused.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]  # Spark adds a folder of its own
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="crease-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/crease/{job}/{new_version()}"


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self.conf)

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def touch(self, p: str, text: str = "") -> None:
        out = self.fs.create(self.path(p), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read(self, p: str) -> str:
        source = self.fs.open(self.path(p))
        text = self.jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return text

    def first_line(self, p: str) -> str | None:
        """The first line of a text file, which may be compressed; None if it is empty."""
        codec = self.jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self.conf).getCodec(self.path(p))
        source = self.fs.open(self.path(p))
        text = self.jvm.java.io.InputStreamReader(codec.createInputStream(source) if codec else source, "UTF-8")
        lines = self.jvm.java.io.BufferedReader(text)
        line = lines.readLine()
        lines.close()
        return line

    def list_dirs(self, p: str):
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]


class VersionedTables:
    """A set of tables written together and committed as one version.

    A version may take over tables of an earlier one without copying them; its
    commit marker then names the version that holds each.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def version_path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.version_path(version)}/{name}"

    def write(self, version: str, name: str, df: DataFrame, partition_by=None) -> str:
        path = self.table_path(version, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, version: str, carried: dict[str, str] | None = None) -> None:
        """Make the version the newest; ``carried`` gives the versions of tables it takes over."""
        self.fs.touch(f"{self.version_path(version)}/{COMMIT_MARKER}", json.dumps(carried or {}))

    def holder(self, name: str, version: str) -> str:
        """The version whose folder holds the table as of ``version``."""
        marker = f"{self.version_path(version)}/{COMMIT_MARKER}"
        text = self.fs.read(marker) if self.fs.exists(marker) else ""
        return json.loads(text).get(name, version) if text.startswith("{") else version

    def committed_versions(self):
        out = []
        for name in self.fs.list_dirs(self.root):
            if name.startswith("v=") and self.fs.exists(f"{self.root}/{name}/{COMMIT_MARKER}"):
                out.append(name[2:])
        return sorted(out)

    def latest(self):
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def read(self, name: str, version: str = None, schema=None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(self.holder(name, version), name))

    def has(self, name: str, version: str = None) -> bool:
        version = version or self.latest()
        return version is not None and self.fs.exists(self.table_path(self.holder(name, version), name))


class KeyedLog:
    """An append-only log of keyed row sets written batch by batch.

    Every batch writes a new attempt folder and commits it; a replayed batch
    (after a restart) commits a newer attempt of the same batch, and readers
    take the newest committed attempt of each batch.  The live table holds,
    for every key, the rows of the newest batch that wrote that key, so a
    batch can replace all rows of a key (an innings, a window) at once.
    """

    BATCH_COL = "_batch"

    def __init__(self, spark: SparkSession, root: str, key, schema=None, partition_by=()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.partition_by = partition_by
        self.fs = FileSystem(spark, self.root)

    def write(self, batch_id: int, df: DataFrame) -> None:
        version = new_version()
        folder = f"{self.root}/batch={batch_id:012d}/v={version}"
        df.select(*df.columns, F.lit(batch_id).cast("long").alias(self.BATCH_COL)).write.mode(
            "errorifexists"
        ).partitionBy(*self.partition_by).parquet(f"{folder}/rows")
        self.fs.touch(f"{folder}/{COMMIT_MARKER}", version)

    def committed(self, before: int = None):
        """[(batch_id, rows path)] of the newest committed attempt of each batch."""
        out = []
        for name in sorted(self.fs.list_dirs(self.root)):
            if not name.startswith("batch="):
                continue
            batch_id = int(name.split("=", 1)[1])
            if before is not None and batch_id >= before:
                continue
            attempts = sorted(
                v for v in self.fs.list_dirs(f"{self.root}/{name}")
                if v.startswith("v=") and self.fs.exists(f"{self.root}/{name}/{v}/{COMMIT_MARKER}")
            )
            if attempts:
                out.append((batch_id, f"{self.root}/{name}/{attempts[-1]}/rows"))
        return out

    def rows(self, before: int = None):
        """Every committed row (with its batch number), or None when nothing is committed."""
        paths = [p for _, p in self.committed(before)]
        if not paths:
            return None
        reader = self.spark.read
        if self.schema is not None:
            from pyspark.sql.types import LongType, StructField, StructType

            reader = reader.schema(StructType(list(self.schema.fields) + [StructField(self.BATCH_COL, LongType())]))
        if self.partition_by:  # Spark reads partitioned folders with different roots one by one only
            return reduce(DataFrame.unionByName, [reader.parquet(p) for p in paths])
        return reader.parquet(*paths)

    def rows_beside(self, batch: DataFrame, before: int = None):
        """Committed rows in the partitions that ``batch`` touches, without reading the others.

        The log is partitioned by one column of ``batch``, whose values stand
        for whole ranges of keys, so there are few of them in a batch.
        """
        rows = self.rows(before)
        if rows is None:
            return None
        column = self.partition_by[0]
        touched = [r[0] for r in batch.select(column).distinct().collect()]
        here = F.col(column).isin([v for v in touched if v is not None])
        return rows.filter(here | F.col(column).isNull() if None in touched else here)

    def current(self, before: int = None):
        """The live table: for each key, the rows of the newest batch that wrote it.

        Only keys that several batches wrote have rows to leave out.  They are
        few, and found first, so that the rows themselves need no shuffle.
        """
        rows = self.rows(before)
        if rows is None:
            return None
        cols = [c for c in rows.columns if c != self.BATCH_COL]
        if len(self.committed(before)) > 1:
            batches = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in self.key]).agg(
                F.min(self.BATCH_COL).alias("_oldest"), F.max(self.BATCH_COL).alias("_newest")
            )
            replaced = keep(batches.filter("_oldest < _newest").drop("_oldest"), "replaced-keys")
            cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in self.key] + [
                F.col(self.BATCH_COL) < F.col("_newest")
            ]
            rows = rows.join(replaced, cond, "left_anti")
        return rows.select(*cols)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used on small aggregates that a plan reads more than once (ranks join a
    table to its own histogram) and on the state of iterative jobs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet in a folder of its own and read it back.

    For rows that a job reads more than once: the plan behind them runs once,
    and each later reader takes only the columns and partitions it needs.
    """
    path = run_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
