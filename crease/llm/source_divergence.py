"""How far the vocabulary of each source departs from its language's, by refining term prefixes.

A language keeps the terms that enough of its documents hold.  Most distinct
terms of a large corpus are rare, so the kept ones are found by their
prefixes, level by level: a prefix that too few documents hold is discarded
with every term behind it, and only the others are extended to the next
length.  Terms that end within a level are complete and are kept if enough
documents hold them.

Between levels the surviving prefixes travel as one bit each, at the place
their hash gives.  That table has a fixed size; where two prefixes share a
bit, a rare one lives on for a level and then falls by its own count.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.bit_tables import bit_table, is_set
from crease.llm.tables import stored
from crease.llm.text_blocks import byte_table, eight_bytes, mixed, runs_of_text, text_blocks
from crease.session import ship_package

TERM_BYTES = byte_table(b"")
FIRST_LEVEL = 8  # bytes of the first prefixes; each level doubles them
BLOCK_BYTES = 2_000_000
TABLE_BITS = 1 << 27  # 16 MB
SCALE = 1_000_000_000  # of the terms' shares


def _prefixes(data: bytes, start: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` bytes of each term as columns of eight, with zeros past its end."""
    data += bytes(length)
    return np.stack([eight_bytes(data, start + i, size - i) for i in range(0, length, 8)])


def _hashes(seed: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """A hash of each prefix; ``seed`` stands for its language."""
    return reduce(mixed, prefixes, seed.astype(np.uint64))


def _seeds(langs: Iterable[str]) -> np.ndarray:
    return np.array([crc32(x.encode()) for x in langs], np.int64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, np.int64)


def _refine(length: int, table):
    """Documents and occurrences, by source, of the terms of up to ``length`` bytes and of the prefixes of longer ones.

    After the first level only terms longer than the level before count, and
    only if their shorter prefix is in the table of survivors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            data = data.translate(TERM_BYTES)
            low, size = runs_of_text(data)
            if table:
                longer = size > length // 2
                low, size = low[longer], size[longer]
            text = np.searchsorted(starts, low, side="right") - 1
            prefixes = _prefixes(data, low, size, length)
            if table:
                before = _hashes(_seeds(rows.column("lang").to_pylist())[text], prefixes[: length // 16])
                alive = np.flatnonzero(is_set(table.value, before))
                low, size, text, prefixes = low[alive], size[alive], text[alive], prefixes[:, alive]
            term = (size > length).astype(np.int64)
            for column in prefixes:
                term = pd.factorize(term + 2 * len(low) * pd.factorize(column)[0])[0]
            # Occurrences to documents, then to sources: equal neighbours after sorting.
            held = np.sort(term * len(rows) + text)
            at = _runs(held)
            n, term_, text_ = np.diff(at), *np.divmod(held[at[:-1]], len(rows))
            source = pd.DataFrame({c: rows.column(c).to_pylist() for c in ("lang", "source")}).groupby(["lang", "source"]).ngroup().to_numpy()
            used = term_ * len(rows) + source[text_]
            order = np.argsort(used, kind="stable")
            at = _runs(used[order])
            first = order[at[:-1]]
            example = np.zeros(len(low), np.int64)
            example[term] = np.arange(len(low))
            example = example[term_[first]]
            ends = low + np.minimum(size, length)
            found = [data[a:b] for a, b in zip(low[example].tolist(), ends[example].tolist())]
            row = pa.array(text_[first])
            yield pa.RecordBatch.from_arrays([
                rows.column("lang").take(row), rows.column("source").take(row), pa.array(size[example] > length), pa.array(found, pa.binary()),
                pa.array(np.diff(at)), pa.array(np.add.reduceat(n[order], at[:-1]) if len(n) else n),
            ], ["lang", "source", "open", "term", "docs", "n"])

    return run


def _survivor_hashes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        data = np.frombuffer(b"".join(part["term"]), ">u8").reshape(len(part), -1)
        yield pd.DataFrame({"hash": _hashes(_seeds(part["lang"]), data.T).view(np.int64)})


def by_source(docs: DataFrame) -> DataFrame:
    """``docs`` stored so that a task reads texts of one source, or of a few small ones.

    Such texts share most of their terms, so a task counts far fewer pairs of
    term and source than in a mixture of all sources.  A large source is cut
    into several parts by the place of its rows, which also spreads copies.
    """
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    return stored(placed.repartitionByRange("lang", "source", "place").drop("place"), "texts-by-source")


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """lang, term, n (occurrences) and ``held`` (source and n) of the terms that at least ``least`` documents of the language hold."""
    spark = docs.sparkSession
    length, table, found = FIRST_LEVEL, None, []
    while True:
        level = docs.mapInArrow(_refine(length, table), "lang string, source string, open boolean, term binary, docs long, n long")
        level = level.groupBy("lang", "source", "open", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        level = level.groupBy("lang", "open", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held")
        )
        level = stored(level.filter(F.col("docs") >= least), "term-level")
        found.append(level.filter("not open").select("lang", F.col("term").cast("string").alias("term"), "n", "held"))
        survivors = level.filter("open")
        if not survivors.limit(1).count():
            return reduce(DataFrame.unionByName, found)
        hashes = survivors.select("lang", "term").mapInPandas(_survivor_hashes, "hash long")
        table = spark.sparkContext.broadcast(bit_table(hashes, TABLE_BITS))
        length *= 2


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), three digits at a time, since the product may not fit."""
    whole = total + terms
    out, rest = _div(n + 1, whole), (n + 1) % whole
    for _ in range(3):
        out, rest = out * 1000 + _div(rest * 1000, whole), rest * 1000 % whole
    return out + 1


def _gap(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pair_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and the sum of all kept terms' gaps.

    Most sources lack most terms, and a term that a source lacks has the same
    share there as any other it lacks (``none``).  So the sum starts as if
    both sources lacked all terms, is corrected for the terms that one holds
    (by distinct share), and then for those that both hold.
    """
    a = groups.select("lang", "source", "terms", F.col("none").alias("a0"))
    b = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("b0"))
    lacking = _gap(F.col("a0"), F.col("b0"))
    pairs = a.join(b, "lang").filter("source != item")
    neither = pairs.select("lang", "source", "item", (F.col("terms") * F.coalesce(lacking, F.lit(0))).alias("value"))
    shares = terms.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    first = pairs.join(shares, ["lang", "source"]).select("lang", "source", "item", (F.col("times") * (_gap(F.col("p"), F.col("b0")) - lacking)).alias("value"))
    shares = shares.withColumnRenamed("source", "item")
    second = pairs.join(shares, ["lang", "item"]).select("lang", "source", "item", (F.col("times") * (_gap(F.col("a0"), F.col("p")) - lacking)).alias("value"))
    held = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("held"))
    met = held.select("lang", "held", F.explode("held").alias("a")).select("lang", "a", F.explode("held").alias("b")).filter("a.source != b.source")
    p, q, a0, b0 = (F.col(c) for c in ("a.p", "b.p", "a.none", "b.none"))
    both = met.select("lang", "a.source", F.col("b.source").alias("item"), (_gap(p, q) - _gap(p, b0) - _gap(a0, q) + _gap(a0, b0)).alias("value"))
    parts = [x.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for x in (first, second, both)]
    return reduce(DataFrame.unionByName, parts, neither).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """How each source's use of terms departs from that of other sources, and from its language's.

    ``docs`` has text, lang and source (null: empty); other columns are
    ignored.  Terms are runs of ASCII letters (lower-cased) and characters
    beyond ASCII.  A language's vocabulary is the terms that at least
    ``least`` of its documents hold.  A source gives each of them a share
    that is never zero, in whole numbers; the gap of two shares p and q is
    (p - q)^2 / q, rounded down.

    Result: lang, source, part, item, value, rank.  Part ``pair`` has a row for
    each other source of the language with the sum of all gaps, part ``term``
    the ``top`` terms that the source uses more than its language does.
    Sources without terms take part; a language without kept terms has pairs
    with value 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    docs = by_source(docs)
    terms = kept_terms(docs, least)
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_total"))
    uses = terms.select("lang", "term", F.col("n").alias("all_n"), F.inline("held"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
    none = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(1)
    groups = stored(groups.withColumn("none", none), "source-totals")
    p = _share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    q = _share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("q")
    shares = stored(uses.join(groups, ["lang", "source"]).select("lang", "source", "term", "none", p, q), "term-shares")
    more = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    pairs = stored(_pair_gaps(shares, groups), "source-pairs")
    return _ranked(pairs, "pair").unionByName(_ranked(more, "term").filter(F.col("rank") <= top))
