"""Removal of word passages that an earlier document has too, found by anchors at fixed blocks.

Every document is cut into blocks of half a window that do not overlap; any
window that recurs elsewhere holds one of them whole.  These reference blocks
are indexed, and every rolling run of as many words, in all documents, probes
the index.  A hit is extended to both sides for as long as the whole window
around it also occurs in an earlier document, so neighbouring hits grow
together into maximal repeats.

Of equal texts only the first takes part; the others are copies as a whole.
What one scan of the texts finds reaches the next one in a table of bits with
a fixed size: first texts, index, hits, and windows that recur.  A window is
known by the hashes of its two halves.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.bit_tables import bit_table, is_set
from crease.llm.tables import stored_by
from crease.llm.text_blocks import eight_bytes, mixed, runs_of_text, text_blocks
from crease.session import ship_package

BLOCK = 25  # words
WINDOW = 2 * BLOCK
TABLE_BITS = 1 << 28  # 32 MB
BLOCK_BYTES = 2_000_000
SPACES = bytes(32 if i in b" \t\n\x0b\f\r" else i for i in range(256))
LAST = (1 << 63) - 1  # stands for a null id


class _Words:
    """The words of some texts: the document of each, words left there from it on, and the hash of the block it starts."""

    def __init__(self, data: bytes, starts: np.ndarray):
        data = data.translate(SPACES)
        low, size = runs_of_text(data)
        self.first = np.searchsorted(low, starts)
        n = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(n)), n)
        self.place = np.arange(len(low)) - self.first[self.doc]
        self.left = n[self.doc] - self.place
        self.long = n[self.doc] >= WINDOW
        data += bytes(8)
        one, at, done = size.astype(np.uint64), np.arange(len(low)), 0
        while len(at):
            one[at] = mixed(one[at], eight_bytes(data, low[at] + done, size[at] - done))
            done += 8
            at = at[size[at] > done]
        self.block = self._runs(one, BLOCK)

    def _runs(self, one: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` words, put together from runs whose lengths are powers of two."""
        out, step, done = np.zeros(len(one), np.uint64), 1, 0
        while step <= length:
            if length & step:
                out = mixed(out, np.append(one[done:], np.zeros(min(done, len(one)), np.uint64)))
                done += step
            one = mixed(one, np.append(one[step:], np.zeros(min(step, len(one)), np.uint64)))
            step *= 2
        return out

    def windows_at(self, hits: bytes, recurring: bytes | None = None) -> np.ndarray:
        """The first words of the windows around hits; with a second table, only of those in it."""
        before = np.cumsum(np.append(0, is_set(hits, self.block) & (self.left >= BLOCK)))
        start = np.flatnonzero(self.left >= WINDOW)
        start = start[before[start + WINDOW - BLOCK + 1] > before[start]]
        if recurring is not None:
            start = start[is_set(recurring, self.block[start] ^ self.block[start + BLOCK] << np.uint64(1))]
        return start


def _is_first(rows: pa.RecordBatch, firsts) -> np.ndarray:
    """False only for rows whose text a smaller doc_id has too."""
    return is_set(firsts.value, rows.column("copy").to_numpy().view(np.uint64))


def _first_texts(batches: Iterator[pa.RecordBatch], firsts) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for rows, data, starts in text_blocks((b.filter(pa.array(_is_first(b, firsts))) for b in batches), BLOCK_BYTES):
        yield rows, _Words(data, starts)


def _reference_blocks(firsts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _first_texts(batches, firsts):
            blocks = words.long & (words.place % BLOCK == 0) & (words.left >= BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array(words.block[blocks].view(np.int64))], ["hash"])

    return run


def _probes(firsts, table):
    """The blocks, at any word, that are in the index, with their document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _first_texts(batches, firsts):
            hits = np.flatnonzero(words.long & (words.left >= BLOCK) & is_set(table.value, words.block))
            yield pa.RecordBatch.from_arrays([pa.array(words.block[hits].view(np.int64)), rows.column("id").take(pa.array(words.doc[hits]))], ["block", "id"])

    return run


def _windows(firsts, hits, recurring=None):
    """The windows around hits (or those that recur): the hashes of both halves, the document and the first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _first_texts(batches, firsts):
            at = words.windows_at(hits.value, recurring and recurring.value)
            doc = pa.array(words.doc[at])
            yield pa.RecordBatch.from_arrays([
                *(pa.array(words.block[x].view(np.int64)) for x in (at, at + BLOCK)), *(rows.column(c).take(doc) for c in ("id", "version")),
                pa.array(words.place[at].astype(np.int32)),
            ], ["a", "b", "id", "version", "start"])

    return run


def _digests(firsts, hits, recurring, with_text: bool):
    """Every document's words, where windows may recur (or all are asked for), else their digest.

    From a copy of a whole text, all words go if they fill a window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, BLOCK_BYTES):
            words = _Words(data, starts)
            n = np.diff(words.first)
            copied = ~_is_first(rows, firsts) & (n >= WINDOW)
            carried = np.full(len(rows), with_text)
            carried[words.doc[words.windows_at(hits.value, recurring.value)]] = True
            carried[copied] = with_text
            texts = [b"" if c else b" ".join(data[a:b].split()) for a, b, c in zip(starts.tolist(), starts[1:].tolist(), copied)]
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in ("doc_id", "id", "version")), pa.array(n), pa.array(np.where(copied, n, 0)),
                pa.array([t if c else None for t, c in zip(texts, carried)], pa.binary()),
                pa.array([None if c else hashlib.sha256(t).hexdigest() for t, c in zip(texts, carried)], pa.string()),
            ], ["doc_id", "id", "version", "n_words", "n_removed", "words", "kept_sha256"])

    return run


def _cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Removes the windows at ``starts`` from the words, where there are any."""
    for part in parts:
        rows = []
        for n, removed, words, digest, starts in part[["n_words", "n_removed", "words", "kept_sha256", "starts"]].itertuples(index=False):
            if words is not None:
                if starts is not None:
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW, -1)
                    kept = np.cumsum(edges[:-1]) == 0
                    removed = n - int(kept.sum())
                    words = b" ".join(w for w, k in zip(words.split(b" "), kept) if k)
                digest, words = hashlib.sha256(words).hexdigest(), words.decode()
            rows.append((removed, digest, words))
        out = pd.DataFrame(rows, columns=["n_removed", "kept_sha256", "kept_text"])
        yield out.assign(doc_id=part["doc_id"].to_numpy(), n_words=part["n_words"].to_numpy())


def remove_copied(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """What is left of each text without the passages that a document with a smaller doc_id has too.

    Words are runs of characters other than ASCII white space.  A word goes
    when any WINDOW words that cover it also follow each other in a document
    with a smaller doc_id.  That is judged on the texts as they come, so the
    first document with a passage keeps it, and repeats within one document
    stay.

    ``docs`` has doc_id (whole number) and text; other columns are ignored.
    Rows with the same doc_id do not act on each other; a null doc_id counts
    as the largest.  Null and blank texts have no words.

    Result: doc_id, n_words, n_removed, kept_sha256 (of the words left, joined
    by single spaces) and, if asked for, those words as kept_text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(LAST)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    docs = docs.withColumn("more", F.xxhash64(F.lit(1), "text")).withColumn("copy", F.xxhash64("id", "version", "more"))
    texts = docs.select("id", "version", "copy", "text")

    def table(hashes: DataFrame, unique: bool = True):
        return spark.sparkContext.broadcast(bit_table(hashes, TABLE_BITS, unique))

    firsts = table(docs.groupBy("version", "more").agg(F.min("id").alias("id")).select(F.xxhash64("id", "version", "more").alias("hash")))
    blocks = table(docs.select("copy", "text").mapInArrow(_reference_blocks(firsts), "hash long"), unique=False)
    probes = texts.mapInArrow(_probes(firsts, blocks), "block long, id long")
    shared = probes.groupBy("block").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    hits = table(shared.select(F.col("block").alias("hash")))

    columns = "a long, b long, id long, version long, start int"
    windows = texts.mapInArrow(_windows(firsts, hits), columns).groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    windows = stored_by(windows.filter("first < last").drop("last"), "recurring-windows", "a", "b", grouped=True)
    # Shifted, since windows with two equal halves would all have the same hash.
    recurring = table(windows.select(F.col("a").bitwiseXOR(F.shiftleft("b", 1)).alias("hash")))
    copied = texts.mapInArrow(_windows(firsts, hits, recurring), columns).join(windows, ["a", "b"]).filter("id > first")
    copied = copied.groupBy("id", "version").agg(F.collect_set("start").alias("starts"))

    parts = docs.select("doc_id", *texts.columns).mapInArrow(
        _digests(firsts, hits, recurring, with_text), "doc_id long, id long, version long, n_words long, n_removed long, words binary, kept_sha256 string"
    )
    left = parts.join(copied.hint("shuffle_hash"), ["id", "version"], "left").drop("id", "version")
    out = left.mapInPandas(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return out if with_text else out.drop("kept_text")
