"""Ranked search of a corpus for a set of items, by scanning the texts themselves.

All terms of the items form one Aho-Corasick automaton.  Every term in it is
guarded by a separator on both sides, so that it matches whole terms only.
Scanning a text once gives how often it holds each term, and the automaton's
outputs lead to the items; no index of the documents is built.

The corpus is scanned twice: for its statistics, then for the scores.  A task
keeps only the best documents of each item, so little is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.near_duplicates import LOWER, UPPER
from crease.llm.tables import stored
from crease.llm.text_blocks import byte_table, text_blocks
from crease.session import ship_package

BREAKS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"  # between terms
TERM_BYTES = byte_table(b"0123456789")
ITEM_TERMS = 500_000  # pairs of an item and a term that are searched for at once
CELLS = 2_000_000  # scores of documents by items held at once


@dataclass(frozen=True)
class Queries:
    """A bounded block of items: distinct terms, and the items that hold each (``items`` from ``first`` on)."""

    ids: list
    terms: list[bytes]
    first: np.ndarray
    items: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(self.terms):
            out.add_word((b" " + term + b" ").decode("latin-1"), i)
        out.make_automaton()
        return out


def item_blocks(items: DataFrame, most: int = ITEM_TERMS) -> Iterator[Queries]:
    """The items' distinct terms, in blocks that hold about ``most`` terms in all.

    Rows with the same item_id are one item.  Items are dealt to blocks by
    the hash of their id, and one block at a time is on the driver.
    """
    words = F.split(F.translate(F.col("text").cast("string"), UPPER, LOWER), BREAKS)
    terms = items.select("item_id", F.explode(F.array_distinct(words)).alias("term")).filter("term != ''").distinct()
    terms = stored(terms, "item-terms")
    blocks = -(-terms.count() // most)
    for block in range(blocks):
        rows = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            item, term = (rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode") for c in ("item_id", "term"))
            order = np.argsort(term.indices.to_numpy(), kind="stable")
            held = np.bincount(term.indices.to_numpy(), minlength=len(term.dictionary))
            yield Queries(
                item.dictionary.to_pylist(), [t.encode() for t in term.dictionary.to_pylist()],
                np.concatenate([[0], np.cumsum(held)]), item.indices.to_numpy()[order].astype(np.int64),
            )


def term_counts(data: bytes, starts: np.ndarray, automaton: ahocorasick.Automaton, n_terms: int) -> tuple[np.ndarray, ...]:
    """Terms in each text; and the texts, the searched terms and their counts, by text."""
    data = data.translate(TERM_BYTES)
    gap = np.frombuffer(data, np.uint8) == 32
    sizes = np.add.reduceat(gap[:-1] & ~gap[1:], starts[:-1] - 1, dtype=np.int64) if len(starts) > 1 else np.zeros(0, np.int64)
    found = np.fromiter(chain.from_iterable(automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
    text = np.searchsorted(starts, found[:, 0] - 1, side="right") - 1  # the last byte of the term lies in its text
    pairs, count = np.unique(text * n_terms + found[:, 1], return_counts=True)
    return sizes, pairs // n_terms, pairs % n_terms, count


def _statistics(queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, n_terms = queries.value.automaton(), len(queries.value.terms)
        holders = np.zeros(n_terms + 2, np.int64)  # documents with each term; documents with any term; all terms
        for _, data, starts in text_blocks(batches):
            sizes, _, term, _ = term_counts(data, starts, automaton, n_terms)
            holders[:-2] += np.bincount(term, minlength=n_terms)
            holders[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holders[some])], ["what", "n"])

    return run


def weight(documents: int, holders: int) -> int:
    """The weight of a term that ``holders`` of the documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))


class _Best:
    """The k best documents of each item so far, equal scores by ascending id (null last)."""

    def __init__(self, k: int, n_items: int):
        self.k, self.rows = k, np.zeros((4, 0), np.int64)  # item, -score, whether the id is null, id
        self.least = np.ones(n_items, np.int64)
        self.limit = 4 * k * n_items

    def add(self, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        self.rows = np.concatenate([self.rows, np.stack([item, -scores[doc, item], unknown[doc], ids[doc]])], axis=1)
        if self.rows.shape[1] > self.limit:
            self.cut()

    def cut(self) -> None:
        rows = self.rows[:, np.lexsort(self.rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = -last[1]


def _scores(queries, facts, k: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, (weights, documents, all_terms) = queries.value, facts.value
        automaton, n_terms, n_items = asked.automaton(), len(asked.terms), len(asked.ids)
        best = _Best(k, n_items)
        for rows, data, starts in text_blocks(batches):
            sizes, text, term, count = term_counts(data, starts, automaton, n_terms)
            m = 50 + 50 * sizes * documents // max(1, all_terms)
            worth = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m[text]))
            ids = rows.column("doc_id")
            unknown, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            held = np.diff(asked.first)[term]  # items with the term
            step = max(1, CELLS // n_items)
            for low in range(0, len(ids), step):
                high = min(low + step, len(ids))
                now = slice(*np.searchsorted(text, [low, high]))
                items = held[now]
                ends = np.cumsum(items)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(asked.first[term[now]] - ends + items, items)
                cell = np.repeat((text[now] - low) * n_items, items) + asked.items[at]
                scores = np.zeros((high - low) * n_items, np.int64)
                np.add.at(scores, cell, np.repeat(worth[now], items))
                best.add(scores.reshape(-1, n_items), ids[low:high], unknown[low:high])
        best.cut()
        item, score, unknown, ids = best.rows
        task = np.full(len(item), TaskContext.get().partitionId() % 1000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked.ids, id_type).take(pa.array(item)), pa.array(ids, mask=unknown == 1), pa.array(-score), pa.array(task)],
            ["item_id", "doc_id", "score", "task"],
        )

    return run


def _top(rows: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents of each item.

    ``docs`` has doc_id (whole number) and text, ``items`` item_id and text;
    other columns are ignored.  Terms are runs of ASCII letters (lower-cased),
    digits and characters beyond ASCII.  A document's score sums, over the
    item's distinct terms, the term's weight (see ``weight``) times its count
    in the document, damped for repeats and for long documents; all of it in
    whole numbers, so it does not depend on how the work is divided.

    Only scores above 0 are ranked; equal scores go by ascending doc_id, null
    last.  Each row of ``docs`` is a document of its own, whatever its id.
    Rows of ``items`` with the same id are one item.  Null and empty texts
    hold no terms; an item without terms has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
    kind = items.schema["item_id"].dataType.simpleString()
    parts = [spark.createDataFrame([], f"item_id {kind}, doc_id long, score long, task long")]
    for block in item_blocks(items):
        queries = spark.sparkContext.broadcast(block)
        counted = docs.select("text").mapInArrow(_statistics(queries), "what long, n long").groupBy("what").agg(F.sum("n").alias("n"))
        known = {r.what: r.n for r in counted.collect()}
        n_terms = len(block.terms)
        documents, all_terms = known.get(n_terms, 0), known.get(n_terms + 1, 0)
        weights = np.array([weight(documents, known.get(i, 0)) for i in range(n_terms)], np.int64)
        facts = spark.sparkContext.broadcast((weights, documents, all_terms))
        parts.append(docs.mapInArrow(_scores(queries, facts, k, id_type), parts[0].schema))
    # The best of the tasks with equal last digits first: no task sorts an item's rows from all tasks.
    found = _top(reduce(DataFrame.unionByName, parts), k, "item_id", "task").drop("rank")
    return _top(found, k, "item_id").select("item_id", "rank", "doc_id", "score")
