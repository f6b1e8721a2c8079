"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a sketch is a document's k smallest
hashes.  Inverted lists of retained values bring together documents whose
sketches overlap, the sketch of a pair's union estimates its similarity, and
the full shingle sets confirm it.  Long lists come from large families and
common phrases: their members are compared block by block, and only the edges
that hold a group together leave a task, not all its pairs.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.embedding_groups import smallest_linked
from crease.llm.tables import packed, stored
from crease.llm.text_stats import with_words
from crease.operators.graph import connected_components
from crease.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LIST_SIZE = 16  # longer lists are compared in blocks
BLOCK = 1024  # documents
BLOCK_VALUES = 1_000_000  # hashes in the sets of a block
BROADCAST_IDS = 1_000_000


def shingled(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and ``shingles``, the sorted hashes of the text's distinct runs of ``width`` words.

    Only A-Z are lower-cased.  A text with fewer words has one shingle, the
    whole sequence; one without words has none.
    """
    rows = with_words(packed(docs).withColumn("text", F.translate("text", UPPER, LOWER)))
    words = F.col("words")
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[words[i + k] for k in range(width)]))
    hashes = F.when(F.size(words) >= width, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.size(words), words)))
    return rows.select(F.col("row.doc_id").alias("doc_id"), F.sort_array(F.array_distinct(F.coalesce(hashes, F.array().cast("array<bigint>")))).alias("shingles"))


def rare_values(sketches: DataFrame, k: int, percent: int) -> DataFrame:
    """node, n, value and times (sketches that hold it) of the retained values to search by, from (node, n, sketch).

    Similar documents share at least ``least`` of their retained values, so
    they still share one when each drops all but its (kept - least + 1)
    rarest values that occur elsewhere.  That keeps frequent values, and with
    them most long lists, out of the search.
    """
    values = sketches.select("node", "n", F.explode("sketch").alias("value"))
    often = stored(values.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1"), "sketch-values")
    least = F.ceil(F.least(F.col("n") * percent / 100, F.lit(k / 2)))
    return (
        values.join(often, "value").groupBy("node", "n")
        .agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("kept"))
        .filter(F.size("kept") >= least)
        .select("node", "n", F.explode(F.slice("kept", F.lit(1), (F.size("kept") - least + 1).cast("int"))).alias("kept"))
        .select("node", "n", "kept.*")
    )


def candidate_pairs(values: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of documents that share one of ``values`` (node, n, value)."""
    lists = values.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("node", "n"))).alias("members")).filter(F.size("members") > 1)
    met = F.flatten(F.transform("members", lambda x, i: F.transform(
        F.slice("members", i + 2, F.size("members")), lambda y: F.struct(x["node"].alias("a"), y["node"].alias("b"), x["n"].alias("m"), y["n"].alias("n"))
    )))
    pairs = lists.select(F.explode(met).alias("pair")).select("pair.*")
    return pairs.filter(100 * F.least("m", "n") >= percent * F.greatest("m", "n")).select("a", "b").distinct()


def _shared(a: list[np.ndarray], b: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many values each set of a has in common with each set of b."""
    out = np.zeros((len(a), len(b)), np.int64)
    values_a, values_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(values_a, values_b)
    if not len(common):
        return out

    def places(sets: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Column and row of each common value, by column."""
        column = np.minimum(np.searchsorted(common, values), len(common) - 1)
        found = np.flatnonzero(common[column] == values)
        found = found[np.argsort(column[found], kind="stable")]
        return column[found], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[found]

    sides = [(len(a), *places(a, values_a)), (len(b), *places(b, values_b))]
    for low in range(0, len(common), columns):
        held = []
        for size, column, row in sides:
            some = slice(*np.searchsorted(column, [low, low + columns]))
            held.append(np.zeros((size, min(columns, len(common) - low)), np.float32))
            held[-1][row[some], column[some] - low] = 1
        out += (held[0] @ held[1].T).astype(np.int64)
    return out


def _compare_blocks(alike: Callable):
    """An edge from each document of two blocks to the first of its group here."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        a, b = (part[part["block"] == part[end].iloc[0]] for end in ("lo", "hi"))
        if a.empty or b.empty:
            return pd.DataFrame({"src": part["node"][:0], "dst": part["node"][:0]})
        linked = alike(_shared(a["held"].tolist(), b["held"].tolist()), a["n"].to_numpy()[:, None], b["n"].to_numpy())
        nodes = pd.concat([a["node"], b["node"]], ignore_index=True)
        number, names = pd.factorize(nodes, sort=True)
        root = np.concatenate(smallest_linked(linked, number[: len(a)], number[len(a) :]))
        return pd.DataFrame({"src": nodes, "dst": names[root]})[root != number]

    return run


def linked_in_blocks(rows: DataFrame, key: str, alike: Callable) -> DataFrame:
    """Edges (src, dst) that connect what ``alike`` links among rows of equal ``key``.

    ``rows``: key, node, n, held (an array of hashes) and blocks, the number
    of blocks to deal the key's rows into.  Every two blocks meet in a group
    of their own, so no task holds a whole key.  ``alike`` gets the numbers of
    common hashes and n of both sides.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).select("*", other)
    kind = rows.schema["node"].dataType.simpleString()
    return met.select(key, F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "node", "n", "held").groupBy(
        key, "lo", "hi"
    ).applyInPandas(_compare_blocks(alike), f"src {kind}, dst {kind}")


def families(values: DataFrame, nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """node and ``family`` of the documents whose sketches overlap with others in the long lists of ``values``.

    Similar documents that meet in such a list are in one family.
    """
    def alike(both, m, n):
        return (both >= np.minimum(np.maximum(m, n) * percent / 100, k / 2)) & (100 * np.minimum(m, n) >= percent * np.maximum(m, n))

    blocks = F.ceil(F.col("times") / BLOCK).cast("int").alias("blocks")
    rows = values.join(nodes.select("node", F.col("sketch").alias("held")), "node").select("value", "node", "n", "held", blocks)
    edges = stored(linked_in_blocks(rows, "value", alike).distinct(), "family-edges")
    members = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return stored(connected_components(members, edges).withColumnRenamed("component", "family"), "families")


def linked_families(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (src, dst) that connect the similar documents of each family, by their full sets."""
    def alike(both, m, n):
        return 100 * both >= percent * (m + n - both)

    rows = members.join(sets, "node").select("family", "node", F.size("shingles").cast("long").alias("n"), F.col("shingles").alias("held"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_VALUES)).cast("int").alias("blocks")
    return linked_in_blocks(rows.join(rows.groupBy("family").agg(blocks), "family"), "family", alike)


def estimate(a: Column, b: Column, k: int) -> Column:
    """The share of the k smallest values of the union that both sketches hold."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """pairs with ``column`` of a and of b, as x and y."""
    a = table.select(F.col("node").alias("a"), F.col(column).alias("x"))
    b = table.select(F.col("node").alias("b"), F.col(column).alias("y"))
    return pairs.join(a, "a").join(b, "b")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """node and full shingle set of the documents in ids.

    Up to a million ids are sent to the documents; more are joined by a shuffle.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    wanted = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    return shingled(wanted, width).groupBy(F.col("doc_id").alias("node")).agg(F.max_by("shingles", F.size("shingles")).alias("shingles"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of at least percent."""
    both = F.size(F.array_intersect("x", "y"))
    return _with_both(pairs, sets, "shingles").filter(
        100 * both >= percent * (F.size("x") + F.size("y") - both)
    ).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, k: int = 40) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    Documents link when the Jaccard similarity of their shingle sets is at
    least ``percent``; component_id is the smallest doc_id reachable by
    links and that document is kept.  Texts without words (or null) link with
    nothing.  Documents with equal sets are one node, whatever their number.

    A similar pair is missed only if its sketches share fewer than half of
    their values, which for k = 40 is over four standard deviations away.

    Families from long lists are compared whole.  Of the other candidates,
    each document's two most similar are confirmed first; then only those
    between different groups still matter.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    key = ["n_shingles", "h1", "h2"]
    sketches = stored(shingled(docs, width).select(
        "doc_id", F.size("shingles").cast("long").alias("n_shingles"), F.xxhash64("shingles").alias("h1"),
        F.xxhash64(F.lit(1), "shingles").alias("h2"), F.slice("shingles", 1, k).alias("sketch"),
    ), "sketches")
    nodes = stored(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*key)
        .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")).withColumn("n", F.col("n_shingles")),
        "sketch-nodes",
    )
    values = stored(rare_values(nodes.select("node", "n", "sketch"), k, percent), "rare-values")
    members = families(values.filter(F.col("times") > LIST_SIZE), nodes, k, percent)
    pairs = candidate_pairs(values.filter(F.col("times") <= LIST_SIZE), percent)
    likely = stored(
        _with_both(pairs, nodes, "sketch").select("a", "b", estimate(F.col("x"), F.col("y"), k).alias("share"))
        .filter(F.col("share") >= percent / 100 - 0.25), "similar-pairs",
    )
    ends = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(members.select(F.col("node").alias("doc_id"))).distinct()
    sets = stored(_sets_of(docs, ends, width), "shingle-sets")
    best = likely.select(F.col("a").alias("node"), "a", "b", "share").unionByName(likely.select(F.col("b").alias("node"), "a", "b", "share"))
    first = best.groupBy("node").agg(F.max(F.struct("share", "a", "b")).alias("top"), F.max(F.struct("share", F.xxhash64("a", "b").alias("h"), "a", "b")).alias("other"))
    first = first.select(F.explode(F.array(F.struct("top.a", "top.b"), F.struct("other.a", "other.b"))).alias("p")).select("p.*").distinct()
    links = stored(_linked(first, sets, percent).unionByName(linked_families(members, sets, percent)), "links")
    groups = stored(connected_components(sets.select("node"), links), "groups")
    apart = _with_both(likely.select("a", "b"), groups, "component").filter("x != y").select("a", "b")
    more = stored(_linked(apart, sets, percent), "links")
    if more.limit(1).count():
        groups = connected_components(sets.select("node"), links.unionByName(more))
    grouped = nodes.join(groups.filter("node != component"), "node").select(*key, "component")
    smallest = stored(nodes.join(grouped, key, "left").select(*key, F.coalesce("component", "node").alias("component_id")), "groups")
    rows = sketches.drop("sketch").join(smallest, key, "left")
    return rows.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def keep_representatives(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one row of each group of near duplicates, the one with the smallest doc_id (null last); all columns stay.

    Rows are told apart by a number of their own, so repeated and missing ids
    are handled like any others, and repeated rows are duplicates too.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(own.alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-rows")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), width, percent)
    ids = rows.select("number", F.struct(F.isnull("row.doc_id").alias("unknown"), F.col("row.doc_id").alias("id"), "number").alias("first"))
    kept = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number").groupBy("component_id").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select(*[F.col("row")[c].alias(c) for c in docs.columns])
