"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products within cells."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored
from crease.operators.graph import connected_components
from crease.session import ship_package

BLOCK = 1024


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of the unit vectors x."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=float)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps tiny and huge components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def smallest_linked(linked: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number that each row and each column of ``linked`` reaches by links, from their own numbers."""
    top = np.iinfo(np.int64).max
    while True:
        next_a = np.minimum(group_a, np.where(linked, group_b, top).min(axis=1))
        next_b = np.minimum(group_b, np.where(linked, next_a[:, None], top).min(axis=0))
        if (next_a == group_a).all() and (next_b == group_b).all():
            return group_a, group_b
        group_a, group_b = next_a, next_b


def _compare_blocks(least: float):
    """Link the vectors of two blocks: per vector its linked copies, and one edge to its group here."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        one, two = part["lo"].iloc[0], part["hi"].iloc[0]
        a = part[part["block"] == one]
        b = part[part["block"] == two]
        if a.empty or b.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        linked = _unit(a["embedding"]) @ _unit(b["embedding"]).T >= least
        if one == two:
            np.fill_diagonal(linked, True)
        group_a, group_b = smallest_linked(linked, a["node"].to_numpy(), b["node"].to_numpy())
        out = pd.DataFrame({"node": a["node"], "links": linked @ b["copies"].to_numpy(), "root": group_a})
        if one != two:
            other = pd.DataFrame({"node": b["node"], "links": linked.T @ a["copies"].to_numpy(), "root": group_b})
            out = pd.concat([out, other])
        return out[out["links"] > 0]

    return run


def group_embeddings(vectors: DataFrame, least: float = 0.98, cell_size: int = 2000, max_fit: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Two vectors link when their labels are equal and not null and their
    cosine is at least ``least``.  A vector that is null, empty or zero or
    holds a null or non-finite component, or has a null label or id, links
    with nothing.  Rows that share an id count as one node of a group.

    Equal vectors are collapsed first.  Centroids are fitted on at most
    ``max_fit`` vectors; every vector is assigned to its nearest cell.  A
    vector near a cell's border is also compared there: linked vectors lie
    within sqrt(2 - 2 * least) of each other, so none is further from a
    border that separates it from a linked one.
    Large cells are compared block by block, so no task holds a whole cell.
    """
    ship_package(vectors.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"),
    )
    distinct = stored(
        rows.filter("usable").groupBy("label", "h1", "h2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .select("label", "h1", "h2", F.col("node").cast("long").alias("node"), "copies", "embedding", F.size("embedding").alias("dims")),
        "embeddings",
    )
    total = distinct.count()
    fit = distinct.orderBy("h1", "h2").limit(max_fit).select("embedding", "dims").toPandas()
    centres = {}
    for dims, part in fit.groupby("dims"):
        share = len(part) / len(fit)
        k = int(min(4096, len(part), max(1, total * share / cell_size)))
        centres[int(dims)] = spherical_kmeans(_unit(part["embedding"]), k)

    def cells(vector: pd.Series) -> pd.Series:
        """Home cell first, then the lower-numbered cells whose border is near."""
        out = pd.Series([None] * len(vector), index=vector.index, dtype=object)
        for dims, part in vector.groupby(vector.map(len)):
            c = centres.get(int(dims))
            if c is None:
                out[part.index] = [[0]] * len(part)
                continue
            x = _unit(part)
            near = x @ c.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * (c @ c.T), 1e-12))[home]
            margin = (near[np.arange(len(x)), home][:, None] - near) / apart
            reach = np.sqrt(2 - 2 * least) + 1e-6  # for rounding
            close = (margin <= reach) & (np.arange(len(c)) < home[:, None])
            out[part.index] = [[int(h), *np.flatnonzero(m).tolist()] for h, m in zip(home, close, strict=True)]
        return out

    placed = distinct.withColumn("cells", F.pandas_udf(cells, "array<int>")("embedding")).select(
        "label", "dims", "node", "copies", "embedding", F.posexplode("cells").alias("at", "cell")
    ).withColumn("guest", (F.col("at") > 0).cast("int"))
    placed = stored(placed.drop("at"), "embedding-cells")
    sizes = placed.groupBy("label", "dims", "cell").agg(
        F.ceil(F.count_if(F.col("guest") == 0) / BLOCK).cast("int").alias("homes"),
        F.ceil(F.count_if(F.col("guest") == 1) / BLOCK).cast("int").alias("guests"),
    ).filter("homes > 0")
    blocks = placed.join(sizes, ["label", "dims", "cell"]).withColumn(
        "block",
        F.when(F.col("guest") == 0, F.pmod(F.xxhash64("node"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("node"), "guests")).cast("int"),
    )
    last = F.when(F.col("guest") == 0, F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "label", "dims", "cell", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
        "block", "node", "copies", "embedding",
    )
    links = stored(
        met.groupBy("label", "dims", "cell", "lo", "hi").applyInPandas(_compare_blocks(least), "node long, links long, root long"),
        "embedding-links",
    )
    n_links = links.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    edges = links.filter("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(n_links.select("node"), edges).withColumnRenamed("node", "member")
    known = distinct.select("label", "h1", "h2", "node").join(n_links, "node").join(groups, F.col("node") == F.col("member"))
    known = stored(known.select("label", "h1", "h2", "n_links", "component"), "embedding-groups")
    component = F.coalesce("component", "vec_id")
    out = rows.filter("usable").join(known, ["label", "h1", "h2"], "left").select("vec_id", "n_links", component.alias("component_id"))
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
