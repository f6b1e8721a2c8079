"""Quality classifier: histogram gradient-boosted trees over text statistics.

Spark computes the statistics of whole texts.  The trees are fitted on a
bounded labelled sample, flattened into arrays, and traversed for a whole
Arrow batch at once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import labelled_sample
from crease.llm.text_stats import text_rates, text_statistics


def _features() -> list[Column]:
    return [F.log1p("n_words"), *text_rates().values()]


@dataclass(frozen=True)
class Trees:
    """All trees in one set of node arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of x."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            above = x[rows, self.feature[node]] > self.threshold[node]
            node = np.where(above, self.right[node], self.left[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def fit_trees(
    x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, l2: float = 1.0, least: int = 5,
) -> Trees:
    """Boost the log loss; splits are chosen from histograms of gradients over quantile bins."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, margin = [], np.full(len(y), base)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        roots.append(len(nodes))
        level = [(len(nodes), np.arange(len(y)))]
        nodes.append([0, 0, len(nodes), len(nodes), 0])
        for d in range(depth + 1):
            below = []
            for at, rows in level:
                split = _best_split(binned[rows], grad[rows], hess[rows], edges, l2, least) if d < depth else None
                if split is None:
                    value = rate * grad[rows].sum() / (hess[rows].sum() + l2)
                    nodes[at][4] = value
                    margin[rows] += value
                    continue
                f, b = split
                above = binned[rows, f] > b
                for child, part in ((2, rows[~above]), (3, rows[above])):
                    nodes[at][child] = len(nodes)
                    below.append((len(nodes), part))
                    nodes.append([0, 0, len(nodes), len(nodes), 0])
                nodes[at][:2] = [f, edges[f][b]]
            level = below
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, base)


def _best_split(binned, grad, hess, edges, l2: float, least: int):
    """(feature, bin) with the largest gain, or None."""
    g, h, n = grad.sum(), hess.sum(), len(grad)
    best, found = 1e-6, None
    for f, e in enumerate(edges):
        size = len(e) + 1
        gl = np.cumsum(np.bincount(binned[:, f], grad, size))[:-1]
        hl = np.cumsum(np.bincount(binned[:, f], hess, size))[:-1]
        nl = np.cumsum(np.bincount(binned[:, f], minlength=size))[:-1]
        gain = gl**2 / (hl + l2) + (g - gl) ** 2 / (h - hl + l2) - g**2 / (h + l2)
        gain[(nl < least) | (n - nl < least)] = 0
        if len(gain) and gain.max() > best:
            best, found = gain.max(), (f, int(gain.argmax()))
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, where: Column = None, max_labelled: int = 20_000) -> Trees:
    """Trees for ``labels.quality``, fitted on at most ``max_labelled`` labelled documents.

    ``where`` limits the labels that may be learned from (over ``doc_id``).
    Without labels every score is one half.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", max_labelled, where), more=True)
    rows = sample.select(F.col("row.label").cast("double").alias("y"), *[c.alias(f"x{i}") for i, c in enumerate(_features())])
    table = rows.toPandas().to_numpy(float)
    table = table[np.lexsort(table.T)]  # the same trees whatever order the rows arrive in
    return fit_trees(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``row`` and ``score`` (0 to 1) for every document; null and empty texts are scored as having no words."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack([c.to_numpy(float) for c in columns], axis=1)))

    return text_statistics(docs, more=True).select("row", score(*_features()).alias("score"))
