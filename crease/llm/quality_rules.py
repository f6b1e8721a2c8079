"""Quality rules: a fixed base rule and a decision list learned from labelled documents.

Sequential covering learns the list.  Each rule is a conjunction of
thresholds on text statistics that marks poor documents: it grows on one part
of the labelled rows by information gain and is pruned on the other part.
The list becomes one ordered Spark conditional expression.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import fold, labelled_sample
from crease.llm.text_stats import COUNTS, text_rates, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = text_rates()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def _covers(rule, row) -> bool:
    return all((row["bins"][f] > cut) == above for f, above, cut in rule)


def _totals(rows, part: str) -> tuple[int, int]:
    return sum(r[f"poor_{part}"] for r in rows), sum(r[f"good_{part}"] for r in rows)


def _grow(rows, n_features: int, most_conditions: int):
    """Add the threshold with the largest information gain until no good document is covered."""
    rule, covered = [], rows
    while len(rule) < most_conditions:
        poor, good = _totals(covered, "grow")
        if not poor or not good:
            break
        before, best = math.log2(poor / (poor + good)), (0.0, None)
        for f in range(n_features):
            by_bin: dict[int, list[int]] = {}
            for r in covered:
                pair = by_bin.setdefault(r["bins"][f], [0, 0])
                pair[0] += r["poor_grow"]
                pair[1] += r["good_grow"]
            p = g = 0
            for cut in sorted(by_bin)[:-1]:
                p, g = p + by_bin[cut][0], g + by_bin[cut][1]
                for above, x, y in ((False, p, g), (True, poor - p, good - g)):
                    if x:
                        gain = x * (math.log2(x / (x + y)) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, (f, above, cut))
        if best[1] is None:
            break
        rule.append(best[1])
        covered = [r for r in covered if _covers([best[1]], r)]
    return rule


def _prune(rule, rows):
    """Drop final conditions while that does not lower the rule's worth on the pruning rows."""

    def worth(r) -> float:
        poor, good = _totals([x for x in rows if _covers(r, x)], "prune")
        return (poor - good) / (poor + good) if poor + good else -1.0

    best = rule
    for n in range(len(rule) - 1, 0, -1):
        if worth(rule[:n]) >= worth(best):
            best = rule[:n]
    return best


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, bins: int = 32,
    most_rules: int = 16, most_conditions: int = 4, precision: float = 0.97,
) -> list[list[Condition]]:
    """Rules that mark poor documents (``labels.quality`` 0), in the order learned.

    Fitted on at most ``max_labelled`` labelled documents.  Spark computes
    their statistics, cuts each at its quantiles and counts good and poor
    documents for each combination of bins; only these counts reach the driver.
    A rule is kept when at least ``precision`` of all the labelled documents
    it newly covers are poor, so good documents stay.  Without labels of both
    kinds there are no rules.
    """
    sample = text_statistics(labelled_sample(docs, labels, "quality", max_labelled), more=True)
    rates = text_rates()
    sample = sample.select(
        F.col("row.label").alias("label"), (fold(F.col("row.doc_id"), 3) == 0).alias("pruning"),
        *[c.alias(k) for k, c in rates.items()],
    ).persist()
    shares = [i / bins for i in range(1, bins)]
    cuts = sample.agg(*[F.percentile_approx(k, shares, 10_000).alias(k) for k in rates]).first()
    edges = {k: sorted(set(cuts[k] or [])) for k in rates}
    binned = [
        sum(((F.col(k) > edge).cast("int") for edge in edges[k]), F.lit(0)).alias(f"b{i}")
        for i, k in enumerate(rates)
    ]
    counted = {
        f"{kind}_{part}": F.count_if((F.col("label") == label) & (F.col("pruning") == pruning))
        for kind, label in (("poor", 0), ("good", 1)) for part, pruning in (("grow", False), ("prune", True))
    }
    table = (
        sample.select("label", "pruning", *binned).groupBy(*[f"b{i}" for i in range(len(rates))])
        .agg(*[c.alias(k) for k, c in counted.items()]).collect()
    )
    sample.unpersist()
    rows = [{"bins": tuple(r[: len(rates)]), **{k: r[k] for k in counted}} for r in table]
    names, rules = list(rates), []
    while len(rules) < most_rules:
        rule = _prune(_grow(rows, len(names), most_conditions), rows)
        covered = [r for r in rows if _covers(rule, r)]
        poor, good = map(sum, zip(_totals(covered, "grow"), _totals(covered, "prune"), strict=True))
        if not rule or poor < 3 or poor < precision * (poor + good):
            break
        rules.append([Condition(names[f], above, edges[names[f]][cut]) for f, above, cut in rule])
        rows = [r for r in rows if not _covers(rule, r)]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True to keep: the first rule that holds rejects the document."""
    if not rules:
        return F.lit(True)
    listed = F
    for rule in rules:
        listed = listed.when(reduce(and_, (c.column() for c in rule)), F.lit(False))
    return listed.otherwise(F.lit(True))


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``row``, the counts, ``base_failed`` and ``kept`` for every document.

    The base rule rejects texts under 50 words and texts in which over half
    of the words lie in repeated 3-word windows, so null and empty texts go.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return text_statistics(docs, more=True).withColumn("base_failed", failed).select(
        "row", *COUNTS, "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rule and the learned rules keep, with their own columns."""
    return apply_rules(docs, learn_rules(docs, labels)).filter("kept").select("row.*")
