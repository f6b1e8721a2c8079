"""Column helpers against brute force: exact rounding, RANK, the keyed log, the gate."""

import os
import tempfile
from fractions import Fraction

from pyspark.sql import functions as F

from crease.functions.ranking import with_rank
from crease.functions.rounding import ratio_round
from crease.operators.quality import delivery_gate
from crease.sources.schemas import DELIVERIES_RAW
from crease.sources.store import KeyedLog


def _half_away(num, den, digits):
    if den == 0:
        return None
    x = Fraction(num, den) * 10**digits
    sign = -1 if x < 0 else 1
    q = (abs(x) * 2 + 1) // 2
    return float(Fraction(sign * q, 10**digits))


def test_ratio_round_is_exact_half_away_from_zero(spark):
    # Made-up numerators and denominators, including exact halves and negatives.
    pairs = [(17 * 6, 80), (1275, 1000), (-1275, 1000), (5, 2), (-5, 2), (1, 3), (2, 3), (0, 7),
             (7, 0), (123456789, 1000), (-1, 400), (1, -400), (10**12 + 5, 10)]
    pairs += [(n, d) for n in range(-40, 41, 3) for d in (1, 2, 3, 4, 6, 8, 16, 40)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for digits in (1, 2, 3):
        got = df.select("n", "d", ratio_round(F.col("n"), F.col("d"), digits).alias("r")).collect()
        for row in got:
            assert row.r == _half_away(row.n, row.d, digits), (row.n, row.d, digits, row.r)


def _rank(values, descending, nulls_last):
    def key(v):
        if v is None:
            return (1 if nulls_last else -1, 0)
        return (0, -v if descending else v)

    return [1 + sum(1 for w in values if key(w) < key(v)) for v in values]


def test_rank_matches_sql_rank_with_ties_and_nulls(spark):
    # Made-up values with ties, nulls and two partitions.
    rows = [(p, v) for p in ("a", "b", None) for v in (3.5, 1.0, 3.5, None, 2.0, 1.0, None, 7.25)]
    df = spark.createDataFrame(rows, "p string, v double")
    for descending in (False, True):
        for nulls_last in (False, True):
            got = with_rank(df, "v", "r", descending=descending, nulls_last=nulls_last, partition_by=["p"]).collect()
            for p in ("a", "b", None):
                mine = sorted((r.v is None, r.v or 0, r.r) for r in got if r.p == p)
                values = [v for q, v in rows if q == p]
                want = sorted((v is None, v or 0, r) for v, r in zip(values, _rank(values, descending, nulls_last)))
                assert mine == want, (descending, nulls_last, p)


def test_keyed_log_keeps_the_newest_batch_per_key(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir=os.path.dirname(spark.sparkContext.getConf().get("spark.checkpoint.dir")))
    log = KeyedLog(spark, root, ["k"])
    # Made-up keyed rows; batch 1 is written twice, as a replay after a restart would.
    schema = "k long, v string"
    log.write(0, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], schema))
    log.write(1, spark.createDataFrame([(2, "d"), (None, "m")], schema))
    log.write(1, spark.createDataFrame([(2, "e"), (None, "m")], schema))
    got = sorted((r.k if r.k is not None else -1, r.v) for r in log.current().collect())
    assert got == [(-1, "m"), (1, "a"), (1, "b"), (2, "e")]
    assert sorted(r.v for r in log.current(before=1).collect()) == ["a", "b", "c", "n"]


def test_gate_splits_rows_into_clean_and_quarantined(spark):
    # Made-up deliveries: one clean, one with three broken rules, one with a null key.
    good = (1, 1, 0, 1, "A", "B", "x", "y", "z", 1, 0, 1, "", 0, "NA", "NA", "NA")
    bad = (1, 5, 25, 2, "A", "B", "x", "y", "z", 1, 0, 3, "weird", 0, "NA", "NA", "NA")
    keyless = (None, 1, 0, 3, "A", "B", "x", "y", "z", 4, 0, 4, "", 2, "NA", "NA", "NA")
    df = spark.createDataFrame([good, bad, keyless, good], DELIVERIES_RAW)
    clean, violations = delivery_gate(df)
    assert clean.count() == 2
    def order(x):
        return (x[0] is None, x[0] or 0, x[1])

    rules = sorted(((r.match_id, r.rule) for r in violations.collect()), key=order)
    assert rules == sorted([(1, "over_range"), (1, "inning_range"), (1, "runs_sum"), (1, "extras_type"),
                            (None, "null_key"), (None, "wicket_flag")], key=order)


def test_live_table_of_one_batch_is_read_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir=os.path.dirname(spark.sparkContext.getConf().get("spark.checkpoint.dir")))
    log = KeyedLog(spark, root, ["k"])
    log.write(0, spark.createDataFrame([(1, "a"), (None, "n")], "k long, v string"))
    current = log.current()
    assert current.count() == 2
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
