"""SQL-style RANK without pulling every row into one task.

``RANK() OVER (ORDER BY v)`` with no partition sends the whole input to a
single task.  Here the rank of a value is 1 + the number of rows ordered
strictly before it, found from a histogram of distinct values (partial
aggregation shrinks it before any shuffle) and joined back on the value.
Ties share a rank and leave a gap, exactly as RANK does.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    descending: bool = False,
    nulls_last: bool = None,
    partition_by=(),
) -> DataFrame:
    """Add ``rank_col`` = RANK() over ``partition_by`` ordered by ``value``.

    Null placement follows Spark/SQL defaults (nulls first ascending, last
    descending) unless ``nulls_last`` is given.
    """
    parts = list(partition_by)
    if nulls_last is None:
        nulls_last = descending
    keyed = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_n"))
    keyed = keyed.select(
        *[F.col(p).alias(f"_p{i}") for i, p in enumerate(parts)],
        F.col(value).alias("_v"),
        "_n",
    )
    pnames = [f"_p{i}" for i in range(len(parts))]
    order = order_expr(F.col("_v"), descending, nulls_last)
    w = Window.partitionBy(*pnames).orderBy(order)
    before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    hist = keyed.select(
        *pnames, "_v", (F.coalesce(before, F.lit(0)) + 1).cast("long").alias(rank_col)
    )
    cond = [F.col(value).eqNullSafe(F.col("_v"))] + [
        F.col(p).eqNullSafe(F.col(q)) for p, q in zip(parts, pnames)
    ]
    out = df.join(hist, cond, "left")
    return out.select(*df.columns, rank_col)


def order_expr(c, descending: bool, nulls_last: bool):
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
