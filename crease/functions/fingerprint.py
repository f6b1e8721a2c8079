"""Short stand-ins for whole rows, for telling exact repeats apart without moving the rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """128 bits over the named columns, as two long columns ``print_a`` and ``print_b``.

    Rows that agree in every column agree in both, null being equal to null;
    other rows practically never do.
    """
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]  # hashes alone pass over nulls
    return [F.xxhash64(*values).alias("print_a"), F.xxhash64(F.lit(1), *values).alias("print_b")]
