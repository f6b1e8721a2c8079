"""Exact decimal rounding of ratios.

Every published rate in this project is "the exact value of x rounded to d
decimals, halves away from zero".  Rounding a double such as 6 * 17 / 80
(= 1.275, stored as 1.27499...) can go the wrong way, so rates are computed
from their integer numerator and denominator with integer arithmetic:

    q = floor((2 |n| 10^d + |m|) / (2 |m|)),   value = sign(n m) q / 10^d

``q`` is exact; the final division gives the double nearest to the decimal.
The same formula, written as SQL text, backs the DuckDB reference queries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative longs a and positive longs b."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_round_units(num, den, digits: int) -> Column:
    """Integer q with num/den rounded half away from zero = q / 10^digits.

    Null when either side is null or the denominator is 0.
    """
    n = _col(num).cast("long")
    m = _col(den).cast("long")
    scale = 10**digits
    q = _floor_div(F.abs(n) * (2 * scale) + F.abs(m), F.abs(m) * 2)
    return F.when(m != 0, F.signum(n).cast("long") * F.signum(m).cast("long") * q)


def ratio_round(num, den, digits: int) -> Column:
    """num / den rounded to ``digits`` decimals, halves away from zero, as a double."""
    return units_to_double(ratio_round_units(num, den, digits), digits)


def units_to_double(units, digits: int) -> Column:
    """Turn an integer count of 10^-digits units into its nearest double."""
    return _col(units).cast("double") / float(10**digits)


def decimal_round(value, digits: int) -> Column:
    """Round an exact decimal column half away from zero and return a double.

    The value is first settled at 15 decimals, which absorbs the last-place
    error of a decimal division, then rounded to ``digits``.
    """
    return F.round(F.round(_col(value), 15), digits).cast("double")


def sql_ratio_round(num: str, den: str, digits: int) -> str:
    """The same exact rounding as SQL text (DuckDB dialect) for reference queries."""
    scale = 10**digits
    n = f"CAST(({num}) AS BIGINT)"
    m = f"CAST(({den}) AS BIGINT)"
    return (
        f"(CASE WHEN {m} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({m}) * ((abs({n}) * {2 * scale} + abs({m})) // (2 * abs({m}))) AS DOUBLE)"
        f" / {scale} END)"
    )


def sql_ratio_units(num: str, den: str, digits: int) -> str:
    """Integer units of the exact rounding, as SQL text (DuckDB dialect)."""
    scale = 10**digits
    n = f"CAST(({num}) AS BIGINT)"
    m = f"CAST(({den}) AS BIGINT)"
    return (
        f"(CASE WHEN {m} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({m}) * ((abs({n}) * {2 * scale} + abs({m})) // (2 * abs({m}))) AS BIGINT) END)"
    )
