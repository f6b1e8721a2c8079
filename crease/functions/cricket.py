"""Column expressions for cricket rules shared by many queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phases of a twenty-over innings by 0-based over: powerplay, middle, death.
PHASES = [("powerplay", 0, 5), ("middle", 6, 14), ("death", 15, 19)]
PHASE_NAMES = [name for name, _, _ in PHASES]

# Extras that do not count as a legal ball.
NON_LEGAL_EXTRAS = ["wides", "noballs"]


def flag(pred: Column) -> Column:
    """A boolean that is false, never null, when its input is null."""
    return F.coalesce(pred, F.lit(False))


def phase_of_over(zero_based_over: Column) -> Column:
    expr = None
    for name, lo, hi in PHASES:
        cond = zero_based_over.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def is_legal_ball(extras_type: Column) -> Column:
    """True unless the delivery is a wide or a no-ball (null extras is legal)."""
    return extras_type.isNull() | ~extras_type.isin(*NON_LEGAL_EXTRAS)


def ordered_pair(a: Column, b: Column):
    """(lesser, greater) by code point, both null when either input is null."""
    both = a.isNotNull() & b.isNotNull()
    return (
        F.when(both, F.least(a, b)),
        F.when(both, F.greatest(a, b)),
    )


def count_if(pred: Column) -> Column:
    """Rows where ``pred`` is true, as a long (0 when none)."""
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("long")
