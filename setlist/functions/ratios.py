"""Division that yields NULL instead of failing: shares and month-over-month growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Float division; NULL when the divisor is 0, an operand is NULL or the result is not
    finite. Negative operands are divided as they are."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.when(F.abs(q) < F.lit(float("inf")), q)


def share_ratio(part: Column | str, total: Column | str) -> Column:
    """``part / total``, e.g. premium listeners over all monthly listeners."""
    return safe_divide(part, total)


def growth_ratio(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous``. Both periods are columns of the same row."""
    prev = _col(previous).cast("double")
    return safe_divide(_col(current).cast("double") - prev, prev)
