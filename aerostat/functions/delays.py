"""Delay arithmetic: clamping, truncated means and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_delay(d: Column | str) -> Column:
    """A negative (early) delay counts as 0; a missing delay stays missing."""
    d = _col(d)
    return F.when(d < 0, F.lit(0)).otherwise(d)


def truncated_mean(total: str, count: str) -> Column:
    """``floor(total / count)`` in exact 64-bit integer arithmetic.

    Integer division truncates toward zero, so a negative total with a
    remainder is moved down by one; a zero count gives NULL instead of failing
    under ANSI mode.
    """
    q = F.expr(f"`{total}` div nullif(`{count}`, 0)")
    neg = (F.col(total) < 0) & (F.try_mod(F.col(total), F.col(count)) != 0)
    return F.when(neg, q - 1).otherwise(q).cast("bigint")


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as DOUBLE, NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds, 0 for none (a 64-bit count)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum as BIGINT ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c).cast("bigint")), F.lit(0).cast("bigint"))
