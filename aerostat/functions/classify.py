"""Labels derived from one row: punctuality and aircraft age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aircraft older than this many years at the time of flight count as old.
OLD_AIRCRAFT_YEARS = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def punctuality(arr_delay: Column | str) -> Column:
    """``on_time`` for an early arrival, ``delayed`` otherwise, NULL if unknown."""
    d = _col(arr_delay)
    return F.when(d < 0, F.lit("on_time")).when(d >= 0, F.lit("delayed"))


def plane_age(flight_year: Column | str, manufacture_year: Column | str) -> Column:
    """Age in whole years at the time of flight (may be negative)."""
    return (_col(flight_year) - _col(manufacture_year)).cast("int")


def age_cohort(age: Column | str, threshold: int = OLD_AIRCRAFT_YEARS) -> Column:
    """``old`` above the threshold, ``new`` at or below it, NULL if unknown."""
    a = _col(age)
    return F.when(a > threshold, F.lit("old")).when(a.isNotNull(), F.lit("new"))
