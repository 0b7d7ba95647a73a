"""Column expressions shared by the analyses; all are built-in Spark functions."""

from aerostat.functions.classify import age_cohort, plane_age, punctuality
from aerostat.functions.delays import clamp_delay, count_where, share, sum_or_zero, truncated_mean
from aerostat.functions.numbers import (
    is_int_text,
    is_numeric_or_missing,
    parse_digits,
    parse_int,
)
from aerostat.functions.times import (
    clock_hour,
    clock_minutes,
    epoch_day,
    flight_date,
    report_hour,
    scheduled_departure_time,
)

__all__ = [
    "age_cohort", "clamp_delay", "clock_hour", "clock_minutes", "count_where",
    "epoch_day", "flight_date", "is_int_text",
    "is_numeric_or_missing", "parse_digits",
    "parse_int", "plane_age", "punctuality", "report_hour",
    "scheduled_departure_time", "share",
    "sum_or_zero", "truncated_mean",
]
