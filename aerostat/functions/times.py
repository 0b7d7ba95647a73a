"""Clock times and calendar dates.

Times are local ``hhmm`` integers without zero padding (``5`` is 00:05,
``2400`` is midnight at the end of the day).  Nothing carries a time zone, so
dates are plain DATE values and event times TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DAY_MINUTES = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_hour(t: Column | str) -> Column:
    """Arrival hour as the on-time analyses have always read it.

    A value under 100 is taken whole as the hour, a longer one by its leading
    hundreds, and the result is taken modulo 24: ``45`` gives 21, ``930`` gives
    9, ``2400`` gives 0 and ``2515`` gives 1.  A negative time is missing.
    """
    t = _col(t)
    hour = F.when(t < 100, t).otherwise(F.floor(t / 100).cast("int")) % 24
    return F.when(t >= 0, hour.cast("int"))


def clock_hour(t: Column | str) -> Column:
    """Hour of an ``hhmm`` clock time: ``floor(t / 100)`` modulo 24."""
    t = _col(t)
    return (F.floor(t / 100) % 24).cast("int")


def clock_minutes(t: Column | str) -> Column:
    """Minutes after midnight of an ``hhmm`` time, not wrapped at 24:00."""
    t = _col(t)
    return (F.floor(t / 100) * 60 + t % 100).cast("int")


def minute_of_day(t: Column | str) -> Column:
    """Minute of an ``hhmm`` time on its own clock, 0 to 1439; ``2400`` is 0."""
    return F.pmod(clock_minutes(t), F.lit(DAY_MINUTES))


def arrival_day(departs: Column, arrives: Column, elapsed: Column) -> Column:
    """Days from the departure's date to the arrival's, both given as minutes of their days.

    Clocks may differ between airports, so it is the day that brings the arrival nearest to the
    departure plus the ``elapsed`` minutes; of two equally near ones the earlier.
    """
    return F.floor((departs + elapsed - arrives + (DAY_MINUTES // 2 - 1)) / DAY_MINUTES)


def flight_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """DATE from integer parts; NULL when they form no calendar date."""
    return F.try_make_timestamp_ntz(
        years=_col(year), months=_col(month), days=_col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    ).cast("date")


def scheduled_departure_time(
    date: Column | str, hhmm: Column | str
) -> Column:
    """Event time of a scheduled departure: the date plus ``hh:mm``.

    The hour is taken modulo 24 so that ``2400`` is the start of the same day.
    """
    hhmm = _col(hhmm)
    minutes = clock_hour(hhmm) * 60 + hhmm % 100
    return F.timestamp_add("MINUTE", minutes, _col(date).cast("timestamp_ntz"))


def utc_date(timestamp: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / micros_per_day).cast("int"))


def epoch_day(date: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    return F.unix_date(_col(date))
