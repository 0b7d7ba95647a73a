"""Calendar windows over daily aggregates.

Rolling measures are computed in two steps: first aggregate to one row per
key and day (a map-side combined aggregate), then run a range window over the
days.  A window partition then holds at most one row per calendar day of its
key, however many flights the key has, so a hot carrier or hub airport never
becomes one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.times import epoch_day


def trailing_days(
    daily: DataFrame,
    partition_cols: list[str],
    date_col: str,
    days: int,
    sums: dict[str, str],
) -> DataFrame:
    """Add trailing sums over the ``days`` calendar days ending on each row.

    ``sums`` maps an output column to the daily column it sums.  The frame is
    a range over day numbers, so gaps in the calendar are respected.
    """
    w = (
        Window.partitionBy(*partition_cols)
        .orderBy(epoch_day(date_col))
        .rangeBetween(-(days - 1), 0)
    )
    out = daily
    for name, col in sums.items():
        out = out.withColumn(name, F.sum(col).over(w))
    return out
