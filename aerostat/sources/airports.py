"""The airport list as a dimension keyed by normalised code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.text import strip_non_alphanumeric
from aerostat.schemas import AIRPORT_HEADER_WORDS, AIRPORT_MISSING


def airport_cities(raw: DataFrame, drop_empty: bool = True) -> DataFrame:
    """One city per airport code, both stripped to ASCII letters and digits.

    Header lines in either spelling (``iata``, ``itat``), the ``NA`` code and
    unknown cities are dropped.  With ``drop_empty`` a code or city that
    strips to nothing is dropped too.  A code listed twice keeps its greatest
    city in byte order, so the result has one row per code.
    """
    iata = strip_non_alphanumeric("iata")
    city = strip_non_alphanumeric("city")
    bad_codes = AIRPORT_HEADER_WORDS + [AIRPORT_MISSING] + ([""] if drop_empty else [])
    bad_cities = [AIRPORT_MISSING] + ([""] if drop_empty else [])
    return (
        raw.select(iata.alias("iata"), city.alias("city"))
        .where(~F.col("iata").isin(bad_codes) & ~F.col("city").isin(bad_cities))
        .groupBy("iata")
        .agg(F.max("city").alias("city"))
    )
