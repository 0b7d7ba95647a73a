"""The aircraft registry as a dimension keyed by exact tail number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.numbers import parse_digits
from aerostat.schemas import PLANE_FIELDS, PLANE_HEADER_WORD


def usable_registry_lines(raw: DataFrame) -> DataFrame:
    """Complete registry lines (no NULL field, not the header) with a year.

    The year must be digits only; ``0000`` is year 0, while ``None``, empty
    text and anything else make the line unusable.
    """
    complete = F.lit(True)
    for f in PLANE_FIELDS:
        complete = complete & F.col(f).isNotNull()
    return (
        raw.where(complete & (F.col("tailnum") != PLANE_HEADER_WORD))
        .withColumn("manufacture_year", parse_digits("year"))
        .where(F.col("manufacture_year").isNotNull())
    )


def plane_years(raw: DataFrame) -> DataFrame:
    """One manufacture year per registration: the greatest usable year.

    Taking the maximum makes a repeated or re-registered tail yield a single
    row, so joining it never multiplies flights.
    """
    return (
        usable_registry_lines(raw)
        .groupBy(F.col("tailnum").alias("tail_num"))
        .agg(F.max("manufacture_year").cast("int").alias("manufacture_year"))
    )


def plane_manufacturers(raw: DataFrame) -> DataFrame:
    """Manufacturer per registration, from its usable line with the greatest
    year (ties: the greatest manufacturer text)."""
    best = F.max(F.struct("manufacture_year", "manufacturer")).alias("_best")
    return (
        usable_registry_lines(raw)
        .groupBy(F.col("tailnum").alias("tail_num"))
        .agg(best)
        .select("tail_num", F.col("_best.manufacturer").alias("manufacturer"))
    )
