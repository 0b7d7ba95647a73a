"""Ingest and data quality: typed tables, quarantine, corrections, profiles.

Delivered flight files are dirty: header lines inside the data, short and
run-on lines, damaged numbers, repeated lines and re-deliveries.  These jobs
turn them into the typed flight table, set bad lines aside with a reason,
keep one current row per flight and describe what each file contained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.sources.sinks import writes_table
from aerostat.functions.delays import count_where
from aerostat.functions.numbers import SIGNED_INT_PATTERN, parse_int
from aerostat.functions.times import flight_date, utc_date
from aerostat.schemas import (
    FLIGHT_FIELDS,
    FLIGHT_IDENTITY,
    FLIGHT_META_FIELDS,
    FLIGHT_MISSING,
    FLIGHT_NUMERIC_FIELDS,
    TYPED_FLIGHT_DDL,
)
from aerostat.session import new_folder
from aerostat.sources.airports import airport_cities
from aerostat.sources.current_table import read_current_flights
from aerostat.sources.flights import (
    data_lines,
    quarantined_lines,
    typed_flights,
    valid_lines,
)
from aerostat.sources.registry import plane_years
from aerostat.sources.sinks import write_table
from aerostat.sources.tables import airport_list, flight_records, plane_registry
from aerostat.streaming.incremental import merge_new_files

# The typed flight table is laid out on disk by flight month.
FLIGHT_TABLE_PARTITIONS = ["year", "month"]


def ingest_flight_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The typed flight table: one row per valid data line, repeats kept.

    Writes it to ``flights`` in the new folder ``output`` and the lines that fail validation,
    with their reason, to ``quarantine`` beside it; without ``output`` a folder is made beside
    the checkpoints.  Returns the typed table as read back.
    """
    path = output or new_folder(spark, "tables/ingest_flight_records")
    write_flight_ingest(flight_records(spark, folder), f"{path}/flights", f"{path}/quarantine")
    typed = spark.read.schema(TYPED_FLIGHT_DDL).parquet(f"{path}/flights")
    return typed.select(*FLIGHT_FIELDS, *FLIGHT_META_FIELDS)


@writes_table()
def flight_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that fail validation, each with its reason and first bad field."""
    return quarantined_lines(flight_records(spark, folder))


@writes_table()
def ingest_plane_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One manufacture year per registration from complete registry lines."""
    return plane_years(plane_registry(spark, folder))


@writes_table()
def ingest_airport_list(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised city per normalised airport code."""
    return airport_cities(airport_list(spark, folder), drop_empty=True)


def upsert_flight_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per flight identity; the latest delivery replaces
    earlier ones (ties: the greatest source file).

    Merges the files that the current flight table in ``output`` does not hold yet,
    and returns that table; without ``output`` a new one is made beside the checkpoints.
    """
    table = output or new_folder(spark, "tables/current_flights")
    merge_new_files(spark, flight_records(spark, folder), table)
    return read_current_flights(spark, table)


def write_flight_ingest(raw: DataFrame, table_path: str, quarantine_path: str,
                        mode: str = "errorifexists") -> None:
    """Write the typed table (partitioned by year and month) and, apart from
    it, the quarantine of invalid lines."""
    write_table(typed_flights(raw), table_path, FLIGHT_TABLE_PARTITIONS, mode)
    write_table(quarantined_lines(raw), quarantine_path, None, mode)


def dedupe_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct delivered line (all 31 columns as exact text,
    NULL equal to NULL) with ``copies``, the number of times it occurs.

    Copies are brought together before they are counted: few lines are repeated, so
    counting where they are read would only fill memory with lines that all move on.
    """
    lines = data_lines(flight_records(spark, folder))
    cols = FLIGHT_FIELDS + FLIGHT_META_FIELDS
    return lines.repartition(*FLIGHT_IDENTITY).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: its lines, how many are dated before the month it
    covers (the month before it arrived) and the largest lag in days."""
    lines = data_lines(flight_records(spark, folder)).select(
        "source_file", "received_at",
        parse_int("year").alias("y"), parse_int("month").alias("m"),
        parse_int("day_of_month").alias("d"),
    ).where(F.col("y").isNotNull() & F.col("m").isNotNull() & F.col("d").isNotNull())
    received = utc_date("received_at")
    covered = (F.year(received) * 12 + F.month(received) - 1) - 1
    month_index = F.col("y").cast("bigint") * 12 + F.col("m") - 1
    return (
        lines.withColumn("_late", month_index < covered)
        .withColumn("_date", flight_date("y", "m", "d"))
        .withColumn("_received_date", received)
        .groupBy("source_file")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            count_where(F.col("_late")).alias("late_lines"),
            F.min("_date").alias("_first"),
            F.max("_received_date").alias("_received_date"),
        )
        .select("source_file", "received_at", "lines", "late_lines",
                F.datediff("_received_date", "_first").cast("int").alias("max_lag_days"))
    )


def source_file_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file and field: lines, ``NA`` markers, absent (NULL)
    values and unparsable numbers (text that is not an optional '-' plus
    digits; the width of a number is not judged here).

    One wide aggregate per file counts all 29 fields in a single pass; the
    per-file row is then unfolded into one row per field.
    """
    lines = data_lines(flight_records(spark, folder))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in FLIGHT_FIELDS:
        c = F.col(f)
        aggs.append(count_where(c == FLIGHT_MISSING).alias(f"{f}__na"))
        aggs.append(count_where(c.isNull()).alias(f"{f}__absent"))
        if f in FLIGHT_NUMERIC_FIELDS:
            bad = c.isNotNull() & (c != FLIGHT_MISSING) & ~c.rlike(SIGNED_INT_PATTERN)
            aggs.append(count_where(bad).alias(f"{f}__bad"))
    wide = lines.groupBy("source_file").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__na").alias("na"),
                F.col(f"{f}__absent").alias("absent"),
                (F.col(f"{f}__bad") if f in FLIGHT_NUMERIC_FIELDS else F.lit(0).cast("bigint"))
                .alias("bad"),
            )
            for f in FLIGHT_FIELDS
        ]
    )
    return wide.select("source_file", "lines", F.inline(rows)).select(
        "source_file", "field", "lines", "na", "absent", "bad"
    )


def duplicate_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Flight identities found on two or more valid lines: how many lines
    and files, and whether the lines differ in any field.

    ``differs`` compares the smallest and largest 64-bit digest of the 29 raw
    fields, so that whole lines are not moved.  Only lines of one flight are compared.
    """
    valid = valid_lines(flight_records(spark, folder))
    line = F.xxhash64(*FLIGHT_FIELDS)  # a valid line misses no field
    keyed = valid.select(
        parse_int("year").alias("year"), parse_int("month").alias("month"),
        parse_int("day_of_month").alias("day_of_month"), "unique_carrier",
        parse_int("flight_num").alias("flight_num"), "origin", "source_file",
        line.alias("_line"),
    )
    return (
        keyed.groupBy("year", "month", "day_of_month", "unique_carrier", "flight_num", "origin")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("source_file").alias("files"),
            (F.min("_line") != F.max("_line")).alias("differs"),
        )
        .where(F.col("lines") >= 2)
    )
