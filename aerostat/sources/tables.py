"""Readers for the three delivered tables.

Two forms are supported:

* a folder holding ``flight_records.parquet``, ``plane_registry.parquet`` and
  ``airport_list.parquet`` with every data column as text (the landing copy);
* the delivered comma-separated files themselves, read as text lines so that
  short lines, repeated headers and run-on lines are seen exactly as written.

Nothing is inferred: each reader fixes an explicit all-text schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.text import split_fields
from aerostat.schemas import (
    AIRPORT_FIELDS,
    FLIGHT_FIELDS,
    PLANE_FIELDS,
    RAW_AIRPORT_DDL,
    RAW_FLIGHT_DDL,
    RAW_PLANE_DDL,
)

FLIGHTS = "flight_records"
PLANES = "plane_registry"
AIRPORTS = "airport_list"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight lines: 29 text fields, ``source_file`` and ``received_at``."""
    return spark.read.schema(RAW_FLIGHT_DDL).parquet(table_path(folder, FLIGHTS))


def plane_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Raw aircraft registry lines: 9 text fields."""
    return spark.read.schema(RAW_PLANE_DDL).parquet(table_path(folder, PLANES))


def airport_list(spark: SparkSession, folder: str) -> DataFrame:
    """Raw airport list lines: 7 text fields."""
    return spark.read.schema(RAW_AIRPORT_DDL).parquet(table_path(folder, AIRPORTS))


def _relative_path(root: str | None) -> F.Column:
    path = F.col("_metadata.file_path")
    if not root:
        return path
    stem = root.rstrip("/").split(":", 1)[-1]
    return F.regexp_replace(path, "^.*?" + re.escape(stem) + "/", "")


def read_flight_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read delivered flight CSV files into the raw flight table layout.

    Lines are split on commas without quote handling.  A short line leaves
    its missing trailing fields NULL, and a run-on line keeps the rest of
    the text in ``late_aircraft_delay``.  ``source_file`` is the file's path
    below ``root`` and ``received_at`` the file's modification time.
    """
    lines = spark.read.text(path)
    parts = split_fields(F.col("value"), len(FLIGHT_FIELDS))
    cols = [F.get(parts, i).alias(name) for i, name in enumerate(FLIGHT_FIELDS)]
    return lines.select(
        *cols,
        _relative_path(root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    ).where(F.col("value") != "")


def read_plane_files(spark: SparkSession, path: str) -> DataFrame:
    """Read registry CSV lines; a short line leaves its missing fields NULL."""
    parts = split_fields(F.col("value"), len(PLANE_FIELDS))
    return (
        spark.read.text(path)
        .where(F.col("value") != "")
        .select(*[F.get(parts, i).alias(n) for i, n in enumerate(PLANE_FIELDS)])
    )


def read_airport_files(spark: SparkSession, path: str) -> DataFrame:
    """Read airport CSV lines, honouring quotes so a quoted comma stays text."""
    parsed = F.from_csv(F.col("value"), RAW_AIRPORT_DDL, {"mode": "PERMISSIVE"})
    return (
        spark.read.text(path)
        .where(F.col("value") != "")
        .select(parsed.alias("r"))
        .select(*[F.col(f"r.{n}").alias(n) for n in AIRPORT_FIELDS])
    )
