"""Loading the base views every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostat.sources.airports import airport_cities
from aerostat.sources.flights import current_flights, parsed_lines
from aerostat.sources.registry import plane_manufacturers, plane_years
from aerostat.sources.tables import airport_list, flight_records, plane_registry


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line, numbers parsed one by one (see ``parsed_lines``)."""
    return parsed_lines(flight_records(spark, folder))


def load_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per flight identity, latest delivery winning."""
    return current_flights(flight_records(spark, folder))


def load_plane_years(spark: SparkSession, folder: str) -> DataFrame:
    return plane_years(plane_registry(spark, folder))


def load_plane_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    return plane_manufacturers(plane_registry(spark, folder))


def load_airport_cities(spark: SparkSession, folder: str, drop_empty: bool = True) -> DataFrame:
    return airport_cities(airport_list(spark, folder), drop_empty=drop_empty)
