"""Fan a flight out to the airports it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def airport_movements(flights: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per flight end: the origin, then the destination.

    A flight from an airport to itself counts twice there, and a NULL end
    gives no row.  ``Generate`` runs in the same stage as the scan and the
    partial aggregate that usually follows it, so the doubled rows never
    reach a shuffle.
    """
    keep = keep or []
    return (
        flights.select(*keep, F.explode(F.array("origin", "dest")).alias("airport"))
        .where(F.col("airport").isNotNull())
    )


def airport_ends(flights: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Like ``airport_movements`` but tags each end as departure or arrival.

    Adds ``airport`` and ``is_departure`` (True for the origin end).
    """
    keep = keep or []
    ends = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(True).alias("is_departure")),
        F.struct(F.col("dest").alias("airport"), F.lit(False).alias("is_departure")),
    )
    return (
        flights.select(*keep, F.inline(ends))
        .where(F.col("airport").isNotNull())
    )


def undirected_pair(flights: DataFrame) -> DataFrame:
    """Add ``airport_a`` / ``airport_b``: the two ends in byte order."""
    return flights.withColumn("airport_a", F.least("origin", "dest")).withColumn(
        "airport_b", F.greatest("origin", "dest")
    )
