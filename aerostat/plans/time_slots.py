"""When to fly: arrival delay by month, weekday and arrival hour.

All of these start from one partial aggregate per (month, weekday, hour)
slot.  At most 13 x 8 x 25 slots exist whatever the data size, so after the
first shuffle everything else (the three one-column groupings, the extremes,
the ties) runs on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.sources.sinks import writes_report
from aerostat.functions.delays import clamp_delay, share
from aerostat.functions.times import clock_hour, report_hour
from aerostat.operators.ranking import extremes_with_ties
from aerostat.plans.common import load_current_flights, load_lines

def arrival_hour(hour_rule: str = "report"):
    """Arrival hour of ``arr_time`` under ``report`` or ``clock`` reading.

    ``report`` takes a value under 100 whole (``45`` is hour 21), the way
    these reports have always read times; ``clock`` reads ``hhmm`` (``45`` is
    hour 0).  A negative time has no hour under either reading.
    """
    if hour_rule == "report":
        return report_hour("arr_time")
    if hour_rule == "clock":
        return F.when(F.col("arr_time") >= 0, clock_hour("arr_time"))
    raise ValueError(f"unknown hour rule {hour_rule!r}")


def slot_totals(lines: DataFrame, hour_rule: str = "report") -> DataFrame:
    """Flights and clamped delay per (month, day_of_week, hour).

    Lines need a delay; a missing month, weekday or hour stays a NULL key so
    that each dimension can still use the line.
    """
    return (
        lines.where(F.col("arr_delay").isNotNull())
        .groupBy("month", "day_of_week", arrival_hour(hour_rule).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(clamp_delay("arr_delay").cast("bigint")).alias("total_delay"),
        )
    )


def dimension_totals(slots: DataFrame) -> DataFrame:
    """Three separate one-column groupings of the slot table in one pass.

    Grouping sets expand each slot row three times; there is no grand total
    and no pairing of dimensions.  A NULL bucket is dropped for its dimension.
    """
    grouped = slots.groupingSets(
        [["month"], ["day_of_week"], ["hour"]], "month", "day_of_week", "hour"
    ).agg(
        F.sum("flights").alias("flights"),
        F.sum("total_delay").alias("total_delay"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets a bit for each rolled-up column, month first:
    # month alone is 0b011, day_of_week alone 0b101, hour alone 0b110.
    gid = F.col("_gid")
    dimension = F.when(gid == 3, F.lit("month")).when(gid == 5, F.lit("day")).otherwise(F.lit("hour"))
    bucket = (
        F.when(gid == 3, F.col("month"))
        .when(gid == 5, F.col("day_of_week"))
        .otherwise(F.col("hour"))
    )
    return grouped.select(
        dimension.alias("dimension"),
        bucket.cast("int").alias("bucket"),
        F.col("flights").cast("bigint").alias("flights"),
        F.col("total_delay").cast("bigint").alias("total_delay"),
    ).where(F.col("bucket").isNotNull())


def delay_by_time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and clamped arrival delay per (month, weekday, arrival hour).

    Only lines with a delay, month, weekday and arrival hour count.
    """
    return slot_totals(load_lines(spark, folder)).where(
        F.col("month").isNotNull() & F.col("day_of_week").isNotNull() & F.col("hour").isNotNull()
    ).select(
        F.col("month").cast("int"), F.col("day_of_week").cast("int"),
        F.col("hour").cast("int"), "flights", "total_delay",
    )


def delay_by_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Clamped arrival delay per month, per weekday and per arrival hour."""
    return dimension_totals(slot_totals(load_lines(spark, folder)))


def best_and_worst_times(
    spark: SparkSession,
    folder: str,
    measure: str = "total",
    hour_rule: str = "report",
) -> DataFrame:
    """Best (lowest) and worst (highest) bucket of each time dimension.

    Each dimension is chosen on its own and every tied bucket is returned.
    ``measure="total"`` compares summed clamped delay, so quiet periods win;
    ``measure="mean"`` compares the mean clamped delay per flight.
    """
    dims = dimension_totals(slot_totals(load_lines(spark, folder), hour_rule))
    if measure == "total":
        out = extremes_with_ties(dims, ["dimension"], "total_delay")
        return out.select("dimension", "extreme", "bucket", "total_delay")
    if measure == "mean":
        dims = dims.withColumn("mean_delay", share("total_delay", "flights"))
        out = extremes_with_ties(dims, ["dimension"], "mean_delay")
        return out.select("dimension", "extreme", "bucket", "mean_delay", "flights")
    raise ValueError(f"unknown measure {measure!r}")


@writes_report
def best_and_worst_times_to_fly(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekday and arrival hour with the lowest and highest total
    clamped arrival delay, ties kept."""
    return best_and_worst_times(spark, folder, measure="total")


def best_and_worst_times_by_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """As ``best_and_worst_times_to_fly`` but compared by mean delay."""
    return best_and_worst_times(spark, folder, measure="mean")


def clock_hour_delay_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst arrival hour by total clamped delay, reading times as
    ``hhmm`` clock times."""
    out = best_and_worst_times(spark, folder, measure="total", hour_rule="clock")
    return out.where(F.col("dimension") == "hour").select(
        "extreme", F.col("bucket").alias("hour"), "total_delay"
    )


def delay_measure_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest bucket total per time dimension."""
    dims = dimension_totals(slot_totals(load_lines(spark, folder)))
    return dims.groupBy("dimension").agg(
        F.min("total_delay").alias("min_total"),
        F.max("total_delay").alias("max_total"),
        F.count(F.lit(1)).alias("buckets"),
    )


def arrival_hour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per arrival hour under the report and the clock reading.

    Both readings are counted in one aggregate; all 24 hours are returned,
    0 where no flight falls.  ``reference_flights`` holds the report reading
    (``report_hour``) and ``clock_flights`` the clock reading.
    """
    lines = load_lines(spark, folder).where(F.col("arr_time") >= 0)
    readings = F.array(
        F.struct(F.lit("report").alias("reading"), report_hour("arr_time").alias("hour")),
        F.struct(F.lit("clock").alias("reading"), clock_hour("arr_time").alias("hour")),
    )
    counts = (
        lines.select(F.inline(readings))
        .groupBy("hour")
        .agg(
            F.count(F.when(F.col("reading") == "report", 1)).alias("reference_flights"),
            F.count(F.when(F.col("reading") == "clock", 1)).alias("clock_flights"),
        )
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour",
        F.coalesce("reference_flights", F.lit(0)).cast("bigint").alias("reference_flights"),
        F.coalesce("clock_flights", F.lit(0)).cast("bigint").alias("clock_flights"),
    )


def weekday_hour_delay_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Clamped arrival delay for every weekday and arrival-hour pair, over
    current flights: totals and means."""
    flights = load_current_flights(spark, folder).where(
        F.col("arr_delay").isNotNull() & F.col("day_of_week").isNotNull()
        & F.col("arr_time").isNotNull()
    )
    return (
        flights.groupBy("day_of_week", report_hour("arr_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(clamp_delay("arr_delay").cast("bigint")).alias("total_delay"),
        )
        .where(F.col("hour").isNotNull())
        .withColumn("mean_delay", share("total_delay", "flights"))
    )
