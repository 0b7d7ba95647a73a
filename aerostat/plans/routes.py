"""Routes: traffic, delay rankings, diversions, elapsed time and speed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.functions.delays import count_where, share
from aerostat.operators.movements import undirected_pair
from aerostat.operators.ranking import top_k
from aerostat.plans.common import load_current_flights

TOP_ROUTES = 20
MIN_ROUTE_FLIGHTS = 100
# Ground speeds outside this range (miles per hour) are not physically plausible.
MIN_PLAUSIBLE_MPH = 60.0
MAX_PLAUSIBLE_MPH = 700.0


def route_traffic_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per directed route and year."""
    f = load_current_flights(spark, folder)
    return f.groupBy("year", "origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("cancelled") == 1).alias("cancelled"),
        F.avg("arr_delay").alias("mean_arr_delay"),
    )


def busiest_routes(spark: SparkSession, folder: str, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` airport pairs with the most flights in either direction."""
    f = undirected_pair(load_current_flights(spark, folder)).where(
        F.col("origin") != F.col("dest")
    )
    per = f.groupBy("airport_a", "airport_b").agg(F.count(F.lit(1)).alias("flights"))
    order = [F.desc("flights"), F.asc("airport_a"), F.asc("airport_b")]
    return top_k(per, order, k).select("airport_a", "airport_b", "flights",
                                       F.col("rank").cast("int"))


def route_delay_ranking(
    spark: SparkSession, folder: str, k: int = TOP_ROUTES, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """The ``k`` directed routes with the highest mean arrival delay among
    routes with at least ``min_flights`` flights of known delay."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    per = (
        f.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))
        .where(F.col("flights") >= min_flights)
    )
    order = [F.desc("mean_arr_delay"), F.asc("origin"), F.asc("dest")]
    return top_k(per, order, k).select("origin", "dest", "flights", "mean_arr_delay",
                                       F.col("rank").cast("int"))


def elapsed_time_excess_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """How much longer than scheduled flights take on each directed route."""
    f = load_current_flights(spark, folder).where(
        F.col("actual_elapsed_time").isNotNull() & F.col("crs_elapsed_time").isNotNull()
    )
    excess = F.col("actual_elapsed_time") - F.col("crs_elapsed_time")
    return (
        f.groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(excess).alias("mean_excess"),
             count_where(excess > 0).alias("_late"))
        .select("origin", "dest", "flights", "mean_excess",
                share("_late", "flights").alias("late_share"))
    )


def diverted_flights_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Diversions per directed route and year with their share of flights."""
    f = load_current_flights(spark, folder)
    return (
        f.groupBy("year", "origin", "dest")
        .agg(count_where(F.col("diverted") == 1).alias("diverted"),
             F.count(F.lit(1)).alias("flights"))
        .where(F.col("diverted") > 0)
        .withColumn("share", share("diverted", "flights"))
    )


def implausible_speed_flights(
    spark: SparkSession, folder: str,
    min_mph: float = MIN_PLAUSIBLE_MPH, max_mph: float = MAX_PLAUSIBLE_MPH,
) -> DataFrame:
    """Flights whose distance and airborne time imply an impossible speed."""
    f = load_current_flights(spark, folder).where(
        F.col("distance").isNotNull() & (F.col("air_time") > 0)
    )
    speed = F.col("distance").cast("double") * 60.0 / F.col("air_time").cast("double")
    return (
        f.withColumn("speed_mph", speed)
        .where((F.col("speed_mph") < min_mph) | (F.col("speed_mph") > max_mph))
        .select("year", "month", "day_of_month", F.col("unique_carrier").alias("carrier"),
                "flight_num", "origin", "dest", "distance", "air_time", "speed_mph")
    )


def arrival_delay_histogram(spark: SparkSession, folder: str, width: int = 15) -> DataFrame:
    """Flights per ``width``-minute bin of arrival delay (``floor(d / w) * w``)."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    bin_start = (F.floor(F.col("arr_delay") / width) * width).cast("int")
    return f.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("flights"))



def route_schedule_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed route and year, scheduled against actual elapsed minutes, and how each moved since the year before.

    Positive padding means that the schedule allows more time than flights use.
    """
    f = load_current_flights(spark, folder).where("year is not null and crs_elapsed_time is not null and actual_elapsed_time is not null")
    padding = F.col("crs_elapsed_time").cast("long") - F.col("actual_elapsed_time")
    years = f.groupBy("origin", "dest", "year").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("crs_elapsed_time").alias("mean_scheduled"),
        F.avg("actual_elapsed_time").alias("mean_actual"), F.avg(padding).alias("mean_padding"))
    year_before = Window.partitionBy("origin", "dest").orderBy(F.col("year").cast("long")).rangeBetween(-1, -1)
    change = lambda mean: F.col(mean) - F.first(mean).over(year_before)
    return years.select("*", change("mean_scheduled").alias("scheduled_change"), change("mean_actual").alias("actual_change"))
