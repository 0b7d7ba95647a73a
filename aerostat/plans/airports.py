"""Airports: traffic, rankings, weather, daily summaries and anomalies.

Each flight is fanned out to its two ends inside the scan stage and counted
with a partial aggregate, so a hub that sees a tenth of all movements adds
one partial row per task to the shuffle.  City names come from the airport
list by a plain join, for the top-k reports only after ranking, so that the
lookup touches k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.sources.sinks import writes_report
from aerostat.functions.delays import count_where, share
from aerostat.functions.times import clock_hour, epoch_day, flight_date, scheduled_departure_time
from aerostat.operators.movements import airport_ends, airport_movements
from aerostat.operators.ranking import competition_rank, top_k, top_k_per_group
from aerostat.operators.windows import trailing_days
from aerostat.plans.common import load_airport_cities, load_current_flights, load_lines

BUSIEST_PER_YEAR = 10
WEATHER_TOP = 10


def traffic_by_year(lines: DataFrame) -> DataFrame:
    """Movements per (year, airport); every line with a year counts."""
    moves = airport_movements(lines.where(F.col("year").isNotNull()), ["year"])
    return moves.groupBy("year", "airport").agg(F.count(F.lit(1)).alias("movements"))


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per flight year and airport, each flight counted at both ends."""
    return traffic_by_year(load_lines(spark, folder))


@writes_report
def busiest_airports_by_year(
    spark: SparkSession, folder: str, k: int = BUSIEST_PER_YEAR
) -> DataFrame:
    """The ``k`` airports with most movements in each flight year.

    Ties are settled by airport code, so each year has at most ``k`` rows.
    """
    traffic = traffic_by_year(load_lines(spark, folder))
    out = top_k_per_group(traffic, ["year"], [F.desc("movements"), F.asc("airport")], k)
    return out.select("year", "airport", "movements", F.col("rank").cast("int"))


def airport_traffic_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All airports ranked by movements over all years; ties share a rank."""
    moves = airport_movements(load_lines(spark, folder))
    totals = moves.groupBy("airport").agg(F.count(F.lit(1)).alias("movements"))
    return competition_rank(totals, [F.desc("movements")]).select(
        "airport", "movements", F.col("rank").cast("int")
    )


def weather_movements(lines: DataFrame) -> DataFrame:
    """Weather-delayed movements per airport (flights, not minutes)."""
    moves = airport_movements(lines.where(F.col("weather_delay") > 0))
    return moves.groupBy("airport").agg(F.count(F.lit(1)).alias("weather_delays"))


def weather_delays_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Weather-delayed movements per airport, at either end of the flight."""
    return weather_movements(load_lines(spark, folder))


@writes_report
def weather_delay_cities(
    spark: SparkSession, folder: str, k: int = WEATHER_TOP, by: str = "airport"
) -> DataFrame:
    """The ``k`` airports with the most weather-delayed movements, labelled
    with their city; an airport missing from the list keeps a NULL city.

    ``by="city"`` ranks cities instead, summing their airports first (see
    ``weather_delay_by_city``).
    """
    if by == "city":
        return weather_delay_by_city(spark, folder, k)
    if by != "airport":
        raise ValueError(f"unknown grouping {by!r}")
    counts = weather_movements(load_lines(spark, folder))
    top = top_k(counts, [F.desc("weather_delays"), F.asc("airport")], k)
    cities = load_airport_cities(spark, folder, drop_empty=False).withColumnRenamed(
        "iata", "airport"
    )
    return top.join(cities, "airport", "left").select(
        "airport", "city", "weather_delays", F.col("rank").cast("int")
    )


def weather_delay_by_city(spark: SparkSession, folder: str, k: int = WEATHER_TOP) -> DataFrame:
    """The ``k`` cities with the most weather-delayed movements, summing all
    airports of a city; movements at unlisted airports are left out."""
    counts = weather_movements(load_lines(spark, folder))
    cities = load_airport_cities(spark, folder, drop_empty=False).withColumnRenamed(
        "iata", "airport"
    )
    per_city = (
        counts.join(cities, "airport", "inner")
        .groupBy("city")
        .agg(F.sum("weather_delays").cast("bigint").alias("weather_delays"))
    )
    return top_k(per_city, [F.desc("weather_delays"), F.asc("city")], k).select(
        "city", "weather_delays", F.col("rank").cast("int")
    )


def _dated(flights: DataFrame) -> DataFrame:
    return flights.withColumn("flight_date", flight_date("year", "month", "day_of_month"))


def airport_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport and day: departures, arrivals, cancelled departures and
    mean departure delay."""
    f = _dated(load_current_flights(spark, folder)).where(F.col("flight_date").isNotNull())
    ends = airport_ends(f, ["flight_date", "cancelled", "dep_delay"])
    dep = F.col("is_departure")
    return ends.groupBy("airport", "flight_date").agg(
        count_where(dep).alias("departures"),
        count_where(~dep).alias("arrivals"),
        count_where(dep & (F.col("cancelled") == 1)).alias("cancelled_departures"),
        F.avg(F.when(dep, F.col("dep_delay"))).alias("mean_dep_delay"),
    )


def year_over_year_airport_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Movements per airport and year with the change from the year before.

    A year without movements gives the next one no prior.
    """
    moves = airport_movements(load_current_flights(spark, folder), ["year"])
    per = moves.groupBy("airport", "year").agg(F.count(F.lit(1)).alias("movements"))
    by_year = Window.partitionBy("airport").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    out = per.withColumn("prior_movements", F.when(follows, F.lag("movements").over(by_year)))
    growth = share(F.col("movements") - F.col("prior_movements"), "prior_movements")
    return out.select("airport", "year", "movements", "prior_movements", growth.alias("growth"))


def orphan_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes used by flights that the airport list does not resolve,
    with their movements and first and last flight dates."""
    f = _dated(load_current_flights(spark, folder))
    moves = airport_movements(f, ["flight_date"])
    per = moves.groupBy("airport").agg(
        F.count(F.lit(1)).alias("movements"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    cities = load_airport_cities(spark, folder).select(F.col("iata").alias("airport"))
    return per.join(cities, "airport", "left_anti")


def weather_delay_minutes_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Weather delay minutes per departure city and month."""
    f = load_current_flights(spark, folder).where(F.col("weather_delay") > 0)
    per = f.groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("weather_delay").cast("bigint")).alias("weather_minutes"),
    )
    cities = load_airport_cities(spark, folder).withColumnRenamed("iata", "origin")
    return (
        per.join(cities, "origin", "inner")
        .groupBy("city", "year", "month")
        .agg(F.sum("flights").cast("bigint").alias("flights"),
             F.sum("weather_minutes").cast("bigint").alias("weather_minutes"))
    )


def taxi_time_by_airport_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest taxi-out time per origin and scheduled departure hour."""
    f = load_current_flights(spark, folder).where(
        F.col("taxi_out").isNotNull() & F.col("crs_dep_time").isNotNull()
    )
    return f.groupBy("origin", clock_hour("crs_dep_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("taxi_out").alias("mean_taxi_out"),
        F.max("taxi_out").alias("max_taxi_out"),
    )


def _daily_departure_delay(spark: SparkSession, folder: str) -> DataFrame:
    f = _dated(load_current_flights(spark, folder)).where(
        F.col("dep_delay").isNotNull() & F.col("flight_date").isNotNull()
    )
    return f.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum(F.col("dep_delay").cast("bigint")).alias("delay_sum"),
    )


def daily_delay_moving_average(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per origin and day: mean departure delay that day and over the
    trailing ``days`` calendar days (each flight weighing once)."""
    daily = _daily_departure_delay(spark, folder)
    rolled = trailing_days(daily, ["origin"], "flight_date", days,
                           {"week_departures": "departures", "_week_sum": "delay_sum"})
    return rolled.select(
        "origin", "flight_date", "departures",
        share("delay_sum", "departures").alias("day_mean"),
        F.col("week_departures").cast("bigint"),
        share("_week_sum", "week_departures").alias("week_mean"),
    )


def anomalous_airport_days(
    spark: SparkSession, folder: str, min_departures: int = 10, z_threshold: float = 3.0
) -> DataFrame:
    """Days on which an airport's mean departure delay is more than
    ``z_threshold`` population standard deviations above its usual level,
    over days with at least ``min_departures`` departures."""
    daily = _daily_departure_delay(spark, folder).where(F.col("departures") >= min_departures)
    daily = daily.withColumn("day_mean", share("delay_sum", "departures"))
    w = Window.partitionBy("origin")
    scored = (
        daily.withColumn("_mu", F.avg("day_mean").over(w))
        .withColumn("_sigma", F.stddev_pop("day_mean").over(w))
        .withColumn("z", F.try_divide(F.col("day_mean") - F.col("_mu"), F.col("_sigma")))
    )
    return scored.where((F.col("_sigma") > 0) & (F.col("z") > z_threshold)).select(
        "origin", "flight_date", "departures", "day_mean", "z"
    )


def cancellation_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin and month: cancelled flights by reason code, with each
    reason's share of that origin's cancellations in the month.

    Cancellations are counted per (origin, month, code) first; the share is
    a window over those few rows (at most one per code).
    """
    f = load_current_flights(spark, folder).where(F.col("cancelled") == 1)
    per = f.groupBy("origin", "year", "month", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled")
    )
    month = Window.partitionBy("origin", "year", "month")
    return per.withColumn("share", share("cancelled", F.sum("cancelled").over(month)))


def last_event_before(rows: DataFrame, place: str, moment: str, event: Column) -> DataFrame:
    """The latest ``moment`` of a row with an ``event`` at the same ``place``, strictly before the row's own.

    Returns ``rows`` with it as ``last_event``.  Rows are compared within a day, and a day without an earlier
    event takes over the last one of the days before, so no window holds all rows of a busy place.
    """
    rows = rows.withColumn("event_moment", F.when(event, F.col(moment))).withColumn("moment_day", F.to_date(moment))
    days = rows.groupBy(F.col(place).alias("event_place"), F.col("moment_day").alias("event_day")).agg(F.max("event_moment").alias("last_of_day"))
    earlier_days = Window.partitionBy("event_place").orderBy("event_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("event_place", "event_day", F.max("last_of_day").over(earlier_days).alias("given"))
    earlier = Window.partitionBy(place, "moment_day").orderBy(F.minute(moment) + 60 * F.hour(moment)).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("own_day", F.max("event_moment").over(earlier))
    same = F.col(place).eqNullSafe(F.col("event_place")) & (F.col("moment_day") == F.col("event_day"))
    return rows.join(days, same, "left").withColumn("last_event", F.coalesce("own_day", "given")).drop(
        "event_moment", "moment_day", "event_place", "event_day", "given", "own_day")


def last_weather_event_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Each departure with the latest earlier flight that weather cancelled at its airport, and the minutes since."""
    flights = load_current_flights(spark, folder).withColumn("flight_date", flight_date("year", "month", "day_of_month"))
    flights = flights.where(F.col("flight_date").isNotNull() & F.col("crs_dep_time").isNotNull())
    flights = flights.withColumn("scheduled_departure", scheduled_departure_time("flight_date", "crs_dep_time"))
    weather = (F.col("cancelled") == 1) & F.col("cancellation_code").eqNullSafe(F.lit("B"))
    found = last_event_before(flights.where((F.col("cancelled") == 0) | weather), "origin", "scheduled_departure", weather)
    return found.where(F.col("cancelled") == 0).select(
        "flight_date", F.col("unique_carrier").alias("carrier"), "flight_num", "origin", "scheduled_departure",
        F.col("last_event").alias("last_weather_cancellation"),
        F.timestamp_diff("MINUTE", "last_event", "scheduled_departure").alias("minutes_since"))


LEVEL_DAYS = 45
LEAST_SHIFT = 1.5  # times the usual spread of the airport's days


def level_shifts(daily: DataFrame, days: int = LEVEL_DAYS, least_shift: float = LEAST_SHIFT) -> DataFrame:
    """Days on which the usual ``day_mean`` of an origin moves to another level.

    A day's shift is the median of the ``days`` days that start with it minus the median of as many days
    before.  It counts if it is large against the spread of all the origin's days (their median distance from
    their own median) and no shift fewer than ``days`` places away is larger, or equal and earlier.  Days are
    those present in ``daily``, one row each, so a window holds no more rows than an airport has days.
    """
    everything, by_day = Window.partitionBy("origin"), Window.partitionBy("origin").orderBy("flight_date")
    median = lambda value, over: F.percentile(value, 0.5).over(over)

    def level(first: int) -> Column:
        over = by_day.rowsBetween(first, first + days - 1)
        return F.when(F.count("day_mean").over(over) == days, median("day_mean", over))

    levels = daily.select("origin", "flight_date", "day_mean", level(-days).alias("level_before"), level(0).alias("level_after"),
                          median("day_mean", everything).alias("usual"))
    size = F.struct(F.abs("shift").alias("size"), (-epoch_day("flight_date")).alias("earliness"))
    shifts = levels.withColumn("shift", F.col("level_after") - F.col("level_before")).select(
        "*", size.alias("rank"), median(F.abs(F.col("day_mean") - F.col("usual")), everything).alias("spread"))
    largest_near = F.max("rank").over(by_day.rowsBetween(1 - days, days - 1))
    return shifts.withColumn("largest_near", largest_near).where(
        (F.col("shift") != 0) & (F.abs("shift") >= least_shift * F.col("spread")) & (F.col("rank") == F.col("largest_near"))
    ).select("origin", "flight_date", "level_before", "level_after", "shift")


def delay_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an airport's usual departure delay shifts to another level."""
    f = load_current_flights(spark, folder).where("dep_delay is not null").withColumn("flight_date", flight_date("year", "month", "day_of_month"))
    return level_shifts(f.where("flight_date is not null").groupBy("origin", "flight_date").agg(F.avg("dep_delay").alias("day_mean")))
