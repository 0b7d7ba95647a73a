"""Weather events: airport days hit by weather, joined where they are close in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.delays import count_where, sum_or_zero
from aerostat.functions.times import flight_date
from aerostat.operators.graph import connected_components
from aerostat.plans.common import load_current_flights
from aerostat.session import checkpointed
from aerostat.sources.tables import airport_list

EARTH_RADIUS_KM = 6371.0
EVENT_REACH_KM = 200.0
HIT_SHARE = 10  # a day is hit if at least one flight in this many is


def airport_positions(airports: DataFrame) -> DataFrame:
    """``airport``, ``lat`` and ``long`` in degrees of the codes listed with plain numbers; the smallest of several."""
    number = lambda c: F.when(F.col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.col(c).try_cast("double"))
    listed = airports.select(F.col("iata").alias("airport"), number("lat").alias("lat"), number("long").alias("long"))
    smallest = F.min(F.struct("lat", "long")).alias("position")
    return listed.where("lat is not null and long is not null").groupBy("airport").agg(smallest).select("airport", "position.*")


def _distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_airports(positions: DataFrame, reach_km: float = EVENT_REACH_KM) -> DataFrame:
    """Pairs ``airport``, ``other`` of different airports within ``reach_km``, in both orders.

    Space is cut into cubes as wide as the reach, so only airports of touching cubes are compared; cubes,
    unlike cells of latitude and longitude, are the same size at the poles and across the date line.
    """
    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    placed = positions.select("*", *(F.floor(value * EARTH_RADIUS_KM / reach_km).alias(axis) for axis, value in axes.items()))
    around = placed.select(F.col("airport").alias("other"), F.col("lat").alias("other_lat"), F.col("long").alias("other_long"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = _distance_km(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")) <= reach_km
    return placed.join(around, list(axes)).where((F.col("airport") != F.col("other")) & near).select("airport", "other")


def hit_days(flights: DataFrame) -> DataFrame:
    """Airport days on which weather cancelled or delayed at least a tenth of the departures, with what that cost."""
    cancelled, minutes = F.col("cancellation_code") == "B", F.when(F.col("weather_delay") > 0, F.col("weather_delay"))
    dated = flights.withColumn("flight_date", flight_date("year", "month", "day_of_month")).where("flight_date is not null")
    days = dated.groupBy(F.col("origin").alias("airport"), "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), count_where(cancelled | minutes.isNotNull()).alias("hits"),
        count_where(cancelled).alias("cancelled_flights"), sum_or_zero(minutes).alias("weather_minutes"))
    return days.where((F.col("hits") > 0) & (F.col("hits") * HIT_SHARE >= F.col("flights")))


def weather_events(days: DataFrame, nearby: DataFrame) -> DataFrame:
    """Join hit days at the same or ``nearby`` airports, at most a day apart, into events; one row per event.

    A day is named by its date and airport, so the smallest name in an event is its first day.
    """
    name = lambda date, airport: F.struct(F.col(date).alias("date"), F.col(airport).alias("airport"))
    days = checkpointed(days.withColumn("node", name("flight_date", "airport")))
    reach = nearby.unionByName(days.select("airport", F.col("airport").alias("other")).distinct())
    offers = days.select("airport", F.col("node").alias("src"), F.explode(F.array("flight_date", F.date_add("flight_date", 1))).alias("date"))
    offers = offers.join(reach, "airport").select("src", name("date", "other").alias("dst"))
    links = offers.join(days.select(F.col("node").alias("dst")), "dst", "left_semi")
    events = connected_components(days.select("node"), links)
    return days.join(events, "node").groupBy("component").agg(
        F.max("flight_date").alias("last_date"), F.count_distinct("airport").alias("airports"), F.count(F.lit(1)).alias("airport_days"),
        F.sum("cancelled_flights").alias("cancelled_flights"), F.sum("weather_minutes").alias("weather_minutes"),
    ).select(F.col("component.date").alias("first_date"), F.col("component.airport").alias("first_airport"), "last_date", "airports",
             "airport_days", "cancelled_flights", "weather_minutes")


def weather_disruption_events(spark: SparkSession, folder: str) -> DataFrame:
    """Weather events that span airports within 200 km and following days, with the flights and minutes each cost."""
    nearby = nearby_airports(airport_positions(airport_list(spark, folder)))
    return weather_events(hit_days(load_current_flights(spark, folder)), nearby)
