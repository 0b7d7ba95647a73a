"""Forecasts of airport traffic, tried out on the last known year before they are made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators.movements import airport_movements
from aerostat.plans.common import load_current_flights
from aerostat.session import checkpointed, new_folder

FIRST_YEAR, TARGET_YEAR = 2003, 2008
YEAR_WEIGHTS = [0.1, 0.4, 0.7, 1.0]  # of a year against the one after it
NETWORK_MOVEMENTS = [0.0, 100.0, 1_000.0, 10_000.0]  # how many movements the network's seasons weigh against an airport's own
SETTING = ["year_weight", "network_movements"]


def seasonal_forecast(monthly: DataFrame, year: int, settings: list[tuple[float, float]]) -> DataFrame:
    """``forecast_movements`` per setting, airport and month of ``year``, from earlier years only.

    ``monthly`` has ``airport``, ``year``, ``month`` and ``movements``.  An airport's yearly level is
    the weighted mean of its years since the first with traffic.  The months share it as they did
    at that airport, drawn towards the whole network's seasons where the airport has few movements.
    """
    each = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(SETTING, setting, strict=True))) for setting in settings))
    known = monthly.where(F.col("year") < year).select("*", F.inline(each))
    weight = F.pow("year_weight", F.lit(year - 1) - F.col("year"))
    known = known.withColumn("weighted", F.col("movements") * weight)
    months = known.where("month between 1 and 12")
    network = months.groupBy(*SETTING, "month").agg(F.sum("weighted").alias("season"))
    network = network.join(network.groupBy(*SETTING).agg(F.sum("season").alias("all_seasons")), SETTING)
    levels = known.groupBy(*SETTING, "airport").agg(F.sum("weighted").alias("total"), F.min("year").alias("first_year"))
    years = F.aggregate(F.sequence("first_year", F.lit(year - 1)), F.lit(0.0), lambda total, y: total + F.pow("year_weight", F.lit(year - 1) - y))
    grid = levels.withColumn("level", F.col("total") / years).withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    own = months.groupBy(*SETTING, "airport", "month").agg(F.sum("weighted").alias("own"))
    drawn = F.col("network_movements") * F.coalesce(F.col("season") / F.col("all_seasons"), F.lit(1 / 12))
    share = (F.coalesce("own", F.lit(0.0)) + drawn) / (F.col("total") + F.col("network_movements"))
    return grid.join(own, [*SETTING, "airport", "month"], "left").join(network, [*SETTING, "month"], "left").select(
        *SETTING, "airport", "month", (F.col("level") * share).alias("forecast_movements"))


def forecast_errors(forecast: DataFrame, monthly: DataFrame, year: int) -> DataFrame:
    """Sums of absolute errors per setting: of the forecast, and of repeating the year before."""
    actual, before = (monthly.where(F.col("year") == y).select("airport", "month", F.col("movements").alias(name)) for y, name in ((year, "actual"), (year - 1, "before")))
    rows = forecast.join(actual, ["airport", "month"], "left").join(before, ["airport", "month"], "left").fillna(0, ["actual", "before"])
    return rows.groupBy(*SETTING).agg(
        F.sum(F.abs(F.col("forecast_movements") - F.col("actual"))).alias("forecast_error"), F.sum(F.abs(F.col("before") - F.col("actual"))).alias("repeat_error"))


def airport_traffic_forecast(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Each airport's movements in every month of 2008, forecast from the traffic of 2003 to 2007.

    The weights of older years and of the network's seasons are those that forecast 2007 best from
    the years before.  The forecast's error against 2008, next to that of repeating 2007, is
    written as JSON to the new folder ``report``.
    """
    flights = load_current_flights(spark, folder).where(F.col("year").between(FIRST_YEAR, TARGET_YEAR))
    monthly = checkpointed(airport_movements(flights, ["year", "month"]).groupBy("airport", "year", "month").agg(F.count("*").alias("movements")))
    settings = [(weight, movements) for weight in YEAR_WEIGHTS for movements in NETWORK_MOVEMENTS]
    tried = forecast_errors(seasonal_forecast(monthly, TARGET_YEAR - 1, settings), monthly, TARGET_YEAR - 1)
    best = tried.orderBy("forecast_error", *SETTING).select(*SETTING).first() or settings[-1]
    forecast = checkpointed(seasonal_forecast(monthly, TARGET_YEAR, [tuple(best)]))
    forecast_errors(forecast, monthly, TARGET_YEAR).write.json(report or new_folder(spark, "traffic-forecast-report"))
    return forecast.drop(*SETTING)
