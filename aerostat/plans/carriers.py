"""Carrier performance: delay leaders, scorecards, causes, shares and ranks.

Carriers are few and strongly skewed (one may fly a large share of all
flights).  Every query here aggregates per carrier (and period) with a
map-side partial aggregate first, so a hot carrier costs one partial row per
task, never one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.sources.sinks import writes_report
from aerostat.functions.delays import clamp_delay, count_where, share, sum_or_zero, truncated_mean
from aerostat.functions.times import utc_date
from aerostat.operators.ranking import argmax_with_ties, dense_position
from aerostat.plans.common import load_current_flights, load_lines
from aerostat.schemas import FLIGHT_IDENTITY
from aerostat.sources.flights import typed_flights
from aerostat.sources.tables import flight_records


def carrier_stats(lines: DataFrame, delayed_only: bool = False) -> DataFrame:
    """Per carrier: lines with a known delay, their clamped total and its
    truncated mean (``floor(total / flights)``, so 14.1 and 14.9 both give 14).

    With ``delayed_only`` only late arrivals (delay > 0) count.
    """
    d = F.col("arr_delay")
    if delayed_only:
        rows, minutes = lines.where(d > 0), d
    else:
        rows, minutes = lines.where(d.isNotNull()), clamp_delay(d)
    return (
        rows.groupBy(F.col("unique_carrier").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(minutes.cast("bigint")).alias("total_delay"),
        )
        .withColumn("avg_delay", truncated_mean("total_delay", "flights"))
    )


def carrier_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: flights with known arrival delay, clamped total, truncated mean."""
    return carrier_stats(load_lines(spark, folder))


def delay_leaders(spark: SparkSession, folder: str, delayed_only: bool = False) -> DataFrame:
    """Carriers with the most counted flights (``flights``) and with the
    highest truncated mean delay (``avg_delay``), every tie kept."""
    stats = carrier_stats(load_lines(spark, folder), delayed_only=delayed_only)
    metrics = F.array(
        F.struct(F.lit("flights").alias("metric"), F.col("flights").alias("value")),
        F.struct(F.lit("avg_delay").alias("metric"), F.col("avg_delay").alias("value")),
    )
    long = stats.select("carrier", F.inline(metrics))
    return argmax_with_ties(long, ["metric"], "value").select(
        "metric", "carrier", F.col("value").cast("bigint")
    )


@writes_report
def carrier_delay_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Most flights of known delay, and highest truncated mean clamped delay."""
    return delay_leaders(spark, folder, delayed_only=False)


def carrier_delay_leaders_delayed_only(spark: SparkSession, folder: str) -> DataFrame:
    """The delay leaders computed over late arrivals only."""
    return delay_leaders(spark, folder, delayed_only=True)


def carrier_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and month: flights, cancellations, diversions, early
    arrivals, their rate and the mean arrival delay."""
    f = load_current_flights(spark, folder)
    return (
        f.groupBy(F.col("unique_carrier").alias("carrier"), "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(F.col("cancelled") == 1).alias("cancelled"),
            count_where(F.col("diverted") == 1).alias("diverted"),
            count_where(F.col("arr_delay") < 0).alias("on_time"),
            F.avg("arr_delay").alias("mean_arr_delay"),
        )
        .withColumn("on_time_rate", share("on_time", "flights"))
        .select("carrier", "year", "month", "flights", "cancelled", "diverted",
                "on_time", "on_time_rate", "mean_arr_delay")
    )


def cancellation_by_carrier_code(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier, year and reason, with their share of
    the carrier's flights that year."""
    f = load_current_flights(spark, folder)
    per_code = f.groupBy(
        F.col("unique_carrier").alias("carrier"), "year",
        (F.col("cancelled") == 1).alias("_is_cancelled"), "cancellation_code",
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("carrier", "year")
    return (
        per_code.withColumn("_year_flights", F.sum("n").over(w))
        .where(F.col("_is_cancelled"))
        .select("carrier", "year", "cancellation_code", F.col("n").alias("cancelled"),
                share("n", "_year_flights").alias("share"))
    )


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of arrival delay by reported cause per carrier and year."""
    f = load_current_flights(spark, folder)
    return f.groupBy(F.col("unique_carrier").alias("carrier"), "year").agg(
        F.count("carrier_delay").alias("reported"),
        sum_or_zero("carrier_delay").alias("carrier_minutes"),
        sum_or_zero("weather_delay").alias("weather_minutes"),
        sum_or_zero("nas_delay").alias("nas_minutes"),
        sum_or_zero("security_delay").alias("security_minutes"),
        sum_or_zero("late_aircraft_delay").alias("late_aircraft_minutes"),
    )


def carrier_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's share of the departures at each origin airport."""
    f = load_current_flights(spark, folder)
    counts = f.groupBy("origin", F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    w = Window.partitionBy("origin")
    return counts.withColumn("share", share("departures", F.sum("departures").over(w)))


def carrier_on_time_ranking_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers ranked each year by their share of early arrivals."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    per = (
        f.groupBy("year", F.col("unique_carrier").alias("carrier"))
        .agg(F.count(F.lit(1)).alias("flights"),
             count_where(F.col("arr_delay") < 0).alias("on_time"))
        .withColumn("on_time_rate", share("on_time", "flights"))
    )
    return dense_position(per, [F.desc("on_time_rate"), F.asc("carrier")], ["year"])


def hub_concentration_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year: its busiest departure airport and its share.

    Departures are counted per (carrier, year, origin) first; the hub is the
    greatest ``(departures, reversed code order)`` of those few rows.
    """
    f = load_current_flights(spark, folder)
    per_origin = f.groupBy(F.col("unique_carrier").alias("carrier"), "year", "origin").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("carrier", "year").orderBy(F.desc("n"), F.asc_nulls_last("origin"))
    whole = Window.partitionBy("carrier", "year")
    return (
        per_origin.withColumn("departures", F.sum("n").over(whole))
        .withColumn("airports", F.count("origin").over(whole))
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .select("carrier", "year", "departures", F.col("origin").alias("hub"),
                F.col("n").alias("hub_departures"),
                share("n", "departures").alias("hub_share"), "airports")
    )


def delay_cube_year_carrier_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and signed arrival delay for every subset of (year, carrier,
    origin), subtotals and grand total included.

    The flights are first aggregated to one row per (year, carrier, origin);
    the cube then expands those rows eight ways, not the flights themselves.
    """
    f = load_current_flights(spark, folder)
    base = f.groupBy("year", F.col("unique_carrier").alias("carrier"), "origin").agg(
        F.count(F.lit(1)).alias("flights"),
        sum_or_zero("arr_delay").alias("total_arr_delay"),
    )
    return base.cube("year", "carrier", "origin").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("flights").cast("bigint").alias("flights"),
        F.sum("total_arr_delay").cast("bigint").alias("total_arr_delay"),
    ).select("level", "year", "carrier", "origin", "flights", "total_arr_delay")


def rolling_on_time_rate_by_carrier(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per carrier and day, the early-arrival rate over the ``days`` calendar
    days ending that day."""
    from aerostat.functions.times import flight_date
    from aerostat.operators.windows import trailing_days

    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    daily = (
        f.select(F.col("unique_carrier").alias("carrier"),
                 flight_date("year", "month", "day_of_month").alias("flight_date"),
                 "arr_delay")
        .where(F.col("flight_date").isNotNull())
        .groupBy("carrier", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("arr_delay") < 0).alias("early"))
    )
    rolled = trailing_days(daily, ["carrier"], "flight_date", days,
                           {"window_flights": "n", "window_on_time": "early"})
    return rolled.select(
        "carrier", "flight_date",
        F.col("window_flights").cast("bigint"), F.col("window_on_time").cast("bigint"),
        share("window_on_time", "window_flights").alias("rate"),
    )


def delay_percentiles_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of arrival delay.

    The p-th percentile is the value at position ``ceil(p * n)``.  Instead of
    sorting a carrier's flights in one task, the delays are counted per
    (carrier, delay value) - a partial aggregate whose size is bounded by the
    number of distinct delay minutes - and the ranks are found on the
    cumulative counts of those few rows.
    """
    from aerostat.operators.quantiles import exact_percentiles

    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    out = exact_percentiles(
        f.select(F.col("unique_carrier").alias("carrier"), "arr_delay"),
        ["carrier"], "arr_delay", {"p50": 50, "p90": 90, "p99": 99},
    )
    return out.select("carrier", "n", "p50", "p90", "p99")


FIRST_REPORT_DAY = 11  # of the month after the flights


def first_and_current(typed: DataFrame) -> DataFrame:
    """Per flight identity its latest version, and the latest of those delivered in time for the month's first report.

    ``last`` and ``first`` hold ``received_at``, ``source_file`` and ``arr_delay``; ``first`` is null for a flight that came later.
    """
    received = utc_date("received_at")
    month = lambda year, month: year.cast("long") * 12 + month
    day_received = month(F.year(received), F.month(received)) * 100 + F.dayofmonth(received)
    in_time = day_received < (month(F.col("year"), F.col("month")) + 1) * 100 + FIRST_REPORT_DAY
    version = F.struct("received_at", "source_file", "arr_delay")
    return typed.groupBy(*FLIGHT_IDENTITY).agg(F.max(version).alias("last"), F.max(F.when(in_time, version)).alias("first"))


def restated_monthly_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures per carrier as first reported, next to those after late deliveries and corrections.

    The first report of a month takes what was delivered before the 11th of the next one.
    """
    dated = typed_flights(flight_records(spark, folder)).where("year is not null and month between 1 and 12")
    first, last = F.col("first.arr_delay"), F.col("last.arr_delay")
    return first_and_current(dated).groupBy(F.col("unique_carrier").alias("carrier"), "year", "month").agg(
        F.count("first").alias("first_flights"), F.count("last").alias("flights"),
        count_where(first < 0).alias("first_early"), count_where(last < 0).alias("early"),
        F.avg(first).alias("first_mean_delay"), F.avg(last).alias("mean_delay"),
        count_where(F.col("first").isNotNull() & ~first.eqNullSafe(last)).alias("corrected_flights"))
