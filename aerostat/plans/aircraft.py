"""Aircraft: punctuality by age, fleet profiles, utilisation and rotations.

Flights are aggregated to one row per (tail, year) - or per (tail, carrier,
year) - before they meet the registry, so the join sees thousands of rows,
not billions, and the registry (a bounded dimension) is broadcast after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.sources.sinks import writes_report
from aerostat.functions.classify import OLD_AIRCRAFT_YEARS, age_cohort, plane_age, punctuality
from aerostat.functions.delays import count_where, share
from aerostat.functions.times import flight_date
from aerostat.plans.common import (
    load_current_flights,
    load_lines,
    load_plane_manufacturers,
    load_plane_years,
)
from aerostat.schemas import FLIGHT_MISSING


def has_tail(tail: str = "tail_num") -> Column:
    """A delivered tail number that names an aircraft: not NULL and not ``NA``.

    An empty tail still counts; it simply matches no registration.
    """
    return F.col(tail).isNotNull() & (F.col(tail) != FLIGHT_MISSING)


def real_tail(tail: str = "tail_num") -> Column:
    """A tail that identifies one aircraft: not NULL, empty or ``0``."""
    return F.col(tail).isNotNull() & ~F.col(tail).isin("", "0")


def tail_year_counts(lines: DataFrame) -> DataFrame:
    """Per (tail_num, year): flights with a known delay and early arrivals."""
    return (
        lines.where(F.col("arr_delay").isNotNull() & has_tail())
        .groupBy("tail_num", "year")
        .agg(
            F.count(F.lit(1)).alias("eligible"),
            count_where(punctuality("arr_delay") == "on_time").alias("early"),
        )
    )


def on_time_by_tail_year(spark: SparkSession, folder: str) -> DataFrame:
    """Early arrivals per aircraft registration and flight year."""
    counts = tail_year_counts(load_lines(spark, folder))
    return counts.where((F.col("early") > 0) & F.col("year").isNotNull()).select(
        "tail_num", "year", F.col("early").alias("on_time_flights")
    )


def eligible_flight_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with a known arrival delay and a tail number (``NA`` excluded;
    empty and unregistered tails count): the on-time rates' denominator."""
    lines = load_lines(spark, folder)
    return lines.agg(
        count_where(F.col("arr_delay").isNotNull() & has_tail()).alias("total_flights")
    )


def _cohort_rows(totals: DataFrame, cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn one totals row into the ``old`` and ``new`` rows.

    ``cols`` maps an output column to its (old, new) source columns.
    """
    rows = F.array(
        *[
            F.struct(F.lit(cohort).alias("cohort"),
                     *[F.col(pair[i]).alias(name) for name, pair in cols.items()])
            for i, cohort in enumerate(["old", "new"])
        ]
    )
    return totals.select(F.inline(rows))


@writes_report
def on_time_by_plane_age(
    spark: SparkSession, folder: str, threshold: int = OLD_AIRCRAFT_YEARS
) -> DataFrame:
    """Early arrivals flown by aircraft older than ``threshold`` years and by
    the others.  Unregistered aircraft drop out; always two rows."""
    counts = tail_year_counts(load_lines(spark, folder)).where(F.col("early") > 0)
    joined = counts.join(load_plane_years(spark, folder), "tail_num", "inner")
    cohort = age_cohort(plane_age("year", "manufacture_year"), threshold)
    totals = joined.agg(
        F.coalesce(F.sum(F.when(cohort == "old", F.col("early"))), F.lit(0)).alias("old"),
        F.coalesce(F.sum(F.when(cohort == "new", F.col("early"))), F.lit(0)).alias("new"),
    )
    out = _cohort_rows(totals, {"on_time_flights": ("old", "new")})
    return out.select("cohort", F.col("on_time_flights").cast("bigint"))


@writes_report
def on_time_rate_by_plane_age(
    spark: SparkSession, folder: str, threshold: int = OLD_AIRCRAFT_YEARS,
    denominator: str = "shared",
) -> DataFrame:
    """Early arrivals of old and new aircraft, each divided by one shared
    total of all flights with a known delay and a tail number.

    One flight scan feeds both the numerators and the denominator: the
    per-(tail, year) counts are left-joined to the registry, so unregistered
    tails still add to the total.  ``denominator="cohort"`` divides by each
    cohort's own flights instead (see ``on_time_rate_within_cohort``).
    """
    if denominator == "cohort":
        return on_time_rate_within_cohort(spark, folder, threshold)
    if denominator != "shared":
        raise ValueError(f"unknown denominator {denominator!r}")
    counts = tail_year_counts(load_lines(spark, folder))
    joined = counts.join(load_plane_years(spark, folder), "tail_num", "left")
    cohort = age_cohort(plane_age("year", "manufacture_year"), threshold)
    totals = joined.agg(
        F.coalesce(F.sum(F.when(cohort == "old", F.col("early"))), F.lit(0)).alias("old"),
        F.coalesce(F.sum(F.when(cohort == "new", F.col("early"))), F.lit(0)).alias("new"),
        F.coalesce(F.sum("eligible"), F.lit(0)).alias("total"),
    )
    out = _cohort_rows(totals, {"on_time_flights": ("old", "new"), "total_flights": ("total", "total")})
    return out.select(
        "cohort",
        F.col("on_time_flights").cast("bigint"),
        F.col("total_flights").cast("bigint"),
        share("on_time_flights", "total_flights").alias("rate"),
    )


def on_time_rate_within_cohort(
    spark: SparkSession, folder: str, threshold: int = OLD_AIRCRAFT_YEARS
) -> DataFrame:
    """Share of early arrivals among each age cohort's own flights."""
    lines = load_lines(spark, folder).where(F.col("arr_delay").isNotNull())
    counts = lines.groupBy("tail_num", "year").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("arr_delay") < 0).alias("early")
    )
    joined = counts.join(load_plane_years(spark, folder), "tail_num", "inner")
    cohort = age_cohort(plane_age("year", "manufacture_year"), threshold)
    totals = joined.agg(
        *[
            F.coalesce(F.sum(F.when(cohort == c, F.col(src))), F.lit(0)).alias(f"{c}_{src}")
            for c in ("old", "new")
            for src in ("n", "early")
        ]
    )
    out = _cohort_rows(totals, {"on_time_flights": ("old_early", "new_early"),
                                "cohort_flights": ("old_n", "new_n")})
    return out.select(
        "cohort",
        F.col("on_time_flights").cast("bigint"),
        F.col("cohort_flights").cast("bigint"),
        share("on_time_flights", "cohort_flights").alias("rate"),
    )


def plane_age_classification(
    spark: SparkSession, folder: str, threshold: int = OLD_AIRCRAFT_YEARS
) -> DataFrame:
    """Each registered aircraft and flight year flown: its age and cohort."""
    pairs = (
        load_lines(spark, folder)
        .where(F.col("year").isNotNull() & F.col("tail_num").isNotNull())
        .select("tail_num", "year")
        .distinct()
    )
    joined = pairs.join(load_plane_years(spark, folder), "tail_num", "inner")
    age = plane_age("year", "manufacture_year")
    return joined.select(
        "tail_num", "year", "manufacture_year", age.alias("age"),
        age_cohort(age, threshold).alias("cohort"),
    )


def plane_age_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival performance by aircraft age at the time of flight."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    per = f.groupBy("tail_num", "year").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("arr_delay") < 0).alias("early"),
        F.sum(F.col("arr_delay").cast("bigint")).alias("delay_sum"),
    )
    joined = per.join(load_plane_years(spark, folder), "tail_num", "inner")
    return (
        joined.groupBy(plane_age("year", "manufacture_year").alias("age"))
        .agg(F.sum("n").alias("flights"), F.sum("early").alias("on_time"),
             F.sum("delay_sum").alias("_delay_sum"))
        .select(
            "age", F.col("flights").cast("bigint"), F.col("on_time").cast("bigint"),
            share("on_time", "flights").alias("on_time_rate"),
            share("_delay_sum", "flights").alias("mean_arr_delay"),
        )
    )


def fleet_age_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and year: registered aircraft flown and their mean age,
    each aircraft weighing once however often it flew."""
    f = load_current_flights(spark, folder)
    tails = f.select(F.col("unique_carrier").alias("carrier"), "year", "tail_num").distinct()
    joined = tails.join(load_plane_years(spark, folder), "tail_num", "inner")
    return joined.groupBy("carrier", "year").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.avg(plane_age("year", "manufacture_year")).alias("mean_age"),
    )


def manufacturer_on_time_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Early-arrival rate of flights per aircraft manufacturer."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    per_tail = f.groupBy("tail_num").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("arr_delay") < 0).alias("early")
    )
    joined = per_tail.join(load_plane_manufacturers(spark, folder), "tail_num", "inner")
    return (
        joined.groupBy("manufacturer")
        .agg(F.sum("n").cast("bigint").alias("flights"),
             F.sum("early").cast("bigint").alias("on_time"))
        .withColumn("on_time_rate", share("on_time", "flights"))
    )


def tail_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and year: flights, miles, airborne minutes and the number
    of distinct airports served (origin or destination)."""
    f = load_current_flights(spark, folder).where(real_tail() & (F.col("cancelled") == 0))
    served = F.array_union(F.collect_set("origin"), F.collect_set("dest"))  # no longer than the airport list
    return f.groupBy("tail_num", "year").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("distance").cast("bigint")).alias("miles"),
        F.coalesce(F.sum(F.col("air_time").cast("bigint")), F.lit(0)).alias("air_minutes"),
        F.size(served).cast("bigint").alias("airports"),
    )


def unknown_tail_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: flights whose tail is missing, unregistered or registered."""
    f = load_current_flights(spark, folder)
    per_tail = f.groupBy(F.col("unique_carrier").alias("carrier"), "tail_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    planes = load_plane_years(spark, folder).select(
        "tail_num", F.lit(True).alias("_registered")
    )
    joined = per_tail.join(planes, "tail_num", "left")
    missing = F.col("tail_num").isNull() | F.col("tail_num").isin("", "0")
    return joined.groupBy("carrier").agg(
        F.sum("n").cast("bigint").alias("flights"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_tail"),
        F.coalesce(F.sum(F.when(~missing & F.col("_registered").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("unregistered"),
        F.coalesce(F.sum(F.when(~missing & F.col("_registered"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("registered"),
    )


def first_last_flight_by_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft: first and last flight date, flights and carriers."""
    f = load_current_flights(spark, folder).where(real_tail())
    dated = f.withColumn("flight_date", flight_date("year", "month", "day_of_month"))
    return dated.groupBy("tail_num").agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("unique_carrier").alias("carriers"),
    )
