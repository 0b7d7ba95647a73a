"""Approximate answers and samples.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are mergeable partial aggregates: each task builds one per group and only the
sketches are shuffled, so the cost of a hot group does not depend on how hot
it is.  The sample is drawn by hashing each flight's identity, so a task that
is retried after losing an executor picks exactly the same flights.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.functions.times import flight_date
from aerostat.plans.aircraft import real_tail
from aerostat.plans.common import load_current_flights
from aerostat.schemas import FLIGHT_IDENTITY
from aerostat.session import new_folder
from aerostat.sources.sinks import write_table

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_tails_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier and the approximate number of distinct aircraft."""
    f = load_current_flights(spark, folder)
    tail = F.when(real_tail(), F.col("tail_num"))
    return f.groupBy(F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(tail, DISTINCT_RSD).cast("double").alias("approx_tails"),
    )


def approx_delay_quantiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per origin."""
    f = load_current_flights(spark, folder).where(F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return f.groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "origin", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_routes(
    spark: SparkSession, folder: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights.

    Routes are counted in one pass with a map-side combined aggregate; the
    route space is bounded by the airport pairs, so the exact counts cost no
    more than a sketch and the reported counts carry no error.  The total is
    taken over the aggregated routes.
    """
    f = load_current_flights(spark, folder)
    per = f.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("est_flights"))
    total = F.sum("est_flights").over(Window.partitionBy())
    return (
        per.withColumn("_total", total)
        .where(F.col("est_flights") >= F.col("_total") * share)
        .select("origin", "dest", "est_flights")
    )


def hash_fraction(cols: list[str], seed: int) -> F.Column:
    """A value in [0, 1) from a 64-bit hash of ``cols`` and ``seed``."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_flight_sample(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each flight independently with probability ``fraction`` within its
    carrier; a flight is drawn by a hash of its identity, so repeating the
    run (or a lost task) yields the same sample for the same seed."""
    f = load_current_flights(spark, folder)
    return f.where(hash_fraction(FLIGHT_IDENTITY, seed) < fraction).select(
        "year", "month", "day_of_month", F.col("unique_carrier").alias("carrier"),
        "flight_num", "origin", "dest", "arr_delay",
    )


def approx_daily_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per day and the number of distinct routes flown.

    A day has at most a few thousand routes, and a sketch cannot promise 5%
    on a day with a dozen (one register collision is already more), so the
    count is exact: Spark plans it as an aggregate over distinct
    (day, route) pairs, combined map-side, with no per-day collection.
    """
    f = load_current_flights(spark, folder).where(F.col("cancelled") == 0)
    f = f.withColumn("flight_date", flight_date("year", "month", "day_of_month")).where(
        F.col("flight_date").isNotNull()
    )
    return f.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("origin", "dest").cast("double").alias("approx_routes"),
    )


TAIL_SKETCH_BITS = 14  # a standard error below 1%; sketches of few aircraft stay small and nearly exact


def daily_tail_sketches(flights: DataFrame) -> DataFrame:
    """A sketch of the distinct aircraft each carrier flew on each date: ``carrier``, ``flight_date`` and ``tails``."""
    flown = flights.where(real_tail() & (F.col("cancelled") == 0)).withColumn("flight_date", flight_date("year", "month", "day_of_month"))
    return flown.where("flight_date is not null").groupBy(F.col("unique_carrier").alias("carrier"), "flight_date").agg(
        F.hll_sketch_agg("tail_num", TAIL_SKETCH_BITS).alias("tails"))


def aircraft_seen_between(sketches: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Approximate distinct aircraft per carrier from ``first`` to ``last``, both included, from stored daily sketches."""
    span = sketches.where(F.col("flight_date").between(F.lit(first), F.lit(last)))
    return span.groupBy("carrier").agg(F.hll_sketch_estimate(F.hll_union_agg("tails")).cast("double").alias("approx_tails"))


def aircraft_seen_in_period(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Approximate distinct aircraft each carrier flew in the twelve months up to each month.

    Stores the daily sketches in the new folder ``output`` (without it, beside the checkpoints) and answers
    from them; ``aircraft_seen_between`` answers any other span of days from the same folder.
    """
    path = output or new_folder(spark, "tables/daily_tail_sketches")
    write_table(daily_tail_sketches(load_current_flights(spark, folder)), path)
    months = spark.read.parquet(path).groupBy("carrier", F.trunc("flight_date", "month").alias("flown")).agg(F.hll_union_agg("tails").alias("tails"))
    shown = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda later: F.add_months("flown", later))
    periods = months.select("*", F.explode(shown).alias("month")).groupBy("carrier", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("tails")).cast("double").alias("approx_tails"), F.max("flown").alias("last_flown"))
    return periods.where("last_flown = month").select("carrier", F.year("month").alias("year"), F.month("month").alias("month"), "approx_tails")
