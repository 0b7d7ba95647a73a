"""Routes whose delays take a similar course over the day.

A route's profile holds its mean departure delay for each of the 24 hours.  Comparing
every pair of profiles would take work that grows with the square of the routes, so
profiles are put into hash tables by the side of random planes on which they lie:
similar profiles share a bucket in some table, and only those within a bucket are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.functions.times import clock_hour
from aerostat.plans.common import load_current_flights
from aerostat.session import checkpointed

HOURS = 24
LEAST_HOURS = 12
NEIGHBOURS = 5
TABLES = 24
BUCKET_ROUTES = 512  # average size of a bucket
PAIRS_AT_ONCE = 2**22  # of a bucket compared in one step, which bounds the memory of a large one
ROUTE = ["origin", "dest"]


def delay_profiles(flights: DataFrame) -> DataFrame:
    """``profile`` per ``origin`` and ``dest``: mean departure delay per scheduled hour, less their plain mean, at length 1.

    Hours without a known delay are 0.  Routes with known delays in fewer than 12 hours, or
    with the same mean in every hour, have no course over the day and are left out.
    """
    hour = F.pmod(clock_hour("crs_dep_time"), F.lit(HOURS)).alias("hour")
    hourly = flights.where("dep_delay is not null and crs_dep_time is not null").groupBy(*ROUTE, hour).agg(F.avg("dep_delay").alias("delay"))
    routes = hourly.groupBy(*ROUTE).agg(F.map_from_entries(F.collect_list(F.struct("hour", "delay"))).alias("delays"), F.avg("delay").alias("usual"))
    course = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(F.try_element_at("delays", h) - F.col("usual"), F.lit(0.0)))
    length = F.sqrt(F.aggregate("profile", F.lit(0.0), lambda total, x: total + x * x))
    return (
        routes.where(F.size("delays") >= LEAST_HOURS).select(*ROUTE, course.alias("profile")).withColumn("length", length)
        .where("length > 1e-9").select(*ROUTE, F.transform("profile", lambda x: x / F.col("length")).alias("profile"))
    )


def _bucketed(planes: np.ndarray, centre: np.ndarray, along: np.ndarray, cuts: list[float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Copies each profile into its bucket of every table; table 0 cuts along one direction into even slices."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            profiles = np.stack(frame["profile"]) if len(frame) else np.zeros((0, HOURS))
            sides = np.einsum("nh,tbh->tnb", profiles - centre, planes) > 0
            codes = sides @ (1 << np.arange(planes.shape[1]))
            yield frame.assign(table_no=0, bucket=np.searchsorted(cuts, profiles @ along))
            for number, bucket in enumerate(codes, 1):
                yield frame.assign(table_no=number, bucket=bucket)
    return run


def _nearest(bucket: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` most similar others of each route in the bucket."""
    profiles, found = np.stack(bucket["profile"]), []
    count = min(count, len(bucket) - 1)
    step = max(1, PAIRS_AT_ONCE // len(bucket))
    for first in range(0, len(bucket), step):
        alike = profiles[first : first + step] @ profiles.T
        own = np.arange(len(alike))
        alike[own, first + own] = -np.inf
        others = np.argpartition(-alike, count - 1, axis=1)[:, :count] if count else np.zeros((len(alike), 0), dtype=int)
        rows = np.repeat(own, count)
        found.append((first + rows, others.ravel(), alike[rows, others.ravel()]))
    rows, others, similarity = (np.concatenate(part) for part in zip(*found, strict=True))
    origin, dest = bucket["origin"].to_numpy(), bucket["dest"].to_numpy()
    return pd.DataFrame({"origin": origin[rows], "dest": dest[rows], "other_origin": origin[others], "other_dest": dest[others], "similarity": similarity})


def most_similar(profiles: DataFrame, count: int = NEIGHBOURS, bucket_routes: int = BUCKET_ROUTES) -> DataFrame:
    """For each route the ``count`` others with the highest cosine of their profiles, nearly always the true ones.

    Up to ``bucket_routes`` routes are all compared with each other.  Beyond that, the number of
    planes grows with the logarithm of the routes, so buckets keep their size.
    """
    profiles = checkpointed(profiles)
    means = profiles.agg(F.count("*"), *(F.avg(F.col("profile")[hour]) for hour in range(HOURS))).first()
    total = means[0]
    bits = max(0, int(np.ceil(np.log2(max(total, 1) / bucket_routes))))
    slices = 2**bits
    # Across all hours, since most routes share the value 0 in an hour without flights, and no cut would part them.
    along = np.random.default_rng(5).normal(size=HOURS)
    place = sum((F.col("profile")[hour] * float(weight) for hour, weight in enumerate(along)), F.lit(0.0))
    cuts = profiles.select(place.alias("x")).approxQuantile("x", [n / slices for n in range(1, slices)], 0.1 / slices) if bits else []
    planes = np.random.default_rng(11).normal(size=(TABLES if bits else 0, bits, HOURS))
    centre = np.array([mean or 0.0 for mean in means[1:]])  # profiles that all rise over the day still fall on both sides
    copies = profiles.mapInPandas(_bucketed(planes, centre, along, sorted(cuts)), "origin string, dest string, profile array<double>, table_no int, bucket long")
    pairs = copies.groupBy("table_no", "bucket").applyInPandas(
        lambda bucket: _nearest(bucket, count), "origin string, dest string, other_origin string, other_dest string, similarity double")
    other = ["other_origin", "other_dest"]
    pairs = pairs.groupBy(*ROUTE, *other).agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy(*ROUTE).orderBy(F.desc("similarity"), *other)
    return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).drop("place")


def routes_with_similar_delays(spark: SparkSession, folder: str) -> DataFrame:
    """For each route the five others whose delays follow the most similar course over the day."""
    return most_similar(delay_profiles(load_current_flights(spark, folder)))
