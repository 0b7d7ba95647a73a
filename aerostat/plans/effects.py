"""What a carrier adds to delays by itself, apart from where and when it flies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.times import clock_hour
from aerostat.plans.common import load_current_flights


def _solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carrier effects from the shared flights of each pair of carriers."""
    pairs = pd.concat(list(frames))
    if pairs.empty:
        return
    shared = pairs.pivot(index="carrier", columns="other", values="shared").fillna(0.0)
    own = pairs[pairs["carrier"] == pairs["other"]].set_index("carrier").loc[shared.index]
    flights, delay = own["flights"].to_numpy(dtype=float), own["delay"].to_numpy(dtype=float)
    links = shared.to_numpy()
    effects = np.linalg.lstsq(np.diag(flights) - links, delay - own["expected"].to_numpy(), rcond=1e-12)[0]
    group = np.arange(len(links))
    while (lowest := np.where(links > 0, group, len(links)).min(axis=1)).tolist() != group.tolist():
        group = lowest
    total = lambda values: np.bincount(group, values, len(group))[group]
    effects += (total(delay) - total(flights * effects)) / total(flights)
    yield pd.DataFrame({"carrier": shared.index, "flights": own["flights"].to_numpy(), "mean_delay": delay / flights, "own_delay": effects})


def own_delays(flights: DataFrame) -> DataFrame:
    """Least-squares carrier effects on arrival delay beside the effects of (origin, scheduled hour) slots.

    Early arrivals count as no delay.  The slots' effects are eliminated by hand: what remains
    is one equation for each carrier, built from the flights that two carriers have in the same
    slots.  Spark sums these over all slots, and one task solves them; their number depends on
    the carriers alone.  Effects are comparable within a group of carriers that are linked by
    shared slots; in each group their mean over all flights is the group's mean delay.
    """
    slot = ["origin", "hour"]
    cells = flights.where("arr_delay is not null and crs_dep_time >= 0").groupBy(
        F.col("unique_carrier").alias("carrier"), "origin", clock_hour("crs_dep_time").alias("hour")
    ).agg(F.count("*").alias("n"), F.sum(F.greatest(F.col("arr_delay"), F.lit(0)).cast("long")).alias("late"))
    slots = cells.groupBy(*slot).agg(F.sum("n").alias("slot_n"), F.sum("late").alias("slot_late"), F.collect_list(F.struct("carrier", "n")).alias("others"))
    pairs = cells.join(slots, slot).select("carrier", "n", "late", "slot_n", "slot_late", F.explode("others").alias("other"))
    pairs = pairs.groupBy("carrier", F.col("other.carrier").alias("other")).agg(
        F.sum(F.col("n") * F.col("other.n") / F.col("slot_n")).alias("shared"), F.sum("n").alias("flights"), F.sum("late").alias("delay"),
        F.sum(F.col("n") * F.col("slot_late") / F.col("slot_n")).alias("expected"))
    return pairs.repartition(1).mapInPandas(_solve, "carrier string, flights long, mean_delay double, own_delay double")


def carrier_own_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late each carrier is by itself, once the airports and hours it flies from are accounted for."""
    return own_delays(load_current_flights(spark, folder))
