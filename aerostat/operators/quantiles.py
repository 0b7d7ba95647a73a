"""Exact nearest-rank percentiles without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Nearest-rank percentiles of an integer column per group.

    For ``n`` values the p-th percentile is the value at 1-based position
    ``ceil(p * n / 100)`` in ascending order, computed in exact integer
    arithmetic.  Values are first counted per (group, value) with a map-side
    combined aggregate; the window that accumulates the counts then holds one
    row per distinct value of a group, not one per input row, so a group
    holding a third of the data costs no more than any other.

    Returns the group columns, ``n`` and one INT column per entry of
    ``percents`` (output name -> percent).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    ordered = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group_cols)
    cum = counts.withColumn("_cum", F.sum("_c").over(ordered)).withColumn(
        "_n", F.sum("_c").over(whole)
    )
    aggs = [F.max("_n").cast("bigint").alias("n")]
    for name, pct in percents.items():
        rank = F.expr(f"(_n * {int(pct)} + 99) div 100")
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).cast("int").alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)
