"""Extremes with ties, top-k and ranks.

These operators run on aggregated rows (a few per bucket, airport or
carrier), so their windows are small; the heavy lifting happens in the
aggregate that precedes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extremes_with_ties(
    df: DataFrame,
    partition_cols: list[str],
    measure: str,
    label: str = "extreme",
    low: str = "best",
    high: str = "worst",
) -> DataFrame:
    """Every row whose measure equals its group's minimum (``low``) or
    maximum (``high``); a row that is both yields both labels.

    ``min_by`` would keep one row per tie, so the minimum and maximum are
    computed over a window and compared.
    """
    w = Window.partitionBy(*partition_cols)
    m = F.col(measure)
    labels = F.array(
        F.when(m == F.min(m).over(w), F.lit(low)),
        F.when(m == F.max(m).over(w), F.lit(high)),
    )
    return (
        df.where(m.isNotNull())
        .withColumn("_labels", labels)
        .withColumn(label, F.explode(F.filter("_labels", lambda x: x.isNotNull())))
        .drop("_labels")
    )


def argmax_with_ties(df: DataFrame, partition_cols: list[str], measure: str) -> DataFrame:
    """Rows whose measure equals the maximum of their group."""
    w = Window.partitionBy(*partition_cols)
    return (
        df.withColumn("_group_max", F.max(measure).over(w))
        .where(F.col(measure) == F.col("_group_max"))
        .drop("_group_max")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number`` gives each row its own position, so ties are settled by
    the order's later keys and at most ``k`` rows remain.  Spark plans a
    partial group limit before the shuffle, so only k rows per group and
    partition cross the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit()`` becomes a per-partition top-k merged on one node,
    so only ``k`` rows per partition move.  The final numbering runs over
    those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def competition_rank(
    df: DataFrame, order: list[Column], partition_cols: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """``1 + number of rows ordered strictly before``: ties share a rank."""
    w = Window.partitionBy(*(partition_cols or [])).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))


def dense_position(
    df: DataFrame, order: list[Column], partition_cols: list[str], rank_col: str = "rank"
) -> DataFrame:
    """Positions 1, 2, ... without gaps or ties within each partition."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))
