"""Writers for reports and tables."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.text import report_line
from aerostat.session import new_folder

SLICES = 32  # into which the rows of each table partition are dealt before they are written


def report_lines(report: DataFrame) -> DataFrame:
    """Render each report row as one ``value<TAB>value...`` text line."""
    return report.select(report_line(*report.columns).alias("value"))


def write_report(
    report: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False
) -> None:
    """Write a report as text lines to a new folder; fail if it exists.

    Writers stay parallel; ``single_file=True`` gives one file that a person can
    read, for reports of a few rows per group.
    """
    lines = report
    if order_by:
        lines = lines.orderBy(*order_by)
    lines = report_lines(lines)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a Parquet table, partitioned on disk by ``partition_by``.

    Rows are clustered by the partition columns first, so each task writes
    few files.  A task sorts its rows by partition, and adaptive execution cannot
    split those that come from one input split; so a partition's rows are dealt into
    slices, which it merges again where they are small.
    """
    if partition_by:
        part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in partition_by]), F.lit(SLICES)).cast("int")
        df = df.withColumn("_slice", part).hint("rebalance", *partition_by, "_slice").drop("_slice")
    df.write.mode(mode).parquet(path, partitionBy=partition_by)


def writes_report(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an analysis write its report as text lines before it returns the rows.

    The new keyword ``output`` names the folder, which must not exist; without it a
    new one is made beside the checkpoints.  The rows are saved first, so they are
    computed once.
    """

    @functools.wraps(plan)
    def written(spark, folder, *args, output: str | None = None, **options) -> DataFrame:
        path = output or new_folder(spark, f"reports/{plan.__name__}")
        report = plan(spark, folder, *args, **options).checkpoint()
        write_report(report, path, single_file=True)
        return report

    return written


def writes_table(*partition_by: str) -> Callable:
    """Make an ingest write its table to ``output`` (as for reports) and return it as read back."""

    def decorate(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(plan)
        def written(spark, folder, *args, output: str | None = None, **options) -> DataFrame:
            path = output or new_folder(spark, f"tables/{plan.__name__}")
            table = plan(spark, folder, *args, **options)
            write_table(table, path, list(partition_by) or None)
            return spark.read.schema(table.schema).parquet(path).select(*table.columns)

        return written

    return decorate
