"""Flights move between tasks no more often, and no wider, than their jobs need; all lines are made up for the tests."""

import re

from pyspark.sql import functions as F

from aerostat.plans import quality
from aerostat.plans.common import load_current_flights
from aerostat.session import saved
from aerostat.sources.sinks import write_table
from test_alerts_and_streaks import lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _land(spark, scratch):
    lines(spark, [{"file": 1}, {"file": 1}, {"file": 2, "arr_delay": 4}, {"file": 2, "flight_num": 8}]).write.parquet(f"{scratch}/flight_records.parquet")
    return scratch


def test_copies_are_counted_after_one_shuffle(spark, scratch):
    counted = quality.dedupe_flight_lines(spark, _land(spark, scratch))
    assert sorted(r.copies for r in counted.collect()) == [1, 1, 2]
    plan = _plan(quality.dedupe_flight_lines(spark, scratch))
    assert plan.count("Exchange") == 1 and plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]


def test_repeated_flights_are_compared_by_digest(spark, scratch):
    found = quality.duplicate_flight_keys(spark, _land(spark, scratch))
    assert [(r.lines, r.files, r.differs) for r in found.collect()] == [(3, 2, True)]
    moved = re.findall(r"min\(_line#\d+L\)", _plan(quality.duplicate_flight_keys(spark, scratch)))
    assert moved  # a long, not a struct of all fields


def test_saved_rows_come_back_by_column(spark):
    rows = saved(spark.range(3).select("id", F.struct((F.col("id") * 2).alias("twice")).alias("s"), F.lit(None).cast("date").alias("day")))
    assert sorted(tuple(r) for r in rows.select("id", "s.twice", "day").collect()) == [(0, 0, None), (1, 2, None), (2, 4, None)]
    assert "FileScan parquet [id" in _plan(rows.select("id")) and "twice" not in _plan(rows.select("id"))


def test_lines_are_not_sorted_where_they_are_read(spark, scratch):
    limit = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 1000)  # as in a session without the package's settings
    try:
        current = load_current_flights(spark, _land(spark, scratch))
        assert sorted(r.flight_num for r in current.collect()) == [0, 8]
        plan = _plan(load_current_flights(spark, scratch))
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", limit)
    plan = plan.split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_a_large_month_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        for name, count in (("large", 60_000), ("small", 60)):  # read by one task each
            rows = spark.range(0, count, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(2008).alias("year"))
            write_table(rows, f"{scratch}/{name}", ["year"])
    finally:
        spark.conf.unset(size)
    large, small = (spark.read.parquet(f"{scratch}/{name}") for name in ("large", "small"))
    assert large.columns == ["id", "text", "year"] and large.distinct().count() == 60_000
    assert len(large.inputFiles()) > 1 and len(small.inputFiles()) == 1
