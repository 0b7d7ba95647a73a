"""Laws the analyses must obey whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from aerostat.plans import aircraft, airports, quality, time_slots
from aerostat.sources import tables
from support import data_folder

SMALL = "sf0.001"


def test_time_dimensions_share_one_total(spark):
    folder = data_folder("odd")
    dims = time_slots.delay_by_time_dimension(spark, folder)
    slots = time_slots.delay_by_time_slot(spark, folder)
    totals = {r["dimension"]: r["t"] for r in dims.groupBy("dimension").agg(F.sum("total_delay").alias("t")).collect()}
    # Each dimension skips only the lines missing its own bucket, so every
    # dimension holds at least the delay of the lines that have all three.
    full = slots.agg(F.sum("total_delay")).first()[0]
    assert set(totals) == {"month", "day", "hour"}
    assert all(t >= full for t in totals.values())


def test_movements_count_each_flight_twice(spark):
    folder = data_folder(SMALL)
    traffic = airports.airport_traffic(spark, folder).agg(F.sum("movements")).first()[0]
    raw = tables.flight_records(spark, folder)
    lines = raw.where((F.col("year") != "Year") & F.col("year").rlike(r"^-?[0-9]+$")
                      & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    assert traffic == 2 * lines.count()


def test_on_time_counts_agree_between_reports(spark):
    folder = data_folder(SMALL)
    counts = {r["cohort"]: r["on_time_flights"] for r in aircraft.on_time_by_plane_age(spark, folder).collect()}
    rates = aircraft.on_time_rate_by_plane_age(spark, folder).collect()
    assert {r["cohort"]: r["on_time_flights"] for r in rates} == counts
    assert sum(r["rate"] for r in rates) <= 1.0
    assert len({r["total_flights"] for r in rates}) == 1


def test_ingest_splits_every_data_line_once(spark):
    folder = data_folder("odd")
    raw = tables.flight_records(spark, folder)
    data = raw.where(~F.col("year").eqNullSafe("Year")).count()
    typed = quality.ingest_flight_records(spark, folder).count()
    rejected = quality.flight_record_quarantine(spark, folder)
    assert typed + rejected.count() == data
    assert rejected.where(F.col("reason").isNull() | F.col("bad_field").isNull()).count() == 0


def _copy_with(spark, folder, scratch, name, df):
    """A copy of the three tables in ``scratch`` with table ``name`` replaced."""
    for t in ["flight_records", "plane_registry", "airport_list"]:
        src = df if t == name else spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
        src.write.parquet(os.path.join(scratch, f"{t}.parquet"))
    return scratch


def test_repeating_registry_lines_changes_nothing(spark, scratch):
    folder = data_folder(SMALL)
    planes = tables.plane_registry(spark, folder)
    doubled = _copy_with(spark, folder, scratch, "plane_registry", planes.unionByName(planes))
    for query in (aircraft.on_time_by_plane_age, aircraft.on_time_rate_by_plane_age,
                  quality.ingest_plane_registry):
        assert sorted(query(spark, folder).collect()) == sorted(query(spark, doubled).collect())


def test_applying_a_file_twice_changes_nothing(spark, scratch):
    folder = data_folder(SMALL)
    raw = tables.flight_records(spark, folder)
    first_file = raw.select(F.min("source_file")).first()[0]
    again = raw.unionByName(raw.where(F.col("source_file") == first_file))
    copy = _copy_with(spark, folder, scratch, "flight_records", again)
    base = quality.upsert_flight_corrections(spark, folder)
    assert base.exceptAll(quality.upsert_flight_corrections(spark, copy)).count() == 0
    assert base.count() == quality.upsert_flight_corrections(spark, copy).count()


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_folder(SMALL)
    before = sorted(airports.busiest_airports_by_year(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(airports.busiest_airports_by_year(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_ingest_writer_partitions_by_month_and_keeps_quarantine_apart(spark, scratch):
    folder = data_folder(SMALL)
    raw = tables.flight_records(spark, folder)
    table, rejected = os.path.join(scratch, "flights"), os.path.join(scratch, "quarantine")
    quality.write_flight_ingest(raw, table, rejected)
    years = sorted(d for d in os.listdir(table) if d.startswith("year="))
    assert years and all(
        any(m.startswith("month=") for m in os.listdir(os.path.join(table, y))) for y in years
    )
    back = spark.read.parquet(table)
    assert back.count() == quality.ingest_flight_records(spark, folder).count()
    assert spark.read.parquet(rejected).count() == quality.flight_record_quarantine(spark, folder).count()
    with pytest.raises(Exception):
        quality.write_flight_ingest(raw, table, rejected)
