"""The physical plans have the shape the analyses are designed for.

``__wrapped__`` is an analysis before it writes and saves its report.
"""

from aerostat.plans import aircraft, airports, carriers, time_slots
from support import data_folder

FOLDER = "sf0.001"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_needed_columns(spark):
    df = airports.busiest_airports_by_year.__wrapped__(spark, data_folder(FOLDER))
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "year" in schema and "origin" in schema and "dest" in schema
    assert "arr_delay" not in schema and "tail_num" not in schema


def test_header_filter_reaches_the_scan(spark):
    plan = plan_text(carriers.carrier_delay_stats(spark, data_folder(FOLDER)))
    assert "PushedFilters" in plan and "year" in plan


def test_registry_is_broadcast_and_flights_aggregated_before_the_join(spark):
    df = aircraft.on_time_by_plane_age.__wrapped__(spark, data_folder(FOLDER))
    df.collect()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("HashAggregate") >= 2


def test_current_flights_move_only_the_columns_of_a_query(spark):
    plan = plan_text(carriers.carrier_monthly_scorecard(spark, data_folder(FOLDER)))
    assert "RoundRobin" not in plan
    window = plan[plan.index("Window ") :]
    moved = next(line for line in window[window.index("Exchange") :].splitlines() if "Project [" in line)
    assert "received_at" in moved and "arr_delay" in moved
    assert "taxi_out" not in moved and "distance" not in moved


def test_time_dimensions_use_grouping_sets_over_slots(spark):
    plan = plan_text(time_slots.delay_by_time_dimension(spark, data_folder(FOLDER)))
    assert "Expand" in plan


def test_no_python_evaluation_in_any_plan(spark):
    import importlib
    import inspect

    folder = data_folder(FOLDER)
    for name in ["time_slots", "carriers", "aircraft", "airports", "routes", "quality",
                 "sequences", "samples"]:
        module = importlib.import_module(f"aerostat.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] != ["spark", "folder"]:
                continue
            plan = plan_text(fn(spark, folder))
            for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                         "MapInPandas"):
                assert node not in plan, f"{fname} evaluates Python ({node})"
