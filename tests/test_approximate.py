"""Approximate answers stay within their stated error of brute-force answers."""

import math

from aerostat.plans import samples
from aerostat.plans.sql_views import FLIGHT_DATE, REAL_TAIL, with_views
from support import data_folder, duck_rows

FOLDER = "sf0.01"


def test_distinct_tails_within_five_percent(spark):
    folder = data_folder(FOLDER)
    got = {r["carrier"]: (r["flights"], r["approx_tails"])
           for r in samples.approx_distinct_tails_by_carrier(spark, folder).collect()}
    _, exact = duck_rows(folder, with_views(
        f"SELECT unique_carrier, count(*), count(DISTINCT CASE WHEN {REAL_TAIL} THEN tail_num END) "
        "FROM flights GROUP BY 1", "flights"))
    assert len(got) == len(exact)
    for carrier, flights, tails in exact:
        n, approx = got[carrier]
        assert n == flights
        assert abs(approx - tails) <= 0.05 * tails


def test_delay_quantiles_within_rank_error(spark):
    folder = data_folder(FOLDER)
    got = {r["origin"]: r for r in samples.approx_delay_quantiles_by_airport(spark, folder).collect()}
    _, exact = duck_rows(folder, with_views(
        "SELECT origin, list(arr_delay ORDER BY arr_delay) FROM flights "
        "WHERE arr_delay IS NOT NULL GROUP BY origin", "flights"))
    assert len(got) == len(exact)
    for origin, values in exact:
        n = len(values)
        row = got[origin]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{origin} {col} {v} not a data value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_routes_bounds(spark):
    folder = data_folder("sf0.001")
    got = {(r["origin"], r["dest"]): r["est_flights"]
           for r in samples.heavy_hitter_routes(spark, folder).collect()}
    _, exact = duck_rows(folder, with_views(
        "SELECT origin, dest, count(*), sum(count(*)) OVER () FROM flights GROUP BY 1, 2", "flights"))
    for origin, dest, n, total in exact:
        if n >= 0.01 * total:
            assert (origin, dest) in got
        if n < 0.009 * total:
            assert (origin, dest) not in got
        if (origin, dest) in got:
            assert abs(got[(origin, dest)] - n) <= 0.001 * total


def test_stratified_sample_size_and_repeatability(spark):
    folder = data_folder(FOLDER)
    sample = samples.stratified_flight_sample(spark, folder)
    rows = sample.collect()
    keys = {(r["year"], r["month"], r["day_of_month"], r["carrier"], r["flight_num"], r["origin"])
            for r in rows}
    assert len(keys) == len(rows)
    per = {}
    for r in rows:
        per[r["carrier"]] = per.get(r["carrier"], 0) + 1
    _, counts = duck_rows(folder, with_views("SELECT unique_carrier, count(*) FROM flights GROUP BY 1",
                                             "flights"))
    for carrier, n in counts:
        k = per.get(carrier, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sorted(rows) == sorted(samples.stratified_flight_sample(spark, folder).collect())
    other = samples.stratified_flight_sample(spark, folder, seed=7).collect()
    assert sorted(other) != sorted(rows)


def test_daily_distinct_routes_within_five_percent(spark):
    folder = data_folder(FOLDER)
    got = {r["flight_date"]: (r["flights"], r["approx_routes"])
           for r in samples.approx_daily_distinct_routes(spark, folder).collect()}
    _, exact = duck_rows(folder, with_views(
        f"SELECT {FLIGHT_DATE} AS d, count(*), count(DISTINCT (origin, dest)) FROM flights "
        f"WHERE cancelled = 0 AND {FLIGHT_DATE} IS NOT NULL GROUP BY 1", "flights"))
    assert len(got) == len(exact)
    for d, flights, routes in exact:
        n, approx = got[d]
        assert n == flights
        assert abs(approx - routes) <= 0.05 * routes
