"""Carrier effects, alike routes and traffic forecasts against plain versions of the same sums."""

import json
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from support import data_folder

from aerostat.plans import similarity
from aerostat.plans.common import load_current_flights
from aerostat.plans.effects import own_delays
from aerostat.plans.forecast import airport_traffic_forecast, forecast_errors, seasonal_forecast
from aerostat.plans.similarity import delay_profiles, most_similar

EFFECT_FIELDS = "unique_carrier string, origin string, crs_dep_time int, arr_delay int"


def solved_flight_by_flight(rows):
    """{carrier: (flights, mean delay, own delay)} with one equation for each flight."""
    rows = [(c, (o, t // 100 % 24), max(d, 0)) for c, o, t, d in rows if d is not None and t is not None and t >= 0]
    carriers, slots = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    table, delay = np.zeros((len(rows), len(carriers) + len(slots))), np.array([float(r[2]) for r in rows])
    group = {name: {name} for name in carriers}
    first = {}
    for n, (carrier, slot, _) in enumerate(rows):
        table[n, carriers.index(carrier)] = table[n, len(carriers) + slots.index(slot)] = 1
        joined = group[carrier] | group[first.setdefault(slot, carrier)]
        group.update(dict.fromkeys(joined, joined))
    effects = dict(zip(carriers, np.linalg.lstsq(table, delay, rcond=None)[0], strict=False))
    found = {}
    for carrier in carriers:
        own = [n for n, r in enumerate(rows) if r[0] == carrier]
        linked = [n for n, r in enumerate(rows) if r[0] in group[carrier]]
        shift = delay[linked].mean() - np.mean([effects[rows[n][0]] for n in linked])
        found[carrier] = (len(own), delay[own].mean(), effects[carrier] + shift)
    return found


def same_effects(found, expected):
    assert {r.carrier for r in found} == set(expected)
    for r in found:
        assert (r.flights, r.mean_delay, r.own_delay) == pytest.approx(expected[r.carrier], abs=1e-6)


def test_a_carrier_is_not_blamed_for_its_airport(spark):
    rows = [("AA", "BAD", 800, 50), ("AA", "BAD", 830, 50), ("BB", "BAD", 810, 60), ("BB", "GOOD", 900, 10), ("AA", "GOOD", 905, 0), ("AA", "BAD", None, 9),
            ("CC", "FAR", 2400, 7), ("CC", "FAR", 30, -20), ("CC", "FAR", -5, 90), ("DD", "GOOD", 900, None)]
    found = own_delays(spark.createDataFrame(rows, "unique_carrier string, origin string, crs_dep_time int, arr_delay int")).collect()
    same_effects(found, solved_flight_by_flight(rows))
    own = {r.carrier: r.own_delay for r in found}
    assert own["BB"] - own["AA"] == pytest.approx(10) and own["CC"] == pytest.approx(3.5)
    assert own_delays(spark.createDataFrame([], EFFECT_FIELDS)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_effects_are_those_of_one_equation_for_each_flight(spark, name):
    flights = load_current_flights(spark, data_folder(name)).select("unique_carrier", "origin", "crs_dep_time", "arr_delay")
    same_effects(own_delays(flights).collect(), solved_flight_by_flight([tuple(r) for r in flights.collect()]))


def plain_profiles(rows):
    """{(origin, dest): profile of length 1} from (origin, dest, scheduled time, delay)."""
    delays = defaultdict(lambda: defaultdict(list))
    for origin, dest, time, delay in rows:
        if time is not None and delay is not None:
            delays[origin, dest][time // 100 % 24].append(delay)
    found = {}
    for route, hours in delays.items():
        means = {hour: np.mean(values) for hour, values in hours.items()}
        profile = np.array([means[h] - np.mean(list(means.values())) if h in means else 0.0 for h in range(24)])
        if len(hours) >= 12 and np.linalg.norm(profile) > 1e-9:
            found[route] = profile / np.linalg.norm(profile)
    return found


def test_profiles_and_neighbours_are_those_of_comparing_all_routes(spark):
    flights = load_current_flights(spark, data_folder("sf0.01")).select("origin", "dest", "crs_dep_time", "dep_delay")
    expected = plain_profiles([tuple(r) for r in flights.collect()])
    profiles = delay_profiles(flights)
    found = {(r.origin, r.dest): r.profile for r in profiles.collect()}
    assert found.keys() == expected.keys() and all(np.allclose(found[route], expected[route]) for route in found)
    check_neighbours(most_similar(profiles).collect(), expected)


def check_neighbours(rows, profiles):
    """Five different others for each route, with their true similarity; at least 90 % of rows near the true fifth."""
    routes = list(profiles)
    alike = np.stack(list(profiles.values())) @ np.stack(list(profiles.values())).T
    np.fill_diagonal(alike, -np.inf)
    place, count = {route: n for n, route in enumerate(routes)}, min(5, len(routes) - 1)
    last = -np.sort(-alike, axis=1)[:, count - 1] if count else []
    pairs = [(place[r.origin, r.dest], place[r.other_origin, r.other_dest], r.similarity) for r in rows]
    assert len({pair[:2] for pair in pairs}) == len(pairs) and Counter(a for a, _, _ in pairs) == ({n: count for n in range(len(routes))} if count else {})
    assert all(abs(alike[a, b] - similarity) < 1e-6 for a, b, similarity in pairs)
    assert sum(similarity >= last[a] - 0.05 for a, _, similarity in pairs) >= 0.9 * len(pairs)


@pytest.mark.parametrize(("routes", "rise"), [(3000, 0.0), (3000, 3.0), (3, 0.0), (1, 0.0), (0, 0.0)])
def test_hashing_finds_the_nearest_of_many_routes(spark, routes, rise):
    """Made-up profiles; with a rise they all point nearly the same way."""
    made = np.random.default_rng(3).normal(size=(routes, 24)) + rise * np.linspace(-1, 1, 24)
    profiles = {(f"o{n}", f"d{n % 7}"): row / np.linalg.norm(row) for n, row in enumerate(made)}
    df = spark.createDataFrame([(*route, profile.tolist()) for route, profile in profiles.items()], "origin string, dest string, profile array<double>")
    rows = most_similar(df, bucket_routes=200).collect()
    if profiles:
        check_neighbours(rows, profiles)
    else:
        assert rows == []


def test_a_steady_airport_keeps_its_level_and_seasons(spark):
    rows = [("AAA", year, month, 100 * month) for year in (2003, 2004) for month in range(1, 13)] + [("NEW", 2004, 6, 12), ("AAA", 2005, 1, 9999)]
    monthly = spark.createDataFrame(rows, "airport string, year int, month int, movements long")
    found = {(r.airport, r.month): r.forecast_movements for r in seasonal_forecast(monthly, 2005, [(0.5, 0.0)]).collect()}
    assert found == pytest.approx({("AAA", m): 100 * m for m in range(1, 13)} | {("NEW", m): 12 * (m == 6) for m in range(1, 13)})
    error = forecast_errors(seasonal_forecast(monthly, 2005, [(0.5, 0.0)]), monthly, 2005).first()
    assert error.forecast_error == pytest.approx(error.repeat_error)


def test_forecast_beats_repeating_the_last_year(spark, scratch):
    folder = data_folder("sf0.01")
    found = {(r.airport, r.month): r.forecast_movements for r in airport_traffic_forecast(spark, folder, report=f"{scratch}/report").collect()}
    moves = Counter()
    for year, month, *ends in load_current_flights(spark, folder).where(F.col("year").between(2003, 2008)).select("year", "month", "origin", "dest").collect():
        moves.update((year, month, airport) for airport in ends)
    assert found.keys() == {(airport, month) for year, _, airport in moves if year < 2008 for month in range(1, 13)}
    error = sum(abs(value - moves[2008, month, airport]) for (airport, month), value in found.items())
    repeat = sum(abs(moves[2007, month, airport] - moves[2008, month, airport]) for airport, month in found)
    assert min(found.values()) >= 0 and error <= 0.9 * repeat
    report = json.loads("".join(part.read_text() for part in Path(scratch, "report").glob("*.json")))
    assert (report["forecast_error"], report["repeat_error"]) == pytest.approx((error, repeat))


def test_a_large_bucket_is_compared_in_little_memory():
    profiles = np.random.default_rng(3).normal(size=(12_000, 24))
    bucket = pd.DataFrame({"origin": "A", "dest": np.arange(len(profiles)).astype(str), "profile": list(profiles)})
    tracemalloc.start()
    try:
        found = similarity._nearest(bucket, 5)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 5 * len(profiles) and most < 150 * 2**20
