"""Network cores, rotations, shifts of delay and aircraft seen: worked out by hand, and against plain searches."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from support import data_folder

from aerostat.operators.graph import core_depths
from aerostat.plans.airports import level_shifts
from aerostat.plans.carriers import first_and_current
from aerostat.plans.common import load_current_flights
from aerostat.plans.network import core_airports
from aerostat.plans.rotations import common_rotations, repeated_rotations
from aerostat.plans.samples import aircraft_seen_between, aircraft_seen_in_period
from test_rotations import flights, legs_by_tail


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def current(request, spark):
    folder = data_folder(request.param)
    return folder, load_current_flights(spark, folder).collect()


def flight_day(r):
    try:
        return date(r.year, r.month, r.day_of_month)
    except (TypeError, ValueError):
        return None


def test_depth_needs_neighbours_that_are_deep_themselves(spark):
    square = [("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D")]
    tail = [("D", "E"), ("E", "F"), ("F", "G"), ("G", "E"), *(("A", f"leaf {n}") for n in range(9))]
    found = {r.node: (r.neighbours, r.depth) for r in core_depths(spark.createDataFrame(square + tail, "src string, dst string")).collect()}
    assert found["A"] == (12, 3) and found["D"] == (4, 3) and found["E"] == (3, 2) and found["G"] == (2, 2) and found["leaf 0"] == (1, 1)


def test_depths_are_those_of_peeling_one_airport_at_a_time(spark, current):
    folder, rows = current
    pairs = defaultdict(int)
    for r in rows:
        if r.origin != r.dest:
            pairs[frozenset((r.origin, r.dest))] += 1
    near = {code: set() for r in rows for code in (r.origin, r.dest)}
    for a, b in (pair for pair, n in pairs.items() if n * len(pairs) >= sum(pairs.values())):
        near[a].add(b)
        near[b].add(a)
    neighbours = {airport: len(others) for airport, others in near.items()}
    depth, expected = 0, set()
    while near:
        airport = min(near, key=lambda code: len(near[code]))
        others = near.pop(airport)
        depth = max(depth, len(others))
        for other in others:
            near[other].discard(airport)
        expected.add((airport, neighbours[airport], depth))
    assert {tuple(r) for r in core_airports(spark, folder).collect()} == expected
    assert max(depth for _, _, depth in expected) > 1


def test_rotations_repeat_on_different_aircraft_days(spark):
    legs = lambda day, tail, *codes: [(day, 600 + 100 * n, 650, 50, 0, 0, n, tail, *pair) for n, pair in enumerate(zip(codes, codes[1:], strict=False))]
    rows = legs(1, "N1", "A", "B", "A", "B", "A") + legs(2, "N1", "A", "B", "A", "C") + legs(2, "N2", "B", "A", "C") + [(3, 600, 650, 50, 0, 0, 1, "N2", "A", "B"),
                                                                                                                    (3, 700, 750, 50, 0, 0, 2, "N2", "C", "A")]
    found = {("".join(r.airports), r.legs, r.aircraft_days) for r in repeated_rotations(flights(spark, rows)).collect()}
    assert found == {("ABA", 2, 2), ("BAC", 2, 2)}
    assert repeated_rotations(flights(spark, rows[:1])).count() == 0


def test_rotations_are_those_of_listing_every_part_of_a_day(spark, current):
    folder, rows = current
    days, flown = defaultdict(list), defaultdict(set)
    for tail, legs in legs_by_tail([r for r in rows if r.diverted == 0]).items():
        for day, r in legs:
            days[tail, day].append(r)
    for key, legs in days.items():
        for start in range(len(legs)):
            airports = (legs[start].origin, legs[start].dest)
            for leg in legs[start + 1:]:
                if leg.origin != airports[-1]:
                    break
                airports += (leg.dest,)
                flown[airports].add(key)
    expected = {(airports, len(airports) - 1, len(keys)) for airports, keys in flown.items() if len(keys) >= 2}
    assert {(tuple(r.airports), r.legs, r.aircraft_days) for r in common_rotations(spark, folder).collect()} == expected


def test_a_shift_is_found_on_its_day_and_once(spark):
    start = date(2005, 1, 1)
    means = [10.0 + n % 3 for n in range(60)] + [30.0 + n % 3 for n in range(60)]  # made up: the level moves after 60 days
    rows = [("AAA", start + timedelta(days=2 * n), mean) for n, mean in enumerate(means)] + [("BBB", start + timedelta(days=n), 5.0) for n in range(120)]
    found = level_shifts(spark.createDataFrame(rows, "origin string, flight_date date, day_mean double"), least_shift=1.0).collect()
    assert [(r.origin, r.level_before, r.level_after, r.shift) for r in found] == [("AAA", 11.0, 31.0, 20.0)]
    assert found[0].flight_date <= start + timedelta(days=120)


def test_first_reports_hold_what_came_before_the_eleventh(spark):
    rows = [(12, datetime(2006, 1, 10, 23, 59), "a", 5), (12, datetime(2006, 1, 11), "b", 7), (11, datetime(2006, 1, 2), "a", 1)]  # made up
    typed = spark.createDataFrame([(2005, month, 1, "AA", 1, "AAA", *rest) for month, *rest in rows],
                                  "year int, month int, day_of_month int, unique_carrier string, flight_num int, origin string, "
                                  "received_at timestamp, source_file string, arr_delay int")
    found = {r.month: (r.first and r.first.arr_delay, r.last.arr_delay) for r in first_and_current(typed).collect()}
    assert found == {12: (5, 7), 11: (None, 1)}


def test_sketches_count_aircraft_of_any_span(spark, current, scratch):
    folder, rows = current
    seen = defaultdict(set)
    for r in rows:
        if r.cancelled == 0 and r.tail_num not in (None, "", "0") and (day := flight_day(r)):
            seen[r.unique_carrier, day].add(r.tail_num)
    by_month = defaultdict(set)
    for (carrier, day), tails in seen.items():
        by_month[carrier, day.year * 12 + day.month] |= tails
    near = lambda found, exact: abs(found - exact) <= max(1, 0.05 * exact)
    found = aircraft_seen_in_period(spark, folder, output=f"{scratch}/sketches").collect()
    assert {(r.carrier, r.year, r.month) for r in found} == {(carrier, day.year, day.month) for carrier, day in seen}
    for r in found:
        month = r.year * 12 + r.month
        exact = set().union(*(by_month.get((r.carrier, month - back), set()) for back in range(12)))
        assert near(r.approx_tails, len(exact))
    first, last = date(2004, 2, 10), date(2005, 9, 3)
    for r in aircraft_seen_between(spark.read.parquet(f"{scratch}/sketches"), first, last).collect():
        assert near(r.approx_tails, len(set().union(*(tails for (carrier, day), tails in seen.items() if carrier == r.carrier and first <= day <= last))))
