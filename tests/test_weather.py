"""Weather events equal those found by comparing every pair of hit days."""

import re
from collections import defaultdict
from datetime import date
from math import asin, cos, radians, sin, sqrt

import pytest
from support import data_folder

from aerostat.plans.common import load_current_flights
from aerostat.plans.weather import nearby_airports, weather_disruption_events, weather_events
from aerostat.sources.tables import airport_list


def kilometres(a, b):
    (lat, long), (other_lat, other_long) = [tuple(map(radians, position)) for position in (a, b)]
    return 2 * 6371 * asin(sqrt(sin((lat - other_lat) / 2) ** 2 + cos(lat) * cos(other_lat) * sin((long - other_long) / 2) ** 2))


def test_airports_are_near_across_the_date_line_and_the_pole(spark):
    places = {"A": (10.0, 179.9), "B": (10.0, -179.9), "C": (89.5, 0.0), "D": (89.5, 180.0), "E": (10.0, 178.0), "F": (10.0, 179.9)}  # made up
    rows = spark.createDataFrame([(name, *place) for name, place in places.items()], "airport string, lat double, long double")
    expected = {(a, b) for a in places for b in places if a != b and kilometres(places[a], places[b]) <= 200}
    found = [tuple(r) for r in nearby_airports(rows).collect()]
    assert set(found) == expected and len(found) == len(expected) and ("A", "B") in expected and ("C", "D") in expected


def test_events_spread_over_near_airports_and_following_days(spark):
    rows = [("A", 1, 2, 10), ("B", 2, 0, 5), ("B", 3, 1, 0), ("A", 4, 0, 7), ("C", 2, 1, 1), ("A", 6, 1, 0)]  # made up; A and B are near each other
    days = spark.createDataFrame([(code, date(2005, 1, day), *cost) for code, day, *cost in rows],
                                 "airport string, flight_date date, cancelled_flights long, weather_minutes long")
    nearby = spark.createDataFrame([("A", "B"), ("B", "A")], "airport string, other string")
    day = lambda n: date(2005, 1, n)
    assert {tuple(r) for r in weather_events(days, nearby).collect()} == {
        (day(1), "A", day(4), 2, 4, 3, 22), (day(2), "C", day(2), 1, 1, 1, 1), (day(6), "A", day(6), 1, 1, 1, 0)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_events_are_those_of_comparing_all_days(spark, name):
    folder, plain = data_folder(name), re.compile(r"-?[0-9]+(\.[0-9]+)?")
    places = {}
    for r in airport_list(spark, folder).collect():
        if plain.fullmatch(r["lat"] or "") and plain.fullmatch(r["long"] or ""):
            place = float(r["lat"]), float(r["long"])
            places[r["iata"]] = min(place, places.get(r["iata"], place))
    days = defaultdict(lambda: [0, 0, 0, 0])
    for r in load_current_flights(spark, folder).select("year", "month", "day_of_month", "origin", "cancellation_code", "weather_delay").collect():
        try:
            day = days[date(r.year, r.month, r.day_of_month), r.origin]
        except (TypeError, ValueError):
            continue
        minutes, cancelled = max(r.weather_delay or 0, 0), r.cancellation_code == "B"
        for at, more in enumerate((1, cancelled or minutes > 0, cancelled, minutes)):
            day[at] += more
    left = {key: day for key, day in days.items() if day[1] and day[1] * 10 >= day[0]}
    near = lambda a, b: a == b or (a in places and b in places and kilometres(places[a], places[b]) <= 200)
    expected = set()
    while left:
        first = min(left)
        event, reached = {first: left.pop(first)}, [first]
        while reached:
            day, airport = reached.pop()
            for other in [k for k in left if abs((k[0] - day).days) <= 1 and near(airport, k[1])]:
                event[other] = left.pop(other)
                reached.append(other)
        costs = list(event.values())
        expected.add((*first, max(event)[0], len({airport for _, airport in event}), len(event), sum(c[2] for c in costs), sum(c[3] for c in costs)))
    assert {tuple(r) for r in weather_disruption_events(spark, folder).collect()} == expected
    assert expected
