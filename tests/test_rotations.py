"""Chains of legs, stays and connections: worked out by hand, and against plain searches over the smallest data set."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from support import data_folder

from aerostat.operators.graph import earliest_arrivals
from aerostat.plans.airports import last_weather_event_before_departure
from aerostat.plans.common import load_current_flights
from aerostat.plans.network import earliest_arrival_connections, same_day_legs
from aerostat.plans.rotations import delay_root_legs, delay_roots, ground_stays, most_at_once, peak_aircraft_on_ground

FIELDS = ["year", "month", "day_of_month", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "dep_delay", "arr_delay", "flight_num", "unique_carrier",
          "tail_num", "origin", "dest", "cancelled", "diverted"]
SCHEMA = ", ".join(f"{f} {'string' if f in ('unique_carrier', 'tail_num', 'origin', 'dest') else 'int'}" for f in FIELDS)


def flights(spark, rows):
    """(day of January 2005, dep, arr, elapsed, dep_delay, arr_delay, flight, tail, origin, dest) for flights made up for the test."""
    return spark.createDataFrame([(2005, 1, *r[:7], "AA", *r[7:], 0, 0) for r in rows], SCHEMA)


DELAYED = [
    (1, 600, 700, 60, 0, 20, 1, "N1", "AAA", "BBB"),  # arrives late: the root
    (1, 800, 900, 60, 18, 30, 2, "N1", "BBB", "CCC"),
    (1, 2330, 130, 120, 25, 40, 3, "N1", "CCC", "DDD"),
    (2, 600, 700, 60, 15, 5, 4, "N1", "DDD", "AAA"),  # late because of the night before
    (2, 800, 900, 60, 50, 50, 5, "N1", "AAA", "BBB"),  # the leg before arrived in time: its own root
    (4, 800, 900, 60, 50, 50, 6, "N1", "BBB", "CCC"),  # two days later: its own root
    (4, 1000, 1100, 60, 50, None, 7, "N1", "XXX", "CCC"),  # leaves from elsewhere
    (4, 1000, 1100, 60, None, 50, 8, "N2", "CCC", "XXX"),  # a missing delay isn't late
]


def test_delays_lead_back_to_their_first_leg(spark):
    found = {r.flight_num: (r.root_date.day, r.root_flight_num, r.root_origin, r.legs_back) for r in delay_roots(flights(spark, DELAYED)).collect()}
    assert found == {2: (1, 1, "AAA", 1), 3: (1, 1, "AAA", 2), 4: (1, 1, "AAA", 3), 5: (2, 5, "AAA", 0), 6: (4, 6, "BBB", 0), 7: (4, 7, "XXX", 0)}


def test_stays_are_counted_on_every_day_they_last(spark):
    rows = [
        (1, 600, 700, 60, 0, 10, 1, "N1", "AAA", "BBB"), (1, 900, 1000, 60, 5, 0, 2, "N1", "BBB", "AAA"),  # in BBB 07:10 to 09:05
        (1, 600, 800, 120, 0, 0, 3, "N2", "AAA", "BBB"), (4, 1200, 1300, 60, 0, 0, 4, "N2", "BBB", "AAA"),  # in BBB from 08:00 for three days
        (1, 600, 905, 180, 0, 0, 5, "N3", "AAA", "BBB"), (1, 1000, 1100, 60, None, 0, 6, "N3", "BBB", "AAA"),  # its end is unknown
        (1, 2300, 2400, 60, 0, 0, 7, "N4", "AAA", "CCC"), (2, 5, 100, 55, 0, 0, 8, "N4", "CCC", "AAA"),  # in CCC 00:00 to 00:05 the next day
    ]
    found = sorted(tuple(r) for r in most_at_once(ground_stays(flights(spark, rows))).collect())
    day = lambda n: date(2005, 1, n)
    assert found == [("BBB", day(1), 2, datetime(2005, 1, 1, 8, 0)), *(("BBB", day(n), 1, datetime(2005, 1, n)) for n in (2, 3, 4)),
                     ("CCC", day(2), 1, datetime(2005, 1, 2))]


def test_connections_keep_time_to_change_and_count_the_fewest_legs(spark):
    rows = [("H", "A", 600, 660), ("A", "B", 689, 700), ("A", "B", 690, 750), ("A", "C", 700, 720), ("C", "B", 749, 749), ("H", "B", 600, 750),
            ("B", "D", 780, 800), ("D", "E", 100, 200), ("B", "H", 800, 900), ("Z", "Y", 1, 2)]
    legs = spark.createDataFrame([(1, *r) for r in rows], "day int, src string, dst string, departs int, arrives int")
    found = earliest_arrivals(spark.createDataFrame([(1, "H")], "day int, node string"), legs, 30).collect()
    assert {r.node: (r.arrives, r.legs) for r in found} == {"A": (660, 1), "B": (750, 1), "C": (720, 2), "D": (800, 2)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def current(request, spark):
    folder = data_folder(request.param)
    return folder, load_current_flights(spark, folder).collect()


def minute(hhmm):
    return (hhmm // 100 * 60 + hhmm % 100) % 1440


def legs_by_tail(rows):
    """The legs of each aircraft in order, with their dates."""
    tails = defaultdict(list)
    for r in rows:
        try:
            day = date(r.year, r.month, r.day_of_month)
        except (TypeError, ValueError):
            continue
        if r.cancelled == 0 and r.crs_dep_time is not None and r.tail_num not in (None, "", "0"):
            tails[r.tail_num].append((day, r.crs_dep_time % 2400, r.flight_num, r.origin, r.unique_carrier, r))
    return {tail: [(leg[0], leg[-1]) for leg in sorted(legs, key=lambda leg: leg[:5])] for tail, legs in tails.items()}


def test_delay_roots_are_those_of_a_walk_back(spark, current):
    folder, rows = current
    late, expected = (lambda delay: delay is not None and delay >= 15), set()
    for tail, legs in legs_by_tail(rows).items():
        for k, (day, r) in enumerate(legs):
            at = k
            while at and late(legs[at][1].dep_delay) and late(legs[at - 1][1].arr_delay) and legs[at - 1][1].dest == legs[at][1].origin and (
                    legs[at][0] - legs[at - 1][0]).days <= 1:
                at -= 1
            if late(r.dep_delay):
                expected.add((day, r.unique_carrier, r.flight_num, r.origin, tail, r.dep_delay, legs[at][0], legs[at][1].flight_num, legs[at][1].origin, k - at))
    assert {tuple(r) for r in delay_root_legs(spark, folder).collect()} == expected


def test_peaks_are_those_of_counting_every_minute(spark, current):
    folder, rows = current
    standing = defaultdict(int)
    for legs in legs_by_tail(rows).values():
        for (day, a), (next_day, b) in zip(legs, legs[1:], strict=False):
            if a.dest != b.origin or None in (a.crs_arr_time, a.crs_elapsed_time, a.arr_delay, b.dep_delay):
                continue
            due = minute(a.crs_dep_time) + a.crs_elapsed_time
            days = min(range(-3, 9), key=lambda d: (abs(minute(a.crs_arr_time) + 1440 * d - due), d))
            arrival = day.toordinal() * 1440 + 1440 * days + minute(a.crs_arr_time) + a.arr_delay
            for m in range(arrival, next_day.toordinal() * 1440 + minute(b.crs_dep_time) + b.dep_delay):
                standing[b.origin, m] += 1
    peaks = {}
    for (airport, m), n in standing.items():
        peaks[airport, m // 1440] = max(peaks.get((airport, m // 1440), (0, 0)), (n, -m))
    expected = {(airport, date.fromordinal(day), n, datetime.fromordinal(day) + timedelta(minutes=-back % 1440)) for (airport, day), (n, back) in peaks.items()}
    assert {tuple(r) for r in peak_aircraft_on_ground(spark, folder).collect()} == expected


def test_last_weather_event_is_that_of_a_search(spark, current):
    folder, rows = current
    events, departures, expected = defaultdict(set), [], set()
    for r in rows:
        try:
            moment = datetime(r.year, r.month, r.day_of_month) + timedelta(minutes=r.crs_dep_time // 100 % 24 * 60 + r.crs_dep_time % 100)
        except (TypeError, ValueError):
            continue
        if r.cancelled == 1 and r.cancellation_code == "B":
            events[r.origin].add(moment)
        elif r.cancelled == 0:
            departures.append((moment, r))
    for moment, r in departures:
        last = max((event for event in events[r.origin] if event < moment), default=None)
        expected.add((date(r.year, r.month, r.day_of_month), r.unique_carrier, r.flight_num, r.origin, moment, last, last and (moment - last) // timedelta(minutes=1)))
    found = [tuple(r) for r in last_weather_event_before_departure(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(departures)
    assert sum(row[5] is not None for row in found) > 100


def test_connections_are_those_of_extending_every_journey(spark, current):
    folder, rows = current
    counts = defaultdict(int)
    for r in rows:
        counts[r.origin] += 1
    hub = min(counts, key=lambda code: (-counts[code], code))
    legs, expected = defaultdict(list), set()
    for r in same_day_legs(load_current_flights(spark, folder)).collect():
        legs[r.day].append(r)
    for day, of_day in legs.items():
        best, last = {}, {hub: -10**6}
        for n in range(1, 30):
            arrivals = [(leg.arrives, leg.dst) for leg in of_day if leg.src in last and leg.departs >= last[leg.src] + 30]
            for arrives, airport in sorted(arrivals):
                if airport != hub and arrives < best.get(airport, (10**6, 0))[0]:
                    best[airport] = arrives, n
            last = {hub: -10**6} | {airport: arrives for airport, (arrives, _) in best.items()}
        expected |= {(day, airport, hub, *found) for airport, found in best.items()}
    assert {tuple(r) for r in earliest_arrival_connections(spark, folder).collect()} == expected
