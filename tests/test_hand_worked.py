"""Ten flights worked out by hand, read from delivered CSV text.

The files below are made up for the test.  They hold repeated headers, a
missing marker in every position that matters, a cancelled flight, an empty
and an unknown tail, an airport that flies to itself, an airport missing
from the list, a quoted comma and a short line.
"""

import os

import pytest
from pyspark.sql import functions as F

from aerostat.plans import aircraft, airports, carriers, time_slots
from aerostat.sources import read_airport_files, read_flight_files, read_plane_files
from aerostat.sources.sinks import write_report

FLIGHTS_CSV = """\
Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2007,1,1,1,0,0,45,0,AA,1,N1,0,0,0,10,0,DEN,ORD,0,0,0,0,,0,0,5,0,0,0
2007,1,1,2,0,0,930,0,AA,2,N1,0,0,0,-5,0,ORD,DEN,0,0,0,0,,0,0,0,0,0,0
Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2008,2,1,2,0,0,1230,0,AA,3,N1,0,0,0,-1,0,DEN,MDW,0,0,0,0,,0,0,0,0,0,0
2008,2,1,3,0,0,2400,0,AA,4,N2,0,0,0,0,0,DEN,DEN,0,0,0,0,,0,0,NA,0,0,0
2008,3,1,3,0,0,2515,0,UA,5,N2,0,0,0,25,0,MDW,ORD,0,0,0,0,,0,0,20,0,0,0
2008,3,1,1,0,0,930,0,UA,6,NA,0,0,0,4,0,ORD,XXX,0,0,0,0,,0,0,4,0,0,0
2008,1,1,1,0,0,NA,0,UA,7,N2,0,0,0,NA,0,DEN,ORD,0,0,0,1,B,0,0,NA,0,0,0
2008,2,1,2,0,0,1230,0,WN,8,N9,0,0,0,-3,0,ORD,DEN,0,0,0,0,,0,0,0,0,0,0
2008,2,1,3,0,0,1230,0,WN,9,N3,0,0,0,-2,0,DEN,ORD,0,0,0,0,,0,0,0,0,0,0
2008,1,1,3,0,0,5,0,WN,10,,0,0,0,7,0,MDW,DEN,0,0,0,0,,0,0,0,0,0,0
"""

PLANES_CSV = """\
tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year
N1,t,m,d,x,s,a,e,1987
N2,t,m,d,x,s,a,e,2000
N3,t,m,d,x,s,a,e,0000
N4,t,m,d,x,s,a,e,None
N5,t,m,d,x,s,a,e,
N9
"""

AIRPORTS_CSV = """\
"iata","airport","city","state","country","lat","long"
"DEN","Denver Intl","Denver","CO","USA",39.9,-104.7
"ORD","O'Hare","Chicago","IL","USA",42.0,-87.9
"MDW","Midway","Chicago","IL","USA",41.8,-87.8
"STL","Lambert, Intl","St. Louis","MO","USA",38.7,-90.4
"XXX","Unknown",NA,NA,"USA",0,0
"BAD","Too short","Nowhere"
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    files = {"ontime/flights.csv": FLIGHTS_CSV, "planes.csv": PLANES_CSV,
             "airports.csv": AIRPORTS_CSV}
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    tables = root / "tables"
    read_flight_files(spark, str(root / "ontime"), root=str(root)).write.parquet(
        str(tables / "flight_records.parquet"))
    read_plane_files(spark, str(root / "planes.csv")).write.parquet(
        str(tables / "plane_registry.parquet"))
    read_airport_files(spark, str(root / "airports.csv")).write.parquet(
        str(tables / "airport_list.parquet"))
    return str(tables)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_reader_keeps_every_line_and_field(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "flight_records.parquet"))
    assert raw.count() == 12
    assert raw.where(F.col("year") == "Year").count() == 2
    first = raw.where(F.col("flight_num") == "10").first()
    assert first["tail_num"] == "" and first["cancellation_code"] == ""
    assert first["source_file"] == "ontime/flights.csv"


def test_best_and_worst_times(spark, folder):
    got = rows(time_slots.best_and_worst_times_to_fly(spark, folder),
               "dimension", "extreme", "bucket", "total_delay")
    assert got == sorted([
        ("month", "best", 2, 0), ("month", "worst", 3, 29),
        ("day", "best", 2, 0), ("day", "worst", 3, 32),
        ("hour", "best", 0, 0), ("hour", "best", 12, 0), ("hour", "worst", 1, 25),
    ])


def test_clock_hours_move_early_times_to_midnight(spark, folder):
    got = rows(time_slots.clock_hour_delay_extremes(spark, folder), "extreme", "hour", "total_delay")
    assert got == [("best", 12, 0), ("worst", 1, 25)]


def test_busiest_airports(spark, folder):
    got = rows(airports.busiest_airports_by_year(spark, folder), "year", "airport", "movements", "rank")
    assert got == [
        (2007, "DEN", 2, 1), (2007, "ORD", 2, 2),
        (2008, "DEN", 7, 1), (2008, "MDW", 3, 3), (2008, "ORD", 5, 2), (2008, "XXX", 1, 4),
    ]


def test_carrier_delay_leaders(spark, folder):
    got = rows(carriers.carrier_delay_leaders(spark, folder), "metric", "carrier", "value")
    assert got == [("avg_delay", "UA", 14), ("flights", "AA", 4)]
    late = rows(carriers.carrier_delay_leaders_delayed_only(spark, folder), "metric", "carrier", "value")
    assert late == [("avg_delay", "UA", 14), ("flights", "UA", 2)]


def test_on_time_by_plane_age(spark, folder):
    got = rows(aircraft.on_time_by_plane_age(spark, folder), "cohort", "on_time_flights")
    assert got == [("new", 1), ("old", 2)]


def test_on_time_rates(spark, folder):
    got = rows(aircraft.on_time_rate_by_plane_age(spark, folder),
               "cohort", "on_time_flights", "total_flights", "rate")
    assert got == [("new", 1, 8, 0.125), ("old", 2, 8, 0.25)]
    within = rows(aircraft.on_time_rate_within_cohort(spark, folder),
                  "cohort", "on_time_flights", "cohort_flights", "rate")
    assert within == [("new", 1, 4, 0.25), ("old", 2, 2, 1.0)]


def test_weather_delay_cities(spark, folder):
    got = rows(airports.weather_delay_cities(spark, folder), "rank", "airport", "city", "weather_delays")
    assert got == [(1, "ORD", "Chicago", 3), (2, "DEN", "Denver", 1), (3, "MDW", "Chicago", 1),
                   (4, "XXX", None, 1)]
    by_city = rows(airports.weather_delay_by_city(spark, folder), "rank", "city", "weather_delays")
    assert by_city == [(1, "Chicago", 4), (2, "Denver", 1)]


def test_report_sink_writes_lines_and_refuses_an_existing_folder(spark, folder, scratch):
    out = os.path.join(scratch, "report")
    report = aircraft.on_time_by_plane_age(spark, folder)
    write_report(report, out, order_by=["cohort"])
    text = spark.read.text(out).collect()
    assert [r.value for r in text] == ["new\t1", "old\t2"]
    with pytest.raises(Exception):
        write_report(report, out)


def test_options_name_the_variant_reports(spark, folder):
    by_city = rows(airports.weather_delay_cities(spark, folder, by="city"), "rank", "city", "weather_delays")
    assert by_city == [(1, "Chicago", 4), (2, "Denver", 1)]
    cohort = rows(aircraft.on_time_rate_by_plane_age(spark, folder, denominator="cohort"),
                  "cohort", "rate")
    assert cohort == [("new", 0.25), ("old", 1.0)]
    means = rows(time_slots.best_and_worst_times(spark, folder, measure="mean"),
                 "dimension", "extreme", "bucket")
    assert ("month", "best", 2) in means and ("month", "worst", 3) in means


def test_command_line_writes_a_report(spark, folder, scratch):
    from aerostat.__main__ import main

    out = os.path.join(scratch, "busiest")
    main(["run", "busiest_airports_by_year", "--input", folder, "--output", out])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines[0] == "2007\tDEN\t2\t1" and len(lines) == 6
