"""Weather alerts over several micro-batches, and on-time streaks, worked out by hand.

All flights here are made up for the test.
"""

import datetime as dt

import pytest

from aerostat.plans import airports
from aerostat.schemas import FLIGHT_FIELDS, FLIGHT_TEXT_FIELDS, RAW_FLIGHT_DDL

PLAIN = {f: "" if f in FLIGHT_TEXT_FIELDS else "0" for f in FLIGHT_FIELDS} | {
    "year": "2007", "month": "3", "day_of_month": "1", "unique_carrier": "AA", "tail_num": "N1", "origin": "DEN", "dest": "ORD"}


def lines(spark, rows):
    """Flight lines that differ from ``PLAIN`` in the given fields; ``file`` numbers their file."""
    data = []
    for row in rows:
        row = dict(row)
        file = row.pop("file", 1)
        arrived = dt.datetime(2007, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=file)
        data.append(PLAIN | {k: str(v) for k, v in row.items()} | {"source_file": f"f{file}.csv", "received_at": arrived})
    return spark.createDataFrame(data, RAW_FLIGHT_DDL)


def test_growth_skips_missing_years(spark, scratch):
    years = [2003, 2004, 2004, 2006]
    lines(spark, [{"year": y, "flight_num": i, "dest": "DEN"} for i, y in enumerate(years)]).write.parquet(
        f"{scratch}/flight_records.parquet")
    got = airports.year_over_year_airport_growth(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [("DEN", 2003, 2, None, None), ("DEN", 2004, 4, 2, 1.0), ("DEN", 2006, 2, None, None)]
