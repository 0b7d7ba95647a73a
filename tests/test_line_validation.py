"""Validation of flight lines: which numbers pass, and that Spark's code for it can be compiled; the lines are made up."""

import contextlib
import io
import re

from aerostat.schemas import FLIGHT_FIELDS, RAW_FLIGHT_DDL
from aerostat.sources.flights import invalid_lines, typed_flights


def _raw(spark, *distances, file="a.csv"):
    row = lambda distance: tuple({"distance": distance}.get(f, "1") for f in FLIGHT_FIELDS)
    return spark.createDataFrame([(*row(d), file, None) for d in distances], RAW_FLIGHT_DDL)


def test_numbers_of_any_length_are_judged_by_their_value(spark):
    good = {"7": 7, "-0": 0, "000": 0, "0000000000012": 12, "2147483647": 2147483647, "-2147483648": -2147483648, "NA": None}
    bad = ["2147483648", "-2147483649", "99999999999", "1,2", "", "-", " 1", "1\n", None]
    lines = _raw(spark, *good, *bad)
    assert sorted(str(r.distance) for r in typed_flights(lines).collect()) == sorted(map(str, good.values()))
    assert invalid_lines(lines).count() == len(bad)


def test_generated_code_is_small_enough_to_compile(spark):
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 65535)  # as in a session without the package's settings
    try:
        with contextlib.redirect_stdout(io.StringIO()) as shown:
            typed_flights(_raw(spark, "1")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", limit)
    assert all(int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue()))
