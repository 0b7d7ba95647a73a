"""Field layouts of the three delivered tables and of the typed flight table."""

from __future__ import annotations

# The 29 data fields of a flight line, in file order.
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
    "arr_time", "crs_arr_time", "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
    "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

# Fields that hold text; every other flight field is a 32-bit integer.
FLIGHT_TEXT_FIELDS = ["unique_carrier", "tail_num", "origin", "dest", "cancellation_code"]
FLIGHT_NUMERIC_FIELDS = [f for f in FLIGHT_FIELDS if f not in FLIGHT_TEXT_FIELDS]

# Columns the table adds to each line: the delivered file and its arrival time.
FLIGHT_META_FIELDS = ["source_file", "received_at"]

# What makes two lines the same flight.
FLIGHT_IDENTITY = ["year", "month", "day_of_month", "unique_carrier", "flight_num", "origin"]

# First-field values that mark header lines.
FLIGHT_HEADER_WORD = "Year"
PLANE_HEADER_WORD = "tailnum"
AIRPORT_HEADER_WORDS = ["iata", "itat"]

# Missing-value markers used by the delivered files.
FLIGHT_MISSING = "NA"
PLANE_MISSING = "None"
AIRPORT_MISSING = "NA"

# Aircraft registry fields, in file order.
PLANE_FIELDS = [
    "tailnum", "type", "manufacturer", "issue_date", "model", "status",
    "aircraft_type", "engine_type", "year",
]

# Airport list fields, in file order.
AIRPORT_FIELDS = ["iata", "airport", "city", "state", "country", "lat", "long"]

RAW_FLIGHT_DDL = ", ".join(
    [f"{f} STRING" for f in FLIGHT_FIELDS] + ["source_file STRING", "received_at TIMESTAMP"]
)

TYPED_FLIGHT_DDL = ", ".join(
    [f"{f} {'STRING' if f in FLIGHT_TEXT_FIELDS else 'INT'}" for f in FLIGHT_FIELDS]
    + ["source_file STRING", "received_at TIMESTAMP"]
)

RAW_PLANE_DDL = ", ".join(f"{f} STRING" for f in PLANE_FIELDS)
RAW_AIRPORT_DDL = ", ".join(f"{f} STRING" for f in AIRPORT_FIELDS)
