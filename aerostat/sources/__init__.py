"""Readers, validation, dimensions and sinks."""

from aerostat.sources.airports import airport_cities
from aerostat.sources.flights import (
    current_flights,
    data_lines,
    latest_per_identity,
    parsed_lines,
    quarantined_lines,
    typed_flights,
    invalid_lines,
    is_valid_line,
    valid_lines,
)
from aerostat.sources.registry import plane_manufacturers, plane_years, usable_registry_lines
from aerostat.sources.sinks import report_lines, write_report, write_table
from aerostat.sources.tables import (
    airport_list,
    flight_records,
    plane_registry,
    read_airport_files,
    read_flight_files,
    read_plane_files,
)

__all__ = [
    "airport_cities", "airport_list", "current_flights", "data_lines",
    "flight_records", "latest_per_identity", "parsed_lines", "plane_manufacturers",
    "plane_registry", "plane_years", "quarantined_lines", "read_airport_files",
    "read_flight_files", "read_plane_files", "report_lines", "typed_flights",
    "usable_registry_lines", "valid_lines", "invalid_lines", "is_valid_line", "write_report", "write_table",
]
