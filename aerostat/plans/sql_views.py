"""DuckDB SQL views that state, independently of Spark, what each analysis
reads: the parsed data lines, the valid typed lines, the current flights and
the two dimensions.  ``with_views`` prefixes a query body with the views it
names, giving one self-contained statement over the raw tables
``flight_records``, ``plane_registry`` and ``airport_list``.
"""

from __future__ import annotations

from aerostat.schemas import FLIGHT_NUMERIC_FIELDS

# A DuckDB COLUMNS() pattern that selects every numeric flight field.
_NUMERIC = "'^(" + "|".join(FLIGHT_NUMERIC_FIELDS) + ")$'"
_NUMERIC_LIST = ", ".join(FLIGHT_NUMERIC_FIELDS)
_INT = "'-?[0-9]+'"

VIEWS = {
    # Every data line with each number parsed on its own.
    "lines": f"""
lines AS (
  SELECT COLUMNS(* EXCLUDE ({_NUMERIC_LIST})),
         CASE WHEN regexp_full_match(COLUMNS({_NUMERIC}), {_INT})
              THEN TRY_CAST(COLUMNS({_NUMERIC}) AS INTEGER) END
  FROM flight_records
  WHERE year IS DISTINCT FROM 'Year')""",
    # Data lines with no absent field and only NA or 32-bit integers in numeric fields.
    "valid": f"""
valid AS (
  SELECT * FROM flight_records
  WHERE year IS DISTINCT FROM 'Year'
    AND COLUMNS(* EXCLUDE (source_file, received_at)) IS NOT NULL
    AND (COLUMNS({_NUMERIC}) = 'NA'
         OR (regexp_full_match(COLUMNS({_NUMERIC}), {_INT})
             AND TRY_CAST(COLUMNS({_NUMERIC}) AS INTEGER) IS NOT NULL)))""",
    "typed": f"""
typed AS (
  SELECT COLUMNS(* EXCLUDE ({_NUMERIC_LIST}, tail_num, cancellation_code)),
         NULLIF(tail_num, 'NA') AS tail_num,
         NULLIF(cancellation_code, '') AS cancellation_code,
         TRY_CAST(NULLIF(COLUMNS({_NUMERIC}), 'NA') AS INTEGER)
  FROM valid)""",
    # One row per flight identity: the latest delivery, then the greatest file.
    "flights": """
flights AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY year, month, day_of_month, unique_carrier, flight_num, origin
    ORDER BY received_at DESC, source_file DESC, day_of_week DESC, dep_time DESC,
             crs_dep_time DESC, arr_time DESC, crs_arr_time DESC, tail_num DESC,
             actual_elapsed_time DESC, crs_elapsed_time DESC, air_time DESC,
             arr_delay DESC, dep_delay DESC, dest DESC, distance DESC, taxi_in DESC,
             taxi_out DESC, cancelled DESC, cancellation_code DESC, diverted DESC,
             carrier_delay DESC, weather_delay DESC, nas_delay DESC,
             security_delay DESC, late_aircraft_delay DESC) = 1)""",
    # One manufacture year per registration from complete lines.
    "planes": """
planes AS (
  SELECT tailnum AS tail_num, max(TRY_CAST(year AS INTEGER)) AS manufacture_year
  FROM plane_registry
  WHERE tailnum <> 'tailnum'
    AND COLUMNS(*) IS NOT NULL
    AND regexp_full_match(year, '[0-9]+')
    AND TRY_CAST(year AS INTEGER) IS NOT NULL
  GROUP BY tailnum)""",
    # One city per stripped code; empty codes and cities dropped.
    "cities": """
cities AS (
  SELECT iata, max(city) AS city FROM (
    SELECT regexp_replace(iata, '[^A-Za-z0-9]', '', 'g') AS iata,
           regexp_replace(city, '[^A-Za-z0-9]', '', 'g') AS city
    FROM airport_list)
  WHERE iata NOT IN ('', 'iata', 'itat', 'NA') AND city NOT IN ('', 'NA')
  GROUP BY iata)""",
    # One city per stripped code, empty values kept, for the city lookups.
    "lookup_cities": """
lookup_cities AS (
  SELECT iata, max(city) AS city FROM (
    SELECT regexp_replace(iata, '[^A-Za-z0-9]', '', 'g') AS iata,
           regexp_replace(city, '[^A-Za-z0-9]', '', 'g') AS city
    FROM airport_list)
  WHERE iata NOT IN ('iata', 'itat', 'NA') AND city <> 'NA'
  GROUP BY iata)""",
}

# Views that need other views first.
_DEPENDS = {"typed": ["valid"], "flights": ["valid", "typed"]}


# Expressions shared by several statements.
REPORT_HOUR = (
    "CASE WHEN arr_time >= 0 THEN (CASE WHEN arr_time < 100 THEN arr_time "
    "ELSE CAST(floor(arr_time / 100) AS INTEGER) END) % 24 END"
)
CLOCK_HOUR = "CAST(floor({t} / 100) AS INTEGER) % 24"
CLAMPED = "CASE WHEN arr_delay < 0 THEN 0 ELSE arr_delay END"
FLIGHT_DATE = "try(make_date(year, month, day_of_month))"
REAL_TAIL = "(tail_num IS NOT NULL AND tail_num NOT IN ('', '0'))"


def with_views(body: str, *names: str, ctes: dict[str, str] | None = None) -> str:
    """``WITH <views> <body>`` for the named views, what they need, and any
    further named subqueries in ``ctes`` (which may use the views)."""
    ordered: list[str] = []
    for name in names:
        for dep in _DEPENDS.get(name, []) + [name]:
            if dep not in ordered:
                ordered.append(dep)
    parts = [VIEWS[n] for n in ordered]
    parts += [f"\n{name} AS ({sql.strip()})" for name, sql in (ctes or {}).items()]
    return "WITH " + ",".join(parts) + "\n" + body.strip() + "\n"
