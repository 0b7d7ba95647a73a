"""DuckDB statements of what the ingest and data-quality jobs return."""

from aerostat.plans.sql_views import with_views
from aerostat.schemas import FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS

_TYPED_COLUMNS = ", ".join(FLIGHT_FIELDS + ["source_file", "received_at"])
_INT = "'-?[0-9]+'"


def _numeric_ok(f: str) -> str:
    return f"({f} = 'NA' OR (regexp_full_match({f}, {_INT}) AND TRY_CAST({f} AS INTEGER) IS NOT NULL))"


_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FLIGHT_FIELDS)
_VALID = " AND ".join([f"{f} IS NOT NULL" for f in FLIGHT_FIELDS]
                      + [_numeric_ok(f) for f in FLIGHT_NUMERIC_FIELDS])
_FIRST_NULL = "coalesce(" + ", ".join(
    f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in FLIGHT_FIELDS) + ")"
_FIRST_BAD = "coalesce(" + ", ".join(
    f"CASE WHEN NOT {_numeric_ok(f)} THEN '{f}' END" for f in FLIGHT_NUMERIC_FIELDS) + ")"
_LINE_TEXT = "concat_ws(',', " + ", ".join(f"coalesce({f}, '')" for f in FLIGHT_FIELDS) + ")"

INGEST_FLIGHT_RECORDS_SQL = with_views(f"SELECT {_TYPED_COLUMNS} FROM typed", "typed")

UPSERT_FLIGHT_CORRECTIONS_SQL = with_views(f"SELECT {_TYPED_COLUMNS} FROM flights", "flights")

FLIGHT_RECORD_QUARANTINE_SQL = f"""
SELECT source_file, received_at,
       CASE WHEN {_ANY_NULL} THEN 'short_line' ELSE 'bad_number' END AS reason,
       coalesce({_FIRST_NULL}, {_FIRST_BAD}) AS bad_field,
       {_LINE_TEXT} AS line_text
FROM flight_records
WHERE year IS DISTINCT FROM 'Year' AND NOT ({_VALID})
"""

INGEST_PLANE_REGISTRY_SQL = with_views("SELECT tail_num, manufacture_year FROM planes", "planes")

INGEST_AIRPORT_LIST_SQL = with_views("SELECT iata, city FROM cities", "cities")

DEDUPE_FLIGHT_LINES_SQL = f"""
SELECT {_TYPED_COLUMNS}, count(*) AS copies
FROM flight_records WHERE year IS DISTINCT FROM 'Year'
GROUP BY ALL
"""

LATE_RECORD_REPORT_SQL = with_views(
    """
SELECT source_file, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE year * 12 + month - 1
                        < year(received_date) * 12 + month(received_date) - 2) AS late_lines,
       CAST(datediff('day', min(try(make_date(year, month, day_of_month))), max(received_date))
            AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM lines)
WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
GROUP BY source_file
""",
    "lines",
)

SOURCE_FILE_QUALITY_PROFILE_SQL = f"""
WITH data AS (SELECT source_file, {", ".join(FLIGHT_FIELDS)}
              FROM flight_records WHERE year IS DISTINCT FROM 'Year'),
cells AS (FROM data UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(FLIGHT_FIELDS)})))
SELECT source_file, field, count(*) AS lines,
       count(*) FILTER (WHERE value = 'NA') AS na,
       count(*) FILTER (WHERE value IS NULL) AS absent,
       count(*) FILTER (WHERE field IN ({", ".join(f"'{f}'" for f in FLIGHT_NUMERIC_FIELDS)})
                        AND value IS NOT NULL AND value <> 'NA'
                        AND NOT regexp_full_match(value, {_INT})) AS bad
FROM cells
GROUP BY source_file, field
"""

DUPLICATE_FLIGHT_KEYS_SQL = with_views(
    f"""
SELECT TRY_CAST(NULLIF(year, 'NA') AS INTEGER) AS year,
       TRY_CAST(NULLIF(month, 'NA') AS INTEGER) AS month,
       TRY_CAST(NULLIF(day_of_month, 'NA') AS INTEGER) AS day_of_month,
       unique_carrier, TRY_CAST(NULLIF(flight_num, 'NA') AS INTEGER) AS flight_num, origin,
       count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT ({", ".join(FLIGHT_FIELDS)})) > 1 AS differs
FROM valid
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) >= 2
""",
    "valid",
)
