"""DuckDB statements of what the aircraft analyses return."""

from aerostat.plans.sql_views import FLIGHT_DATE, REAL_TAIL, with_views

_HAS_TAIL = "(tail_num IS NOT NULL AND tail_num <> 'NA')"

ON_TIME_BY_TAIL_YEAR_SQL = with_views(
    f"""
SELECT tail_num, year, count(*) AS on_time_flights FROM lines
WHERE arr_delay < 0 AND year IS NOT NULL AND {_HAS_TAIL}
GROUP BY tail_num, year
""",
    "lines",
)

ELIGIBLE_FLIGHT_COUNT_SQL = with_views(
    f"SELECT count(*) FILTER (WHERE arr_delay IS NOT NULL AND {_HAS_TAIL}) AS total_flights FROM lines",
    "lines",
)

ON_TIME_BY_PLANE_AGE_SQL = with_views(
    """
SELECT c.cohort, count(e.cohort) AS on_time_flights
FROM (VALUES ('old'), ('new')) c(cohort)
LEFT JOIN early e ON e.cohort = c.cohort
GROUP BY c.cohort
""",
    "lines", "planes",
    ctes={
        "early": f"""
  SELECT CASE WHEN l.year - p.manufacture_year > 20 THEN 'old'
              WHEN l.year - p.manufacture_year <= 20 THEN 'new' END AS cohort
  FROM lines l JOIN planes p ON l.tail_num = p.tail_num
  WHERE l.arr_delay < 0 AND {_HAS_TAIL.replace('tail_num', 'l.tail_num')}"""
    },
)

ON_TIME_RATE_BY_PLANE_AGE_SQL = with_views(
    """
SELECT c.cohort, count(e.cohort) AS on_time_flights, t.total AS total_flights,
       CASE WHEN t.total = 0 THEN NULL ELSE count(e.cohort) / t.total END AS rate
FROM (VALUES ('old'), ('new')) c(cohort)
LEFT JOIN early e ON e.cohort = c.cohort
JOIN (SELECT count(*) AS total FROM eligible) t ON TRUE
GROUP BY c.cohort, t.total
""",
    "lines", "planes",
    ctes={
        "eligible": f"SELECT * FROM lines WHERE arr_delay IS NOT NULL AND {_HAS_TAIL}",
        "early": """
  SELECT CASE WHEN l.year - p.manufacture_year > 20 THEN 'old'
              WHEN l.year - p.manufacture_year <= 20 THEN 'new' END AS cohort
  FROM eligible l JOIN planes p ON l.tail_num = p.tail_num
  WHERE l.arr_delay < 0""",
    },
)

ON_TIME_RATE_WITHIN_COHORT_SQL = with_views(
    """
SELECT c.cohort, count(*) FILTER (WHERE f.arr_delay < 0) AS on_time_flights,
       count(f.cohort) AS cohort_flights,
       CASE WHEN count(f.cohort) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE f.arr_delay < 0)) / count(f.cohort) END AS rate
FROM (VALUES ('old'), ('new')) c(cohort)
LEFT JOIN matched f ON f.cohort = c.cohort
GROUP BY c.cohort
""",
    "lines", "planes",
    ctes={
        "matched": """
  SELECT l.arr_delay,
         CASE WHEN l.year - p.manufacture_year > 20 THEN 'old'
              WHEN l.year - p.manufacture_year <= 20 THEN 'new' END AS cohort
  FROM lines l JOIN planes p ON l.tail_num = p.tail_num
  WHERE l.arr_delay IS NOT NULL"""
    },
)

PLANE_AGE_CLASSIFICATION_SQL = with_views(
    """
SELECT t.tail_num, t.year, p.manufacture_year, t.year - p.manufacture_year AS age,
       CASE WHEN t.year - p.manufacture_year > 20 THEN 'old' ELSE 'new' END AS cohort
FROM (SELECT DISTINCT tail_num, year FROM lines WHERE year IS NOT NULL AND tail_num IS NOT NULL) t
JOIN planes p ON t.tail_num = p.tail_num
""",
    "lines", "planes",
)

PLANE_AGE_DELAY_PROFILE_SQL = with_views(
    """
SELECT f.year - p.manufacture_year AS age, count(*) AS flights,
       count(*) FILTER (WHERE f.arr_delay < 0) AS on_time,
       (count(*) FILTER (WHERE f.arr_delay < 0)) / count(*) AS on_time_rate,
       avg(f.arr_delay) AS mean_arr_delay
FROM flights f JOIN planes p ON f.tail_num = p.tail_num
WHERE f.arr_delay IS NOT NULL
GROUP BY 1
""",
    "flights", "planes",
)

FLEET_AGE_BY_CARRIER_SQL = with_views(
    """
SELECT t.carrier, t.year, count(*) AS aircraft, avg(t.year - p.manufacture_year) AS mean_age
FROM (SELECT DISTINCT unique_carrier AS carrier, year, tail_num FROM flights) t
JOIN planes p ON t.tail_num = p.tail_num
GROUP BY t.carrier, t.year
""",
    "flights", "planes",
)

MANUFACTURER_ON_TIME_RATES_SQL = with_views(
    """
SELECT m.manufacturer, count(*) AS flights, count(*) FILTER (WHERE f.arr_delay < 0) AS on_time,
       (count(*) FILTER (WHERE f.arr_delay < 0)) / count(*) AS on_time_rate
FROM flights f JOIN makers m ON f.tail_num = m.tail_num
WHERE f.arr_delay IS NOT NULL
GROUP BY m.manufacturer
""",
    "flights",
    ctes={
        "makers": """
  SELECT tailnum AS tail_num,
         arg_max(manufacturer, (TRY_CAST(year AS INTEGER), manufacturer)) AS manufacturer
  FROM plane_registry
  WHERE tailnum <> 'tailnum' AND COLUMNS(*) IS NOT NULL
    AND regexp_full_match(year, '[0-9]+') AND TRY_CAST(year AS INTEGER) IS NOT NULL
  GROUP BY tailnum"""
    },
)

TAIL_UTILISATION_SQL = with_views(
    f"""
SELECT a.tail_num, a.year, a.flights, a.miles, a.air_minutes, b.airports
FROM (SELECT tail_num, year, count(*) AS flights, CAST(sum(distance) AS BIGINT) AS miles,
             CAST(coalesce(sum(air_time), 0) AS BIGINT) AS air_minutes
      FROM used GROUP BY tail_num, year) a
JOIN (SELECT tail_num, year, count(DISTINCT airport) AS airports
      FROM (SELECT tail_num, year, origin AS airport FROM used
            UNION ALL SELECT tail_num, year, dest FROM used)
      GROUP BY tail_num, year) b
  ON a.tail_num = b.tail_num AND a.year IS NOT DISTINCT FROM b.year
""",
    "flights",
    ctes={"used": f"SELECT * FROM flights WHERE {REAL_TAIL} AND cancelled = 0"},
)

UNKNOWN_TAIL_FLIGHTS_SQL = with_views(
    """
SELECT f.unique_carrier AS carrier, count(*) AS flights,
       count(*) FILTER (WHERE f.tail_num IS NULL OR f.tail_num IN ('', '0')) AS missing_tail,
       count(*) FILTER (WHERE f.tail_num NOT IN ('', '0') AND p.tail_num IS NULL) AS unregistered,
       count(*) FILTER (WHERE f.tail_num NOT IN ('', '0') AND p.tail_num IS NOT NULL) AS registered
FROM flights f LEFT JOIN planes p ON f.tail_num = p.tail_num
GROUP BY f.unique_carrier
""",
    "flights", "planes",
)

FIRST_LAST_FLIGHT_BY_TAIL_SQL = with_views(
    f"""
SELECT tail_num, min({FLIGHT_DATE}) AS first_date, max({FLIGHT_DATE}) AS last_date,
       count(*) AS flights, count(DISTINCT unique_carrier) AS carriers
FROM flights WHERE {REAL_TAIL}
GROUP BY tail_num
""",
    "flights",
)
