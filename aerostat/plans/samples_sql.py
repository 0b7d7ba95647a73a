"""DuckDB statements of the sample module's exact answers."""

from aerostat.plans.sql_views import FLIGHT_DATE, with_views

HEAVY_HITTER_ROUTES_SQL = with_views(
    """
SELECT origin, dest, est_flights FROM (
  SELECT origin, dest, count(*) AS est_flights, sum(count(*)) OVER () AS total
  FROM flights GROUP BY origin, dest)
WHERE est_flights >= CAST(total AS DOUBLE) * CAST(0.01 AS DOUBLE)
""",
    "flights",
)

APPROX_DAILY_DISTINCT_ROUTES_SQL = with_views(
    f"""
SELECT {FLIGHT_DATE} AS flight_date, count(*) AS flights,
       CAST(count(DISTINCT (origin, dest)) AS DOUBLE) AS approx_routes
FROM flights WHERE cancelled = 0 AND {FLIGHT_DATE} IS NOT NULL
GROUP BY 1
""",
    "flights",
)
