"""DuckDB statements of what the route analyses return."""

from aerostat.plans.sql_views import with_views

ROUTE_TRAFFIC_BY_YEAR_SQL = with_views(
    """
SELECT year, origin, dest, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY year, origin, dest
""",
    "flights",
)

BUSIEST_ROUTES_SQL = with_views(
    """
SELECT airport_a, airport_b, flights, CAST(rank AS INTEGER) AS rank FROM (
  SELECT airport_a, airport_b, flights,
         row_number() OVER (ORDER BY flights DESC, airport_a, airport_b) AS rank
  FROM (SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
               count(*) AS flights
        FROM flights WHERE origin <> dest GROUP BY 1, 2))
WHERE rank <= 20
""",
    "flights",
)

ROUTE_DELAY_RANKING_SQL = with_views(
    """
SELECT origin, dest, flights, mean_arr_delay, CAST(rank AS INTEGER) AS rank FROM (
  SELECT origin, dest, flights, mean_arr_delay,
         row_number() OVER (ORDER BY mean_arr_delay DESC, origin, dest) AS rank
  FROM (SELECT origin, dest, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
        FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, dest HAVING count(*) >= 100))
WHERE rank <= 20
""",
    "flights",
)

ELAPSED_TIME_EXCESS_BY_ROUTE_SQL = with_views(
    """
SELECT origin, dest, count(*) AS flights,
       avg(actual_elapsed_time - crs_elapsed_time) AS mean_excess,
       (count(*) FILTER (WHERE actual_elapsed_time > crs_elapsed_time)) / count(*) AS late_share
FROM flights WHERE actual_elapsed_time IS NOT NULL AND crs_elapsed_time IS NOT NULL
GROUP BY origin, dest
""",
    "flights",
)

DIVERTED_FLIGHTS_BY_ROUTE_SQL = with_views(
    """
SELECT year, origin, dest, count(*) FILTER (WHERE diverted = 1) AS diverted, count(*) AS flights,
       (count(*) FILTER (WHERE diverted = 1)) / count(*) AS share
FROM flights GROUP BY year, origin, dest
HAVING count(*) FILTER (WHERE diverted = 1) > 0
""",
    "flights",
)

IMPLAUSIBLE_SPEED_FLIGHTS_SQL = with_views(
    """
SELECT year, month, day_of_month, unique_carrier AS carrier, flight_num, origin, dest, distance,
       air_time, distance * 60.0 / air_time AS speed_mph
FROM flights
WHERE distance IS NOT NULL AND air_time > 0
  AND (distance * 60.0 / air_time < 60 OR distance * 60.0 / air_time > 700)
""",
    "flights",
)

ARRIVAL_DELAY_HISTOGRAM_SQL = with_views(
    """
SELECT CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS bin_start, count(*) AS flights
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1
""",
    "flights",
)

ROUTE_SCHEDULE_PADDING_SQL = with_views(
    """
SELECT y.origin, y.dest, y.year, y.flights, y.mean_scheduled, y.mean_actual, y.mean_padding,
       y.mean_scheduled - b.mean_scheduled AS scheduled_change, y.mean_actual - b.mean_actual AS actual_change
FROM years y LEFT JOIN years b ON b.origin = y.origin AND b.dest = y.dest AND b.year = y.year - 1
""",
    "flights",
    ctes={"years": """
  SELECT origin, dest, year, count(*) AS flights, avg(crs_elapsed_time) AS mean_scheduled,
         avg(actual_elapsed_time) AS mean_actual, avg(crs_elapsed_time - actual_elapsed_time) AS mean_padding
  FROM flights WHERE year IS NOT NULL AND crs_elapsed_time IS NOT NULL AND actual_elapsed_time IS NOT NULL
  GROUP BY origin, dest, year"""},
)
