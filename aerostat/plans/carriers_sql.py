"""DuckDB statements of what the carrier analyses return."""

from aerostat.plans.sql_views import CLAMPED, FLIGHT_DATE, with_views

_STATS = f"""
  SELECT unique_carrier AS carrier, count(*) AS flights,
         CAST(sum({CLAMPED}) AS BIGINT) AS total_delay,
         CAST(floor(sum({CLAMPED}) / count(*)) AS BIGINT) AS avg_delay
  FROM lines WHERE arr_delay IS NOT NULL GROUP BY unique_carrier
"""

_LATE_STATS = """
  SELECT unique_carrier AS carrier, count(*) AS flights,
         CAST(sum(arr_delay) AS BIGINT) AS total_delay,
         CAST(floor(sum(arr_delay) / count(*)) AS BIGINT) AS avg_delay
  FROM lines WHERE arr_delay > 0 GROUP BY unique_carrier
"""

_LEADERS = """
SELECT 'flights' AS metric, carrier, flights AS value FROM stats
WHERE flights = (SELECT max(flights) FROM stats)
UNION ALL
SELECT 'avg_delay', carrier, avg_delay FROM stats
WHERE avg_delay = (SELECT max(avg_delay) FROM stats)
"""

CARRIER_DELAY_STATS_SQL = with_views(
    "SELECT carrier, flights, total_delay, avg_delay FROM stats", "lines", ctes={"stats": _STATS}
)

CARRIER_DELAY_LEADERS_SQL = with_views(_LEADERS, "lines", ctes={"stats": _STATS})

CARRIER_DELAY_LEADERS_DELAYED_ONLY_SQL = with_views(_LEADERS, "lines", ctes={"stats": _LATE_STATS})

CARRIER_MONTHLY_SCORECARD_SQL = with_views(
    """
SELECT unique_carrier AS carrier, year, month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE diverted = 1) AS diverted,
       count(*) FILTER (WHERE arr_delay < 0) AS on_time,
       (count(*) FILTER (WHERE arr_delay < 0)) / count(*) AS on_time_rate,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY unique_carrier, year, month
""",
    "flights",
)

CANCELLATION_BY_CARRIER_CODE_SQL = with_views(
    """
SELECT c.carrier, c.year, c.cancellation_code, c.cancelled, c.cancelled / t.n AS share
FROM (SELECT unique_carrier AS carrier, year, cancellation_code, count(*) AS cancelled
      FROM flights WHERE cancelled = 1 GROUP BY ALL) c
JOIN (SELECT unique_carrier AS carrier, year, count(*) AS n FROM flights GROUP BY ALL) t
  ON c.carrier IS NOT DISTINCT FROM t.carrier AND c.year IS NOT DISTINCT FROM t.year
""",
    "flights",
)

DELAY_CAUSE_BREAKDOWN_SQL = with_views(
    """
SELECT unique_carrier AS carrier, year, count(carrier_delay) AS reported,
       CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM flights GROUP BY unique_carrier, year
""",
    "flights",
)

CARRIER_SHARE_BY_AIRPORT_SQL = with_views(
    """
SELECT origin, carrier, departures, departures / sum(departures) OVER (PARTITION BY origin) AS share
FROM (SELECT origin, unique_carrier AS carrier, count(*) AS departures FROM flights GROUP BY ALL)
""",
    "flights",
)

CARRIER_ON_TIME_RANKING_BY_YEAR_SQL = with_views(
    """
SELECT year, carrier, flights, on_time, on_time_rate,
       CAST(row_number() OVER (PARTITION BY year ORDER BY on_time_rate DESC, carrier ASC) AS INTEGER)
         AS rank
FROM (SELECT year, unique_carrier AS carrier, count(*) AS flights,
             count(*) FILTER (WHERE arr_delay < 0) AS on_time,
             (count(*) FILTER (WHERE arr_delay < 0)) / count(*) AS on_time_rate
      FROM flights WHERE arr_delay IS NOT NULL GROUP BY ALL)
""",
    "flights",
)

HUB_CONCENTRATION_BY_CARRIER_SQL = with_views(
    """
SELECT carrier, year, departures, hub, hub_departures, hub_departures / departures AS hub_share,
       airports
FROM (SELECT carrier, year, origin AS hub, n AS hub_departures,
             sum(n) OVER (PARTITION BY carrier, year) AS departures,
             count(*) OVER (PARTITION BY carrier, year) AS airports,
             row_number() OVER (PARTITION BY carrier, year ORDER BY n DESC, origin ASC) AS pos
      FROM (SELECT unique_carrier AS carrier, year, origin, count(*) AS n FROM flights GROUP BY ALL))
WHERE pos = 1
""",
    "flights",
)

DELAY_CUBE_YEAR_CARRIER_ORIGIN_SQL = with_views(
    """
SELECT CAST(GROUPING(year, unique_carrier, origin) AS INTEGER) AS level, year,
       unique_carrier AS carrier, origin, count(*) AS flights,
       CAST(coalesce(sum(arr_delay), 0) AS BIGINT) AS total_arr_delay
FROM flights GROUP BY CUBE (year, unique_carrier, origin)
""",
    "flights",
)

ROLLING_ON_TIME_RATE_BY_CARRIER_SQL = with_views(
    """
SELECT carrier, flight_date, window_flights, window_on_time, window_on_time / window_flights AS rate
FROM (SELECT carrier, flight_date,
             CAST(sum(n) OVER w AS BIGINT) AS window_flights,
             CAST(sum(early) OVER w AS BIGINT) AS window_on_time
      FROM daily
      WINDOW w AS (PARTITION BY carrier ORDER BY flight_date
                   RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
""",
    "flights",
    ctes={
        "daily": f"""
  SELECT unique_carrier AS carrier, {FLIGHT_DATE} AS flight_date, count(*) AS n,
         count(*) FILTER (WHERE arr_delay < 0) AS early
  FROM flights WHERE arr_delay IS NOT NULL AND {FLIGHT_DATE} IS NOT NULL
  GROUP BY 1, 2"""
    },
)

DELAY_PERCENTILES_BY_CARRIER_SQL = with_views(
    """
SELECT carrier, n,
       CAST(min(arr_delay) FILTER (WHERE pos = (n * 50 + 99) // 100) AS INTEGER) AS p50,
       CAST(min(arr_delay) FILTER (WHERE pos = (n * 90 + 99) // 100) AS INTEGER) AS p90,
       CAST(min(arr_delay) FILTER (WHERE pos = (n * 99 + 99) // 100) AS INTEGER) AS p99
FROM (SELECT unique_carrier AS carrier, arr_delay,
             row_number() OVER (PARTITION BY unique_carrier ORDER BY arr_delay) AS pos,
             count(*) OVER (PARTITION BY unique_carrier) AS n
      FROM flights WHERE arr_delay IS NOT NULL)
GROUP BY carrier, n
""",
    "flights",
)

RESTATED_MONTHLY_FIGURES_SQL = with_views(
    """
SELECT n.unique_carrier AS carrier, n.year, n.month, count(o.received_at) AS first_flights, count(*) AS flights,
       count(*) FILTER (WHERE o.arr_delay < 0) AS first_early, count(*) FILTER (WHERE n.arr_delay < 0) AS early,
       avg(o.arr_delay) AS first_mean_delay, avg(n.arr_delay) AS mean_delay,
       count(*) FILTER (WHERE o.received_at IS NOT NULL AND o.arr_delay IS DISTINCT FROM n.arr_delay) AS corrected_flights
FROM flights n LEFT JOIN reported o
  ON o.year = n.year AND o.month = n.month AND o.day_of_month IS NOT DISTINCT FROM n.day_of_month
  AND o.unique_carrier = n.unique_carrier AND o.flight_num IS NOT DISTINCT FROM n.flight_num AND o.origin = n.origin
WHERE n.year IS NOT NULL AND n.month BETWEEN 1 AND 12
GROUP BY n.unique_carrier, n.year, n.month
""",
    "flights",
    ctes={"reported": """
  SELECT * FROM typed
  WHERE month BETWEEN 1 AND 12
    AND received_at::TIMESTAMP < make_date(year, month, 11) + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY year, month, day_of_month, unique_carrier, flight_num, origin
    ORDER BY received_at DESC, source_file DESC) = 1"""},
)
