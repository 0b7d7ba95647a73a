"""DuckDB statements of what the airport analyses return."""

from aerostat.plans.sql_views import CLOCK_HOUR, FLIGHT_DATE, with_views

_MOVES = """
  SELECT year, origin AS airport FROM lines WHERE origin IS NOT NULL
  UNION ALL
  SELECT year, dest FROM lines WHERE dest IS NOT NULL
"""

_WEATHER = """
  SELECT airport, count(*) AS weather_delays FROM (
    SELECT origin AS airport FROM lines WHERE weather_delay > 0 AND origin IS NOT NULL
    UNION ALL
    SELECT dest FROM lines WHERE weather_delay > 0 AND dest IS NOT NULL)
  GROUP BY airport
"""

_FLIGHT_MOVES = f"""
  SELECT year, {FLIGHT_DATE} AS flight_date, origin AS airport FROM flights
  UNION ALL
  SELECT year, {FLIGHT_DATE}, dest FROM flights
"""

AIRPORT_TRAFFIC_SQL = with_views(
    "SELECT year, airport, count(*) AS movements FROM moves WHERE year IS NOT NULL GROUP BY ALL",
    "lines",
    ctes={"moves": _MOVES},
)

BUSIEST_AIRPORTS_BY_YEAR_SQL = with_views(
    """
SELECT year, airport, movements, CAST(rank AS INTEGER) AS rank FROM (
  SELECT year, airport, movements,
         row_number() OVER (PARTITION BY year ORDER BY movements DESC, airport ASC) AS rank
  FROM (SELECT year, airport, count(*) AS movements FROM moves
        WHERE year IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
""",
    "lines",
    ctes={"moves": _MOVES},
)

AIRPORT_TRAFFIC_RANKING_SQL = with_views(
    """
SELECT airport, movements, CAST(rank() OVER (ORDER BY movements DESC) AS INTEGER) AS rank
FROM (SELECT airport, count(*) AS movements FROM moves GROUP BY airport)
""",
    "lines",
    ctes={"moves": _MOVES},
)

WEATHER_DELAYS_BY_AIRPORT_SQL = with_views(
    "SELECT airport, weather_delays FROM weather", "lines", ctes={"weather": _WEATHER}
)

WEATHER_DELAY_CITIES_SQL = with_views(
    """
SELECT t.airport, c.city, t.weather_delays, CAST(t.rank AS INTEGER) AS rank
FROM (SELECT airport, weather_delays,
             row_number() OVER (ORDER BY weather_delays DESC, airport ASC) AS rank
      FROM weather) t
LEFT JOIN lookup_cities c ON c.iata = t.airport
WHERE t.rank <= 10
""",
    "lines", "lookup_cities",
    ctes={"weather": _WEATHER},
)

WEATHER_DELAY_BY_CITY_SQL = with_views(
    """
SELECT city, weather_delays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, weather_delays, row_number() OVER (ORDER BY weather_delays DESC, city ASC) AS rank
  FROM (SELECT c.city, CAST(sum(w.weather_delays) AS BIGINT) AS weather_delays
        FROM weather w JOIN lookup_cities c ON c.iata = w.airport GROUP BY c.city))
WHERE rank <= 10
""",
    "lines", "lookup_cities",
    ctes={"weather": _WEATHER},
)

AIRPORT_DAILY_SUMMARY_SQL = with_views(
    """
SELECT airport, flight_date,
       count(*) FILTER (WHERE is_departure) AS departures,
       count(*) FILTER (WHERE NOT is_departure) AS arrivals,
       count(*) FILTER (WHERE is_departure AND cancelled = 1) AS cancelled_departures,
       avg(dep_delay) FILTER (WHERE is_departure) AS mean_dep_delay
FROM ends GROUP BY airport, flight_date
""",
    "flights",
    ctes={
        "ends": f"""
  SELECT origin AS airport, {FLIGHT_DATE} AS flight_date, TRUE AS is_departure, cancelled, dep_delay
  FROM flights WHERE {FLIGHT_DATE} IS NOT NULL
  UNION ALL
  SELECT dest, {FLIGHT_DATE}, FALSE, cancelled, dep_delay
  FROM flights WHERE {FLIGHT_DATE} IS NOT NULL"""
    },
)

YEAR_OVER_YEAR_AIRPORT_GROWTH_SQL = with_views(
    """
SELECT a.airport, a.year, a.movements, b.movements AS prior_movements,
       (a.movements - b.movements) / b.movements AS growth
FROM per a LEFT JOIN per b ON a.airport = b.airport AND b.year = a.year - 1
""",
    "flights",
    ctes={"per": f"SELECT airport, year, count(*) AS movements FROM ({_FLIGHT_MOVES}) GROUP BY ALL"},
)

ORPHAN_AIRPORT_CODES_SQL = with_views(
    f"""
SELECT airport, count(*) AS movements, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM ({_FLIGHT_MOVES})
WHERE airport NOT IN (SELECT iata FROM cities)
GROUP BY airport
""",
    "flights", "cities",
)

WEATHER_DELAY_MINUTES_BY_CITY_MONTH_SQL = with_views(
    """
SELECT c.city, f.year, f.month, count(*) AS flights,
       CAST(sum(f.weather_delay) AS BIGINT) AS weather_minutes
FROM flights f JOIN cities c ON c.iata = f.origin
WHERE f.weather_delay > 0
GROUP BY c.city, f.year, f.month
""",
    "flights", "cities",
)

TAXI_TIME_BY_AIRPORT_HOUR_SQL = with_views(
    f"""
SELECT origin, {CLOCK_HOUR.format(t="crs_dep_time")} AS hour, count(*) AS flights,
       avg(taxi_out) AS mean_taxi_out, max(taxi_out) AS max_taxi_out
FROM flights WHERE taxi_out IS NOT NULL AND crs_dep_time IS NOT NULL
GROUP BY 1, 2
""",
    "flights",
)

_DAILY = f"""
  SELECT origin, {FLIGHT_DATE} AS flight_date, count(*) AS departures,
         sum(dep_delay) AS delay_sum
  FROM flights WHERE dep_delay IS NOT NULL AND {FLIGHT_DATE} IS NOT NULL
  GROUP BY 1, 2
"""

DAILY_DELAY_MOVING_AVERAGE_SQL = with_views(
    """
SELECT origin, flight_date, departures, delay_sum / departures AS day_mean,
       CAST(sum(departures) OVER w AS BIGINT) AS week_departures,
       sum(delay_sum) OVER w / sum(departures) OVER w AS week_mean
FROM daily
WINDOW w AS (PARTITION BY origin ORDER BY flight_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""",
    "flights",
    ctes={"daily": _DAILY},
)

ANOMALOUS_AIRPORT_DAYS_SQL = with_views(
    """
SELECT origin, flight_date, departures, day_mean, (day_mean - mu) / sigma AS z
FROM (SELECT origin, flight_date, departures, day_mean,
             avg(day_mean) OVER (PARTITION BY origin) AS mu,
             stddev_pop(day_mean) OVER (PARTITION BY origin) AS sigma
      FROM (SELECT origin, flight_date, departures, delay_sum / departures AS day_mean
            FROM daily WHERE departures >= 10))
WHERE sigma > 0 AND (day_mean - mu) / sigma > 3
""",
    "flights",
    ctes={"daily": _DAILY},
)

CANCELLATION_REASON_TREND_SQL = with_views(
    """
SELECT origin, year, month, cancellation_code, cancelled,
       cancelled / sum(cancelled) OVER (PARTITION BY origin, year, month) AS share
FROM (SELECT origin, year, month, cancellation_code, count(*) AS cancelled
      FROM flights WHERE cancelled = 1 GROUP BY ALL)
""",
    "flights",
)

DELAY_CHANGE_POINTS_SQL = with_views(
    """
SELECT origin, flight_date, level_before, level_after, shift FROM shifts s
WHERE shift <> 0 AND abs(shift) >= 1.5 * (SELECT median(abs(d.day_mean - d.usual)) FROM levels d WHERE d.origin = s.origin)
  AND NOT EXISTS (
    SELECT 1 FROM shifts o WHERE o.origin = s.origin AND o.place <> s.place AND abs(o.place - s.place) < 45
      AND (abs(o.shift) > abs(s.shift) OR (abs(o.shift) = abs(s.shift) AND o.place < s.place)))
""",
    "flights",
    ctes={
        "days": f"""
  SELECT origin, {FLIGHT_DATE} AS flight_date, avg(dep_delay) AS day_mean FROM flights
  WHERE dep_delay IS NOT NULL AND {FLIGHT_DATE} IS NOT NULL GROUP BY ALL""",
        "levels": """
  SELECT *, median(day_mean) OVER (PARTITION BY origin) AS usual, row_number() OVER (PARTITION BY origin ORDER BY flight_date) AS place,
         count(*) OVER (PARTITION BY origin) AS n,
         median(day_mean) OVER (PARTITION BY origin ORDER BY flight_date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS level_before,
         median(day_mean) OVER (PARTITION BY origin ORDER BY flight_date ROWS BETWEEN CURRENT ROW AND 44 FOLLOWING) AS level_after
  FROM days""",
        "shifts": "SELECT *, level_after - level_before AS shift FROM levels WHERE place > 45 AND place + 44 <= n",
    },
)
