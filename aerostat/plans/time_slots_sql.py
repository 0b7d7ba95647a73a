"""DuckDB statements of what the time-slot analyses return."""

from aerostat.plans.sql_views import CLAMPED, CLOCK_HOUR, REPORT_HOUR, with_views

_TIMED = f"""
  SELECT month, day_of_week, {REPORT_HOUR} AS hour, arr_delay, {CLAMPED} AS clamped
  FROM lines WHERE arr_delay IS NOT NULL
"""

_DIMS = """
  SELECT 'month' AS dimension, month AS bucket, count(*) AS flights,
         CAST(sum(clamped) AS BIGINT) AS total_delay
  FROM timed WHERE month IS NOT NULL GROUP BY month
  UNION ALL
  SELECT 'day', day_of_week, count(*), CAST(sum(clamped) AS BIGINT)
  FROM timed WHERE day_of_week IS NOT NULL GROUP BY day_of_week
  UNION ALL
  SELECT 'hour', hour, count(*), CAST(sum(clamped) AS BIGINT)
  FROM timed WHERE hour IS NOT NULL GROUP BY hour
"""

DELAY_BY_TIME_SLOT_SQL = with_views(
    """
SELECT month, day_of_week, hour, count(*) AS flights, CAST(sum(clamped) AS BIGINT) AS total_delay
FROM timed
WHERE month IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
GROUP BY month, day_of_week, hour
""",
    "lines",
    ctes={"timed": _TIMED},
)

DELAY_BY_TIME_DIMENSION_SQL = with_views(
    "SELECT dimension, bucket, flights, total_delay FROM dims",
    "lines",
    ctes={"timed": _TIMED, "dims": _DIMS},
)

BEST_AND_WORST_TIMES_TO_FLY_SQL = with_views(
    """
SELECT dimension, 'best' AS extreme, bucket, total_delay FROM dims d
WHERE total_delay = (SELECT min(total_delay) FROM dims x WHERE x.dimension = d.dimension)
UNION ALL
SELECT dimension, 'worst', bucket, total_delay FROM dims d
WHERE total_delay = (SELECT max(total_delay) FROM dims x WHERE x.dimension = d.dimension)
""",
    "lines",
    ctes={"timed": _TIMED, "dims": _DIMS},
)

BEST_AND_WORST_TIMES_BY_MEAN_DELAY_SQL = with_views(
    """
SELECT dimension, 'best' AS extreme, bucket, mean_delay, flights FROM means d
WHERE mean_delay = (SELECT min(mean_delay) FROM means x WHERE x.dimension = d.dimension)
UNION ALL
SELECT dimension, 'worst', bucket, mean_delay, flights FROM means d
WHERE mean_delay = (SELECT max(mean_delay) FROM means x WHERE x.dimension = d.dimension)
""",
    "lines",
    ctes={
        "timed": _TIMED,
        "dims": _DIMS,
        "means": "SELECT dimension, bucket, flights, total_delay / flights AS mean_delay FROM dims",
    },
)

CLOCK_HOUR_DELAY_EXTREMES_SQL = with_views(
    """
SELECT 'best' AS extreme, hour, total_delay FROM hours
WHERE total_delay = (SELECT min(total_delay) FROM hours)
UNION ALL
SELECT 'worst', hour, total_delay FROM hours
WHERE total_delay = (SELECT max(total_delay) FROM hours)
""",
    "lines",
    ctes={
        "hours": f"""
  SELECT {CLOCK_HOUR.format(t="arr_time")} AS hour, CAST(sum({CLAMPED}) AS BIGINT) AS total_delay
  FROM lines WHERE arr_delay IS NOT NULL AND arr_time >= 0
  GROUP BY 1"""
    },
)

DELAY_MEASURE_EXTREMES_SQL = with_views(
    """
SELECT dimension, min(total_delay) AS min_total, max(total_delay) AS max_total,
       count(*) AS buckets
FROM dims GROUP BY dimension
""",
    "lines",
    ctes={"timed": _TIMED, "dims": _DIMS},
)

ARRIVAL_HOUR_HISTOGRAM_SQL = with_views(
    f"""
SELECT CAST(h.hour AS INTEGER) AS hour,
       (SELECT count(*) FROM timed t WHERE t.report_hour = h.hour) AS reference_flights,
       (SELECT count(*) FROM timed t WHERE t.clock_hour = h.hour) AS clock_flights
FROM range(24) h(hour)
""",
    "lines",
    ctes={
        "timed": f"""
  SELECT {REPORT_HOUR} AS report_hour, {CLOCK_HOUR.format(t="arr_time")} AS clock_hour
  FROM lines WHERE arr_time >= 0"""
    },
)

WEEKDAY_HOUR_DELAY_GRID_SQL = with_views(
    f"""
SELECT day_of_week, hour, count(*) AS flights, CAST(sum(clamped) AS BIGINT) AS total_delay,
       sum(clamped) / count(*) AS mean_delay
FROM (SELECT day_of_week, {REPORT_HOUR} AS hour, {CLAMPED} AS clamped FROM flights
      WHERE arr_delay IS NOT NULL AND day_of_week IS NOT NULL AND arr_time IS NOT NULL)
WHERE hour IS NOT NULL
GROUP BY day_of_week, hour
""",
    "flights",
)
