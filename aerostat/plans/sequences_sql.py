"""DuckDB statements of what the per-aircraft sequence analyses return."""

from aerostat.plans.sql_views import FLIGHT_DATE, REAL_TAIL, with_views

_ORDER = "crs_dep_time ASC NULLS LAST, flight_num ASC NULLS LAST, origin ASC NULLS LAST"

_LEGS = f"""
  SELECT * FROM (SELECT *, {FLIGHT_DATE} AS flight_date FROM flights
                 WHERE {REAL_TAIL} AND cancelled = 0)
  WHERE flight_date IS NOT NULL
"""

AIRCRAFT_ROTATION_CARRYOVER_SQL = with_views(
    f"""
SELECT tail_num, flight_date, CAST(leg AS INTEGER) AS leg, inbound_flight_num,
       outbound_flight_num, inbound_arr_delay, outbound_dep_delay
FROM (SELECT tail_num, flight_date, origin, row_number() OVER w AS leg,
             lag(dest) OVER w AS prev_dest, lag(flight_num) OVER w AS inbound_flight_num,
             flight_num AS outbound_flight_num, lag(arr_delay) OVER w AS inbound_arr_delay,
             dep_delay AS outbound_dep_delay
      FROM legs
      WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY {_ORDER}))
WHERE leg >= 2 AND origin = prev_dest
""",
    "flights",
    ctes={"legs": _LEGS},
)

TAIL_SCHEDULE_CONFLICTS_SQL = with_views(
    f"""
SELECT tail_num, flight_date, flight_num, prev_flight_num,
       CAST(prev_end - dep AS INTEGER) AS overlap_minutes
FROM (SELECT tail_num, flight_date, flight_num, dep,
             row_number() OVER w AS pos, lag(dep + crs_elapsed_time) OVER w AS prev_end,
             lag(flight_num) OVER w AS prev_flight_num
      FROM (SELECT *, CAST(floor(crs_dep_time / 100) * 60 + crs_dep_time % 100 AS INTEGER) AS dep
            FROM legs WHERE crs_dep_time IS NOT NULL AND crs_elapsed_time IS NOT NULL)
      WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY {_ORDER}))
WHERE pos >= 2 AND dep < prev_end
""",
    "flights",
    ctes={"legs": _LEGS},
)

ON_TIME_STREAKS_BY_TAIL_SQL = with_views(
    """
SELECT t.tail_num, t.flights, CAST(coalesce(r.longest_run, 0) AS INTEGER) AS longest_run,
       r.run_start
FROM (SELECT tail_num, count(*) AS flights FROM ordered GROUP BY tail_num) t
LEFT JOIN (SELECT tail_num, max(len) AS longest_run,
                  arg_max(start_date, (len, -first_pos)) AS run_start
           FROM (SELECT tail_num, grp, count(*) AS len, min(pos) AS first_pos,
                        arg_min(flight_date, pos) AS start_date
                 FROM (SELECT *, pos - row_number() OVER (PARTITION BY tail_num ORDER BY pos) AS grp
                       FROM ordered WHERE early)
                 GROUP BY tail_num, grp)
           GROUP BY tail_num) r
  ON r.tail_num = t.tail_num
""",
    "flights",
    ctes={
        "ordered": f"""
  SELECT tail_num, flight_date, arr_delay < 0 AS early,
         row_number() OVER (PARTITION BY tail_num
                            ORDER BY flight_date ASC NULLS LAST, {_ORDER}) AS pos
  FROM (SELECT *, {FLIGHT_DATE} AS flight_date FROM flights
        WHERE {REAL_TAIL} AND arr_delay IS NOT NULL)"""
    },
)

_TURNS = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER w AS leg, lag(dest) OVER w AS in_dest,
           lag(arr_delay) OVER w AS in_arr_delay, lag(arr_time) OVER w AS in_arr_time,
           lag(crs_arr_time) OVER w AS in_crs_arr_time
    FROM legs
    WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY {_ORDER}))
  WHERE leg >= 2 AND origin = in_dest
"""

_MINUTES = "(floor({t} / 100) * 60 + {t} % 100)"

TAIL_TURNAROUND_TIMES_SQL = with_views(
    f"""
SELECT tail_num, flight_date, count(*) AS turns,
       avg({_MINUTES.format(t="crs_dep_time")} - {_MINUTES.format(t="in_crs_arr_time")})
         AS mean_scheduled_minutes,
       avg({_MINUTES.format(t="crs_dep_time")} - {_MINUTES.format(t="in_crs_arr_time")}
           + dep_delay - in_arr_delay) AS mean_actual_minutes,
       count(*) FILTER (WHERE {_MINUTES.format(t="crs_dep_time")}
                              - {_MINUTES.format(t="in_crs_arr_time")} < 30) AS short_turns
FROM turns GROUP BY tail_num, flight_date
""",
    "flights",
    ctes={"legs": _LEGS, "turns": _TURNS},
)

DELAY_PROPAGATION_AT_HUBS_SQL = with_views(
    """
SELECT origin AS airport, year, month, count(*) AS turns,
       count(*) FILTER (WHERE in_arr_delay >= 15) AS late_inbound,
       count(*) FILTER (WHERE in_arr_delay >= 15 AND dep_delay >= 15) AS propagated,
       CASE WHEN count(*) FILTER (WHERE in_arr_delay >= 15) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE in_arr_delay >= 15 AND dep_delay >= 15))
                 / (count(*) FILTER (WHERE in_arr_delay >= 15)) END AS propagation_rate
FROM turns GROUP BY origin, year, month
""",
    "flights",
    ctes={"legs": _LEGS, "turns": _TURNS},
)
