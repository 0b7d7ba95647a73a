"""aerostat: airline on-time analytics on Apache Spark.

The package turns delivered flight files, an aircraft registry and an airport
list into typed tables and answers questions about them: when to fly, which
airports are busiest, which carriers are late, how punctual old aircraft are,
and many more.  Every analysis is a plain DataFrame plan built from built-in
Spark expressions, so Catalyst prunes columns, pushes filters to the scan and
aggregates partially before each shuffle.

Layout:

* ``aerostat.functions`` - Column expressions (parsing, times, delays, text).
* ``aerostat.sources``   - readers for the raw tables, validation, the current
  flight table, and sinks.
* ``aerostat.operators`` - reusable DataFrame operators (movements, ranking,
  dimension joins, windows, graph iterations, sampling).
* ``aerostat.plans``     - the analyses, each a function ``(spark, folder)``.
* ``aerostat.streaming`` - Structured Streaming and incremental batch jobs.
"""

__version__ = "0.1.0"
