"""The analyses: one function of (spark, folder) per query, each beside a
*_sql module that states its result in DuckDB SQL for the tests."""
