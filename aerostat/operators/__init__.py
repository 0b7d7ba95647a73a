"""Reusable DataFrame operators: movements, ranking, joins, windows,
percentiles and graph iterations."""
