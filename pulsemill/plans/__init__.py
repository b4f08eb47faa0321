"""Predefined queries: each takes a SparkSession and a warehouse directory and returns a DataFrame.

They call operators and jobs with the dates and experiment arms in ``defaults``. Queries that write
output use a new directory under the session's checkpoint directory. Companion ``_sql`` modules
compute the same results in DuckDB SQL, as an independent reference implementation.
"""
