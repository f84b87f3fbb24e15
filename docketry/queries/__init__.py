"""Predefined jobs, each a function that takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables described in `docketry.sources.tables`. Jobs that write data start
with empty outputs in a new folder under `spark.checkpoint.dir`. To set the output locations, call
the underlying function in `docketry.plans` or `docketry.streaming` directly.

Where a job's result can be expressed in SQL, a constant next to the function holds the equivalent
DuckDB query. The jobs never run it; it is an independent reference implementation for the tests.
"""
