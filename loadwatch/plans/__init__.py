"""Predefined analyses over a data directory. Each plan is a function of (spark, data_dir).

Plans that write tables or run streams use a new directory under `spark.checkpoint.dir` and return
the data they wrote. Each `<PLAN>_SQL` constant is the equivalent DuckDB query, which the tests
use as the reference for the plan's output.
"""
