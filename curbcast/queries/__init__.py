"""Predefined queries and jobs with default settings, each a function of `(spark, sf_dir)`.

`sf_dir` is the source data directory (see `curbcast.sources.tables`). Every function reads from the raw tables
and writes any output to a new directory under `spark.checkpoint.dir`. To customize paths or settings, or to start
from materialized tables, call the underlying operators and jobs directly.

Each `x_sql` module holds DuckDB reference SQL for the exact results of module `x`, used as expected output in tests.
"""
