"""Job entry points: functions that take a Spark session and a directory of input tables.

Each job returns a DataFrame. Jobs that write tables put them under `out`, which defaults to a new
directory in `spark.checkpoint.dir`. Companion `_sql` modules hold straightforward DuckDB reference
queries that the tests compare job results against.
"""
