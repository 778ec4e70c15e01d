"""Entry points for all jobs and reports, run against a directory of ``<name>.parquet`` tables.

Each query takes a Spark session and the data directory. Any output is written to a new scratch
directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have an adjacent
constant with the equivalent DuckDB SQL, which the tests use to verify their results.
"""
