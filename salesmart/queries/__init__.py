"""Every job and report as a predefined function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the source tables as `<name>.parquet` and is read-only. Jobs that write tables
use a new warehouse under `spark.checkpoint.dir`. Each `*_sql` module is an independent DuckDB SQL
implementation of the corresponding query module, which the tests use as a reference.
"""
