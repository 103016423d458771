"""Reports and jobs, each exposed as a function that takes (spark, data_dir) and returns its result.

`data_dir` is a directory of the Parquet tables described by `supplymart.schemas.DATASET_LAYOUTS`. It is never modified:
a query that runs a job uses a new warehouse under the session's checkpoint directory, making it a safe dry run.

Most queries have a companion constant with the equivalent DuckDB SQL, which the tests use as a reference.
"""
