"""Predefined pipelines (plans) over a data directory, each a function of `(spark, data_dir)`.

A plan reads its input tables in full, runs operators or a job on them, and returns the result.
Jobs write their tables to a new directory under `spark.checkpoint.dir`. Each plan with an exact
result has an accompanying `.sql` file with the equivalent DuckDB query; see `load_plan_sql`.
"""
