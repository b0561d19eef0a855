"""Jobs and reports as functions of a SparkSession and a warehouse export (see `Snapshot`).

The export is read-only: each job runs on a working copy in the shared directory, and its query
returns the job's output. Each module has a companion `_sql` module that computes the same results
in DuckDB SQL as an independent check.
"""
