"""Spark jobs, grouped by domain.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also
take `out_dir`, the root of their store, which defaults to a new directory under
`spark.checkpoint.dir`. Each domain's `sql` module defines equivalent DuckDB reference queries,
which the tests compare against the job output.
"""
