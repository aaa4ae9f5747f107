"""Query entry points: each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the input tables as `<table>.parquet`. Entry points that write output
also accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a
reference for the Spark results.
"""
