"""Scratch storage for the intermediate results of multi-step operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from vinledger.runtime import Materialize, scratch_tables

_SETTINGS = {
    # Delete shuffle files once a step is materialized, so only one step's files stay on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join to avoid a sort when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a function that materializes a DataFrame in shared storage until the context exits.

    Unlike caching, this survives executor loss and truncates the query plan.
    """
    with settings(spark, _SETTINGS), scratch_tables(spark) as materialize:
        yield materialize


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
