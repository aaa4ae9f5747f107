"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vinledger.sources import files

T = TypeVar("T")
Tables = dict[str, DataFrame]
Materialize = Callable[[DataFrame], DataFrame]

# Session config keys and defaults. They affect how work is distributed, never the results.
HOT_KEY_ROWS = "spark.vinledger.hotKeyRows"
QUARTILE_SLICE_VALUES = "spark.vinledger.quartileSliceValues"
BROADCAST_GROUPS = "spark.vinledger.broadcastGroups"
_DEFAULTS = {
    HOT_KEY_ROWS: 100_000,
    QUARTILE_SLICE_VALUES: 250_000,
    BROADCAST_GROUPS: 100_000,
}


def get_int_setting(spark: SparkSession, key: str) -> int:
    """Read an integer library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. On a cluster that would scatter
    files over the machines' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vinledger-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return files.join(
        get_shared_dir(spark), "vinledger", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to a scratch table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss, supports column pruning in later scans, and
    gives the planner accurate size statistics for choosing join strategies.
    """
    path = new_shared_path(df.sparkSession, "scratch")
    materialized_df = _materialize_to_parquet(df, path)
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` function that cleans up on block exit, for long-running applications."""
    scratch_dir = new_shared_path(spark, "scratch")
    try:
        yield lambda df: _materialize_to_parquet(
            df, files.join(scratch_dir, uuid.uuid4().hex)
        )
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(
    tables: Mapping[str, DataFrame], only: Iterable[str] | None = None
) -> Tables:
    """Materialize the tables in parallel. If `only` is given, tables not listed in it stay lazy."""
    names = [name for name in tables if only is None or name in only]
    if not names:
        return dict(tables)
    spark = tables[names[0]].sparkSession
    materialized_dfs = run_in_parallel(
        spark, *(partial(materialize, tables[name]) for name in names)
    )
    return {**tables, **dict(zip(names, materialized_dfs))}


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_for_parsing(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition input that is expensive to parse but too small for a scan to use every core.

    A stream's size is unknown in advance, so it gets at least `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(
            max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            partition_key,
        )
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df
        if size_bytes >= num_cores * max_partition_bytes
        else df.repartition(num_cores, partition_key)
    )
