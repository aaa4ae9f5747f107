"""Named Parquet tables that a job writes and a rerun fully or partially overwrites."""

import hashlib
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinledger.runtime import Tables, run_in_parallel, materialize
from vinledger.sources import files

# Number of consecutive IDs per partition in `replace_groups`.
IDS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class TableStore:
    """Stores tables in subdirectories of `root`, registered in the catalog if `database` is set."""

    spark: SparkSession
    root: str
    database: str | None = None

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return files.join(self.root, name)

    def load(self, name: str) -> DataFrame:
        """Read a table saved by this or any earlier session."""
        return self.spark.read.parquet(self.path(name))

    def save(self, tables: Mapping[str, DataFrame]) -> Tables:
        """Overwrite the tables in parallel and return DataFrames backed by the saved files."""
        if self.database:
            statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
            self.spark.sql(statement, [self.database, self.root])
        write_tasks = (partial(self._save, name, df) for name, df in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *write_tasks)))

    def _save(self, name: str, df: DataFrame) -> DataFrame:
        path = self.path(name)
        writer = (
            files.safe_overwrite_writer(df, path).format("parquet").option("path", path)
        )
        if self.database:
            writer.saveAsTable(f"{self.database}.{name}")
        else:
            writer.save()
        return self.spark.read.schema(df.schema).parquet(path)


def get_database_name(root: str) -> str:
    """Derive a unique database name from `root`, so runs in different locations do not collide."""
    return f"vinledger_{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def read_folders(
    spark: SparkSession, root: str, subdirs: Collection[str], schema: StructType
) -> DataFrame:
    """Read zero or more subdirectories of a table without listing the others."""
    if not subdirs:
        return spark.createDataFrame([], schema).filter(F.lit(False))
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(files.join(root, name) for name in sorted(subdirs)))


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    values: Iterable | None,
    schema: StructType,
) -> DataFrame:
    """Read the partitions for the given date or integer `values`, or all partitions if None."""
    partition_dirs = set(files.list_names(spark, path, f"{partition_col}=*"))
    if values is not None:
        partition_dirs &= {f"{partition_col}={value}" for value in values}
    return read_folders(spark, path, partition_dirs, schema).select(*schema.names)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable
) -> None:
    """Overwrite only the partitions for the given date or integer `values`.

    Any of these partitions that has no rows in `df` is truncated.
    """
    spark = df.sparkSession
    existing_dirs = set(files.list_names(spark, path))
    stale_values = {
        value for value in values if f"{partition_col}={value}" in existing_dirs
    }
    if stale_values:
        stale_values -= {
            row[0] for row in df.select(partition_col).distinct().collect()
        }
    writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    )
    writer.parquet(path, mode="overwrite")
    for value in stale_values:
        folder = files.join(path, f"{partition_col}={value}")
        files.safe_overwrite_writer(
            df.drop(partition_col).filter(F.lit(False)), folder
        ).parquet(folder)


def replace_groups(
    tables: Mapping[str, DataFrame], root: str, ids_df: DataFrame
) -> None:
    """In each table under `root`, replace the rows whose group ID is in the one-column `ids_df`.

    Partitioning by group would create millions of small files, so each partition holds a sorted
    block of consecutive IDs. Only blocks containing an ID from `ids_df` are rewritten.
    """
    spark, (key,) = ids_df.sparkSession, ids_df.columns
    block_expr = F.expr(f"`{key}` div {IDS_PER_BLOCK}")
    affected_blocks = [row[0] for row in ids_df.select(block_expr).distinct().collect()]

    def rewrite_blocks(path: str, df: DataFrame) -> None:
        output_df = df.withColumn("id_block", block_expr)
        if files.exists(spark, path):
            existing_df = read_partitions(
                spark, path, "id_block", affected_blocks, output_df.schema
            )
            output_df = output_df.unionByName(
                materialize(existing_df.join(ids_df, key, "left_anti"))
            )
        rebalanced_df = output_df.hint("rebalance", "id_block").sortWithinPartitions(
            "id_block", key
        )
        replace_partitions(rebalanced_df, path, "id_block", affected_blocks)

    run_in_parallel(
        spark,
        *(
            partial(rewrite_blocks, files.join(root, name), df)
            for name, df in tables.items()
        ),
    )
