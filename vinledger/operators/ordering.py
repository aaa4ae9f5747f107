"""Global row numbers and running sums without a single-partition window.

The ordered table is split into chunks: the partitions of a sort or the files of an export. Only
per-chunk totals are collected to the driver. Each row then adds its chunk's offset, the total of
all preceding chunks, to its row number or running sum within the chunk.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.runtime import materialize


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], running: Sequence[str] = ()
) -> DataFrame:
    """Sort the table and add a 1-based `line_no` and a `running_<name>` sum per `running` column."""
    ordered = df.orderBy(*order_by).withColumn("_chunk", F.spark_partition_id())
    return number_rows_across_chunks(ordered, "_chunk", running=running).drop("_chunk")


def number_rows_across_chunks(
    df: DataFrame, chunk_col: str, by: Sequence[str] = (), running: Sequence[str] = ()
) -> DataFrame:
    """Add `line_no` and running sums to rows that are already sorted within each chunk.

    Each chunk must be read by a single task, and `chunk_col` values must sort in row order.
    Row numbers and sums restart for each `by` group. The rows are materialized first so that
    their positions are stable across retries.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    keys = [*by, chunk_col]
    totals = indexed.groupBy(*keys).agg(
        F.min("_place").alias("_first"),
        F.count("*").alias("_before"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(f"_before_{name}")
            for name in running
        ),
    )
    offset_cols = ["_before", *(f"_before_{name}" for name in running)]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {"line_no": F.col("_before") + F.col("_place") - F.col("_first") + 1}
    for name in running:
        local_sum = F.sum(F.coalesce(name, F.lit(0))).over(running_window)
        new_cols[f"running_{name}"] = F.col(f"_before_{name}") + local_sum
    numbered = indexed.join(
        _exclusive_prefix_sums(totals, by, chunk_col, offset_cols), keys
    ).withColumns(new_cols)
    return numbered.select(*df.columns, *new_cols)


def _exclusive_prefix_sums(
    totals: DataFrame, by: Sequence[str], chunk_col: str, columns: list[str]
) -> DataFrame:
    """Replace each chunk's totals with the sum over the preceding chunks in its group."""
    table = totals.toArrow().sort_by(chunk_col)
    chunks = table.to_pylist()
    sums_by_group = defaultdict(Counter)
    for chunk in chunks:
        sums = sums_by_group[tuple(chunk[name] for name in by)]
        for name in columns:
            chunk[name], sums[name] = sums[name], sums[name] + chunk[name]
    return totals.sparkSession.createDataFrame(
        pa.Table.from_pylist(chunks, table.schema)
    )
