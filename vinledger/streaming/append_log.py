"""An append-only table that deduplicates a stream, no matter how late duplicates arrive.

Spark's streaming deduplication needs a watermark to evict state, and shuffles all duplicates of a
row to one task. Here each batch is deduplicated map-side, and the table itself serves as the state
for earlier batches. Duplicates share a month and `row_no`, and the files are ordered by these
columns, so a batch scans only its own `row_no` range within each month.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinledger.runtime import scratch_tables
from vinledger.schemas import MONTH_COL, ROW_NO_COL
from vinledger.sources.merge_table import MergeTable


class AppendLog:
    """A Parquet table partitioned by `export_month`. Rows with equal `keys` are duplicates."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: list[str]
    ):
        self._columns, self._keys = schema.names, keys
        table_schema = StructType(list(schema)).add("batch", "long")
        self._table = MergeTable(
            spark, path, table_schema, period=MONTH_COL, sort_by=[ROW_NO_COL]
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows of `df` that were not seen in an earlier batch.

        `df` is evaluated more than once. Replaying a batch appends only the rows not yet written.
        """
        row_ranges = (
            df.groupBy(MONTH_COL)
            .agg(F.min(ROW_NO_COL), F.max(ROW_NO_COL))
            .dropna()
            .collect()
        )
        # A small batch is broadcast here, which avoids shuffling the other rows in these ranges.
        batch_keys_df = df.select(*self._keys).distinct()
        existing_df = self._within(row_ranges).join(
            batch_keys_df, self._keys, "left_semi"
        )
        new_df = (
            df.select(*self._columns)
            .distinct()
            .join(existing_df, self._keys, "left_anti")
        )
        with scratch_tables(df.sparkSession) as materialize:
            self._table.merge(
                materialize(new_df.withColumn("batch", F.lit(batch_id).cast("long")))
            )
        return (
            self._within(row_ranges)
            .filter(F.col("batch") == batch_id)
            .select(*self._columns)
        )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._table.read().select(*self._columns)

    def _within(self, row_ranges: list[tuple[date, int, int]]) -> DataFrame:
        predicates = (
            (F.col(MONTH_COL) == month)
            & F.col(ROW_NO_COL).between(min_row_no, max_row_no)
            for month, min_row_no, max_row_no in row_ranges
        )
        months = [month for month, *_ in row_ranges]
        return self._table.read(months).filter(
            reduce(operator.or_, predicates, F.lit(False))
        )
