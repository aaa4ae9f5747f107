"""Compute metrics across multiple tables with one scan per table and a single Spark action."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.operators.rows import union_all


def combine_aggregates(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of aggregated DataFrames (one row per group) without a join.

    Ungrouped aggregates become scalar subqueries, which Spark plans independently, runs
    concurrently and prunes if unused.
    """
    dfs = list(dfs)
    if not by:
        subqueries = {
            f"_{i}": df.select(F.struct("*")).scalar() for i, df in enumerate(dfs)
        }
        single_row_df = dfs[0].sparkSession.range(1, numPartitions=1)
        return single_row_df.withColumns(subqueries).select(
            *(f"{name}.*" for name in subqueries)
        )
    union_df = union_all(dfs)
    metric_columns = [name for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(
        *(F.expr(f"max(`{name}`) AS `{name}`") for name in metric_columns)
    )


class MetricCollector:
    """Registers aggregates over multiple tables and returns a column reference for each.

        collector = MetricCollector()
        dropped_rows = collector.count(raw_df) - collector.count(clean_df)
        collector.select(dropped_rows.alias("dropped_rows"))

    With `by`, every metric is computed per group, so one plan can audit many months or uploads.
    """

    def __init__(self, by: Sequence[str] = ()):
        self.by = list(by)
        self._scans: dict[DataFrame, list[Column]] = {}
        self._row_counts: dict[DataFrame, Column] = {}
        self._key_sizes: dict[tuple[DataFrame, tuple[str, ...]], DataFrame] = {}

    def value(self, df: DataFrame, aggregate: Column) -> Column:
        """Register an aggregate over `df`. The result is null for groups with no rows in `df`."""
        name = f"_figure_{sum(map(len, self._scans.values()))}"
        self._scans.setdefault(df, []).append(aggregate.alias(name))
        return F.col(name)

    def total(self, df: DataFrame, aggregate: Column) -> Column:
        """Register an aggregate over `df`, coalescing a null result to 0."""
        return F.coalesce(self.value(df, aggregate), F.lit(0))

    def count(self, df: DataFrame, condition: Column | None = None) -> Column:
        """Register a row count, optionally restricted to rows that match `condition`."""
        if condition is not None:
            return self.total(df, F.count_if(condition))
        if df not in self._row_counts:
            self._row_counts[df] = self.total(df, F.count("*"))
        return self._row_counts[df]

    def key_sizes(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the row count per key as `size`, memoized so metrics share one aggregation."""
        cache_key = df, tuple(keys)
        if cache_key not in self._key_sizes:
            self._key_sizes[cache_key] = df.groupBy(*self.by, *keys).agg(
                F.count("*").alias("size")
            )
        return self._key_sizes[cache_key]

    def select(self, *columns: Column) -> DataFrame:
        """Select expressions over the registered metrics, as a single row or one row per group."""
        metric_dfs = (
            df.groupBy(*self.by).agg(*metrics) for df, metrics in self._scans.items()
        )
        return combine_aggregates(metric_dfs, self.by).select(*self.by, *columns)
