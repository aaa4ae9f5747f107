"""Deduplication operators. Each one reduces rows map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key in the given order.

    The literal bound on the row number lets Spark plan a partial `WindowGroupLimit` before the
    shuffle. Even a heavily skewed key therefore sends at most `n` rows per map task to its reducer,
    and unlike an aggregate over a struct, the plan still prunes unused columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def dedup_priority(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the top-ranked row per key. Ordering by a position column keeps the first occurrence."""
    return top_n_per_key(df, keys, order_by, 1)


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key, for input without a meaningful order.

    Rows are ordered by all columns, so the result is deterministic across task retries.
    """
    return dedup_priority(df, keys, df.columns)


def dedup_exact(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate identical rows, keeping the lowest `position_col` and a count of `copies`."""
    value_cols = [name for name in df.columns if name != position_col]
    deduped = df.groupBy(*value_cols).agg(
        F.min(position_col).alias(position_col), F.count("*").alias("copies")
    )
    return deduped.select(*df.columns, "copies")
