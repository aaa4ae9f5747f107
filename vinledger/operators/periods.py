"""Comparisons between consecutive snapshots of a table.

The input has at most one row per key and period, so each window partition is bounded by the number
of periods, regardless of snapshot size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_periods(df: DataFrame, period: str) -> list:
    """Return the distinct non-null periods in `df`, sorted ascending."""
    return sorted(row[0] for row in df.select(period).dropna().distinct().collect())


def compare_periods(
    df: DataFrame, key: str, period: str, periods: Sequence, columns: Sequence[str]
) -> DataFrame:
    """Compare each snapshot after the first with its predecessor in the ordered list `periods`.

    Returns one row per later period and key present in either snapshot. The `before` and `after`
    structs contain `columns`, and are null where the key is missing from that snapshot.
    """
    period_array = F.lit(list(periods)).cast(
        f"array<{df.schema[period].dataType.simpleString()}>"
    )
    period_index = F.col("step")
    state = F.col("state")
    window = Window.partitionBy(key).orderBy(period_index)
    snapshots = df.select(
        key,
        F.array_position(period_array, F.col(period)).cast("int").alias("step"),
        F.struct(*columns).alias("state"),
    ).withColumns(
        {
            "earlier": F.when(
                F.lag(period_index).over(window) == period_index - 1,
                F.lag(state).over(window),
            ),
            "goes_on": F.lead(period_index).over(window).eqNullSafe(period_index + 1),
        }
    )

    def build_change(target_index: Column, before: Column, after: Column) -> Column:
        return F.struct(
            target_index.alias("step"), before.alias("before"), after.alias("after")
        )

    upsert = build_change(period_index, F.col("earlier"), state)
    deletion = F.when(
        ~F.col("goes_on"), build_change(period_index + 1, state, F.lit(None))
    )
    return (
        snapshots.select(key, F.inline(F.array(upsert, deletion)))
        .filter(period_index.between(2, len(periods)))
        .select(
            F.element_at(period_array, period_index).alias(period),
            key,
            "before",
            "after",
        )
    )


def validity_periods(df: DataFrame, key: str, period: str, value_col: str) -> DataFrame:
    """Build an SCD Type 2 history, merging a key's consecutive snapshots with equal `value_col`.

    Each version has `valid_from`, an exclusive `valid_to` (null for the latest), the value, the
    `previous_value` and a `periods_seen` count. A snapshot missing the key does not end a version.
    """
    window = Window.partitionBy(key).orderBy(period)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = df.withColumns(
        {
            "previous_value": F.lag(value_col).over(window),
            "place": F.row_number().over(window),
            "end": F.count("*").over(unbounded_window).cast("int") + 1,
        }
    ).filter((F.col("place") == 1) | ~F.equal_null(value_col, "previous_value"))
    return version_starts.select(
        key,
        F.col(period).alias("valid_from"),
        F.lead(period).over(window).alias("valid_to"),
        value_col,
        "previous_value",
        (F.coalesce(F.lead("place").over(window), "end") - F.col("place")).alias(
            "periods_seen"
        ),
    )


def counter_increments(
    df: DataFrame, keys: Sequence[str], month_col: str, counter_col: str
) -> DataFrame:
    """Add the counter's `increment`, keeping only rows with a reading exactly one month earlier.

    A decrease is flagged as `counter_reset`, and its increment is counted from zero.
    """
    window = Window.partitionBy(*keys, F.dayofmonth(month_col)).orderBy(month_col)
    is_consecutive = F.lag(month_col).over(window) == F.add_months(month_col, -1)
    lagged_counter = F.when(is_consecutive, F.lag(counter_col).over(window))
    current = F.col(counter_col)
    previous = F.col("_earlier")
    return (
        df.withColumn("_earlier", lagged_counter)
        .filter(previous.isNotNull())
        .withColumns(
            {
                "counter_reset": current < previous,
                "increment": F.when(current < previous, current).otherwise(
                    current - previous
                ),
            }
        )
        .drop("_earlier")
    )
