"""Mean, standard deviations and exact quartiles, computed globally or per group.

Spark's exact `percentile` keeps every distinct value of a group in one task's memory, so this
module bounds the size of its input:

1. For global statistics, a sketch computes bounds around each quartile in the same scan as the
   moments, and values outside those intervals are clamped to the bounds.
2. Values are aggregated into a histogram, which is very small for prices with cent precision.
3. A histogram that is still large is range-partitioned. Cumulative row counts identify the
   partitions that contain each quartile, and values are clamped to their bounds.

Clamping never moves a value across a quartile, so the result stays exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.operators.joins import attach_stats
from vinledger.operators.tally import combine_aggregates
from vinledger.runtime import QUARTILE_SLICE_VALUES, materialize, get_int_setting

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Relative rank error is at most 1 / accuracy. Bounds extend 3x that on each side of a quartile.
_SKETCH_ACCURACY = 500


def compute_moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `value_count`, `mean`, `stddev_pop` and `stddev_samp` over the non-null values.

    Constant groups get a standard deviation of exactly 0, avoiding the floating-point error from
    merging partial aggregates.
    """
    return df.groupBy(*by).agg(*_moment_aggregates(column))


def _moment_aggregates(column: str) -> list[Column]:
    count = F.count(column)
    is_constant = (F.min(column) == F.max(column)) & (count > 1)
    return [
        count.alias("value_count"),
        F.when(is_constant, F.min(column)).otherwise(F.avg(column)).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(column)).alias("stddev_pop"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(column)).alias("stddev_samp"),
    ]


def describe(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute moments and exact quartiles. Ungrouped input takes two scans; the first is eager."""
    if by:
        return combine_aggregates(
            [compute_moments(df, column, by), exact_quartiles(df, column, by)], by
        )
    margin = 3 / _SKETCH_ACCURACY
    probabilities = [
        p + offset for p in QUARTILES.values() for offset in (-margin, margin)
    ]
    stats_df = df.agg(
        *_moment_aggregates(column),
        F.approx_count_distinct(column).alias("distinct"),
        F.percentile_approx(column, probabilities, _SKETCH_ACCURACY).alias("edges"),
    )
    (stats,) = stats_df.collect()
    value, size = F.col(column), stats.distinct
    # With fewer values, the bounds may not include both values used to interpolate a quartile.
    if stats.value_count >= 2 * _SKETCH_ACCURACY:
        q1_low, q1_high, q3_low, q3_high = stats.edges
        value = (
            F.when(value < q1_low, q1_low)
            .when(value > q3_high, q3_high)
            .when((value > q1_high) & (value < q3_low), q1_high)
            .otherwise(value)
        )
        size = min(size, math.ceil(stats.value_count * 16 / _SKETCH_ACCURACY))
    quartiles = histogram_quartiles(
        compute_histogram(df.select(value.alias(column)), column), size
    )
    moments_schema = stats_df.drop("distinct", "edges").schema
    moment_literals = (
        F.lit(stats[f.name]).cast(f.dataType).alias(f.name) for f in moments_schema
    )
    return quartiles.select(*moment_literals, *QUARTILES)


def compute_histogram(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null `value` with its row count as `weight`."""
    non_null_df = df.filter(F.isnotnull(column))
    return non_null_df.groupBy(*by, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )


def exact_quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact `q1` and `q3` with linear interpolation.

    Eagerly scans `df` once to estimate the histogram size.
    """
    (size,) = df.agg(F.approx_count_distinct(F.xxhash64(*by, column))).first()
    return histogram_quartiles(compute_histogram(df, column, by), size, by)


def histogram_quartiles(
    counts: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact `q1` and `q3` from a `compute_histogram` result of about `size` rows."""
    values = dict.fromkeys(QUARTILES, F.col("value"))
    num_partitions = math.ceil(
        size / get_int_setting(counts.sparkSession, QUARTILE_SLICE_VALUES)
    )
    if num_partitions > 1:
        counts = materialize(counts)
        counts = attach_stats(
            counts,
            _quartile_bounds(counts, num_partitions, by),
            by,
            spread_by=["value"],
        )
        values = {
            q: F.least(F.greatest("value", f"{q}_low"), f"{q}_high") for q in QUARTILES
        }
    return counts.groupBy(*by).agg(
        *(
            F.percentile(values[q], p, F.col("weight")).alias(q)
            for q, p in QUARTILES.items()
        )
    )


def _quartile_bounds(
    counts: DataFrame, num_partitions: int, by: Sequence[str]
) -> DataFrame:
    """Return the bounds of the one or two range partitions around each quartile, per group."""
    ranges = (
        counts.repartitionByRange(num_partitions, *by, "value")
        .withColumn("slice", F.spark_partition_id())
        .groupBy(*by, "slice")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("n"),
        )
    )
    # The window stays small: a group has at most one row per range partition at any cardinality.
    window = Window.partitionBy(*by)
    ranges = ranges.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("low")),
            "total": F.sum("n").over(window),
        }
    )
    bounds = []
    for q, p in QUARTILES.items():
        rank = (F.col("total") - 1) * p
        is_lower_bound = F.col("through") - F.col("n") <= F.floor(rank)
        is_upper_bound = F.col("through") > F.ceil(rank)
        bounds.append(F.max(F.when(is_lower_bound, F.col("low"))).alias(f"{q}_low"))
        bounds.append(F.min(F.when(is_upper_bound, F.col("high"))).alias(f"{q}_high"))
    return ranges.groupBy(*by).agg(*bounds)


def approx_quartiles(
    df: DataFrame, column: str, rank_error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate `q1` and `q3` within a relative `rank_error`. Only sketches are shuffled."""
    quartiles = F.percentile_approx(
        column, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        *(quartiles[i].alias(q) for i, q in enumerate(QUARTILES))
    )
