"""Data profiling for raw tables: row counts, nulls, duplicates, failed casts, frequent values."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vinledger.functions.lists import text_array
from vinledger.operators.dedup import top_n_per_key
from vinledger.operators.rows import Cast, union_all, union_with_label
from vinledger.operators.tally import MetricCollector

# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%.
_HLL_BITS = 14

_SKETCH_GROUPS = 256


def table_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `source_name`, `row_count`, `column_count` and `column_names`."""
    summaries = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            text_array(df.columns).alias("column_names"),
        )
        for name, df in tables.items()
    }
    return union_with_label(summaries, "source_name")


class ProfileView(NamedTuple):
    """A view to profile, defined by a row filter (`rows`) and named expressions (`cells`)."""

    rows: Column
    cells: Mapping[str, Column]

    @classmethod
    def whole(cls, df: DataFrame) -> Self:
        """Create a view of all rows and columns of `df`, unchanged."""
        return cls(F.lit(True), {name: F.col(f"`{name}`") for name in df.columns})


def missing_profile(df: DataFrame, views: Mapping[str, ProfileView]) -> DataFrame:
    """Report the columns that contain nulls in each view, using a single scan of `df`.

    Each row has the view's `source_name` and `row_count`, and the column's `missing_count` and
    `missing_rank` within that view.
    """

    def build_view_counts(name: str, view: ProfileView) -> Column:
        non_null_counts = (
            F.count(F.when(view.rows, column)) for column in view.cells.values()
        )
        return F.struct(
            F.lit(name).alias("source_name"),
            F.count_if(view.rows).alias("row_count"),
            F.map_from_arrays(text_array(view.cells), F.array(*non_null_counts)).alias(
                "filled"
            ),
        )

    num_sparser_columns = F.size(
        F.map_filter("filled", lambda _, count: count < F.col("own"))
    )
    return (
        df.agg(F.array(*starmap(build_view_counts, views.items())).alias("views"))
        .select(F.inline("views"))
        .select("*", F.explode("filled").alias("column_name", "own"))
        .filter(F.col("own") < F.col("row_count"))
        .select(
            "source_name",
            "column_name",
            (F.col("row_count") - F.col("own")).alias("missing_count"),
            "row_count",
            (num_sparser_columns + 1).alias("missing_rank"),
        )
    )


def null_cell_count(
    collector: MetricCollector, df: DataFrame, columns: Sequence[str]
) -> Column:
    """Count null values across `columns`; a row counts once per null column."""
    return sum(collector.count(df, F.isnull(name)) for name in columns)


def duplicate_key_count(
    collector: MetricCollector, df: DataFrame, keys: Sequence[str]
) -> Column:
    """Count the keys that occur more than once, treating nulls as equal."""
    return collector.count(collector.key_sizes(df, keys), F.col("size") > 1)


def duplicate_row_count(
    collector: MetricCollector, df: DataFrame, keys: Sequence[str]
) -> Column:
    """Count the rows that deduplicating on `keys` would remove, treating nulls as equal."""
    return collector.total(collector.key_sizes(df, keys), F.sum(F.col("size") - 1))


def duplicate_profile(df: DataFrame, key: str, key_filter: Column) -> DataFrame:
    """Return one row with `row_count`, `identical_rows`, `repeated_keys` and `surplus_rows`.

    The last two cover only rows that match `key_filter`. Full rows are compared by their SHA-256
    hash, so long strings are read once and never shuffled.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    hashed_df = df.select(key, key_filter.alias("keyed"), row_hash.alias("digest"))
    hash_counts = hashed_df.groupBy(*hashed_df.columns).agg(
        F.count("*").alias("copies")
    )
    key_counts = hash_counts.groupBy(key, "keyed").agg(
        F.sum("copies").alias("size"), F.count("*").alias("versions")
    )
    size, is_keyed = F.col("size"), F.col("keyed")
    return key_counts.agg(
        F.sum(size).alias("row_count"),
        F.sum(size - F.col("versions")).alias("identical_rows"),
        F.count_if(is_keyed & (size > 1)).alias("repeated_keys"),
        F.sum(F.when(is_keyed, size - 1)).alias("surplus_rows"),
    ).fillna(0)


def count_violations(rules: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Return `rule_name`, `violations` and `rows_checked` for each (table, violation) rule."""
    collector = MetricCollector()
    rule_results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            collector.count(df, is_violation).alias("violations"),
            collector.count(df).alias("rows_checked"),
        )
        for name, (df, is_violation) in rules.items()
    ]
    return collector.select(F.inline(F.array(*rule_results)))


def coercion_report(
    df: DataFrame,
    casts: Mapping[str, Cast],
    order_column: str,
    extra_aggregates: Sequence[Column] = (),
    max_examples: int = 10,
) -> DataFrame:
    """Report failed casts per `column_name`: `non_null_count`, `lost_count` and first `examples`.

    `extra_aggregates` can reference `raw` and `typed`, the values before and after casting. All
    casts must return compatible types, as their results share one column.
    """
    cast_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw"),
            cast(F.col(name)).alias("typed"),
        )
        for name, cast in casts.items()
    )
    long_df = df.select(order_column, F.inline(F.array(*cast_structs)))
    cast_failed = F.isnotnull("raw") & F.isnull("typed")
    first_failures = top_n_per_key(
        long_df.filter(cast_failed), ["column_name"], [order_column], max_examples
    )
    samples = first_failures.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct(order_column, "raw")))["raw"].alias(
            "examples"
        )
    )
    counts = (
        _with_placeholder_entries(long_df, casts)
        .groupBy("column_name")
        .agg(
            F.count("raw").alias("non_null_count"),
            F.count_if(cast_failed).alias("lost_count"),
            *extra_aggregates,
        )
    )
    report = counts.join(samples, "column_name", "left")
    return report.withColumn("examples", F.coalesce("examples", text_array()))


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact `non_null_count` and a HyperLogLog `distinct_estimate` per `column_name`."""

    def build_column_sketch(name: str) -> Column:
        column = df[f"`{name}`"]
        # Hash the values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("cells"),
            sketch.alias("sketch"),
        )

    partials = _group_for_sketch_merge(df).agg(
        F.array(*map(build_column_sketch, df.columns)).alias("entries")
    )
    sketches = _with_placeholder_entries(
        partials.select(F.inline("entries")), df.columns
    )
    return sketches.groupBy("column_name").agg(
        F.coalesce(F.sum("cells"), F.lit(0)).alias("non_null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's values whose estimated share of non-nulls is at least `min_support`.

    Uses a frequent-items sketch per task, so only sketches are shuffled regardless of cardinality.
    The error in `estimated_count` is less than `min_support * non_null_count / 5`.
    """
    max_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    long_df = df.unpivot([], list(columns), "column_name", "value").filter(
        F.isnotnull("value")
    )
    sketches = _group_for_sketch_merge(long_df, "column_name").agg(
        F.count("*").alias("cells"),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    merged = sketches.groupBy("column_name").agg(
        top_items.alias("top"), F.sum("cells").alias("non_null_count")
    )
    value_counts = merged.select(
        "column_name",
        F.inline("top").alias("value", "estimated_count"),
        "non_null_count",
    )
    return value_counts.filter(
        F.col("estimated_count") >= F.col("non_null_count") * min_support
    )


def _group_for_sketch_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a two-stage sketch merge, so that no single task receives every sketch."""
    return df.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS).groupBy(
        *keys, "_group"
    )


def _with_placeholder_entries(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a null row per `column_name` so empty input still yields rows; metrics are unaffected."""
    names = F.explode(text_array(columns)).alias("column_name")
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select(names)])
