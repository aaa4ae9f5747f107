"""Cast, validate and deduplicate raw exports, and report the rejected rows.

`by` lists the columns that partition the input into independent runs, such as months or uploads.
All runs are cleaned in a single plan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions.lists import matching_condition_names, text_array
from vinledger.functions.scores import status_priority
from vinledger.operators import rows
from vinledger.operators.dedup import dedup_priority
from vinledger.operators.joins import find_hot_keys, lookup_join
from vinledger.plans.presets import Preset, SourceRules
from vinledger.runtime import Tables
from vinledger.schemas import ROW_NO_COL

PRODUCT = "product"
PUBLISHED = "publish"


def cast_source_rows(raw: DataFrame, rules: SourceRules) -> DataFrame:
    """Cast the raw columns and flag rows with a null required value as `incomplete`."""
    return rows.apply_schema(raw, rules.casts, rules.required)


def get_product_rows(raw: DataFrame, rules: SourceRules) -> DataFrame:
    """Return the typed product rows; the web export also contains photos and variations."""
    typed_df = cast_source_rows(raw, rules)
    return (
        rows.filter_record_type(typed_df, "post_type", PRODUCT)
        if rules.products_only
        else typed_df
    )


def valid_rows(raw: DataFrame, rules: SourceRules) -> DataFrame:
    """Return the product rows with no nulls in required columns."""
    return rows.filter_without_pushdown(
        get_product_rows(raw, rules), ~F.col("incomplete")
    ).drop("incomplete")


def dedup_order(rules: SourceRules) -> list[Column]:
    """Return the sort order for deduplication, with the row number as the final tiebreaker."""
    if not rules.best_seller_wins:
        return [F.col(ROW_NO_COL)]
    published_first = status_priority(F.col("post_status"), PUBLISHED)
    return [published_first, F.desc("total_sales"), F.col(ROW_NO_COL)]


def clean_source(
    raw: DataFrame, rules: SourceRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return one complete, typed row per key, keeping its original `row_no`.

    A key is dropped if its top-ranked row is incomplete. `validate_first` ranks such rows last.
    """
    order_by = (
        ["incomplete", *dedup_order(rules)]
        if rules.validate_first
        else dedup_order(rules)
    )
    deduped_df = dedup_priority(
        get_product_rows(raw, rules), [*by, rules.key], order_by
    )
    clean_df = deduped_df.filter(~F.col("incomplete")).drop("incomplete")
    return (
        clean_df
        if rules.keeps_every_column
        else clean_df.select(*by, *rules.casts, ROW_NO_COL)
    )


def clean_sources(
    raw: Mapping[str, DataFrame], preset: Preset, by: Sequence[str] = ()
) -> Tables:
    """Clean each source using the preset's rules."""
    return {
        name: clean_source(df, preset.sources[name], by) for name, df in raw.items()
    }


def find_rejected_rows(raw: DataFrame, rules: SourceRules) -> DataFrame:
    """Return the raw rows that cleaning drops, with `reason`, `bad_columns` and `kept_row_no`.

    Only valid rows are shuffled, to join them to the row retained for their key. A single
    placeholder key can cause heavy skew, so the join is salted.
    """
    typed_df = cast_source_rows(raw.withColumn("_raw", F.struct("*")), rules)
    is_product = (
        F.col("post_type").eqNullSafe(PRODUCT) if rules.products_only else F.lit(True)
    )
    is_valid = is_product & ~F.col("incomplete")
    bad_columns = matching_condition_names(
        {name: is_product & F.isnull(name) for name in rules.required}
    )
    invalid_df = rows.filter_without_pushdown(typed_df, ~is_valid).select(
        "_raw.*",
        F.when(is_product, "incomplete").otherwise("not_product").alias("reason"),
        bad_columns.alias("bad_columns"),
    )

    valid_df = rows.filter_without_pushdown(typed_df, is_valid)
    retained_df = clean_source(raw, rules).select(
        rules.key, F.col(ROW_NO_COL).alias("kept_row_no")
    )
    hot_keys = find_hot_keys(typed_df, [rules.key])
    duplicates_df = (
        lookup_join(
            valid_df,
            retained_df,
            [rules.key],
            "left",
            spread_by=[ROW_NO_COL],
            hot=hot_keys,
        )
        .filter(~F.equal_null(ROW_NO_COL, "kept_row_no"))
        .select(
            "_raw.*",
            F.lit("duplicate_key").alias("reason"),
            text_array().alias("bad_columns"),
            "kept_row_no",
        )
    )
    return rows.union_all([invalid_df, duplicates_df])


def find_conflicting_keys(
    raw: DataFrame, rules: SourceRules, measure_col: str
) -> DataFrame:
    """Return keys with conflicting valid rows, with the min, max and first `measure_col` value."""
    value_columns = [name for name in rules.casts if name != rules.key]
    versions_df = (
        valid_rows(raw, rules)
        .groupBy(rules.key, *value_columns)
        .agg(F.count("*").alias("copies"), F.min(ROW_NO_COL).alias(ROW_NO_COL))
    )
    differing_columns = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in value_columns}
    )
    key_stats_df = versions_df.groupBy(rules.key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        differing_columns.alias("differing_columns"),
        F.min(measure_col).alias(f"min_{measure_col}"),
        F.max(measure_col).alias(f"max_{measure_col}"),
        F.min_by(measure_col, ROW_NO_COL).alias(f"kept_{measure_col}"),
    )
    return key_stats_df.filter(F.col("versions") > 1)
