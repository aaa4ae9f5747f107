"""Data quality profiles of the three raw exports, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.functions import casts
from vinledger.functions.text import null_tokens
from vinledger.operators import profiling, quality
from vinledger.operators.profiling import ProfileView
from vinledger.operators.rows import Cast, apply_schema, union_all, union_with_label
from vinledger.operators.tally import MetricCollector
from vinledger.plans.cleaning import PRODUCT
from vinledger.plans.presets import FIRST_SEEN, RANKED
from vinledger.runtime import Tables
from vinledger.schemas import KEY_COLUMNS, ROW_NO_COL, SOURCES


def missing_values(raw: Tables) -> DataFrame:
    """Count nulls per column in each raw source and in the web product rows after casting."""
    source_views = {
        name: ProfileView.whole(df.drop(ROW_NO_COL)) for name, df in raw.items()
    }
    typed_columns = {
        name: cast(F.col(name))
        for name, cast in FIRST_SEEN.sources["web"].casts.items()
    }
    web = raw["web"].withColumn("_is_product", typed_columns["post_type"] == PRODUCT)
    product_view = ProfileView(
        F.col("_is_product"), {**source_views["web"].cells, **typed_columns}
    )
    return union_all(
        [
            profiling.missing_profile(raw["erp"], {"erp": source_views["erp"]}),
            profiling.missing_profile(
                web, {"web": source_views["web"], "web_products": product_view}
            ),
            profiling.missing_profile(raw["link"], {"link": source_views["link"]}),
        ]
    )


def duplicates(raw: Tables) -> DataFrame:
    """Profile duplicate rows and raw keys per source. Web keys are checked on product rows only."""
    key_filters = {"web": F.col("post_type") == PRODUCT}
    profiles = {
        name: profiling.duplicate_profile(
            df.drop(ROW_NO_COL), KEY_COLUMNS[name], key_filters.get(name, F.lit(True))
        )
        for name, df in raw.items()
    }
    return union_with_label(profiles, "source_name")


def numeric_cast_failures(raw: Tables) -> DataFrame:
    """Report the values in each numeric column that fail the `RANKED` preset's casts."""

    def as_double(cast: Cast) -> Cast:
        return lambda cell: cast(cell).cast("double")

    reports = {}
    for name, df in raw.items():
        numeric_casts = {
            column: as_double(cast)
            for column, cast in RANKED.sources[name].casts.items()
            if cast in (casts.to_long, casts.to_double)
        }
        reports[name] = profiling.coercion_report(df, numeric_casts, ROW_NO_COL)
    return union_with_label(reports, "source_name")


def timestamp_parse_failures(web: DataFrame) -> DataFrame:
    """Report web timestamps that fail to parse, and how many would parse with a day-first format."""
    is_recoverable = (
        F.isnull("typed") & casts.to_timestamp_day_first(F.col("raw")).isNotNull()
    )
    extra_metrics = [
        F.count_if(is_recoverable).alias("day_first_count"),
        F.min("typed").alias("earliest"),
        F.max("typed").alias("latest"),
    ]
    timestamp_casts = dict.fromkeys(
        ["post_date", "post_modified"], casts.to_timestamp_lenient
    )
    return profiling.coercion_report(web, timestamp_casts, ROW_NO_COL, extra_metrics)


def check_raw_sources(raw: Tables) -> DataFrame:
    """Run quality checks similar to the `RANKED` job's on the typed but unfiltered sources."""
    erp, web, link = (
        apply_schema(raw[name], RANKED.sources[name].casts) for name in SOURCES
    )
    web = apply_schema(web, {"post_type": null_tokens})
    skus = web.withColumnRenamed("sku", "id_web")
    collector = MetricCollector()

    def check_unique_ignoring_nulls(df: DataFrame, key: str) -> quality.Check:
        return quality.check_unique(collector, df.filter(F.isnotnull(key)), [key])

    null_key_count = profiling.null_cell_count(
        collector, link, ["product_id", "id_web"]
    )
    checks = {
        "erp_unique": check_unique_ignoring_nulls(erp, "product_id"),
        "web_unique": check_unique_ignoring_nulls(web, "sku"),
        "link_unique": check_unique_ignoring_nulls(link, "product_id"),
        "erp_price_filled": quality.check_not_null(collector, erp, ["price"]),
        "erp_price_sign": quality.check_non_negative(
            collector, erp, "price", quality.WARNING
        ),
        "web_products_only": quality.check_accepted_values(
            collector, web, "post_type", [PRODUCT]
        ),
        "web_sku_filled": quality.check_not_null(collector, web, ["sku"]),
        "link_null_cells": quality.check_no_violations(null_key_count),
        "link_in_erp": quality.check_foreign_key(collector, link, erp, "product_id"),
        "link_in_web": quality.check_foreign_key(collector, link, skus, "id_web"),
    }
    return quality.quality_report(collector, [quality.Gate("delivery", checks)])
