"""Shared post-cleaning transformations: joins, revenue, scoring and summary metrics."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import scores
from vinledger.operators import rows, segmentation
from vinledger.operators.linking import BridgeJoin
from vinledger.operators.tally import MetricCollector
from vinledger.plans.cleaning import clean_sources
from vinledger.plans.presets import Preset
from vinledger.runtime import Tables, run_in_parallel, materialize, materialize_all
from vinledger.schemas import ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.csv_files import write_csv
from vinledger.sources.workbooks import write_workbooks

REVENUE_FACTORS = ("price", "total_sales")

# Column aliases used in the revenue reports.
REPORT_COLUMN_ALIASES = {"price": "unit_price", "total_sales": "quantity_sold"}

_MISSING_FLAGS = {"missing_left": "missing_in_erp", "missing_right": "missing_in_web"}


def link_sources(
    cleaned: Mapping[str, DataFrame],
    by: Sequence[str] = (),
    skew_keys_df: DataFrame | None = None,
) -> BridgeJoin:
    """Build a bridge join from the cleaned ERP (left) to the web table (right) via the link table.

    Joined rows keep the ERP `row_no`. Skewed SKUs are detected in `skew_keys_df`, which defaults
    to the link table.
    """
    return BridgeJoin(
        left=cleaned["erp"],
        links=cleaned["link"].drop(ROW_NO_COL),
        right=cleaned["web"].drop(ROW_NO_COL).withColumn("id_web", F.col("sku")),
        left_on=[*by, "product_id"],
        right_on=[*by, "id_web"],
        census=cleaned["link"] if skew_keys_df is None else skew_keys_df,
    )


def clean_and_link_sources(
    raw: Mapping[str, DataFrame], preset: Preset, by: Sequence[str] = ()
) -> BridgeJoin:
    """Clean and join the raw sources in a single plan, without materializing anything.

    Skewed SKUs are detected in the raw link table, which needs one column and no deduplication.
    """
    skew_keys_df = rows.apply_schema(
        raw["link"], {"id_web": preset.sources["link"].casts["id_web"]}
    )
    return link_sources(clean_sources(raw, preset, by), by, skew_keys_df)


def materialize_clean_sources(
    raw: Mapping[str, DataFrame], preset: Preset, extra_columns: Iterable[str] = ()
) -> Tables:
    """Materialize the cleaned sources with their join keys, revenue factors and `extra_columns`."""
    columns = dict.fromkeys(
        ["product_id", "id_web", "sku", *REVENUE_FACTORS, *extra_columns]
    )
    cleaned = clean_sources(raw, preset)
    return materialize_all(
        {
            name: rows.select_existing_columns(df, columns)
            for name, df in cleaned.items()
        }
    )


def link_status(bridge: BridgeJoin) -> DataFrame:
    """Return all links with `missing_in_erp` and `missing_in_web` flags."""
    return bridge.link_status().withColumnsRenamed(_MISSING_FLAGS)


def split_links(status_df: DataFrame) -> Tables:
    """Split the output of `link_status` into 'valid_links' and 'orphan_links'."""
    flags = _MISSING_FLAGS.values()
    is_orphan = F.greatest(*flags)
    return {
        "valid_links": status_df.filter(~is_orphan).drop(*flags),
        "orphan_links": status_df.filter(is_orphan),
    }


def orphan_links(bridge: BridgeJoin) -> DataFrame:
    """Return links that are unmatched on at least one side, flagged as in `link_status`."""
    return bridge.orphan_rows().withColumnsRenamed(_MISSING_FLAGS)


def orphan_counts(collector: MetricCollector, orphans_df: DataFrame) -> list[Column]:
    """Return the orphan link count for each side, as columns to select from `collector`."""
    flags = _MISSING_FLAGS.values()
    return [
        collector.count(orphans_df, F.col(flag)).alias(f"links_{flag}")
        for flag in flags
    ]


def with_revenue(products: DataFrame, preset: Preset) -> DataFrame:
    """Keep products whose price and sales are valid for the preset, and add `revenue`."""
    filter_valid = (
        rows.drop_incomplete if preset.keeps_negatives else rows.filter_non_negative
    )
    revenue = scores.line_revenue(F.col("price"), F.col("total_sales"))
    return filter_valid(products, REVENUE_FACTORS).withColumn("revenue", revenue)


def materialize_priced_products(
    raw: Mapping[str, DataFrame],
    preset: Preset,
    extra_columns: Iterable[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Materialize the ID, price and `extra_columns` of products with valid revenue.

    Both the statistics and the labelling read these rows, so materializing runs the joins once,
    and only for the columns the caller needs.
    """
    priced = with_revenue(clean_and_link_sources(raw, preset, by).joined(), preset)
    return materialize(
        priced.select(*dict.fromkeys([*by, "product_id", "price", *extra_columns]))
    )


def score(priced: DataFrame, preset: Preset, by: Sequence[str] = ()) -> DataFrame:
    """Add price statistics, z-score and segment to materialized priced products."""
    return segmentation.segment(
        priced, "price", preset.premium_rule, by, spread_by=["product_id"]
    )


def scored_products(
    raw: Mapping[str, DataFrame],
    preset: Preset,
    extra_columns: Iterable[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Score products from the raw sources, without stage checkpoints, quality gates or exports."""
    return score(
        materialize_priced_products(raw, preset, extra_columns, by), preset, by
    )


def revenue_by_product(priced: DataFrame) -> DataFrame:
    """Return the first price, total units sold and total revenue per product and title."""
    return priced.groupBy("product_id", "post_title").agg(
        F.min_by("price", ROW_NO_COL).alias("unit_price"),
        F.sum("total_sales").alias("quantity_sold"),
        F.sum("revenue").alias("revenue"),
    )


def total_revenue() -> Column:
    """Return an aggregate expression for unrounded total revenue, defaulting to 0."""
    return F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue")


def segment_totals(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the product count and total revenue per segment."""
    return scored.groupBy(*by, "segment").agg(
        F.count("*").alias("products"), total_revenue()
    )


def run_summary(collector: MetricCollector, tables: Mapping[str, DataFrame]) -> Column:
    """Return the run's summary metrics, as a struct to select from `collector`."""
    scored = tables["scores"]
    segment = F.col("segment")
    return F.struct(
        collector.count(tables["erp_clean"]).alias("erp_clean_rows"),
        collector.count(tables["web_clean"]).alias("web_clean_rows"),
        collector.count(tables["valid_links"]).alias("valid_links"),
        collector.count(tables["consolidated"]).alias("consolidated_rows"),
        collector.total(scored, F.sum("revenue")).alias("total_revenue"),
        collector.count(scored, segment == scores.PREMIUM).alias("premium_count"),
        collector.count(scored, segment == scores.ORDINARY).alias("ordinary_count"),
    )


def build_joined_tables(
    raw: Mapping[str, DataFrame], preset: Preset, extra_columns: Iterable[str] = ()
) -> Tables:
    """Return the materialized clean sources, valid and orphan links, and consolidated products."""
    cleaned = materialize_clean_sources(raw, preset, extra_columns)
    bridge = link_sources(cleaned)
    return {
        **{f"{name}_clean": df for name, df in cleaned.items()},
        "valid_links": bridge.valid_links(),
        "orphan_links": orphan_links(bridge),
        "consolidated": bridge.joined(),
    }


def build_summary_tables(
    raw: Mapping[str, DataFrame], preset: Preset, extra_columns: Iterable[str] = ()
) -> Tables:
    """Return the tables `run_summary` needs: the output of `build_joined_tables` plus 'scores'."""
    tables = materialize_all(
        build_joined_tables(raw, preset, extra_columns), only=["consolidated"]
    )
    return {
        **tables,
        "scores": score(with_revenue(tables["consolidated"], preset), preset),
    }


def export_segments(
    scored: DataFrame,
    exports_dir: str,
    order_by: Sequence[Column | str] = (),
    bom: bool = False,
) -> list[str]:
    """Write the premium and ordinary segments as separate CSV outputs and return their paths."""
    segments = segmentation.split_segments(scored)
    segments_by_path = {
        files.join(exports_dir, name): df for name, df in segments.items()
    }
    write_tasks = (
        partial(write_csv, df, path, order_by, bom)
        for path, df in segments_by_path.items()
    )
    run_in_parallel(scored.sparkSession, *write_tasks)
    return list(segments_by_path)


def export_revenue(report: DataFrame, exports_dir: str) -> None:
    """Write a revenue report as workbooks, sorted by descending revenue."""
    order_by = [F.desc("revenue"), "product_id"]
    write_workbooks(report, files.join(exports_dir, "revenue"), "revenue", order_by)
