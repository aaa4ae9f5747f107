"""Revenue, price statistics and segmentation queries for the reconciled catalog."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions.scores import ORDINARY, PREMIUM
from vinledger.operators import segmentation
from vinledger.operators.ordering import rank_rows
from vinledger.plans import catalog, insights, ranked_job
from vinledger.plans.presets import FIRST_SEEN, RANKED
from vinledger.queries.inputs import exports, resolve_output_dir, table
from vinledger.runtime import run_in_parallel
from vinledger.schemas import ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.tables import TableStore

Z_THRESHOLDS = (1.5, 2.0, 2.5, 3.0)
FENCE_FACTORS = (1.0, 1.5, 3.0)
QUARTILE_RANK_ERROR = 0.00025
STOCK_DATE = date(2024, 12, 15)
LISTING_DATE_FORMATS = ("dd/MM/yyyy HH:mm",)


def product_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute revenue as price times units sold for products where both are non-negative.

    Writes the rows and their grand total under `tables/`, and exports the rows as workbooks.
    """
    output_path = resolve_output_dir(spark, output_dir)
    store = TableStore(spark, files.join(output_path, "tables"))
    consolidated_df = catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).joined()
    revenue_df = store.save({"revenue": ranked_job.revenue_rows(consolidated_df)})[
        "revenue"
    ]
    run_in_parallel(
        spark,
        partial(store.save, {"total_revenue": revenue_df.agg(catalog.total_revenue())}),
        partial(catalog.export_revenue, revenue_df, files.join(output_path, "exports")),
    )
    return revenue_df


def premium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium wines and their revenue by descending price, without running a full job."""
    scored_df = ranked_job.scored_products(exports(spark, data_dir))
    premium_df = segmentation.split_segments(scored_df)["premium"]
    return premium_df.orderBy(F.desc("unit_price"), "product_id")


def revenue_by_product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen job's revenue report, with rows numbered by descending revenue."""
    columns = ["post_title", "total_sales", "revenue", ROW_NO_COL]
    priced_df = catalog.materialize_priced_products(
        exports(spark, data_dir), FIRST_SEEN, columns
    )
    return rank_rows(
        catalog.revenue_by_product(priced_df), [F.desc("revenue"), "product_id"]
    )


def shared_sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs whose sales are double-counted, with the minimum revenue overstatement."""
    consolidated_df = catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).joined()
    return insights.shared_sku_revenue(catalog.with_revenue(consolidated_df, RANKED))


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = STOCK_DATE,
    date_formats: Sequence[str] = LISTING_DATE_FORMATS,
) -> DataFrame:
    """Compute each listing's stock value and days of coverage at its average sales rate."""
    consolidated_df = catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).joined()
    return insights.compute_stock_coverage(consolidated_df, as_of, date_formats)


def recoverable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products dropped in cleaning for a price format like '12,50', with their revenue."""
    return insights.recoverable_prices(exports(spark, data_dir))


def revenue_by_segment_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by price segment and stock status, with subtotals and a grand total."""
    columns = ["stock_status", "total_sales", "revenue"]
    scored_df = catalog.scored_products(exports(spark, data_dir), RANKED, columns)
    return insights.revenue_breakdown(scored_df)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share for Pareto analysis."""
    scored_df = catalog.scored_products(exports(spark, data_dir), RANKED, ["revenue"])
    return insights.revenue_concentration(scored_df)


def price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean, standard deviations, exact quartiles and IQR fences per preset."""
    return insights.price_statistics_by_preset(exports(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first-seen job's products above the z-score threshold, the IQR fence and both."""
    return catalog.scored_products(exports(spark, data_dir), FIRST_SEEN).agg(
        F.count_if("above_z").alias("above_z_count"),
        F.count_if("above_fence").alias("above_fence_count"),
        F.count_if(F.col("segment") == PREMIUM).alias("premium_count"),
        F.count_if(F.col("segment") == ORDINARY).alias("ordinary_count"),
        F.count("*").alias("total_count"),
    )


def run_summary_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven run summary metrics for each of the three presets."""
    return insights.summaries_by_preset(exports(spark, data_dir))


def preset_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose results differ between presets."""
    return insights.preset_disagreements(exports(spark, data_dir))


def segment_within_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine's price segment within its vintage and across the whole catalog."""
    score_columns = "z_score", "upper_fence", "vintage_segment", "overall_segment"
    scored_df = insights.segments_by_vintage(exports(spark, data_dir))
    return scored_df.select(
        "product_id", "vintage", F.col("price").alias("unit_price"), *score_columns
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the premium segment for each combination of z-score threshold and fence factor."""
    scored_df = catalog.scored_products(exports(spark, data_dir), RANKED, ["revenue"])
    return insights.threshold_sensitivity(scored_df, Z_THRESHOLDS, FENCE_FACTORS)


def premium_tiers_by_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign premium tiers by iteratively removing high-price outliers until none remain."""
    priced_df = catalog.materialize_priced_products(exports(spark, data_dir), RANKED)
    tiers_df = segmentation.assign_premium_tiers(
        priced_df, "price", RANKED.premium_rule
    )
    return tiers_df.withColumnRenamed("price", "unit_price")


def approx_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranked preset's segments using approximate quartiles.

    This avoids sorting a large number of distinct prices.
    """
    priced_df = catalog.materialize_priced_products(exports(spark, data_dir), RANKED)
    scored_df = insights.approx_segments(priced_df, QUARTILE_RANK_ERROR)
    score_columns = "z_score", "q1", "q3", "upper_fence", "segment"
    return scored_df.select(
        "product_id", F.col("price").alias("unit_price"), *score_columns
    )


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with outlier values using the exact z-score and IQR rule applied to prices."""
    events_df = table(spark, data_dir, "events").filter(F.abs("value") < math.inf)
    scored_df = segmentation.segment(events_df, "value", segmentation.PremiumRule())
    outliers_df = segmentation.split_segments(scored_df)["premium"]
    return outliers_df.select(
        "event_id", "event_type", "value", "z_score", "upper_fence"
    )
