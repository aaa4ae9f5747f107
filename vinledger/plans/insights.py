"""Revenue analysis and segmentation sensitivity reports for the reconciled catalog."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import scores
from vinledger.functions.casts import to_euro_amount, to_timestamp_lenient
from vinledger.functions.text import vintage
from vinledger.operators import segmentation, statistics
from vinledger.operators.dedup import dedup_priority
from vinledger.operators.joins import attach_stats, with_group_totals
from vinledger.operators.ordering import rank_rows
from vinledger.operators.rows import union_with_label
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog
from vinledger.plans.cleaning import valid_rows
from vinledger.plans.presets import PRESETS, RANKED, Preset
from vinledger.runtime import Tables, run_in_parallel, materialize
from vinledger.schemas import ROW_NO_COL

ALL = "ALL"


def _union_across_presets(
    raw: Tables, compute: Callable[[Tables, Preset], DataFrame]
) -> DataFrame:
    """Run `compute(raw, preset)` for all presets in parallel and union the labeled results."""
    results = run_in_parallel(
        raw["erp"].sparkSession, *(partial(compute, raw, p) for p in PRESETS)
    )
    return union_with_label(
        {preset.name: df for preset, df in zip(PRESETS, results)}, "preset"
    )


def summaries_by_preset(raw: Tables) -> DataFrame:
    """Return the seven run summary metrics for each preset."""

    def summarize(raw: Tables, preset: Preset) -> DataFrame:
        collector = MetricCollector()
        tables = catalog.build_summary_tables(raw, preset)
        return collector.select(
            catalog.run_summary(collector, tables).alias("summary")
        ).select("summary.*")

    return _union_across_presets(raw, summarize)


def price_statistics_by_preset(raw: Tables) -> DataFrame:
    """Return descriptive statistics for the prices that each preset uses.

    Includes the count, mean, sample and population standard deviations, quartiles and IQR fences.
    """

    def describe_prices(raw: Tables, preset: Preset) -> DataFrame:
        prices = preset.premium_rule.population(
            catalog.materialize_priced_products(raw, preset), "price"
        )
        return statistics.describe(prices, "price")

    return (
        _union_across_presets(raw, describe_prices)
        .withColumns(segmentation.fence_columns(RANKED.premium_rule.fence_factor))
        .withColumnsRenamed({"value_count": "price_count", "mean": "mean_price"})
    )


def preset_disagreements(raw: Tables) -> DataFrame:
    """Return the products whose presence, quantity or segment differs between presets."""

    def score_products(raw: Tables, preset: Preset) -> DataFrame:
        scored = catalog.scored_products(raw, preset, ["total_sales", "revenue"])
        quantity = F.col("total_sales").cast("double")
        return scored.select("product_id", quantity, "revenue", "segment")

    def differs(column: str) -> Column:
        return F.min(column) != F.max(column)

    difference = (
        F.when(F.count("*") < len(PRESETS), "presence")
        .when(differs("total_sales"), "quantity")
        .when(differs("segment"), "segment")
    )
    pivot_columns = (
        F.max(F.when(F.col("preset") == preset.name, F.col(name))).alias(
            f"{preset.name}_{name}"
        )
        for name, preset in product(["revenue", "segment"], PRESETS)
    )
    by_product = _union_across_presets(raw, score_products).groupBy("product_id")
    return by_product.agg(difference.alias("difference"), *pivot_columns).filter(
        F.isnotnull("difference")
    )


def shared_sku_revenue(priced: DataFrame) -> DataFrame:
    """Report revenue for SKUs shared by several products, each credited with the SKU's full sales.

    The minimum overstatement sums the revenue of all but one highest-priced product. Subtracting
    that product from the total instead could lose the others to floating-point cancellation.
    """
    price_levels = priced.groupBy("sku", "price", "total_sales", "revenue").agg(
        F.count("*").alias("products"), F.min("product_id").alias("product_id")
    )
    price_aggs = [F.max("price").alias("max_price")]
    price_levels = with_group_totals(
        materialize(price_levels), ["sku"], price_aggs, spread_by=["price"]
    )
    excess_count = F.col("products") - (F.col("price") == F.col("max_price")).cast(
        "long"
    )
    skus = price_levels.groupBy("sku").agg(
        F.sum("products").alias("products"),
        F.min("product_id").alias("first_product_id"),
        F.max("total_sales").alias("quantity_sold"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.col("revenue") * F.col("products")).alias("reported_revenue"),
        F.sum(F.when(excess_count > 0, F.col("revenue") * excess_count)).alias(
            "least_overstatement"
        ),
    )
    return skus.filter(F.col("products") > 1)


def compute_stock_coverage(
    consolidated: DataFrame, as_of: date, date_formats: Sequence[str]
) -> DataFrame:
    """Compute total stock, stock value and days of cover for each SKU.

    Days of cover use the average daily sales since `listed_on`. Negative stock and prices count
    as 0. `stock_units` is null if the sum overflows a 64-bit integer.
    """
    units, price = (F.greatest(name, F.lit(0)) for name in ("stock_quantity", "price"))
    skus = consolidated.groupBy("sku", "total_sales", "post_date").agg(
        F.try_sum(units).alias("stock_units"), F.sum(units * price).alias("stock_value")
    )
    listed_on = to_timestamp_lenient(F.col("post_date"), date_formats).cast("date")
    days_listed = F.datediff(F.lit(as_of), "listed_on")
    sales = F.col("total_sales")
    cover_days = F.col("stock_units").cast("double") * F.col("days_listed") / sales
    return (
        skus.select(
            "sku", "stock_units", "stock_value", sales, listed_on.alias("listed_on")
        )
        .withColumn("days_listed", F.when(days_listed > 0, days_listed))
        .withColumn("cover_days", F.when(sales > 0, cover_days))
    )


def recoverable_prices(raw: Tables) -> DataFrame:
    """Find ERP products dropped only because their price contains a comma or a euro sign.

    Returns the first such row per product, and the `revenue` it would add if its link resolves.
    """
    rules = RANKED.sources["erp"]
    lenient_rules = replace(rules, casts={**rules.casts, "price": to_euro_amount})
    candidates = (
        raw["erp"]
        .withColumn("raw_price", F.col("price"))
        .filter(F.col("price").rlike("[,€]"))
    )
    recovered = dedup_priority(
        valid_rows(candidates, lenient_rules), ["product_id"], [ROW_NO_COL]
    )
    bridge = catalog.clean_and_link_sources(raw, RANKED)
    dropped = materialize(recovered.join(bridge.left, "product_id", "left_anti"))
    recovered_revenue = catalog.with_revenue(
        replace(bridge, left=dropped).joined(), RANKED
    )
    return dropped.select("product_id", ROW_NO_COL, "raw_price", "price").join(
        recovered_revenue.select("product_id", "revenue"), "product_id", "left"
    )


def revenue_breakdown(scored: DataFrame) -> DataFrame:
    """Aggregate products, units and revenue by segment and stock status, by segment, and overall."""
    group_columns = ["segment", "stock_status"]
    details = materialize(
        scored.groupBy(*group_columns).agg(
            F.count("*").alias("products"),
            F.sum(F.col("total_sales").cast("decimal(28,0)")).alias("units_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Aggregate each grain separately: a rollup returns no grand total for an empty catalog.
    sums = [F.sum(name).alias(name) for name in ("products", "units_sold", "revenue")]
    grains = {
        "detail": details,
        "segment": details.groupBy("segment").agg(*sums),
        "total": details.agg(*sums).fillna(0),
    }
    derived_columns = {
        "units_sold": F.col("units_sold").try_cast("long"),
        "revenue_share": F.try_divide(
            "revenue", details.agg(F.sum("revenue")).scalar()
        ),
    }
    return (
        union_with_label(grains, "grain")
        .fillna(ALL, group_columns)
        .withColumns(derived_columns)
    )


def revenue_concentration(scored: DataFrame) -> DataFrame:
    """Rank products by descending revenue and compute their cumulative revenue share."""
    products = scored.select("product_id", "segment", "revenue")
    order_by = [F.round("revenue", 6).desc(), "product_id"]
    ranked = rank_rows(products, order_by, running=["revenue"])
    return (
        attach_stats(ranked, products.agg(catalog.total_revenue()))
        .withColumn("running_share", F.try_divide("running_revenue", "total_revenue"))
        .withColumnRenamed("line_no", "revenue_rank")
        .drop("total_revenue")
    )


def segments_by_vintage(raw: Tables) -> DataFrame:
    """Return each product's segment within its vintage and across the whole catalog."""
    priced = catalog.with_revenue(
        catalog.clean_and_link_sources(raw, RANKED).joined(), RANKED
    )
    year = vintage(F.col("post_title")).alias("vintage")
    wines = materialize(priced.select("product_id", year, "price"))
    overall = catalog.score(wines, RANKED).withColumnRenamed(
        "segment", "overall_segment"
    )
    scored = catalog.score(
        overall.select(*wines.columns, "overall_segment"), RANKED, ["vintage"]
    )
    return scored.withColumnRenamed("segment", "vintage_segment")


def threshold_sensitivity(
    scored: DataFrame, z_thresholds: Sequence[float], fence_factors: Sequence[float]
) -> DataFrame:
    """Compute premium segment metrics for every z-score threshold and fence factor combination.

    The whole parameter grid is aggregated in a single scan, without exploding the input rows.
    """
    price, revenue = F.col("price"), F.col("revenue")
    above_z = {z: scores.exceeds(F.col("z_score"), z) for z in z_thresholds}
    above_fence = {
        factor: scores.exceeds(
            price, scores.iqr_fences(F.col("q1"), F.col("q3"), factor)[1]
        )
        for factor in fence_factors
    }

    def summarize_premium(z: float, factor: float) -> Column:
        is_premium = above_z[z] & above_fence[factor]
        return F.struct(
            F.lit(float(z)).alias("z_threshold"),
            F.lit(float(factor)).alias("fence_factor"),
            F.count_if(is_premium).alias("premium_count"),
            F.coalesce(F.sum(F.when(is_premium, revenue)), F.lit(0.0)).alias(
                "premium_revenue"
            ),
            F.min(F.when(is_premium, price)).alias("lowest_premium_price"),
        )

    grid = F.array(
        *(
            summarize_premium(z, factor)
            for z, factor in product(z_thresholds, fence_factors)
        )
    )
    return scored.agg(grid.alias("grid")).select(F.inline("grid"))


def approx_segments(priced: DataFrame, rank_error: float) -> DataFrame:
    """Segment products with the `RANKED` rule, using approximate quartiles.

    `rank_error` bounds each quartile's rank error, as a fraction of the row count.
    """
    rule = replace(RANKED.premium_rule, rank_error=rank_error)
    return segmentation.segment(priced, "price", rule)
