"""Run the `RANKED` job over monthly exports and report month-over-month changes.

Each `export_month` is processed independently. All months share one query plan whose keys include
the month, so even a large month is distributed across the whole cluster.
"""

import math
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinledger.functions.lists import matching_condition_names
from vinledger.functions.scores import TOLERANCE
from vinledger.operators import periods, quality
from vinledger.operators.rows import filter_positive, union_all
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog, ranked_job
from vinledger.plans.cleaning import clean_source
from vinledger.plans.presets import RANKED
from vinledger.runtime import Tables, run_in_parallel, materialize, materialize_all
from vinledger.schemas import ERP_VALUE_COLUMNS, MONTH_COL, ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.exports import (
    SourcePaths,
    read_sources,
    add_missing_optional_columns,
)
from vinledger.sources.tables import read_partitions, replace_partitions

SCORED_COLUMNS = (
    MONTH_COL,
    *ranked_job.REVENUE_COLUMNS,
    "z_score",
    "upper_fence",
    "segment",
)
ABSENT = "ABSENT"

# Each month's results are published at 09:00 on the 15th of that month.
CUTOFF_DAY, CUTOFF_HOUR = 15, 9


def is_late() -> Column:
    """Return a predicate for rows received after their month's publication cutoff."""
    cutoff_parts = map(F.lit, (CUTOFF_DAY, CUTOFF_HOUR, 0, 0))
    return F.col("received_at") > F.make_timestamp_ntz(
        F.year(MONTH_COL), F.month(MONTH_COL), *cutoff_parts
    )


def score_monthly_products(raw: Tables, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Score and segment products within each month, including `extra_columns` in the result."""
    return catalog.scored_products(raw, RANKED, extra_columns, [MONTH_COL])


def backfill(
    spark: SparkSession,
    sources: SourcePaths,
    output_dir: str,
    month: date | None = None,
) -> DataFrame:
    """Run the job for `month`, or for every month in the sources, and return those months' scores.

    Writes the `scores`, `summary` and `quality` tables partitioned by month, overwriting only the
    processed partitions. A failed gate raises `GateFailed` before any score or summary is
    written.
    """
    by = [MONTH_COL]
    month_filter = F.col(MONTH_COL) == month if month else F.lit(True)
    raw = {
        name: df.filter(month_filter)
        for name, df in read_sources(spark, sources).items()
    }
    materialize_tables = partial(materialize_all, only=ranked_job.TABLES_TO_MATERIALIZE)
    tables = ranked_job.build_tables(
        add_missing_optional_columns(raw), materialize_tables, by
    )

    collector = MetricCollector(by)
    # Count the raw rows so a month still gets metrics even if cleaning drops all its rows.
    collector.count(union_all(df.select(MONTH_COL) for df in raw.values()))
    metrics = materialize(
        collector.select(
            quality.gate_results(ranked_job.gates(collector, tables)).alias("checks"),
            catalog.run_summary(collector, tables).alias("summary"),
        )
    )
    months = [month] if month else periods.distinct_periods(metrics, MONTH_COL)

    def write_partitions(name: str, df: DataFrame) -> None:
        replace_partitions(df, files.join(output_dir, name), MONTH_COL, months)

    report = metrics.select(MONTH_COL, F.inline("checks"))
    run_in_parallel(
        spark,
        partial(write_partitions, "quality", report),
        partial(quality.enforce, report),
    )
    scored = tables["scores"].select(*SCORED_COLUMNS).hint("rebalance", MONTH_COL)
    summary = metrics.select(MONTH_COL, "summary.*")
    run_in_parallel(
        spark,
        partial(write_partitions, "scores", scored),
        partial(write_partitions, "summary", summary),
    )
    return read_partitions(
        spark, files.join(output_dir, "scores"), MONTH_COL, months, scored.schema
    )


def clean_monthly_erp(erp_monthly: DataFrame) -> DataFrame:
    """Clean and deduplicate the ERP exports to one row per month and product."""
    return clean_source(erp_monthly, RANKED.sources["erp"], [MONTH_COL])


def price_history(erp_monthly: DataFrame) -> DataFrame:
    """Return the validity periods during which each product's price was unchanged."""
    price_periods = periods.validity_periods(
        clean_monthly_erp(erp_monthly), "product_id", MONTH_COL, "price"
    )
    renames = {"previous_value": "previous_price", "periods_seen": "months_seen"}
    return price_periods.withColumnsRenamed(renames)


def find_decimal_shift_errors(
    erp_monthly: DataFrame, tolerance_factor: float = 1.5
) -> DataFrame:
    """Find prices with a likely misplaced decimal point and add a `suggested_price`.

    A price is flagged if it is off from the product's median by a power of ten, within
    `tolerance_factor`. The median requires at least three months of prices. A single such error
    can skew a month's mean and standard deviation.
    """
    product_window = Window.partitionBy("product_id")
    price = F.col("price")
    median_price = F.when(
        F.count("*").over(product_window) >= 3, F.median(price).over(product_window)
    )
    log_ratio = F.log10(price) - F.log10("usual_price")
    decimal_shift = F.round(log_ratio)
    return (
        filter_positive(clean_monthly_erp(erp_monthly), "price")
        .select(
            MONTH_COL,
            "product_id",
            ROW_NO_COL,
            price,
            median_price.alias("usual_price"),
        )
        .filter(
            (decimal_shift != 0)
            & (
                F.abs(log_ratio - decimal_shift)
                <= math.log10(tolerance_factor) + TOLERANCE
            )
        )
        .withColumn("suggested_price", price / F.pow(10.0, decimal_shift))
    )


def catalog_changes(erp_monthly: DataFrame) -> DataFrame:
    """Return the products added, removed or changed in each export relative to the previous one."""
    months = periods.distinct_periods(erp_monthly, MONTH_COL)
    clean = clean_monthly_erp(erp_monthly)
    transitions = periods.compare_periods(
        clean, "product_id", MONTH_COL, months, ERP_VALUE_COLUMNS
    )
    before, after = F.col("before"), F.col("after")
    changed_columns = matching_condition_names(
        {name: before[name] != after[name] for name in ERP_VALUE_COLUMNS}
    )
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return transitions.filter(~before.eqNullSafe(after)).select(
        MONTH_COL,
        "product_id",
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        before["price"].alias("old_price"),
        after["price"].alias("new_price"),
    )


def revenue_from_cumulative_sales(raw: Tables) -> DataFrame:
    """Derive monthly units and revenue from the cumulative sales counter.

    Applies to products that had the same SKU in the previous month.
    """
    priced = catalog.with_revenue(
        catalog.clean_and_link_sources(raw, RANKED, [MONTH_COL]).joined(), RANKED
    )
    sales_deltas = periods.counter_increments(
        priced, ["product_id", "sku"], MONTH_COL, "total_sales"
    )
    return sales_deltas.select(
        MONTH_COL,
        "product_id",
        "sku",
        F.col("price").alias("unit_price"),
        F.col("increment").alias("month_units"),
        (F.col("price") * F.col("increment")).alias("month_revenue"),
        "counter_reset",
    )


def segment_migration(raw: Tables) -> DataFrame:
    """Aggregate product counts and revenue by month and segment transition."""
    scored = score_monthly_products(raw, ["revenue"])
    months = periods.distinct_periods(scored, MONTH_COL)
    tracked_columns = ["segment", "price", "revenue"]
    transitions = periods.compare_periods(
        scored, "product_id", MONTH_COL, months, tracked_columns
    )
    return transitions.groupBy(
        MONTH_COL,
        F.coalesce("before.segment", F.lit(ABSENT)).alias("from_segment"),
        F.coalesce("after.segment", F.lit(ABSENT)).alias("to_segment"),
    ).agg(
        F.count("*").alias("products"),
        F.count_if(F.col("before.price") == F.col("after.price")).alias(
            "same_price_products"
        ),
        F.coalesce(F.sum("after.revenue"), F.lit(0.0)).alias("revenue"),
    )


def late_corrections(raw: Tables) -> DataFrame:
    """Return the corrections that late-arriving rows make to each month's published results."""
    row_versions = matching_condition_names(
        {"published": ~is_late(), "final": F.lit(True)}
    )
    versioned = {
        name: df.withColumn("edition", F.explode(row_versions))
        for name, df in raw.items()
    }
    fact_columns = ["sku", "price", "total_sales"]
    scored = catalog.scored_products(
        versioned, RANKED, [*fact_columns, "revenue"], ["edition", MONTH_COL]
    )
    result = F.struct(F.struct(*fact_columns).alias("facts"), "revenue", "segment")
    pivoted = scored.groupBy(MONTH_COL, "product_id").agg(
        *(
            F.max(F.when(F.col("edition") == e, result)).alias(e)
            for e in ("published", "final")
        )
    )
    published = F.col("published")
    final = F.col("final")
    correction = (
        F.when(published.isNull(), "insert")
        .when(final.isNull(), "delete")
        .when(published["facts"] != final["facts"], "update")
        .when(published["segment"] != final["segment"], "relabel")
    )
    return pivoted.filter(correction.isNotNull()).select(
        MONTH_COL,
        "product_id",
        correction.alias("correction"),
        published["revenue"].alias("published_revenue"),
        final["revenue"].alias("final_revenue"),
        published["segment"].alias("published_segment"),
        final["segment"].alias("final_segment"),
    )
