"""The recommended job: stage, clean, reconcile, score, validate and export.

The output directory contains `tables/` (every stage, by name), `reports/` (JSON) and `exports/`
(workbooks and CSV). A rerun overwrites the first two. New exports are published only if all
quality gates pass.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators import profiling, quality, rows, segmentation
from vinledger.operators.joins import attach_stats
from vinledger.operators.quality import Gate
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog
from vinledger.plans.cleaning import PRODUCT, clean_sources
from vinledger.plans.presets import RANKED
from vinledger.runtime import Tables, run_in_parallel
from vinledger.schemas import ERP_VALUE_COLUMNS, KEY_COLUMNS, SOURCES, WEB_VALUE_COLUMNS
from vinledger.sources import files
from vinledger.sources.exports import (
    SourcePaths,
    read_sources,
    add_missing_optional_columns,
)
from vinledger.sources.json_files import write_reports
from vinledger.sources.publishing import publish
from vinledger.sources.tables import TableStore
from vinledger.sources.workbooks import write_workbooks

CONSOLIDATED_COLUMNS = (
    "product_id",
    "id_web",
    "sku",
    *ERP_VALUE_COLUMNS,
    *WEB_VALUE_COLUMNS,
)
REVENUE_COLUMNS = (
    "product_id",
    "sku",
    "post_title",
    "unit_price",
    "quantity_sold",
    "revenue",
)
SCORED_COLUMNS = (
    *REVENUE_COLUMNS,
    *(
        "mean_price",
        "stddev_price",
        "q1",
        "q3",
        "iqr",
        "z_score",
        "upper_fence",
        "segment",
    ),
)

# Tables that require a shuffle to compute and are read more than once.
TABLES_TO_MATERIALIZE = (
    "erp_clean",
    "web_clean",
    "link_clean",
    "link_status",
    "revenue",
    "price_stats",
)

MaterializeTables = Callable[[Tables], Tables]


def run(
    spark: SparkSession,
    sources: SourcePaths,
    output_dir: str,
    database: str | None = None,
) -> Tables:
    """Run the job and return its saved tables by name, plus both segments combined as 'scores'.

    Raises `MissingSources` before processing starts and `GateFailed` before anything is
    exported. If `database` is set, the tables are also registered in the catalog.
    """
    return run_on(read_sources(spark, sources), output_dir, database)


def run_on(
    raw: Mapping[str, DataFrame], output_dir: str, database: str | None = None
) -> Tables:
    """Run the job on source DataFrames that are already loaded. See `run`."""
    spark = raw["erp"].sparkSession
    store = TableStore(spark, files.join(output_dir, "tables"), database)
    staged = stage(raw, store)
    tables = build_tables(add_missing_optional_columns(staged), store.save)

    collector = MetricCollector()
    metrics_df = collector.select(
        quality.gate_results(gates(collector, tables)).alias("checks"),
        _quality_metrics(collector, staged, tables).alias("findings"),
        catalog.run_summary(collector, tables).alias("summary"),
    )
    tables |= store.save({"run_figures": metrics_df})
    reports = {
        "quality": tables["run_figures"].select(F.inline("checks")),
        "findings": tables["run_figures"].select("findings.*"),
        "summary": tables["run_figures"].select("summary.*"),
    }
    write_reports(reports, files.join(output_dir, "reports"))
    quality.enforce(reports["quality"])

    with publish(spark, output_dir) as exports_dir:
        run_in_parallel(
            spark,
            partial(export_consolidated, tables["consolidated"], exports_dir),
            partial(catalog.export_revenue, tables["revenue"], exports_dir),
            partial(export_segments, tables["scores"], exports_dir),
        )
    return tables


def stage(raw: Mapping[str, DataFrame], store: TableStore) -> Tables:
    """Save each source unchanged as `stg_<source>` and return the staged tables by source name."""
    return dict(
        zip(raw, store.save({f"stg_{name}": df for name, df in raw.items()}).values())
    )


def build_tables(
    raw: Mapping[str, DataFrame], materialize: MaterializeTables, by: Sequence[str] = ()
) -> Tables:
    """Build all tables. `materialize` receives each stage's tables and decides which to persist."""
    cleaned = clean_sources(raw, RANKED, by)
    tables = materialize({f"{name}_clean": df for name, df in cleaned.items()})
    bridge = catalog.link_sources(
        {name: tables[f"{name}_clean"] for name in SOURCES}, by
    )
    # Join the products independently of the link status so a quality gate can cross-check the two.
    consolidated = bridge.joined().select(*by, *CONSOLIDATED_COLUMNS)
    tables |= materialize(
        {"link_status": catalog.link_status(bridge), "consolidated": consolidated}
    )
    links = catalog.split_links(tables["link_status"])
    tables |= materialize(
        {**links, "revenue": revenue_rows(tables["consolidated"], by)}
    )

    revenue = tables["revenue"]
    rule = RANKED.premium_rule
    tables |= materialize(
        {
            "total_revenue": revenue.groupBy(*by).agg(catalog.total_revenue()),
            "price_stats": segmentation.price_stats(revenue, "unit_price", rule, by),
        }
    )
    with_stats = attach_stats(
        revenue, tables["price_stats"], by, spread_by=["product_id"]
    )
    scored = segmentation.label(with_stats, "unit_price", rule).select(
        *by, *SCORED_COLUMNS
    )
    segments = materialize(segmentation.split_segments(scored))
    return {**tables, **segments, "scores": scored}


def revenue_rows(consolidated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return revenue report rows for products with non-negative price and sales."""
    revenue = catalog.with_revenue(consolidated, RANKED).withColumnsRenamed(
        catalog.REPORT_COLUMN_ALIASES
    )
    return revenue.select(*by, *REVENUE_COLUMNS)


def scored_products(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the scored products without saving stages, running quality gates or exporting."""
    scored = catalog.scored_products(
        raw, RANKED, ["sku", "post_title", "total_sales", "revenue"]
    )
    return scored.withColumnsRenamed(catalog.REPORT_COLUMN_ALIASES).select(
        *SCORED_COLUMNS
    )


def gates(collector: MetricCollector, tables: Tables) -> list[Gate]:
    """Build the quality gates: 13 checks and one warning, even those cleaning should guarantee."""
    erp, web, link = (tables[f"{name}_clean"] for name in SOURCES)
    valid_links = tables["valid_links"]
    revenue = tables["revenue"]
    premium = tables["premium"]
    ordinary = tables["ordinary"]
    skus = web.withColumnRenamed("sku", "id_web")
    is_premium = RANKED.premium_rule.holds("unit_price")
    checks = {
        "erp": {
            "erp_unique": quality.check_unique(collector, erp, ["product_id"]),
            "erp_price_filled": quality.check_not_null(collector, erp, ["price"]),
            "erp_price_sign": quality.check_non_negative(
                collector, erp, "price", quality.WARNING
            ),
        },
        "web": {
            "web_unique": quality.check_unique(collector, web, ["sku"]),
            "web_products_only": quality.check_accepted_values(
                collector, web, "post_type", [PRODUCT]
            ),
            "web_sku_filled": quality.check_not_null(collector, web, ["sku"]),
        },
        "link": {
            "link_unique": quality.check_unique(collector, link, ["product_id"]),
            "link_keys_filled": quality.check_not_null(
                collector, link, ["product_id", "id_web"]
            ),
        },
        "merge": {
            "valid_in_erp": quality.check_foreign_key(
                collector, valid_links, erp, "product_id"
            ),
            "valid_in_web": quality.check_foreign_key(
                collector, valid_links, skus, "id_web"
            ),
            "same_count": quality.check_row_counts_match(
                collector, valid_links, tables["consolidated"]
            ),
        },
        "scores": {
            "revenue_sign": quality.check_non_negative(collector, revenue, "revenue"),
            "segments_complete": quality.check_row_counts_match(
                collector, revenue, premium, ordinary
            ),
            "premium_rule": quality.check_predicate(collector, premium, is_premium),
        },
    }
    gate_inputs = {
        "erp": erp,
        "web": web,
        "link": link,
        "merge": valid_links,
        "scores": revenue,
    }
    return [
        Gate(name, checks[name], collector.count(gate_inputs[name])) for name in checks
    ]


def _quality_metrics(collector: MetricCollector, raw: Tables, tables: Tables) -> Column:
    """Return a struct that counts duplicate keys in the raw sources and orphan links."""
    keyed_sources = {
        **raw,
        "web": rows.filter_record_type(raw["web"], "post_type", PRODUCT),
    }
    duplicate_counts = (
        profiling.duplicate_key_count(collector, df, [KEY_COLUMNS[name]]).alias(
            f"{name}_repeated_keys"
        )
        for name, df in keyed_sources.items()
    )
    return F.struct(
        *duplicate_counts, *catalog.orphan_counts(collector, tables["orphan_links"])
    )


def export_consolidated(consolidated: DataFrame, exports_dir: str) -> str:
    """Write the consolidated products as workbooks sorted by product ID and return the folder."""
    folder = files.join(exports_dir, "consolidation")
    write_workbooks(consolidated, folder, "consolidation", ["product_id"])
    return folder


def export_segments(scored: DataFrame, exports_dir: str) -> list[str]:
    """Write each segment as CSV sorted by descending price and return the two folders."""
    return catalog.export_segments(
        scored, exports_dir, [F.desc("unit_price"), "product_id"]
    )
