"""Join ERP and web data through the link table, report unmatched records and repair links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators import linking, quality
from vinledger.operators.rows import union_with_label
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog, gated_stages, link_repair, ranked_job
from vinledger.plans.cleaning import clean_source, clean_sources
from vinledger.plans.presets import GATED, RANKED
from vinledger.queries.inputs import export, exports, resolve_output_dir
from vinledger.runtime import materialize
from vinledger.schemas import MONTH_COL
from vinledger.sources import files
from vinledger.sources.exports import source_paths
from vinledger.sources.json_files import write_reports
from vinledger.sources.tables import TableStore


def consolidate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per valid link, with its ERP and web columns.

    Writes the `valid_links` and `consolidated` tables. Raises `GateFailed` if their row
    counts differ, which means the join dropped or duplicated rows.
    """
    bridge = catalog.clean_and_link_sources(exports(spark, data_dir), RANKED)
    saved_tables = TableStore(spark, resolve_output_dir(spark, output_dir)).save(
        {
            "valid_links": bridge.valid_links(),
            "consolidated": bridge.joined().select(*ranked_job.CONSOLIDATED_COLUMNS),
        }
    )
    collector = MetricCollector()
    gate = quality.Gate(
        "merge",
        {
            "same_count": quality.check_row_counts_match(
                collector, *saved_tables.values()
            )
        },
    )
    quality.enforce(quality.quality_report(collector, [gate]))
    return saved_tables["consolidated"]


def valid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned links whose product ID and SKU exist in the cleaned ERP and web tables."""
    return catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).valid_links()


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned links with no match in the cleaned ERP table, web table or both."""
    return catalog.orphan_links(
        catalog.clean_and_link_sources(exports(spark, data_dir), RANKED)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gated job's distinct link keys that are missing from the ERP or web table."""
    cleaned = clean_sources(exports(spark, data_dir), GATED)
    parents = {
        "erp": (cleaned["erp"], "product_id"),
        "web": (cleaned["web"].withColumnRenamed("sku", "id_web"), "id_web"),
    }
    orphans_by_source = {
        source: linking.find_orphan_keys(cleaned["link"], parent_df, [join_key]).select(
            F.col(join_key).cast("string").alias("key_text"),
            F.col("child_rows").alias("link_rows"),
        )
        for source, (parent_df, join_key) in parents.items()
    }
    return union_with_label(orphans_by_source, "side")


def link_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return link coverage metrics and whether they pass the gated job's quality checks.

    The metrics are written to `audit/join_coherence` even if the checks fail.
    """
    cleaned = gated_stages.CLEANING.build(exports(spark, data_dir), ())
    metrics_df = materialize(gated_stages.measure(cleaned, [gated_stages.COHERENCE]))
    audit_dir = files.join(resolve_output_dir(spark, output_dir), "audit")
    write_reports(gated_stages.audit_reports(metrics_df), audit_dir)
    check_results = F.map_from_arrays("checks.check_name", "checks.passed")
    metric_names = "link_rows", "bad_join_erp", "bad_join_web", "pct_bad_web"
    return metrics_df.select(
        *(f"coherence.join_coherence.{name}" for name in metric_names),
        check_results["erp_orphans"].alias("erp_passed"),
        check_results["web_orphan_rate"].alias("web_passed"),
    )


def unmatched_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned products and listings that the join drops due to a missing or broken link."""
    bridge = catalog.clean_and_link_sources(exports(spark, data_dir), RANKED)
    reason = F.when(F.col("linked"), "broken_link").otherwise("no_link").alias("reason")
    product_id = F.col("product_id").cast("string").alias("key_text")
    sku = F.col("sku").alias("key_text")
    unmatched_by_source = {
        "erp": bridge.unmatched_left().select(product_id, reason, "price"),
        "web": bridge.unmatched_right().select(sku, reason, "total_sales"),
    }
    return union_with_label(unmatched_by_source, "side")


def suggest_orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate SKUs for orphan links, allowing for formatting differences and typos."""
    cleaned = clean_sources(exports(spark, data_dir, "web", "link"), RANKED)
    return link_repair.suggest_repairs(cleaned["link"], cleaned["web"])


def repair_link_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply unambiguous link repairs for the next run and quarantine the other invalid links."""
    return link_repair.run_repair(
        spark, source_paths(data_dir), resolve_output_dir(spark, output_dir)
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wines listed under multiple SKUs, which splits their sales across listings."""
    web_df = clean_source(export(spark, data_dir, "web"), RANKED.sources["web"])
    return link_repair.duplicate_listings(web_df)


def shifted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive links pasted one row off in a monthly export, with their previous SKUs."""
    raw_df = export(spark, data_dir, "link", "monthly")
    return link_repair.find_shifted_links(
        clean_source(raw_df, RANKED.sources["link"], [MONTH_COL])
    )


def link_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products that have ever shared a SKU, and thus sales history."""
    raw_df = export(spark, data_dir, "link", "monthly")
    return link_repair.find_identity_groups(
        clean_source(raw_df, RANKED.sources["link"], [MONTH_COL])
    )
