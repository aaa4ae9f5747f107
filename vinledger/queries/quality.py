"""Data profiling for the raw exports, plus quality checks and metrics for each job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators import profiling, quality
from vinledger.operators.rows import (
    is_non_negative,
    select_existing_columns,
    union_with_label,
)
from vinledger.operators.tally import MetricCollector
from vinledger.plans import (
    audit,
    catalog,
    first_seen_job,
    gated_stages,
    profiles,
    ranked_job,
)
from vinledger.plans.presets import FIRST_SEEN, RANKED
from vinledger.queries.inputs import export, exports, resolve_output_dir
from vinledger.runtime import Tables, materialize, materialize_all
from vinledger.schemas import ROW_NO_COL, REQUIRED_COLUMNS
from vinledger.sources import files
from vinledger.sources.exports import (
    read_sources,
    source_paths,
    add_missing_optional_columns,
)
from vinledger.sources.json_files import write_reports

JOIN_KEYS = {"erp": ["product_id"], "web": ["sku"], "link": ["product_id", "id_web"]}
FREQUENT_KEY_MIN_SHARE = 0.0025

# The audited job's main metrics, keyed by audit record.
MAIN_METRICS = {
    "erp_metrics": ("raw_rows", "clean_rows", "negative_price", "negative_stock"),
    "web_metrics": ("raw_rows", "products_rows_after_filter", "clean_rows_after_dedup"),
    "liaison_metrics": ("raw_rows", "clean_rows"),
    "valid_links": ("valid_rows",),
    "final_metrics": ("rows_final",),
    "ca_metrics": ("rows_used", "ca_total"),
    "zscore_metrics": (
        "mean_price",
        "std_price",
        "premium_count",
        "ordinary_count",
        "total_count",
    ),
}


def _load_required_columns(spark: SparkSession, data_dir: str) -> Tables:
    """Load the exports, keeping only the columns needed for quality checks and metrics."""
    return {
        source: select_existing_columns(raw_df, [ROW_NO_COL, *REQUIRED_COLUMNS[source]])
        for source, raw_df in read_sources(spark, source_paths(data_dir)).items()
    }


def _build_audited_tables(spark: SparkSession, data_dir: str) -> Tables:
    return gated_stages.build_tables(_load_required_columns(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, ranked within each raw source and within the web product rows."""
    return profiles.missing_values(exports(spark, data_dir))


def duplicate_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, duplicate keys and those keys' extra rows in each raw source."""
    return profiles.duplicates(exports(spark, data_dir))


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per numeric column and list the first ten failing values."""
    return profiles.numeric_cast_failures(exports(spark, data_dir))


def timestamp_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web timestamp parse failures and how many a day-first format would recover."""
    return profiles.timestamp_parse_failures(export(spark, data_dir, "web"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify candidate keys and constant columns."""
    estimates = {
        source: profiling.approx_cardinality(raw_df.drop(ROW_NO_COL))
        for source, raw_df in exports(spark, data_dir).items()
    }
    return union_with_label(estimates, "source_name")


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw join key values with a frequency of at least 0.25%, such as placeholder SKUs."""
    frequent_keys = {
        source: profiling.frequent_values(
            raw_df, JOIN_KEYS[source], FREQUENT_KEY_MIN_SHARE
        )
        for source, raw_df in exports(spark, data_dir).items()
    }
    return union_with_label(frequent_keys, "source_name").withColumnRenamed(
        "value", "key_text"
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with a negative price, stock quantity or sales total."""
    clean_sources = catalog.materialize_clean_sources(
        exports(spark, data_dir), RANKED, ["stock_quantity"]
    )
    consolidated_df = catalog.link_sources(clean_sources).joined()
    return profiling.count_violations(
        {
            "negative_price": (clean_sources["erp"], F.col("price") < 0),
            "negative_stock": (clean_sources["erp"], F.col("stock_quantity") < 0),
            "negative_sales": (clean_sources["web"], F.col("total_sales") < 0),
            "unusable_for_revenue": (
                consolidated_df,
                ~is_non_negative(catalog.REVENUE_FACTORS),
            ),
        }
    )


def first_seen_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classic job's data quality findings as one row, without writing its outputs."""
    raw_sources = exports(spark, data_dir)
    collector = MetricCollector()
    tables = catalog.build_joined_tables(raw_sources, FIRST_SEEN, ["stock_quantity"])
    findings = first_seen_job.findings(collector, raw_sources, tables)
    return collector.select(findings.alias("found")).select("found.*")


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on typed but uncleaned sources to show issues in the delivered data."""
    report_df = profiles.check_raw_sources(exports(spark, data_dir))
    return report_df.select("check_name", "severity", "observed", "passed")


def ranked_quality_report(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run the recommended job's thirteen error-level checks and one warning-level check.

    With `enforce`, a failed error-level check raises `GateFailed`. The warning never raises.
    """
    raw_sources = add_missing_optional_columns(_load_required_columns(spark, data_dir))
    tables = ranked_job.build_tables(
        raw_sources, partial(materialize_all, only=ranked_job.TABLES_TO_MATERIALIZE)
    )
    collector = MetricCollector()
    report_df = quality.quality_report(collector, ranked_job.gates(collector, tables))
    if enforce:
        report_df = materialize(report_df)
        quality.enforce(report_df)
    return report_df


def gated_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all of the audited job's checks without stopping at the first failure."""
    report_df = gated_stages.measure(_build_audited_tables(spark, data_dir)).select(
        F.inline("checks")
    )
    return report_df.select("check_name", "stage_name", "observed", "passed")


def stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the audited job's main metrics and write its full audit records to `audit/` as JSON."""
    metrics_df = materialize(
        gated_stages.measure(_build_audited_tables(spark, data_dir))
    )
    audit_dir = files.join(resolve_output_dir(spark, output_dir), "audit")
    write_reports(gated_stages.audit_reports(metrics_df), audit_dir)
    metric_keys = (
        (record, metric)
        for record, metrics in MAIN_METRICS.items()
        for metric in metrics
    )
    return gated_stages.extract_audit_metrics(metrics_df, metric_keys)


def gated_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, float] = audit.EXPECTED_METRICS,
) -> DataFrame:
    """Compare the audited job's seven key metrics with `expected`, also writing CSV and JSON."""
    tables = _build_audited_tables(spark, data_dir)
    metrics_df = gated_stages.compute_audit_metrics(
        tables, audit.DASHBOARD_METRICS.values()
    )
    return audit.export_dashboard(
        metrics_df, resolve_output_dir(spark, output_dir), expected
    )
