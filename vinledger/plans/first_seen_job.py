"""The first-seen job: profile, deduplicate by first occurrence, reconcile, score and export.

Data quality issues are reported under `reports/` but never fail the job. Workbooks and
spreadsheet-friendly CSV files are published under `exports/`. A rerun overwrites the reports and
publishes a new set of exports.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators import profiling
from vinledger.operators.rows import is_non_negative
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog, profiles
from vinledger.plans.cleaning import get_product_rows
from vinledger.plans.presets import FIRST_SEEN
from vinledger.runtime import Tables, run_in_parallel, materialize
from vinledger.schemas import ERP_VALUE_COLUMNS, ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.exports import (
    SourcePaths,
    read_sources,
    add_missing_optional_columns,
)
from vinledger.sources.json_files import write_reports
from vinledger.sources.publishing import publish
from vinledger.sources.workbooks import write_workbooks

PRODUCT_COLUMNS = (
    *("product_id", "id_web", "sku", "post_title", "post_status"),
    *ERP_VALUE_COLUMNS,
    *("total_sales", "average_rating", "rating_count", "post_date", "post_modified"),
)
SCORED_COLUMNS = (
    *PRODUCT_COLUMNS,
    "revenue",
    "z_score",
    "above_z",
    "above_fence",
    "segment",
)


def run(spark: SparkSession, sources: SourcePaths, output_dir: str) -> DataFrame:
    """Run the job and return the scored products."""
    raw = add_missing_optional_columns(read_sources(spark, sources))
    tables = catalog.build_summary_tables(
        raw, FIRST_SEEN, [*PRODUCT_COLUMNS, ROW_NO_COL]
    )
    scored = tables["scores"].select(*SCORED_COLUMNS)
    reports_dir = files.join(output_dir, "reports")
    with publish(spark, output_dir) as exports_dir:
        run_in_parallel(
            spark,
            partial(_write_profile_reports, raw, reports_dir),
            partial(_write_metric_reports, raw, tables, reports_dir),
            partial(
                write_workbooks,
                scored,
                files.join(exports_dir, "consolidation"),
                "consolidation",
            ),
            partial(
                catalog.export_revenue,
                catalog.revenue_by_product(tables["scores"]),
                exports_dir,
            ),
            partial(catalog.export_segments, scored, exports_dir, bom=True),
        )
    return scored


def _write_profile_reports(raw: Mapping[str, DataFrame], folder: str) -> None:
    reports = {
        "missing_values": profiles.missing_values(raw),
        "duplicates": profiles.duplicates(raw),
    }
    write_reports(reports, folder)


def _write_metric_reports(
    raw: Mapping[str, DataFrame], tables: Tables, folder: str
) -> None:
    collector = MetricCollector()
    report_structs = {
        "findings": findings(collector, raw, tables),
        "summary": catalog.run_summary(collector, tables),
    }
    metrics_df = materialize(
        collector.select(
            *(struct.alias(name) for name, struct in report_structs.items())
        )
    )
    write_reports(
        {name: metrics_df.select(f"{name}.*") for name in report_structs}, folder
    )


def findings(
    collector: MetricCollector, raw: Mapping[str, DataFrame], tables: Tables
) -> Column:
    """Return data quality metrics, as a struct to select from `collector`.

    Includes counts of incomplete rows, duplicates, negative values and orphan links.
    """
    typed = {
        name: get_product_rows(df, FIRST_SEEN.sources[name]) for name, df in raw.items()
    }
    is_incomplete = F.col("incomplete")
    erp = tables["erp_clean"]
    web = tables["web_clean"]
    invalid_for_revenue = ~is_non_negative(catalog.REVENUE_FACTORS)
    return F.struct(
        *(
            collector.count(typed[name], is_incomplete).alias(f"{name}_incomplete_rows")
            for name in typed
        ),
        collector.count(typed["web"]).alias("web_product_rows"),
        profiling.duplicate_row_count(collector, typed["web"], ["sku"]).alias(
            "web_product_surplus_rows"
        ),
        collector.count(tables["link_clean"]).alias("link_clean_rows"),
        collector.count(erp, F.col("price") < 0).alias("negative_price"),
        collector.count(erp, F.col("stock_quantity") < 0).alias("negative_stock"),
        collector.count(web, F.col("total_sales") < 0).alias("negative_sales"),
        *catalog.orphan_counts(collector, tables["orphan_links"]),
        collector.count(tables["consolidated"], invalid_for_revenue).alias(
            "unusable_for_revenue"
        ),
    )
