"""End-to-end jobs that read raw sources and write tables, reports and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators.rows import union_with_label
from vinledger.plans import (
    catalog,
    csv_merge,
    first_seen_job,
    gated_job,
    handoffs,
    ranked_job,
    uploads,
    verification,
)
from vinledger.queries import cleaning
from vinledger.queries.inputs import resolve_output_dir, table
from vinledger.runtime import run_in_parallel
from vinledger.schemas import SOURCES
from vinledger.sources import files
from vinledger.sources.csv_files import write_csv
from vinledger.sources.exports import source_paths
from vinledger.sources.json_files import write_reports

_GATED_RESULT_COLUMNS = ("price", "total_sales", "revenue", "z_score", "segment")


def run_ranked_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the recommended ranked job and return product revenue, price statistics and segments."""
    return ranked_job.run(
        spark, source_paths(data_dir), resolve_output_dir(spark, output_dir)
    )["scores"]


def run_first_seen_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the first-seen job, which keeps the first row per key, and return the scored products."""
    return first_seen_job.run(
        spark, source_paths(data_dir), resolve_output_dir(spark, output_dir)
    )


def run_gated_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gated job with quality gates in report-only mode and return the scored products."""
    output_path = resolve_output_dir(spark, output_dir)
    run = gated_job.run(spark, source_paths(data_dir), output_path, enforce=False)
    return run.scored_products().select(
        "product_id", "sku", "post_title", *_GATED_RESULT_COLUMNS
    )


def run_gated_job_enforced(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gated job, stopping if a quality gate fails, and return the status of each stage."""
    try:
        run = gated_job.run(
            spark, source_paths(data_dir), resolve_output_dir(spark, output_dir)
        )
    except gated_job.RunStoppedError as exc:
        run = exc.run
    return run.stage_status()


def resume_gated_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the gated job after the merge stage, resume it and summarize its output tables."""
    input_paths = source_paths(data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    gated_job.run(spark, input_paths, output_path, enforce=False, stop_after="merge")
    run = gated_job.run(spark, input_paths, output_path, enforce=False)
    null_revenue = F.lit(None).cast("double").alias("total_revenue")
    summaries = {
        name: df.agg(
            F.count("*").alias("row_count"),
            catalog.total_revenue() if "revenue" in df.columns else null_revenue,
            F.lit(name in run.reused).alias("reused"),
        )
        for name, df in run.tables.items()
        if name not in (*SOURCES, "price_stats")
    }
    return union_with_label(summaries, "output_name")


def verify_published_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gated job and verify its recorded metrics by recomputing them from its exports.

    Job outputs are written to `run` and verification reports to `verification`.
    """
    build_path = partial(files.join, resolve_output_dir(spark, output_dir))
    gated_job.run(spark, source_paths(data_dir), build_path("run"), enforce=False)
    reports = verification.verify(spark, build_path("run"))
    write_reports(reports, build_path("verification"))
    return reports["comparison"]


def merge_from_csv_handoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the cleaned tables as CSV, then validate and merge them using only those files."""
    output_path = resolve_output_dir(spark, output_dir)
    queries = cleaning.clean_erp, cleaning.clean_web_gated, cleaning.clean_links
    cleaned = {
        source: query(spark, data_dir) for source, query in zip(SOURCES, queries)
    }
    paths = {source: files.join(output_path, "handoffs", source) for source in SOURCES}
    run_in_parallel(
        spark,
        *(partial(write_csv, cleaned[name], path) for name, path in paths.items())
    )
    return csv_merge.run(spark, paths, output_path, enforce=False)


def run_ranked_job_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ranked job on all usable uploaded workbooks, combined into one catalog."""
    uploads_df = table(spark, data_dir, "workbook_uploads")
    return uploads.run_pooled(uploads_df, resolve_output_dir(spark, output_dir))[
        "scores"
    ]


def run_gated_job_per_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the gated job per upload so that a failed upload does not affect the others."""
    uploads_df = table(spark, data_dir, "workbook_uploads")
    return uploads.run_per_upload(uploads_df, resolve_output_dir(spark, output_dir))


def segment_from_csv_handoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the revenue and segmentation stages of multiple runs from their staged CSV files."""
    handoffs_df = table(spark, data_dir, "csv_handoffs")
    scored_df = handoffs.replay(handoffs_df, resolve_output_dir(spark, output_dir))
    return scored_df.select(
        "file_id", "product_id", "sku", *_GATED_RESULT_COLUMNS, "gates_passed"
    )
