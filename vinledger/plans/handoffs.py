"""Ingest and replay the merged-product CSV files that earlier runs passed to the revenue stage.

`handoffs` has one row per file: `file_id` and the full contents in `file_text`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions.casts import to_double, to_long, to_timestamp_lenient
from vinledger.operators.joins import attach_stats
from vinledger.operators.rows import apply_schema
from vinledger.plans import catalog, gated_stages
from vinledger.runtime import run_in_parallel, materialize
from vinledger.sources import csv_files, files
from vinledger.sources.json_files import write_metrics, write_reports

# CSV field names, in file order.
FIELDS = (
    "product_id",
    "price",
    "stock_quantity",
    "stock_status",
    "sku",
    "post_title",
    "total_sales",
    "post_date",
)

_CASTS = {
    "product_id": to_long,
    "price": to_double,
    "stock_quantity": to_long,
    "total_sales": to_double,
    "post_date": to_timestamp_lenient,
}


def read_handoff_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each handoff CSV file as one row, using its path as `file_id`."""
    return csv_files.read_csv_texts(spark, path).withColumnRenamed(
        "file_path", "file_id"
    )


def ingest(handoffs: DataFrame, output_dir: str) -> DataFrame:
    """Parse the handoff files and return the well-formed records with typed columns.

    Malformed records are written to `quarantine/` with their file ID and record number.
    """
    file_texts = handoffs.select("file_id", "file_text")
    records = csv_files.split_records(file_texts, len(FIELDS)).select(
        "file_id",
        "record_no",
        *(F.col("fields")[index].alias(name) for index, name in enumerate(FIELDS)),
        F.when(F.isnull("fields"), F.col("record")).alias("malformed_record"),
    )
    typed = materialize(apply_schema(records, _CASTS))
    malformed = typed.select("file_id", "record_no", "malformed_record").dropna()
    write_metrics(malformed, files.join(output_dir, "quarantine"))
    return typed.filter(F.isnull("malformed_record")).drop("malformed_record")


def replay(handoffs: DataFrame, output_dir: str) -> DataFrame:
    """Run the `GATED` job's revenue and segmentation stages per file, in a single query plan.

    Returns the scored records with their file's `gates_passed` flag. Writes metrics for every file
    to `audit/`, and segments for the files that passed their quality gates to `exports/`.
    """
    by = ["file_id"]
    stages = [gated_stages.REVENUE, gated_stages.SEGMENTATION]
    tables = gated_stages.build_tables(
        {"merged": ingest(handoffs, output_dir)}, stages, by
    )
    metrics = materialize(gated_stages.measure(tables, stages, by))
    gate_status = metrics.select(
        *by, F.array_min("checks.passed").alias("gates_passed")
    )
    segments = tables["premium"].unionByName(tables["ordinary"])
    scored = attach_stats(segments, gate_status, by, spread_by=["record_no"])
    passed = scored.filter("gates_passed").drop("gates_passed")
    reports = gated_stages.audit_reports(metrics, by)
    run_in_parallel(
        handoffs.sparkSession,
        partial(write_reports, reports, files.join(output_dir, "audit")),
        partial(catalog.export_segments, passed, files.join(output_dir, "exports")),
    )
    return scored
