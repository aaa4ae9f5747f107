"""File ingestion and export: workbooks, CSV hand-offs, staging tables and round-trip checks."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.operators import profiling
from vinledger.operators.ordering import number_rows_across_chunks
from vinledger.plans import catalog, first_seen_job, handoffs, ranked_job, uploads
from vinledger.plans.cleaning import get_product_rows
from vinledger.plans.presets import FIRST_SEEN, GATED, RANKED
from vinledger.queries.inputs import export, exports, resolve_output_dir, table
from vinledger.runtime import materialize
from vinledger.schemas import COLUMNS, ROW_NO_COL, REQUIRED_COLUMNS
from vinledger.sources import csv_files, files, workbooks
from vinledger.sources.exports import read_sources, source_paths
from vinledger.sources.json_files import write_metrics
from vinledger.sources.tables import TableStore, get_database_name

# Columns that branches populate in their workbooks.
WORKBOOK_COLUMNS = (
    *COLUMNS["erp"],
    "id_web",
    *REQUIRED_COLUMNS["web"],
    *("average_rating", "rating_count", "tax_status", "post_date"),
)


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Read all uploaded workbook rows as strings, with their file ID and sheet row number.

    Unreadable files are listed in `unreadable_files`. With `loose_files`, workbooks are read
    directly from `data_dir` and their paths are used as file IDs.
    """
    if loose_files:
        files_df = uploads.read_workbook_files(spark, data_dir)
    else:
        files_df = table(spark, data_dir, "workbook_uploads")
    rows_df = uploads.ingest(
        files_df, WORKBOOK_COLUMNS, resolve_output_dir(spark, output_dir)
    )
    return rows_df.select("file_id", "sheet_row", "source_name", *WORKBOOK_COLUMNS)


def workbook_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each uploaded workbook is readable, non-empty and complete; also write JSON."""
    id_columns = "file_id", "upload_id", "source_name"
    files_df = table(spark, data_dir, "workbook_uploads").select(
        *id_columns, "file_bytes"
    )
    validation_columns = "status", "row_count", "column_names", "missing_columns"
    manifest_df = materialize(
        uploads.manifest(uploads.scan(files_df)).select(
            *id_columns, *validation_columns
        )
    )
    write_metrics(
        manifest_df, files.join(resolve_output_dir(spark, output_dir), "manifest")
    )
    return manifest_df


def read_csv_handoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Parse all hand-off files into typed records, writing malformed records to `quarantine`.

    With `loose_files`, CSV files are read directly from `data_dir`, using their paths as file IDs.
    """
    if loose_files:
        files_df = handoffs.read_handoff_files(spark, data_dir)
    else:
        files_df = table(spark, data_dir, "csv_handoffs")
    return handoffs.ingest(files_df, resolve_output_dir(spark, output_dir)).drop(
        "record_no"
    )


def stage_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exports to `stg_<source>` staging tables and return their manifest.

    Staging runs twice to demonstrate idempotency: a rerun overwrites rows instead of appending.
    """
    staging_dir = resolve_output_dir(spark, output_dir)
    store = TableStore(spark, staging_dir, get_database_name(staging_dir))
    raw_sources = read_sources(spark, source_paths(data_dir))
    ranked_job.stage(raw_sources, store)
    staged_tables = ranked_job.stage(raw_sources, store)
    return profiling.table_manifest(
        {source: df.drop(ROW_NO_COL) for source, df in staged_tables.items()}
    )


def export_segment_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both segments as CSV by descending price and read them back with line numbers."""
    scored_df = ranked_job.scored_products(exports(spark, data_dir))
    export_dirs = ranked_job.export_segments(
        scored_df, resolve_output_dir(spark, output_dir)
    )
    exported_df = csv_files.read_csv(spark, export_dirs, scored_df.schema).select(
        "*", "_metadata.file_name"
    )
    return number_rows_across_chunks(exported_df, "file_name", by=["segment"]).drop(
        "file_name"
    )


def export_segment_csv_bom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the classic job's segments as CSV with a byte-order mark, and read them back."""
    columns = [*first_seen_job.PRODUCT_COLUMNS, "revenue"]
    scored_df = catalog.scored_products(exports(spark, data_dir), FIRST_SEEN, columns)
    scored_df = scored_df.select(*first_seen_job.SCORED_COLUMNS)
    export_dirs = catalog.export_segments(
        scored_df, resolve_output_dir(spark, output_dir), bom=True
    )
    exported_df = csv_files.read_csv(spark, export_dirs, scored_df.schema).select(
        "*", "_metadata.file_path"
    )
    bom_flags_df = materialize(csv_files.detect_byte_order_marks(spark, export_dirs))
    return exported_df.join(bom_flags_df, "file_path").drop("file_path")


def export_web_products_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all web product rows as CSV, including long multiline text, and read them back."""
    products_df = get_product_rows(export(spark, data_dir, "web"), GATED.sources["web"])
    products_df = products_df.select(ROW_NO_COL, *COLUMNS["web"])
    export_dir = files.join(resolve_output_dir(spark, output_dir), "web_products")
    csv_files.write_csv(products_df, export_dir)
    return csv_files.read_csv(spark, export_dir, products_df.schema)


def export_consolidated_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the consolidated products as workbooks, and read them back with their line numbers."""
    joined_df = catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).joined()
    consolidated_df = materialize(joined_df.select(*ranked_job.CONSOLIDATED_COLUMNS))
    export_dir = ranked_job.export_consolidated(
        consolidated_df, resolve_output_dir(spark, output_dir)
    )
    exported_df = workbooks.read_typed_workbooks(
        spark, export_dir, consolidated_df.schema
    )
    return number_rows_across_chunks(exported_df, "file_path").drop("file_path")
