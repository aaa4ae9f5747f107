"""Validate workbooks uploaded by branches and process them in one pooled run or per upload.

`uploads` has one row per file: `file_id` (increasing in arrival order), `upload_id`, `source_name`
and `file_bytes`. Each workbook is parsed only once, regardless of how it is used downstream.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions.lists import matching_condition_names, text_array
from vinledger.operators.joins import find_hot_keys, lookup_join
from vinledger.plans import gated_stages, ranked_job
from vinledger.runtime import (
    Tables,
    run_in_parallel,
    materialize,
    materialize_all,
    repartition_for_parsing,
)
from vinledger.schemas import COLUMNS, ROW_NO_COL, REQUIRED_COLUMNS, SOURCES
from vinledger.sources import files, workbooks
from vinledger.sources.exports import DATE_COLUMNS
from vinledger.sources.json_files import write_metrics, write_reports
from vinledger.sources.tables import replace_groups

OK = "ok"
COMPLETED = "completed"

_ALL_COLUMNS = tuple(
    dict.fromkeys(name for source in SOURCES for name in COLUMNS[source])
)

# File name tokens that identify each source.
_SOURCE_ALIASES = {"erp": ["erp"], "web": ["web"], "link": ["link", "links", "liaison"]}

# Maps a failed check to its upload outcome. Checks not listed here use their own name.
_OUTCOME_BY_CHECK = {
    "web_orphan_rate": "web_orphans",
    "merged_rows": "no_valid_links",
    "price_deviation": "no_variance",
}


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read workbook files as the rows of a single upload, for `scan` and `run_pooled`.

    The path is used as `file_id`. The source is inferred from whole words in the file name. If
    none or several match, the candidates are narrowed to those whose required columns are in the
    header. The source is null unless exactly one candidate remains.
    """
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit(" "))
    )
    tokens = F.split(
        F.lower(F.regexp_replace(file_name, r"(?<=\p{Ll})(?=\p{Lu})", " ")), r"\P{L}+"
    )
    name_matches = matching_condition_names(
        {s: F.arrays_overlap(tokens, text_array(_SOURCE_ALIASES[s])) for s in SOURCES}
    )
    files_df = workbooks.read_workbook_files(spark, path).withColumn(
        "named", name_matches
    )
    is_unambiguous = F.size("named") == 1
    files_df = files_df.withColumn(
        "header",
        workbooks.read_header_names(F.when(~is_unambiguous, F.col("file_bytes"))),
    )
    missing_by_source = {
        s: F.array_except(text_array(REQUIRED_COLUMNS[s]), "header") for s in SOURCES
    }
    header_matches = matching_condition_names(
        {source: F.size(missing) == 0 for source, missing in missing_by_source.items()}
    )
    candidates = (
        F.when(is_unambiguous, F.col("named"))
        .when(F.size("named") == 0, header_matches)
        .otherwise(F.array_intersect("named", header_matches))
    )
    return files_df.select(
        F.col("file_path").alias("file_id"),
        F.lit(1).cast("long").alias("upload_id"),
        F.when(F.size(candidates) == 1, F.get(candidates, 0)).alias("source_name"),
        "file_bytes",
    )


def scan(uploads: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse the workbooks on all cores, returning `manifest` metadata and rows with `columns`."""
    return workbooks.scan_workbooks(
        repartition_for_parsing(uploads, "file_id"), columns, DATE_COLUMNS
    )


def ingest(uploads: DataFrame, columns: Sequence[str], output_dir: str) -> DataFrame:
    """Return the rows of all readable workbooks.

    Unreadable files are reported in `unreadable_files`. Files with an unknown source are reported
    in `unidentified_files`, but their rows are still returned.
    """
    scanned = materialize(scan(uploads, columns))
    file_summaries = workbooks.extract_file_summaries(scanned)
    is_readable = F.isnull("problem")
    reports = {
        "unreadable_files": file_summaries.filter(~is_readable),
        "unidentified_files": file_summaries.filter(
            is_readable & F.isnull("source_name")
        ),
    }
    write_reports(reports, output_dir)
    return workbooks.extract_sheet_rows(scanned)


def manifest(scanned: DataFrame) -> DataFrame:
    """Return one row per file with its `missing_columns` and `status` ('ok' if valid)."""
    required_columns = text_array()
    for source, columns in REQUIRED_COLUMNS.items():
        is_source = F.col("source_name") == source
        required_columns = F.when(is_source, text_array(sorted(columns))).otherwise(
            required_columns
        )
    missing_columns = F.array_except(required_columns, "column_names")
    status = (
        F.when(F.isnotnull("problem"), "unreadable")
        .when(F.isnull("source_name"), "unknown_source")
        .when(F.col("row_count") == 0, "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise(OK)
    )
    validation_columns = {"missing_columns": missing_columns, "status": status}
    return workbooks.extract_file_summaries(scanned).withColumns(validation_columns)


def latest_file_aggregates(*columns: str) -> list[Column]:
    """Build aggregates over an upload's `manifest` that return each source's latest file struct."""
    file_info = F.struct("file_id", *columns)
    return [
        F.max(F.when(F.col("source_name") == name, file_info)).alias(name)
        for name in SOURCES
    ]


def _source_rows(
    scanned: DataFrame, selected_files: DataFrame, *leading_columns: Column | str
) -> Tables:
    """Return the rows of `selected_files` by source. The sheet row limit bounds rows per file."""
    rows = workbooks.extract_sheet_rows(scanned).join(
        selected_files.select("file_id"), "file_id", "left_semi"
    )
    return {
        source: rows.filter(F.col("source_name") == source).select(
            *leading_columns, *COLUMNS[source]
        )
        for source in SOURCES
    }


def _materialize_scan(uploads: DataFrame) -> DataFrame:
    files_df = uploads.select("file_id", "upload_id", "source_name", "file_bytes")
    return materialize(scan(files_df, _ALL_COLUMNS))


def run_pooled(
    uploads: DataFrame, output_dir: str, database: str | None = None
) -> Tables:
    """Run the recommended job on all valid workbooks as one catalog; earlier files win ties.

    Invalid files and their rejection reasons are written to `reports/rejected_files`.
    """
    scanned = _materialize_scan(uploads)
    manifest_df = manifest(scanned)
    is_valid = F.col("status") == OK
    row_position = F.struct("file_id", "sheet_row").alias(ROW_NO_COL)
    raw = _source_rows(scanned, manifest_df.filter(is_valid), row_position)
    rejected_dir = files.join(output_dir, "reports", "rejected_files")
    tables, _ = run_in_parallel(
        uploads.sparkSession,
        partial(ranked_job.run_on, raw, output_dir, database),
        partial(write_metrics, manifest_df.filter(~is_valid), rejected_dir),
    )
    return tables


def run_per_upload(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Run the audited job for each upload with quality gates enforced and return the outcomes.

    All uploads are processed in a single plan keyed by `upload_id`, and a failed gate excludes
    only that upload's results. The tables written to `output_dir` are `outcomes`, `audit_records`
    and, for completed uploads, `merged`, `revenue`, `premium` and `ordinary`. A rerun overwrites
    the rows of the given uploads and leaves other uploads unchanged.
    """
    by = ["upload_id"]
    scanned = _materialize_scan(uploads)
    upload_status = materialize(_validate_uploads(manifest(scanned)))
    selected_files = upload_status.filter(F.isnull("refusal")).select(
        F.explode(F.array(*(F.col(source)["file_id"] for source in SOURCES))).alias(
            "file_id"
        )
    )
    raw = materialize_all(
        _source_rows(scanned, selected_files, *by, F.col("sheet_row").alias(ROW_NO_COL))
    )
    tables = gated_stages.build_tables(raw, by=by)
    metrics_df = gated_stages.measure(tables, by=by)
    first_failure = F.get(F.filter("checks", lambda check: ~check["passed"]), 0)
    runs = materialize(
        upload_status.join(metrics_df.withColumn("failure", first_failure), by, "left")
    )

    outcomes = _summarize_outcomes(runs)
    completed_ids = outcomes.filter(F.col("outcome") == COMPLETED).select(*by)
    hot_keys = find_hot_keys(tables["merged"], by)
    results = {
        name: lookup_join(
            tables[name], completed_ids, by, spread_by=["product_id"], hot=hot_keys
        )
        for name in ("merged", "revenue", "premium", "ordinary")
    }
    results |= {"outcomes": outcomes, "audit_records": _audit_records(runs)}
    replace_groups(results, output_dir, runs.select(*by))
    return outcomes


def _validate_uploads(manifest_df: DataFrame) -> DataFrame:
    """Return each upload's latest files, `missing_sources` and rejection reason (`refusal`)."""
    uploads = manifest_df.groupBy("upload_id").agg(
        *latest_file_aggregates("status", "missing_columns")
    )
    missing_sources = matching_condition_names(
        {source: F.isnull(source) for source in SOURCES}
    )
    invalid_sources = matching_condition_names(
        {source: F.col(source)["status"] != OK for source in SOURCES}
    )
    rejection_reason = F.when(F.size(missing_sources) > 0, "missing_source").when(
        F.size(invalid_sources) > 0, "bad_file"
    )
    return uploads.withColumns(
        {"missing_sources": missing_sources, "refusal": rejection_reason}
    )


def _summarize_outcomes(runs: DataFrame) -> DataFrame:
    is_completed = F.isnull("refusal") & F.isnull("failure")
    return runs.select(
        "upload_id",
        F.coalesce("refusal", "failure.check_name", F.lit(COMPLETED)).alias("outcome"),
        "missing_sources",
        F.when(is_completed, F.col("merge.final_metrics.rows_final")).alias(
            "merged_rows"
        ),
        F.when(is_completed, F.col("revenue.ca_metrics.ca_unrounded")).alias(
            "total_revenue"
        ),
        F.when(is_completed, F.col("segmentation.zscore_metrics.premium_count")).alias(
            "premium_count"
        ),
    ).replace(_OUTCOME_BY_CHECK, subset=["outcome"])


def _audit_records(runs: DataFrame) -> DataFrame:
    """Return one `json_text` row per upload and record, up to and including any failed stage."""
    json_options = {"ignoreNullFields": "false"}
    stage_order = [stage.name for stage in gated_stages.STAGES]
    documents = {"input_files": F.to_json(F.struct(*SOURCES), json_options)}
    for record, stage in gated_stages.audit_records(runs).items():
        failed_upstream = F.col("failure.stage_name").isin(
            stage_order[: stage_order.index(stage)]
        )
        document = F.to_json(F.col(stage)[record], json_options)
        documents[record] = F.when(~failed_upstream.eqNullSafe(True), document)
    wide_df = runs.select(
        "upload_id", *(json_col.alias(name) for name, json_col in documents.items())
    )
    return wide_df.unpivot(
        "upload_id", list(documents), "stage_name", "json_text"
    ).dropna()
