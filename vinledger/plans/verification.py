"""Read-only verification of a completed run of the audited job, using only its output files."""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions import scores
from vinledger.operators import statistics
from vinledger.operators.rows import union_all
from vinledger.plans import audit, gated_job
from vinledger.runtime import (
    Materialize,
    Tables,
    run_in_parallel,
    materialize,
    scratch_tables,
)
from vinledger.sources import csv_files, files, workbooks
from vinledger.sources.publishing import get_latest_export_dir

# Metric name -> (audit record, decimal places if rounded, exports it is recomputed from).
METRIC_SPECS = {
    "rows_final": ("final_metrics", None, ["consolidation"]),
    "rows_used": ("ca_metrics", None, ["revenue"]),
    "ca_total": ("ca_metrics", 2, ["revenue"]),
    "premium_count": ("zscore_metrics", None, ["premium"]),
    "ordinary_count": ("zscore_metrics", None, ["ordinary"]),
    "total_count": ("zscore_metrics", None, ["premium", "ordinary"]),
    "mean_price": ("zscore_metrics", 4, ["premium", "ordinary"]),
    "std_price": ("zscore_metrics", 4, ["premium", "ordinary"]),
}

_COMPARISON_SCHEMA = pa.schema(
    {
        "metric": pa.string(),
        "stage_name": pa.string(),
        "recorded": pa.float64(),
        "recounted": pa.float64(),
        "status": pa.string(),
    }
)
_UNREADABLE_SCHEMA = pa.schema({"output_name": pa.string(), "problem": pa.string()})
_METRICS_SCHEMA = "shop_id string, run_month date, stage_name string, metric string, metric_value double"


def verify(spark: SparkSession, output_dir: str) -> Tables:
    """Reconcile the metrics recorded in `output_dir` with values recomputed from its exports.

    - 'comparison': each metric in `METRIC_SPECS`, with status 'agrees', 'differs' or 'unreadable'.
    - 'unreadable': missing or corrupt exports and audit records, with the error in `problem`.
    - 'gates' and 'summary': the gate results and final summary, rebuilt from the audit records.
    """
    metrics_df = _read_recorded_metrics(
        spark, gated_job.published_audit_dir(spark, output_dir)
    )
    recorded = {
        (row.stage_name, row.metric): row.metric_value for row in metrics_df.collect()
    }
    readable_records = {record for record, metric in recorded if metric is not None}
    required_records = {record for record, *_ in [*METRIC_SPECS.values(), *recorded]}
    errors = dict.fromkeys(required_records - readable_records, "No whole JSON record")
    with scratch_tables(spark) as materialize_fn:
        exports = _read_exports(
            spark, get_latest_export_dir(spark, output_dir), materialize_fn, errors
        )
        recompute_tasks = (
            partial(_recompute_metric, metric, exports) for metric in METRIC_SPECS
        )
        recomputed = dict(zip(METRIC_SPECS, run_in_parallel(spark, *recompute_tasks)))

    comparison_rows = []
    for metric, (record, decimals, export_names) in METRIC_SPECS.items():
        value_pair = recorded.get((record, metric)), recomputed[metric]
        match_status = (
            "agrees" if _within_tolerance(*value_pair, decimals) else "differs"
        )
        status = (
            "unreadable" if errors.keys() & {record, *export_names} else match_status
        )
        comparison_rows.append((metric, record, *value_pair, status))
    dashboard_df = audit.expected_vs_actual(metrics_df, by=audit.RUN_KEYS)
    return {
        "comparison": _table(spark, comparison_rows, _COMPARISON_SCHEMA),
        "unreadable": _table(spark, sorted(errors.items()), _UNREADABLE_SCHEMA),
        "gates": audit.replay_gates(metrics_df),
        "summary": dashboard_df.select(*audit.RUN_KEYS, *audit.summary_columns()),
    }


def _read_recorded_metrics(spark: SparkSession, audit_dir: str) -> DataFrame:
    if not files.exists(spark, audit_dir):
        return spark.createDataFrame([], _METRICS_SCHEMA).filter(F.lit(False))
    records = audit.parse_records(audit.records_of_runs(spark, audit_dir))
    return materialize(audit.extract_metrics(records))


def _read_exports(
    spark: SparkSession,
    folder: str | None,
    materialize_fn: Materialize,
    errors: dict[str, str],
) -> Tables:
    """Return each readable export as a single `value` column. Failures are added to `errors`."""

    def try_read_export(
        name: str, read_fn: Callable[[str], DataFrame]
    ) -> DataFrame | None:
        try:
            if folder is None:
                raise ValueError("No exports are published")
            values_df = materialize_fn(read_fn(files.join(folder, name)))
            if not values_df.filter(F.isnull("value")).isEmpty():
                raise ValueError("A file or a figure in it cannot be read")
            return values_df
        except (ValueError, PySparkException, Py4JJavaError) as error:
            errors[name] = " ".join(str(error).splitlines()[:2])
            return None

    readers = {
        "consolidation": partial(_read_workbook_row_counts, spark),
        "revenue": partial(_read_csv_values, spark, "revenue"),
        "premium": partial(_read_csv_values, spark, "price"),
        "ordinary": partial(_read_csv_values, spark, "price"),
    }
    results = run_in_parallel(
        spark, *(partial(try_read_export, *reader) for reader in readers.items())
    )
    return {
        name: values_df
        for name, values_df in zip(readers, results)
        if values_df is not None
    }


def _read_workbook_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, files.join(folder, "*.xlsx")):
        raise ValueError("There are no workbooks")
    files_df = workbooks.read_workbook_files(
        spark, folder, **files.SKIP_CHECKSUM_OPTIONS
    )
    summaries = workbooks.extract_file_summaries(workbooks.scan_workbooks(files_df))
    return summaries.select(F.col("row_count").alias("value"))


def _read_csv_values(spark: SparkSession, column: str, folder: str) -> DataFrame:
    csv_dfs = csv_files.read_csv_by_header(spark, folder, **files.SKIP_CHECKSUM_OPTIONS)
    if not csv_dfs:
        raise ValueError("There are no CSV files")
    return union_all(
        df.select(F.col(column).try_cast("double").alias("value")) for df in csv_dfs
    )


def _recompute_metric(metric: str, exports: Tables) -> float | None:
    _, decimals, export_names = METRIC_SPECS[metric]
    if not exports.keys() >= set(export_names):
        return None
    values_df = union_all(exports[name] for name in export_names)
    moment = {"mean_price": "mean", "std_price": "stddev_samp"}.get(metric)
    if moment:
        rounded = scores.round_metric(F.col(moment), decimals)
        return statistics.compute_moments(values_df, "value").select(rounded).first()[0]
    aggregates: dict[str, Column] = {
        "rows_final": F.sum("value"),
        "ca_total": scores.sum_money(F.col("value")),
    }
    return float(values_df.agg(aggregates.get(metric, F.count("*"))).first()[0] or 0)


def _within_tolerance(
    recorded: float | None, recomputed: float | None, decimals: int | None
) -> bool:
    """Compare two values, allowing rounded metrics to differ by one in the last decimal place."""
    if None in (recorded, recomputed, decimals):
        return recorded == recomputed
    return math.isclose(
        recorded, recomputed, rel_tol=1e-15, abs_tol=1.5 * 10**-decimals
    )


def _table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
