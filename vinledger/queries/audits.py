"""Queries over the JSON audit records from the monthly runs of multiple shops.

If `loose_files` is set, `data_dir` is an output directory of the audited job, or a glob pattern
matching several, and the directory paths are used as shop IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.plans import audit
from vinledger.queries.inputs import resolve_output_dir, table
from vinledger.runtime import materialize
from vinledger.sources import files
from vinledger.sources.json_files import write_metrics
from vinledger.sources.tables import TableStore


def _load_audit_records(
    spark: SparkSession, data_dir: str, loose_files: bool
) -> DataFrame:
    if loose_files:
        return audit.parse_records(
            audit.records_of_runs(spark, files.join(data_dir, "audit"))
        )
    return audit.parse_records(table(spark, data_dir, "audit_records"))


def read_audit_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Return metrics from each stage's latest readable attempt; quarantine unreadable records."""
    records = materialize(_load_audit_records(spark, data_dir, loose_files))
    unreadable_df = audit.unreadable_records(records).distinct()
    TableStore(spark, resolve_output_dir(spark, output_dir)).save(
        {"quarantine": unreadable_df}
    )
    return audit.extract_metrics(records).filter(F.isnotnull("metric_value"))


def audit_summary_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Return each run's dashboard and final summary, and write the documents to `summaries`."""
    metrics_df = audit.extract_metrics(
        _load_audit_records(spark, data_dir, loose_files)
    )
    runs = materialize(audit.expected_vs_actual(metrics_df, by=audit.RUN_KEYS))
    summaries_dir = files.join(resolve_output_dir(spark, output_dir), "summaries")
    write_metrics(runs.select(*audit.RUN_KEYS, *audit.summary_columns()), summaries_dir)
    summary_json = F.to_json(
        F.struct(*audit.summary_columns()), {"ignoreNullFields": "false"}
    )
    missing_count = F.size(
        F.filter("comparison.actual", lambda actual: actual.isNull())
    )
    return runs.withColumns(
        {"missing_figures": missing_count, "summary_json": summary_json}
    )


def audit_gate_replay(
    spark: SparkSession, data_dir: str, loose_files: bool = False
) -> DataFrame:
    """Re-evaluate each run's quality gates, to the extent its audit records allow."""
    return audit.replay_gates(
        audit.extract_metrics(_load_audit_records(spark, data_dir, loose_files))
    )


def audit_metric_drift(
    spark: SparkSession, data_dir: str, loose_files: bool = False
) -> DataFrame:
    """Compare each audit metric with the same shop's previous value instead of a fixed target."""
    return audit.compute_metric_drift(
        audit.extract_metrics(_load_audit_records(spark, data_dir, loose_files))
    )
