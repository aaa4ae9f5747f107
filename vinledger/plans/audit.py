"""Audit record analysis: metric extraction, the dashboard, quality gate replay and metric drift.

`figures` is always a DataFrame of `stage_name`, `metric` and `metric_value`, either just computed
by this library's audited job or read from the JSON audit records of other runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinledger.operators.dedup import dedup_priority
from vinledger.plans.gated_stages import MAX_WEB_ORPHAN_PERCENT
from vinledger.runtime import run_in_parallel, materialize
from vinledger.sources import files
from vinledger.sources.csv_files import write_csv
from vinledger.sources.json_files import parse_numeric_members, write_metrics

RUN_KEYS = ("shop_id", "run_month")

# Run-level reports stored alongside the stage records in an audit directory.
RUN_REPORTS = ("gates", "stages")
_RECORD_PATH = "^(.*)/audit/([^/]+)/([^/]+)/[^/]+$"
_PATH_PARTS = {1: "shop_id", 2: "inputs", 3: "stage_name"}

# Maps each dashboard metric to its source audit record and field.
DASHBOARD_METRICS = {
    "erp_after_dedup": ("erp_metrics", "clean_rows"),
    "liaison_after_dedup": ("liaison_metrics", "clean_rows"),
    "web_after_cleaning": ("web_metrics", "products_rows_after_filter"),
    "web_after_dedup": ("web_metrics", "clean_rows_after_dedup"),
    "merged_rows": ("final_metrics", "rows_final"),
    "ca_total": ("ca_metrics", "ca_total"),
    "premium_count": ("zscore_metrics", "premium_count"),
}

# Default expected values for the dashboard metrics.
EXPECTED_METRICS = {
    "erp_after_dedup": 825,
    "liaison_after_dedup": 825,
    "web_after_cleaning": 1428,
    "web_after_dedup": 714,
    "merged_rows": 714,
    "ca_total": 70568.60,
    "premium_count": 30,
}


def records_of_runs(spark: SparkSession, audit_glob: str) -> DataFrame:
    """Read records from the directories matching `audit_glob`, in the audit records table schema.

    A job's output directory is used as `shop_id`, and `run_month` is the month of the run's latest
    record. Only the latest run per shop and month is kept.
    """
    path = F.col("_metadata.file_path")
    raw_df = spark.read.options(**files.SKIP_CHECKSUM_OPTIONS).text(
        audit_glob, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    records = raw_df.select(
        F.xxhash64(path).alias("record_id"),
        *(
            F.regexp_extract(path, _RECORD_PATH, i).alias(name)
            for i, name in _PATH_PARTS.items()
        ),
        F.lit(1).alias("attempt"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("json_text"),
    ).filter(~F.col("stage_name").isin(*RUN_REPORTS))
    ended_at = F.max("written_at").over(Window.partitionBy("shop_id", "inputs"))
    dated_df = records.withColumns(
        {"run_month": F.trunc(ended_at, "month"), "ended": ended_at}
    )
    window = Window.partitionBy(*RUN_KEYS).orderBy(F.desc("ended"), "inputs")
    latest_df = dated_df.withColumn("age", F.rank().over(window)).filter(
        F.col("age") == 1
    )
    return latest_df.drop("inputs", "ended", "age")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into `members`, retaining `json_text` only where parsing fails."""
    members = parse_numeric_members(F.col("json_text"), nested="rows")
    malformed_json = F.when(F.isnull("members"), F.col("json_text"))
    return records.withColumn("members", members).withColumn(
        "json_text", malformed_json
    )


def unreadable_records(parsed_df: DataFrame) -> DataFrame:
    """Return the `parse_records` rows whose `json_text` is not a single complete JSON object."""
    return parsed_df.filter(F.isnull("members")).drop("members")


def extract_metrics(parsed_df: DataFrame) -> DataFrame:
    """Extract metrics from `parse_records`, using the latest readable `attempt` per run and stage.

    A metric is a top-level number or the `rows` field of a top-level object. Other fields, and
    stages with no fields or no readable record, produce a row with a null `metric_value` so that
    no run is dropped.
    """
    order_by = [F.isnull("members"), F.desc("attempt"), F.desc("record_id")]
    deduped_df = dedup_priority(parsed_df, [*RUN_KEYS, "stage_name"], order_by)
    return deduped_df.select("*", F.inline_outer("members")).select(
        *RUN_KEYS,
        "stage_name",
        F.col("name").alias("metric"),
        F.col("number").alias("metric_value"),
        "attempt",
    )


def _metric_value(stage_name: str, metric: str) -> Column:
    """Build an aggregate that returns one metric of a run, or null if it is missing."""
    is_match = (F.col("stage_name") == stage_name) & (F.col("metric") == metric)
    return F.max(F.when(is_match, F.col("metric_value")))


def expected_vs_actual(
    figures: DataFrame,
    expected: Mapping[str, float] = EXPECTED_METRICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each run's dashboard as a `comparison` array of `metric`, `expected` and `actual`."""
    comparisons = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(expected.get(metric)).cast("double").alias("expected"),
            _metric_value(*source).alias("actual"),
        )
        for metric, source in DASHBOARD_METRICS.items()
    )
    return figures.groupBy(*by).agg(F.array(*comparisons).alias("comparison"))


def summary_columns() -> list[Column]:
    """Return the run summary columns: `comparison` and an `actual` map keyed by metric."""
    actual = F.map_from_arrays("comparison.metric", "comparison.actual")
    return [F.col("comparison"), actual.alias("actual")]


def export_dashboard(
    figures: DataFrame,
    exports_dir: str,
    expected: Mapping[str, float] = EXPECTED_METRICS,
) -> DataFrame:
    """Write one run's dashboard as CSV and as a JSON summary, and return the dashboard rows."""
    comparison = materialize(expected_vs_actual(figures, expected))
    dashboard = comparison.select(F.inline("comparison"))
    summary = comparison.select(*summary_columns())
    run_in_parallel(
        comparison.sparkSession,
        lambda: write_csv(dashboard, files.join(exports_dir, "dashboard")),
        lambda: write_metrics(summary, files.join(exports_dir, "summary")),
    )
    return dashboard


def replay_gates(figures: DataFrame) -> DataFrame:
    """Re-evaluate each run's quality gates from its recorded metrics.

    A gate is null if a metric it needs is missing, except `inputs_ok`, which is false.
    """
    has_erp_rows, has_web_rows, has_link_rows = (
        _metric_value("input_manifest", name) > 0
        for name in ("erp.xlsx", "web.xlsx", "liaison.xlsx")
    )
    premium_count, ordinary_count, total_count, stddev = (
        _metric_value("zscore_metrics", name)
        for name in ("premium_count", "ordinary_count", "total_count", "std_price")
    )
    gates = {
        "inputs_ok": (has_erp_rows & has_web_rows & has_link_rows).eqNullSafe(True),
        "erp_links_ok": _metric_value("join_coherence", "bad_join_erp") == 0,
        "web_links_ok": _metric_value("join_coherence", "pct_bad_web")
        <= MAX_WEB_ORPHAN_PERCENT,
        "segments_ok": premium_count + ordinary_count == total_count,
        "variance_ok": stddev != 0,
    }
    runs = figures.groupBy(*RUN_KEYS).agg(
        *(gate.alias(name) for name, gate in gates.items())
    )
    all_passed = F.expr(" AND ".join(gates))
    verdict = (
        F.when(all_passed, "passed").when(~all_passed, "failed").otherwise("incomplete")
    )
    return runs.withColumn("verdict", verdict)


def compute_metric_drift(figures: DataFrame) -> DataFrame:
    """Compare each metric with its previous value for the same shop.

    Each window partition holds at most one row per month.
    """
    window = Window.partitionBy("shop_id", "stage_name", "metric").orderBy("run_month")
    actual = F.col("actual")
    expected = F.col("expected")
    return (
        figures.filter(F.isnotnull("metric_value"))
        .select(
            *RUN_KEYS,
            "stage_name",
            "metric",
            F.col("metric_value").alias("actual"),
            F.lag("run_month").over(window).alias("previous_month"),
            F.lag("metric_value").over(window).alias("expected"),
        )
        .withColumn(
            "change_pct", F.try_divide(100 * (actual - expected), F.abs(expected))
        )
    )
