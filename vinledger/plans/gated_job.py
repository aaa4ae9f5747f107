"""The audited job: each stage is persisted, audited and validated before the next one starts.

The output directory contains `tables/`, `figures/` (metrics) and `receipts/` (checkpoints), used to
resume a stopped run; `audit/<input fingerprint>/`, with a JSON record per stage; and the final
`exports/`. The wide web rows are persisted twice, after cleaning and after merging; later stages
persist only the columns their metrics need.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators import quality
from vinledger.operators.rows import select_existing_columns, union_all
from vinledger.operators.tally import combine_aggregates
from vinledger.plans import audit, gated_stages
from vinledger.plans.checkpoints import StageCheckpoints, read_checkpoint
from vinledger.plans.gated_stages import STAGES, Stage
from vinledger.runtime import Tables, run_in_parallel
from vinledger.sources import files
from vinledger.sources.csv_files import write_csv
from vinledger.sources.exports import (
    SourcePaths,
    fingerprint,
    read_sources,
    rename_conflicting_columns,
)
from vinledger.sources.json_files import write_reports
from vinledger.sources.publishing import get_latest_export_dir, publish
from vinledger.sources.tables import TableStore
from vinledger.sources.workbooks import write_workbooks

EXPORT = "export"
STAGE_NAMES = (*(stage.name for stage in STAGES), EXPORT)

# Marker file that records the input fingerprint of a set of exports.
_INPUTS = "_INPUTS"

# Columns added by the stages, including temporary ones.
_RESERVED_COLUMNS = (
    "incomplete revenue mean_price stddev_price z_score above_z segment".split()
)


class GatedRun:
    """A single job run, tracking the `tables` available so far and which were `reused`."""

    def __init__(
        self,
        spark: SparkSession,
        sources: SourcePaths,
        output_dir: str,
        retry_seconds: float,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.tables: Tables = rename_conflicting_columns(
            read_sources(spark, sources), _RESERVED_COLUMNS
        )
        input_fingerprint = fingerprint(self.tables)
        self.reused: set[str] = set()
        self.audit_dir = files.join(output_dir, "audit", input_fingerprint)
        self._checkpoints = StageCheckpoints(
            spark, output_dir, input_fingerprint, retry_seconds
        )
        self._store = TableStore(spark, output_dir)
        self._figures: Tables = {}
        self._stopped_at: str | None = None
        self._exported = False

    def advance(self, stage: Stage, enforce: bool) -> list[str]:
        """Run a stage or load its checkpointed outputs, and return any blocking check failures."""
        if output_paths := self._checkpoints.finished_outputs(stage.name):
            loaded_dfs = run_in_parallel(
                self.spark, *(partial(self._store.load, path) for path in output_paths)
            )
            self.reused |= self._adopt(dict(zip(output_paths, loaded_dfs)))
        else:
            self._checkpoints.complete(stage.name, partial(self._compute, stage))
        checks = self._figures[stage.name].select(F.inline("checks"))
        failed_checks = quality.failed_checks(checks) if enforce else []
        if failed_checks:
            self._stopped_at = stage.name
        return failed_checks

    def export(self, expected: Mapping[str, float]) -> None:
        """Publish the final exports, unless already published for these inputs and `expected`."""
        export_fingerprint = (
            f"{self._checkpoints.fingerprint} {sorted(expected.items())}"
        )
        checkpoints = replace(self._checkpoints, fingerprint=export_fingerprint)
        if not checkpoints.finished_outputs(EXPORT):
            checkpoints.complete(EXPORT, partial(self._publish, expected))
        self._exported = True

    def scored_products(self) -> DataFrame:
        """Return the union of premium and ordinary products, with all source columns."""
        wide_tables = self._wide_tables()
        return wide_tables["premium"].unionByName(wide_tables["ordinary"])

    def quality_report(self) -> DataFrame:
        """Return the quality check results of the stages that ran."""
        reports = (
            metrics_df.select(F.inline("checks"))
            for metrics_df in self._figures.values()
        )
        return union_all(reports).drop("rows_checked")

    def stage_status(self) -> DataFrame:
        """Return the status and failed checks of each stage.

        The status is 'passed', 'failed', 'skipped', or 'flagged' if failures were not enforced.
        """
        failures = sorted(self.quality_report().filter(~F.col("passed")).collect())
        completed_stages = (
            {*self._figures, EXPORT} if self._exported else set(self._figures)
        )
        status_rows = []
        for stage_no, name in enumerate(STAGE_NAMES, 1):
            failed_checks = [
                check.check_name for check in failures if check.stage_name == name
            ]
            if failed_checks:
                status = "failed" if name == self._stopped_at else "flagged"
            else:
                status = "passed" if name in completed_stages else "skipped"
            status_rows.append((stage_no, name, status, failed_checks))
        column_types = {
            "stage_no": pa.int32(),
            "stage_name": pa.string(),
            "status": pa.string(),
            "failed_checks": pa.list_(pa.string()),
        }
        return self.spark.createDataFrame(
            pa.table(list(zip(*status_rows)), schema=pa.schema(column_types))
        )

    def _adopt(self, outputs: Tables) -> set[str]:
        """Register persisted outputs, keyed by path, and return the names of the data tables."""
        for path, df in outputs.items():
            folder, name = path.split("/")
            (self.tables if folder == "tables" else self._figures)[name] = df
        return {
            path.removeprefix("tables/")
            for path in outputs
            if path.startswith("tables/")
        }

    def _compute(self, stage: Stage) -> list[str]:
        columns = stage.stored_columns
        table_outputs = {
            f"tables/{name}": select_existing_columns(df, columns) if columns else df
            for name, df in stage.build(self.tables, ()).items()
        }
        self._adopt(self._store.save(table_outputs))
        metric_outputs = {
            f"figures/{stage.name}": gated_stages.measure(self.tables, [stage])
        }
        self._adopt(self._store.save(metric_outputs))
        write_reports(
            gated_stages.audit_reports(self._figures[stage.name]), self.audit_dir
        )
        return [*table_outputs, *metric_outputs]

    def _wide_tables(self) -> Tables:
        """Build the revenue and segment tables with all columns of the merged table."""
        wide_tables = gated_stages.REVENUE.build(self.tables, ())
        return wide_tables | gated_stages.segment_by_price_stats(
            wide_tables["revenue"], self.tables["price_stats"]
        )

    def _publish(self, expected: Mapping[str, float]) -> list[str]:
        metrics_df = combine_aggregates(
            df.drop("checks") for df in self._figures.values()
        )
        dashboard_df = gated_stages.extract_audit_metrics(
            metrics_df, audit.DASHBOARD_METRICS.values()
        )
        with publish(self.spark, self.output_dir) as exports_dir:
            export_path = partial(files.join, exports_dir)
            merged = self.tables["merged"]
            run_in_parallel(
                self.spark,
                partial(
                    write_workbooks,
                    merged,
                    export_path("consolidation"),
                    "consolidation",
                ),
                partial(audit.export_dashboard, dashboard_df, exports_dir, expected),
                *(
                    partial(write_csv, df, export_path(name))
                    for name, df in self._wide_tables().items()
                ),
            )
            files.write_bytes(
                self.spark, export_path(_INPUTS), self._checkpoints.fingerprint.encode()
            )
        return [exports_dir.removeprefix(files.join(self.output_dir, ""))]


class RunStoppedError(quality.GateFailed):
    """Raised when an enforced quality gate stops the job; `run` holds the partial run state."""

    def __init__(self, failed_checks: list[str], gated_run: GatedRun):
        super().__init__(failed_checks)
        self.run = gated_run


def run(
    spark: SparkSession,
    sources: SourcePaths,
    output_dir: str,
    enforce: bool = True,
    *,
    expected: Mapping[str, float] = audit.EXPECTED_METRICS,
    stop_after: str = EXPORT,
    retry_seconds: float = 5.0,
) -> GatedRun:
    """Run the job up to and including `stop_after`, resuming from checkpoints where possible.

    With `enforce`, the first stage with a failed check raises `RunStoppedError`, leaving earlier
    exports unchanged. Without it, failures are only recorded. A stage that raises a retryable
    error is attempted up to four times, `retry_seconds` apart.
    """
    stages = STAGES[: STAGE_NAMES.index(stop_after) + 1]
    job = GatedRun(spark, sources, output_dir, retry_seconds)
    for stage in stages:
        if failed_checks := job.advance(stage, enforce):
            break
    if stop_after == EXPORT and not failed_checks:
        job.export(expected)
    write_reports(
        {"gates": job.quality_report(), "stages": job.stage_status()}, job.audit_dir
    )
    if failed_checks:
        raise RunStoppedError(failed_checks, job)
    return job


def published_audit_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the audit directory for the input fingerprint of the current exports.

    Falls back to the latest run's fingerprint, then to a glob matching all audit directories.
    """
    exports_dir = get_latest_export_dir(spark, output_dir)
    published_fingerprint = exports_dir and files.read_bytes(
        spark, files.join(exports_dir, _INPUTS)
    )
    checkpoint = read_checkpoint(spark, output_dir, STAGES[0].name) or {"inputs": "*"}
    return files.join(
        output_dir,
        "audit",
        (
            published_fingerprint.decode()
            if published_fingerprint
            else checkpoint["inputs"]
        ),
    )
