"""Data quality checks, grouped into the quality gates that a job's stages must pass.

Checks are lazy: they only register metrics with a `MetricCollector`. No data is read until the
report is evaluated, and all checks on the same table share one scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.operators import profiling
from vinledger.operators.linking import find_orphan_keys
from vinledger.operators.tally import MetricCollector

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Check:
    """An observed metric and its pass condition. Only checks with `ERROR` severity fail a job."""

    observed: Column
    passed: Column
    severity: str = ERROR


@dataclass(frozen=True)
class Gate:
    """The named checks for one stage, with the row count if they cover a single table."""

    stage_name: str
    checks: Mapping[str, Check]
    rows_checked: Column | None = None


class GateFailed(RuntimeError):
    """Raised when enforced checks fail; `failed_checks` lists their names alphabetically."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"Failed quality checks: {', '.join(failed_checks)}")
        self.failed_checks = list(failed_checks)


def check_no_violations(violation_count: Column, severity: str = ERROR) -> Check:
    """Check that the violation count is 0."""
    return Check(violation_count, violation_count == 0, severity)


def check_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]
) -> Check:
    """Check each schema for its required columns without a scan. Reports the number missing."""
    missing_count = sum(
        len(set(required[name]) - set(df.columns)) for name, df in tables.items()
    )
    return check_no_violations(F.lit(missing_count))


def check_not_empty(collector: MetricCollector, df: DataFrame) -> Check:
    """Check that the table is not empty. Reports the row count."""
    row_count = collector.count(df)
    return Check(row_count, row_count > 0)


def check_all_not_empty(
    collector: MetricCollector, tables: Iterable[DataFrame]
) -> Check:
    """Check that no table is empty. Reports the number of empty tables."""
    return check_no_violations(
        sum((collector.count(df) == 0).cast("long") for df in tables)
    )


def check_unique(
    collector: MetricCollector, df: DataFrame, keys: Sequence[str]
) -> Check:
    """Check that rows are unique on `keys`. Reports the number of duplicate keys."""
    return check_no_violations(profiling.duplicate_key_count(collector, df, keys))


def check_not_null(
    collector: MetricCollector, df: DataFrame, columns: Sequence[str]
) -> Check:
    """Check that `columns` contain no nulls or empty strings. Reports the failing row count."""
    dtypes = dict(df.dtypes)
    is_missing = F.lit(False)
    for name in columns:
        is_missing |= F.isnull(name)
        if dtypes[name] == "string":
            is_missing |= F.col(name) == ""
    return check_no_violations(collector.count(df, is_missing))


def check_accepted_values(
    collector: MetricCollector, df: DataFrame, column: str, values: Sequence
) -> Check:
    """Check that every non-null value of `column` is in `values`. Reports the failing row count."""
    return check_no_violations(collector.count(df, ~F.col(column).isin(*values)))


def check_non_negative(
    collector: MetricCollector, df: DataFrame, column: str, severity: str = ERROR
) -> Check:
    """Check that `column` has no negative values. Reports the failing row count."""
    return check_no_violations(collector.count(df, F.col(column) < 0), severity)


def check_foreign_key(
    collector: MetricCollector, child: DataFrame, parent: DataFrame, key: str
) -> Check:
    """Check that every non-null key of `child` exists in `parent`. Reports the orphan row count."""
    orphans = find_orphan_keys(child, parent, [*collector.by, key])
    return check_no_violations(collector.total(orphans, F.sum("child_rows")))


def check_orphan_rate(orphan_percent: Column, max_percent: float) -> Check:
    """Check that the orphan rate is at most `max_percent`. Reports the rate."""
    return Check(orphan_percent, orphan_percent <= max_percent)


def check_row_counts_match(
    collector: MetricCollector, df: DataFrame, *subsets: DataFrame
) -> Check:
    """Check that one or more `subsets` total the row count of `df`. Reports the difference."""
    return check_no_violations(
        F.abs(collector.count(df) - sum(map(collector.count, subsets)))
    )


def check_has_variance(stddev: Column) -> Check:
    """Check that the standard deviation is non-null and positive. Reports its value."""
    return Check(stddev, stddev > 0)


def check_predicate(
    collector: MetricCollector, df: DataFrame, predicate: Column
) -> Check:
    """Check that `predicate` is true for every row. Reports the count of false or null results."""
    return check_no_violations(collector.count(df, ~predicate.eqNullSafe(True)))


def gate_results(gates: Iterable[Gate]) -> Column:
    """Build an array of one struct per check, in order, to select from the checks' collector."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(gate.stage_name).alias("stage_name"),
                F.lit(check.severity).alias("severity"),
                check.observed.alias("observed"),
                F.lit(gate.rows_checked).cast("long").alias("rows_checked"),
                check.passed.eqNullSafe(True).alias("passed"),
            )
            for gate in gates
            for name, check in gate.checks.items()
        )
    )


def quality_report(collector: MetricCollector, gates: Iterable[Gate]) -> DataFrame:
    """Return one row per check, or per check and group if the collector has grouping columns."""
    return collector.select(F.inline(gate_results(gates)))


def failed_checks(report: DataFrame) -> list[str]:
    """Return the sorted, distinct names of the failed `ERROR` checks in `report`."""
    failures = report.filter(~F.col("passed") & (F.col("severity") == ERROR))
    return sorted(failures.agg(F.collect_set("check_name")).first()[0])


def enforce(report: DataFrame) -> None:
    """Raise `GateFailed` if any `ERROR` check in `report` failed."""
    if failed := failed_checks(report):
        raise GateFailed(failed)
