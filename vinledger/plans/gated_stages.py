"""The audited job's six stages, with their output tables, audit metrics and quality checks.

The stages are only declared here. `gated_job` runs them sequentially with checkpointed outputs,
`uploads` runs them for thousands of uploads in one plan, and the reports compute their metrics in
a single query.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import scores
from vinledger.functions.lists import text_array
from vinledger.operators import profiling, quality, rows, segmentation
from vinledger.operators.joins import attach_stats
from vinledger.operators.linking import find_orphan_keys
from vinledger.operators.quality import Check, Gate
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog
from vinledger.plans.cleaning import PRODUCT, clean_sources
from vinledger.plans.presets import GATED
from vinledger.runtime import Tables, materialize, materialize_all
from vinledger.schemas import KEY_COLUMNS, ROW_NO_COL, REQUIRED_COLUMNS, SOURCES

MAX_WEB_ORPHAN_PERCENT = 5

_PRICE_STATS = ("mean_price", "stddev_price")
_METRIC_INPUT_COLUMNS = (
    "product_id",
    "price",
    "total_sales",
    "revenue",
    "z_score",
    "segment",
    *_PRICE_STATS,
)

# (audit record name, metric name)
MetricKey = tuple[str, str]


@dataclass(frozen=True)
class StageAudit:
    """A stage's metrics, grouped by audit record, and its named quality checks."""

    records: Mapping[str, Mapping[str, Column]]
    checks: Mapping[str, Check]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: `build` derives its tables from upstream ones, and `inspect` audits them.

    If `stored_columns` is set, a job persists only those columns. The rest can be recomputed from
    the merged table without a join.
    """

    name: str
    inspect: Callable[[MetricCollector, Tables], StageAudit]
    build: Callable[[Tables, Sequence[str]], Tables] = lambda tables, by: {}
    stored_columns: Sequence[str] = ()


def _raw(tables: Tables, source: str) -> DataFrame:
    """Add missing required columns to a source, so stages can run after a failed input gate."""
    return rows.add_missing_columns(tables[source], REQUIRED_COLUMNS[source])


def _clean(tables: Tables) -> Tables:
    return {source: tables[f"{source}_clean"] for source in SOURCES}


def _data_columns(tally: MetricCollector, df: DataFrame) -> Column:
    return text_array(
        name for name in df.columns if name not in (ROW_NO_COL, *tally.by)
    )


def _inspect_inputs(tally: MetricCollector, tables: Tables) -> StageAudit:
    sources = {source: tables[source] for source in SOURCES}
    keyed_sources = {source: _raw(tables, source) for source in SOURCES}
    keyed_sources["web"] = rows.filter_record_type(
        keyed_sources["web"], "post_type", PRODUCT
    )
    manifest, duplicates = {}, {}
    # The link table is named 'liaison' in audit records.
    for source, label in zip(SOURCES, ("erp", "web", "liaison")):
        manifest[f"{label}.xlsx"] = F.struct(
            tally.count(sources[source]).alias("rows"),
            _data_columns(tally, sources[source]).alias("columns"),
        )
        duplicate_count = profiling.duplicate_row_count(
            tally, keyed_sources[source], [KEY_COLUMNS[source]]
        )
        duplicates[f"{label}_duplicates_raw"] = duplicate_count
    return StageAudit(
        records={"input_manifest": manifest, "global_duplicates": duplicates},
        checks={
            "empty_sources": quality.check_all_not_empty(tally, sources.values()),
            "missing_columns": quality.check_columns(sources, REQUIRED_COLUMNS),
        },
    )


def _build_cleaning(tables: Tables, by: Sequence[str]) -> Tables:
    cleaned = clean_sources(
        {source: _raw(tables, source) for source in SOURCES}, GATED, by
    )
    return {f"{source}_clean": df.drop(ROW_NO_COL) for source, df in cleaned.items()}


def _inspect_clean_tables(tally: MetricCollector, tables: Tables) -> StageAudit:
    null_counts, checks = {}, {}
    for source, df in _clean(tables).items():
        null_counts[source] = profiling.null_cell_count(
            tally, df, GATED.sources[source].required
        )
        checks[f"{source}_unique"] = quality.check_unique(
            tally, df, [KEY_COLUMNS[source]]
        )
    checks["null_cells"] = quality.check_no_violations(sum(null_counts.values()))
    return StageAudit(records={"null_cells": null_counts}, checks=checks)


def _inspect_cleaning(tally: MetricCollector, tables: Tables) -> StageAudit:
    cleaned = _clean(tables)
    clean_audit = _inspect_clean_tables(tally, tables)
    (erp, web, link), null_counts = cleaned.values(), clean_audit.records["null_cells"]
    duplicate_counts = {
        s: profiling.duplicate_row_count(tally, df, [KEY_COLUMNS[s]])
        for s, df in cleaned.items()
    }
    raw_web = _raw(tables, "web")
    is_product = GATED.sources["web"].casts["post_type"](F.col("post_type")) == PRODUCT
    return StageAudit(
        records={
            "erp_metrics": {
                "raw_rows": tally.count(tables["erp"]),
                "clean_rows": tally.count(erp),
                "duplicates_remaining": duplicate_counts["erp"],
                "null_critical": null_counts["erp"],
                "negative_price": tally.count(erp, F.col("price") < 0),
                "negative_stock": tally.count(erp, F.col("stock_quantity") < 0),
            },
            "web_metrics": {
                "raw_rows": tally.count(raw_web),
                "products_rows_after_filter": tally.count(raw_web, is_product),
                "clean_rows_after_dedup": tally.count(web),
                "duplicates_remaining": duplicate_counts["web"],
                "sku_null_or_empty": quality.check_not_null(
                    tally, web, ["sku"]
                ).observed,
                "non_product_rows_after_clean": tally.count(
                    web, F.col("post_type") != PRODUCT
                ),
            },
            "liaison_metrics": {
                "raw_rows": tally.count(tables["link"]),
                "clean_rows": tally.count(link),
                "duplicates_remaining": duplicate_counts["link"],
                "null_keys": null_counts["link"],
            },
        },
        checks=clean_audit.checks,
    )


def _inspect_coherence(tally: MetricCollector, tables: Tables) -> StageAudit:
    erp, web, link = _clean(tables).values()
    skus = web.withColumnRenamed("sku", "id_web")
    erp_orphan_count = tally.count(
        find_orphan_keys(link, erp, [*tally.by, "product_id"])
    )
    web_orphan_count = tally.count(find_orphan_keys(link, skus, [*tally.by, "id_web"]))
    # Intentionally divide distinct keys by rows: many links to one delisted SKU are one violation.
    orphan_rate = scores.percentage(web_orphan_count, tally.count(link))
    metrics = {
        "bad_join_erp": erp_orphan_count,
        "bad_join_web": web_orphan_count,
        "pct_bad_web": orphan_rate,
    }
    return StageAudit(
        records={"join_coherence": {**metrics, "link_rows": tally.count(link)}},
        checks={
            "erp_orphans": quality.check_no_violations(erp_orphan_count),
            "web_orphan_rate": quality.check_orphan_rate(
                orphan_rate, MAX_WEB_ORPHAN_PERCENT
            ),
        },
    )


def _build_merge(tables: Tables, by: Sequence[str]) -> Tables:
    bridge = catalog.link_sources(_clean(tables), by)
    return {"valid_links": bridge.valid_links(), "merged": bridge.joined()}


def _inspect_merge(tally: MetricCollector, tables: Tables) -> StageAudit:
    merged = tables["merged"]
    return StageAudit(
        records={
            "valid_links": {"valid_rows": tally.count(tables["valid_links"])},
            "final_metrics": {
                "rows_final": tally.count(merged),
                "columns": _data_columns(tally, merged),
            },
        },
        checks={
            "merged_rows": quality.check_not_empty(tally, merged),
            "null_product_ids": quality.check_not_null(tally, merged, ["product_id"]),
        },
    )


def _build_revenue(tables: Tables, by: Sequence[str]) -> Tables:
    return {"revenue": catalog.with_revenue(tables["merged"], GATED)}


def _inspect_revenue(tally: MetricCollector, tables: Tables) -> StageAudit:
    revenue = tables["revenue"]
    return StageAudit(
        records={
            "ca_metrics": {
                "rows_used": tally.count(revenue),
                "ca_total": tally.total(revenue, scores.sum_money(F.col("revenue"))),
                "ca_unrounded": tally.total(revenue, F.sum("revenue")),
            }
        },
        checks={
            "negative_revenue": quality.check_non_negative(tally, revenue, "revenue")
        },
    )


def segment_by_price_stats(
    revenue: DataFrame, stats: DataFrame, by: Sequence[str] = ()
) -> Tables:
    """Split rows into 'premium' and 'ordinary' tables using precomputed price statistics."""
    scored = segmentation.label(
        attach_stats(revenue, stats, by), "price", GATED.premium_rule
    )
    return segmentation.split_segments(scored.drop(*_PRICE_STATS, "above_z"))


def _build_segmentation(tables: Tables, by: Sequence[str]) -> Tables:
    revenue = tables["revenue"]
    stats = materialize(
        segmentation.price_stats(revenue, "price", GATED.premium_rule, by)
    )
    return {"price_stats": stats, **segment_by_price_stats(revenue, stats, by)}


def _inspect_segmentation(tally: MetricCollector, tables: Tables) -> StageAudit:
    revenue = tables["revenue"]
    premium = tables["premium"]
    ordinary = tables["ordinary"]
    mean, stddev = (
        tally.value(tables["price_stats"], F.max(name)) for name in _PRICE_STATS
    )
    return StageAudit(
        records={
            "zscore_metrics": {
                "mean_price": scores.round_metric(mean, 4),
                "std_price": scores.round_metric(stddev, 4),
                "premium_count": tally.count(premium),
                "ordinary_count": tally.count(ordinary),
                "total_count": tally.count(revenue),
            }
        },
        checks={
            "price_deviation": quality.check_has_variance(stddev),
            "segments_complete": quality.check_row_counts_match(
                tally, revenue, premium, ordinary
            ),
        },
    )


INPUTS = Stage("inputs", _inspect_inputs)
CLEANING = Stage("cleaning", _inspect_cleaning, _build_cleaning)
COHERENCE = Stage("coherence", _inspect_coherence)
MERGE = Stage("merge", _inspect_merge, _build_merge)
REVENUE = Stage("revenue", _inspect_revenue, _build_revenue, _METRIC_INPUT_COLUMNS)
SEGMENTATION = Stage(
    "segmentation", _inspect_segmentation, _build_segmentation, _METRIC_INPUT_COLUMNS
)
STAGES = (INPUTS, CLEANING, COHERENCE, MERGE, REVENUE, SEGMENTATION)

# Runs only the cleaning stage's checks, for tables that were cleaned externally.
PRECLEANED_INPUTS = Stage(CLEANING.name, _inspect_clean_tables)

# These tables require a shuffle and are read more than once.
_TABLES_TO_MATERIALIZE = ("erp_clean", "web_clean", "link_clean", "merged")


def build_tables(
    tables: Mapping[str, DataFrame],
    stages: Iterable[Stage] = STAGES,
    by: Sequence[str] = (),
) -> Tables:
    """Return `tables` plus each stage's output tables, without running the quality gates."""
    tables = dict(tables)
    for stage in stages:
        tables |= materialize_all(stage.build(tables, by), only=_TABLES_TO_MATERIALIZE)
    return tables


def measure(
    tables: Tables, stages: Iterable[Stage] = STAGES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run, with an audit record struct named after each stage and `checks`."""
    tally = MetricCollector(by)
    audits = {stage.name: stage.inspect(tally, tables) for stage in stages}
    audit_structs = (
        _struct(
            {name: _struct(metrics) for name, metrics in audit.records.items()}
        ).alias(stage)
        for stage, audit in audits.items()
    )
    gates = (Gate(stage, audit.checks) for stage, audit in audits.items())
    return tally.select(*audit_structs, quality.gate_results(gates).alias("checks"))


def audit_records(metrics_df: DataFrame) -> dict[str, str]:
    """Map each audit record name in the output of `measure` to its stage name."""
    stages = (stage.name for stage in STAGES if stage.name in metrics_df.columns)
    return {
        record: stage
        for stage in stages
        for record in metrics_df.schema[stage].dataType.names
    }


def audit_reports(metrics_df: DataFrame, by: Sequence[str] = ()) -> Tables:
    """Split the output of `measure` into one table per audit record, with a column per metric."""
    records = audit_records(metrics_df).items()
    return {
        record: metrics_df.select(*by, f"{stage}.{record}.*")
        for record, stage in records
    }


def extract_audit_metrics(
    metrics_df: DataFrame, metric_keys: Iterable[MetricKey]
) -> DataFrame:
    """Unpivot selected metrics from `measure` into `stage_name`, `metric`, `metric_value` rows."""
    stage_by_record = audit_records(metrics_df)
    metrics = {
        (record, name): F.col(stage_by_record[record])[record][name]
        for record, name in metric_keys
    }
    return metrics_df.select(_explode_metrics(metrics))


def compute_audit_metrics(
    tables: Tables, metric_keys: Iterable[MetricKey]
) -> DataFrame:
    """Compute only the requested metrics, skipping the scans for all others.

    The result matches calling `extract_audit_metrics` on the full output of `measure`.
    """
    tally, records = MetricCollector(), {}
    for stage in STAGES:
        records |= stage.inspect(tally, tables).records
    metrics = {(record, name): records[record][name] for record, name in metric_keys}
    return tally.select(_explode_metrics(metrics))


def _explode_metrics(metrics: Mapping[MetricKey, Column]) -> Column:
    metric_structs = (
        F.struct(
            F.lit(record).alias("stage_name"),
            F.lit(name).alias("metric"),
            value.cast("double").alias("metric_value"),
        )
        for (record, name), value in metrics.items()
    )
    return F.inline(F.array(*metric_structs))


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
