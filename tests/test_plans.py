"""Tests that physical plans avoid unnecessary shuffles, scans and operators that do not scale."""

import re

import pytest
from pyspark.sql import functions as F

from vinledger.operators import quality
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog
from vinledger.plans.presets import RANKED
from vinledger.queries import audits, cleaning, history, linking, pricing
from vinledger.queries import quality as reports
from vinledger.queries.inputs import export, exports


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_dedup_applies_partial_group_limit_before_shuffle(spark, data_dir, plan):
    stages = plan(cleaning.clean_web(spark, data_dir)).split("Exchange")
    assert len(stages) == 2 and re.search("WindowGroupLimit .* Partial", stages[1])


def test_reconciliation_shuffles_web_source_once_and_prunes_columns(
    spark, data_dir, plan
):
    joined_df = catalog.clean_and_link_sources(
        exports(spark, data_dir), RANKED
    ).joined()
    plan_text = plan(
        catalog.with_revenue(joined_df, RANKED).select("product_id", "revenue")
    )
    assert plan_text.count("Exchange") == 4
    assert "post_content" not in plan_text and "average_rating" not in plan_text


def test_salting_hot_sku_adds_no_shuffle_for_unskewed_rows(
    spark, data_dir, plan, configure
):
    configure({"spark.vinledger.hotKeyRows": 50})
    plan_text = plan(
        catalog.clean_and_link_sources(exports(spark, data_dir), RANKED).joined()
    )
    unsalted, salted = plan_text.split("\n   +- ")
    assert (
        unsalted.count("Exchange") == 4 and unsalted.count("hashpartitioning(sku") == 1
    )
    assert (
        "_salt" in salted
        and "_salt" not in unsalted
        and "hashpartitioning(_lookup" not in unsalted
    )


def test_checks_on_one_table_share_a_scan(spark, data_dir, plan):
    erp_df = export(spark, data_dir, "erp")
    collector = MetricCollector()
    checks = {
        "rows": quality.check_not_empty(collector, erp_df),
        "filled": quality.check_not_null(collector, erp_df, ["price"]),
        "rule": quality.check_predicate(collector, erp_df, F.col("row_no") > 0),
    }
    assert (
        plan(quality.quality_report(collector, [quality.Gate("erp", checks)])).count(
            "FileScan"
        )
        == 1
    )


def test_unselected_metrics_are_not_computed(spark, data_dir, plan):
    raw_dfs = exports(spark, data_dir)
    collector = MetricCollector()
    counts = {source: collector.count(df) for source, df in raw_dfs.items()}
    assert (
        plan(collector.select(F.explode(F.array(counts["erp"], counts["erp"])))).count(
            "Scan"
        )
        == 1
    )


def test_group_statistics_are_broadcast_only_for_few_groups(
    spark, data_dir, plan, configure
):
    raw_dfs = exports(spark, data_dir, kind="monthly")
    priced_df = catalog.materialize_priced_products(
        raw_dfs, RANKED, by=["export_month"]
    )
    assert "hashpartitioning" not in plan(
        catalog.score(priced_df, RANKED, ["export_month"])
    )
    configure({"spark.vinledger.broadcastGroups": 2})
    assert "Broadcast" not in plan(catalog.score(priced_df, RANKED, ["export_month"]))


@pytest.mark.parametrize(
    "query",
    [
        pricing.premium_products,
        pricing.revenue_concentration,
        pricing.revenue_by_segment_and_stock,
        pricing.run_summary_by_preset,
        pricing.threshold_sensitivity,
        linking.unmatched_catalog_entries,
        linking.suggest_orphan_repairs,
        reports.gated_quality_report,
        reports.missing_value_profile,
        audits.audit_metric_drift,
        history.monthly_catalog_changes,
    ],
)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    spark, data_dir, plan, query, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    plan_text = "".join(map(plan, [query(spark, data_dir), *written_dfs]))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan_text)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)
