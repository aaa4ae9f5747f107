"""Tests for data quality checks, quality gates and profiling."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import read_json, rows
from vinledger.operators import profiling, quality
from vinledger.operators.tally import MetricCollector
from vinledger.queries import linking
from vinledger.queries import quality as quality_queries
from vinledger.schemas import COLUMNS


@pytest.fixture
def runs(spark):
    records = [
        ("good", "a", "product", 1.0),
        ("good", "b", None, 2.0),
        *[("bad", "z", "photo", -1.0)] * 3,
        ("bad", "", "product", -1.0),
        ("bad", None, "product", None),
    ]
    return spark.createDataFrame(
        records, "run string, key string, kind string, price double"
    )


def test_every_check_can_pass_and_fail(runs):
    collector = MetricCollector(["run"])
    price = F.col("price")
    positive_df = runs.filter(price > 0)
    checks = {
        "unique": quality.check_unique(collector, runs, ["key"]),
        "filled": quality.check_not_null(collector, runs, ["key", "price"]),
        "accepted": quality.check_accepted_values(collector, runs, "kind", ["product"]),
        "sign": quality.check_non_negative(collector, runs, "price"),
        "known": quality.check_foreign_key(collector, runs, positive_df, "key"),
        "count": quality.check_row_counts_match(
            collector, runs, positive_df, runs.filter(price < 0)
        ),
        "rule": quality.check_predicate(collector, runs, price > 0),
        "rows": quality.check_not_empty(collector, positive_df),
        "all_rows": quality.check_all_not_empty(collector, [runs, positive_df]),
        "variance": quality.check_has_variance(
            collector.value(runs, F.stddev_pop(price))
        ),
        "rate": quality.check_orphan_rate(collector.count(runs), 2),
    }
    report = quality.quality_report(
        collector, [quality.Gate("stage", checks)]
    ).collect()
    assert {(row.run, row.passed) for row in report} == {("good", True), ("bad", False)}
    observed = {row.check_name: row.observed for row in report if row.run == "bad"}
    assert list(observed.values()) == [1, 2, 3, 4, 4, 1, 5, 0, 1, 0, 5]


def test_enforce_raises_on_errors_but_not_warnings(runs):
    def build_report(severity):
        collector = MetricCollector()
        checks = {
            "sign": quality.check_non_negative(collector, runs, "price", severity),
            "columns": quality.check_columns({"runs": runs}, {"runs": ["key"]}),
        }
        return quality.quality_report(collector, [quality.Gate("stage", checks)])

    quality.enforce(build_report(quality.WARNING))
    with pytest.raises(quality.GateFailed) as exc_info:
        quality.enforce(build_report(quality.ERROR))
    assert exc_info.value.failed_checks == ["sign"]


def test_counts_duplicate_keys_duplicate_rows_and_nulls(runs):
    collector = MetricCollector()
    metrics_df = collector.select(
        profiling.duplicate_key_count(collector, runs, ["key"]),
        profiling.duplicate_row_count(collector, runs, ["key"]),
        profiling.null_cell_count(collector, runs, ["key", "kind", "price"]),
    )
    assert rows(metrics_df) == [(1, 2, 3)]


@pytest.mark.parametrize(
    ("links", "rate", "passed"), [(20, 5.0, True), (19, 5.26, False)]
)
def test_orphan_rate_counts_distinct_keys_and_allows_five_percent(
    spark, tmp_path, links, rate, passed
):
    sources = samples.make_catalogue([10] * links)
    sources["link"][0]["id_web"] = sources["link"][1]["id_web"] = "delisted"
    input_dir = samples.write_exports(tmp_path / "in", sources)
    coverage_df = linking.link_coverage(spark, input_dir, str(tmp_path / "out"))
    assert rows(coverage_df) == [(links, 0, 1, rate, True, passed)]
    (record,) = read_json(tmp_path / "out/audit/join_coherence")
    assert record["pct_bad_web"] == rate


def _value_counts(input_dir, source, column):
    values = pq.read_table(f"{input_dir}/{source}_export.parquet", columns=[column])[
        column
    ]
    return Counter(values.drop_null().to_pylist())


@pytest.fixture(params=["supplied", "hostile", "empty"])
def folder(request, test_data, tmp_path):
    if request.param == "hostile":
        return samples.write_dirty_exports(tmp_path, seed=4, products=900)
    if request.param == "empty":
        return samples.write_exports(tmp_path, samples.make_catalogue([]))
    return str(test_data / "sf0.1")


def test_cardinality_estimates_are_within_five_percent(spark, folder):
    estimates = quality_queries.approx_column_cardinality(spark, folder).collect()
    assert len(estimates) == sum(map(len, COLUMNS.values()))
    for source, column, non_null_count, estimate in estimates:
        counts = _value_counts(folder, source, column)
        assert non_null_count == counts.total()
        assert abs(estimate - len(counts)) <= 0.05 * len(counts)


def test_frequent_key_estimates_are_within_error_bounds(spark, folder):
    estimates = quality_queries.approx_frequent_keys(spark, folder).collect()
    for source, columns in quality_queries.JOIN_KEYS.items():
        for column in columns:
            counts = _value_counts(folder, source, column)
            non_null_count = counts.total()
            reported = {
                row.key_text: row for row in estimates if row[:2] == (source, column)
            }
            assert {
                key for key, count in counts.items() if count >= 0.003 * non_null_count
            } <= set(reported)
            for key, row in reported.items():
                assert (
                    counts[key] >= 0.002 * non_null_count
                    and row.non_null_count == non_null_count
                )
                assert abs(row.estimated_count - counts[key]) <= 0.001 * non_null_count


def test_frequent_values_are_accurate_after_merging_many_sketches(spark):
    key = F.expr("if(id % 1000 < 3, '', if(id % 1000 < 5, 'rare', string(id)))")
    df = spark.range(0, 2_000_000, numPartitions=300).select(key.alias("key"))
    ((_, value, count, non_null_count),) = profiling.frequent_values(
        df, ["key"], 0.0025
    ).collect()
    assert (value, non_null_count) == ("", 2_000_000) and abs(count - 6000) <= 1000


def test_cardinality_is_accurate_after_merging_many_sketches(spark):
    df = spark.range(0, 2_000_000, numPartitions=300).selectExpr(
        "id", "id % 1000 AS few"
    )
    assert rows(profiling.approx_cardinality(df)) == [
        ("few", 2_000_000, pytest.approx(1000, rel=0.03)),
        ("id", 2_000_000, pytest.approx(2_000_000, rel=0.03)),
    ]
