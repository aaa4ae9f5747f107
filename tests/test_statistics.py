"""Tests for exact quartiles, price segments, premium tiers and global ranking."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand, samples
from tests.compare import assert_same_rows, rows, run_sql
from vinledger.operators import ordering, segmentation, statistics
from vinledger.plans.presets import RANKED
from vinledger.queries import pricing, pricing_sql

_RNG = np.random.default_rng(7)
SERIES = {
    "single": [4.0],
    "interpolated": [1.0, 2.0, 3.0, 10.0],
    "continuous": _RNG.lognormal(3, 1, 1002).tolist(),
    "around zero": [*_RNG.normal(0, 1, 500).tolist(), 0.0, -0.0],
    "one value dominates": [5.0] * 700 + _RNG.uniform(0, 9, 601).tolist(),
    "tightly packed": (1e9 + _RNG.uniform(0, 1, 403)).tolist(),
    None: [float(n) for n in range(50)],
}


@pytest.fixture(params=[250_000, 40, 7])
def slice_values(request, configure):
    configure({"spark.vinledger.quartileSliceValues": request.param})


def test_quartiles_per_group_are_exact(spark, slice_values):
    values = [
        (name, value) for name, series in SERIES.items() for value in [*series, None]
    ]
    df = spark.createDataFrame(values, "name string, x double")
    quartiles_df = statistics.exact_quartiles(df, "x", ["name"])
    assert {name: (q1, q3) for name, q1, q3 in quartiles_df.collect()} == {
        name: pytest.approx(tuple(np.quantile(series, [0.25, 0.75])), rel=1e-15)
        for name, series in SERIES.items()
    }


def test_global_quartiles_are_exact(spark, slice_values):
    df = spark.createDataFrame(
        [(value,) for value in SERIES["continuous"]], "value double"
    )
    expected = np.quantile(SERIES["continuous"], [0.25, 0.75])
    assert tuple(statistics.exact_quartiles(df, "value").first()) == pytest.approx(
        expected, rel=1e-15
    )


@pytest.mark.parametrize("size", [2, 999, 1000, 1003, 30_002])
@pytest.mark.parametrize("distinct", [3, 10**9])
def test_quartiles_refined_from_sketch_bounds_are_exact(spark, size, distinct):
    df = spark.range(0, size, numPartitions=7).select(
        (F.hash("id") % distinct / 8).alias("x")
    )
    values = np.array(df.collect())
    stats = statistics.describe(df, "x").first()
    assert [stats.q1, stats.q3] == np.quantile(values, [0.25, 0.75]).tolist()
    assert stats[:3] == pytest.approx((size, values.mean(), values.std()))


def test_only_values_within_sketch_bounds_are_shuffled(spark, monkeypatch):
    original_histogram_quartiles = statistics.histogram_quartiles
    histogram_sizes = []

    def spy_histogram_quartiles(counts_df, size):
        histogram_sizes.append(counts_df.count())
        return original_histogram_quartiles(counts_df, size)

    monkeypatch.setattr(statistics, "histogram_quartiles", spy_histogram_quartiles)
    statistics.describe(spark.range(100_000).select(F.sin("id").alias("x")), "x")
    assert histogram_sizes[0] < 3500


def test_constant_prices_have_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=13).select(F.lit(0.1).alias("x"))
    assert rows(statistics.compute_moments(df, "x")) == [(1001, 0.1, 0.0, 0.0)]
    assert rows(statistics.compute_moments(df.limit(1), "x")) == [(1, 0.1, 0.0, None)]


@pytest.mark.parametrize(
    "prices",
    [[], [0.0, 0.0], [7.1] * 9, [10.0] * 30 + [0.0] + [10.0**n for n in range(2, 9)]],
    ids=["empty", "free", "constant", "one tier each"],
)
def test_premium_tiers_match_iterative_z_score_reference(spark, prices):
    df = spark.createDataFrame([(price,) for price in prices], "price double")
    tiers = by_hand.iterative_z_score_tiers(prices)
    expected = [(price, *tiers.get(price, (None, None))) for price in prices]
    assert_same_rows(
        segmentation.assign_premium_tiers(df, "price", RANKED.premium_rule).collect(),
        expected,
    )


def _assert_iterative_tiers(spark, input_dir):
    prices_sql = f"SELECT product_id, unit_price FROM ({pricing_sql.PRODUCT_REVENUE})"
    _, products = run_sql(prices_sql, input_dir)
    tiers = by_hand.iterative_z_score_tiers([price for _, price in products])
    assert max(tiers.values())[0] > 1
    expected = [
        (*product, *tiers.get(product[1], (None, None))) for product in products
    ]
    assert_same_rows(
        pricing.premium_tiers_by_peeling(spark, input_dir).collect(), expected
    )


def test_premium_tiers_on_supplied_catalogue(spark, data_dir):
    _assert_iterative_tiers(spark, data_dir)


def test_premium_tiers_with_sliced_quartiles(spark, tmp_path, as_if_large):
    prices = [*range(1, 90), 400, 5000, 5000]
    _assert_iterative_tiers(
        spark, samples.write_exports(tmp_path, samples.make_catalogue(prices))
    )


def test_approximate_segments_differ_only_in_their_quartiles(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    actual = pricing.approx_price_segments(spark, input_dir).collect()
    exact_sql = (
        f"SELECT product_id, unit_price, z_score FROM ({pricing_sql.RANKED_SCORES})"
    )
    assert_same_rows([row[:3] for row in actual], run_sql(exact_sql, input_dir)[1])
    prices = np.array([row.unit_price for row in actual if row.unit_price > 0])
    ((q1, q3, upper_fence),) = {(row.q1, row.q3, row.upper_fence) for row in actual}
    for quartile, probability in (q1, 0.25), (q3, 0.75):
        assert (prices < quartile).mean() <= probability + 0.001
        assert (prices <= quartile).mean() >= probability - 0.001
    assert upper_fence == pytest.approx(q3 + 1.5 * (q3 - q1))
    assert all(
        (r.segment == "PREMIUM") == (r.z_score > 2 and r.unit_price > upper_fence)
        for r in actual
    )


def test_ranks_and_running_sums_continue_across_partitions(spark, as_if_large):
    amounts = [None if n % 50 == 0 else n * 37 % 11 for n in range(500)]
    df = spark.createDataFrame(enumerate(amounts), "id int, amount long")
    sorted_rows = sorted(
        enumerate(amounts), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    sums = accumulate(amount or 0 for _, amount in sorted_rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, sums), 1)
    ]
    assert rows(ordering.rank_rows(df, [F.desc("amount"), "id"], ["amount"])) == sorted(
        expected
    )
