"""Tests for the ML models: held-out accuracy and behaviour on empty or degenerate input."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import by_hand, samples
from tests.compare import assert_same_rows, read_json, rows, run_sql
from vinledger.models import link_matching, price_tiers, titles
from vinledger.models.training import TrainingConfig
from vinledger.queries import cleaning_sql, learning, linking_sql, pricing_sql
from vinledger.schemas import SOURCES

_RNG = np.random.default_rng(11)


def _optimal_tier_cost(prices, num_tiers):
    """Return the minimum within-tier sum of squares of log prices over all splits into ranges."""
    log_prices, weights = np.unique(np.log(prices), return_counts=True)
    cost = np.full((len(log_prices) + 1,) * 2, np.inf)
    for start in range(len(log_prices)):
        offsets = log_prices[start:] - log_prices[start]
        counts = weights[start:]
        sums = np.cumsum(counts * offsets)
        squares = np.cumsum(counts * offsets**2)
        sse = squares - sums**2 / np.cumsum(counts)
        cost[start, start + 1 :] = sse
    min_cost = cost[0]
    for _ in range(num_tiers - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return min_cost[-1]


def _assert_near_optimal_tiers(tiered_df):
    prices, tiers, centroids = map(
        np.array, zip(*rows(tiered_df, "unit_price", "tier", "tier_price"))
    )
    num_tiers = min(4, len(set(prices)))
    assert set(tiers) == set(range(1, num_tiers + 1))
    assert (np.diff(tiers) >= 0).all() and len(set(zip(prices, tiers))) == len(
        set(prices)
    )
    for tier in set(tiers):
        assert centroids[tiers == tier] == pytest.approx(
            np.exp(np.log(prices[tiers == tier]).mean())
        )
    assert (np.log(prices / centroids) ** 2).sum() <= 1.01 * _optimal_tier_cost(
        prices, num_tiers
    ) + 1e-20


def test_price_tiers_are_near_optimal_on_sample_data(spark, data_dir):
    _assert_near_optimal_tiers(learning.learn_price_tiers(spark, data_dir))


@pytest.mark.parametrize(
    "prices",
    [
        pytest.param([5.0] * 3, id="one price"),
        pytest.param([1.0, 2.0, 2.0, 3.0], id="three prices"),
        pytest.param(
            [10.0, 10.0001, 10.0002, 10.0004, 1e9], id="close prices and an outlier"
        ),
        pytest.param(
            [1e-3, *_RNG.uniform(10, 10.01, 2000).tolist(), 1e9], id="a crowd"
        ),
    ],
)
def test_price_tiers_are_near_optimal_on_edge_cases(spark, prices):
    df = spark.createDataFrame([(price,) for price in prices], "unit_price double")
    _assert_near_optimal_tiers(price_tiers.learn_tiers(df, "unit_price"))


def _assert_labels_and_split(predictions, label_col, label_sql, data_dir):
    sql = f"""
    SELECT sku, {label_sql} FROM ({cleaning_sql.CLEAN_WEB})
    LEFT JOIN ({pricing_sql.RANKED_SCORES}) USING (sku) GROUP BY sku
    """
    assert_same_rows(
        [(row.sku, row[label_col]) for row in predictions], run_sql(sql, data_dir)[1]
    )
    train, test = (
        [row for row in predictions if row.data_role == role]
        for role in ("train", "test")
    )
    assert len(train) + len(test) == sum(
        row[label_col] is not None for row in predictions
    )
    assert 0.15 <= len(test) / (len(train) + len(test)) <= 0.25
    return train, test


def test_title_price_model_outperforms_median_baseline(spark, data_dir, tmp_path):
    predictions = learning.estimate_missing_prices(
        spark, data_dir, str(tmp_path)
    ).collect()
    min_price_sql = "min(nullif(unit_price, 0))"
    train, test = _assert_labels_and_split(
        predictions, "known_price", min_price_sql, data_dir
    )
    log_prices = np.log([row.known_price for row in test])
    model_mae = np.abs(
        np.log([row.predicted_price for row in test]) - log_prices
    ).mean()
    baseline_mae = np.abs(
        np.log(np.median([row.known_price for row in train])) - log_prices
    ).mean()
    assert model_mae <= baseline_mae / 4
    assert all(0 < row.predicted_price < math.inf for row in predictions)
    assert {
        row.data_role for row in predictions if row.estimated_revenue is not None
    } == {"unpriced"}
    (report,) = read_json(tmp_path / "accuracy")
    assert report.pop("converged") and report.pop("iterations") > 0
    assert list(report.values()) == pytest.approx(
        [len(test), model_mae, baseline_mae], rel=1e-3
    )


@pytest.mark.parametrize("estimator", [LogisticRegression, LinearRegression])
def test_models_predict_after_session_uses_observation(spark, estimator):
    points = [(label, Vectors.dense(label)) for label in (0.0, 1.0)] * 5
    train_df = spark.createDataFrame(points, ["label", "features"])
    train_df.observe(Observation(), F.count("*")).collect()
    model, _ = TrainingConfig().fit(estimator(regParam=0.01), train_df)
    assert all(
        round(row.prediction) == row.label
        for row in model.transform(train_df).collect()
    )


def test_title_classifier_ranks_premium_listings_first(spark, data_dir, tmp_path):
    predictions = learning.predict_premium_listings(
        spark, data_dir, str(tmp_path)
    ).collect()
    any_premium_sql = "bool_or(segment = 'PREMIUM')"
    _, test = _assert_labels_and_split(
        predictions, "known_premium", any_premium_sql, data_dir
    )
    premium_scores = np.array([row.premium_score for row in test if row.known_premium])
    ordinary_scores = np.array(
        [row.premium_score for row in test if not row.known_premium]
    )
    auc = (np.sign(premium_scores[:, None] - ordinary_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.95
    assert all(0 <= row.premium_score <= 1 for row in predictions)
    (report,) = read_json(tmp_path / "accuracy")
    assert report["test_auc"] == pytest.approx(auc) and report["converged"]


@pytest.mark.parametrize("size", [10, 100_000])
def test_feature_count_is_fixed_and_non_convergence_is_reported(
    spark, size, monkeypatch
):
    original_fit = TrainingConfig.fit
    feature_counts = []

    def fit_and_record_feature_count(*args):
        model, fit_result = original_fit(*args)
        feature_counts.append(model.numFeatures)
        return model, fit_result

    monkeypatch.setattr(TrainingConfig, "fit", fit_and_record_feature_count)
    train_df = spark.range(size).selectExpr(
        "array(string(id % 7), 'wine') words", "id + 1e0 price"
    )
    _, fit_result = titles.fit_price_model(
        train_df, "price", TrainingConfig(max_iterations=1)
    )
    assert (
        feature_counts == [2 ** TrainingConfig().hash_bits] and not fit_result.converged
    )


def test_held_out_prices_do_not_leak_into_training(spark, tmp_path):
    sources = samples.make_catalogue([10 + n % 4 for n in range(40)])
    for n, listing in enumerate(sources["web"]):
        listing["post_title"] = f"Wine grade{n % 4}"
    before = rows(
        learning.estimate_missing_prices(
            spark, samples.write_exports(tmp_path, sources)
        )
    )
    held_out = {sku for sku, _, role, *_ in before if role == "test"}
    for product, listing in zip(sources["erp"], sources["web"]):
        product["price"] = "999" if listing["sku"] in held_out else product["price"]
    after = rows(
        learning.estimate_missing_prices(
            spark, samples.write_exports(tmp_path, sources)
        )
    )
    assert held_out and [row[3] for row in after] == pytest.approx(
        [row[3] for row in before]
    )


def test_forecast_outperforms_last_month_baseline(spark, data_dir, tmp_path):
    forecasts = learning.forecast_monthly_units(
        spark, data_dir, str(tmp_path)
    ).collect()
    history_sql = f"""
    WITH readings AS (FROM ({cleaning_sql.CLEAN_WEB_BY_MONTH}) WHERE total_sales >= 0),
    sold AS (
        SELECT sku, b.export_month AS month, (SELECT max(export_month) FROM web_monthly) AS target,
               b.total_sales - if(b.total_sales < a.total_sales, 0, a.total_sales) AS units
        FROM readings a JOIN readings b USING (sku)
        WHERE b.export_month = a.export_month + INTERVAL 1 MONTH
    )
    SELECT sku, target, arg_max(units, month) FILTER (month < target) AS last_units,
           max(units) FILTER (month = target)
    FROM sold GROUP BY sku, target HAVING last_units IS NOT NULL
    """
    assert_same_rows([row[:4] for row in forecasts], run_sql(history_sql, data_dir)[1])
    baseline, actual, predicted = np.array(
        [r[2:] for r in forecasts if r.actual_units is not None]
    ).T
    errors = [np.abs(predicted - actual).mean(), np.abs(baseline - actual).mean()]
    assert errors[0] < 0.9 * errors[1]
    assert all(0 <= row.predicted_units < math.inf for row in forecasts)
    assert list(read_json(tmp_path / "accuracy")[0].values()) == pytest.approx(
        [len(baseline), *errors]
    )


def test_target_month_does_not_leak_into_forecast(spark, tmp_path):
    counters = enumerate(["10", "14", "4", "900"], 1)
    snapshots = [
        samples.with_export_month({"web": [{"sku": "W", "total_sales": c}]}, m)
        for m, c in counters
    ]
    input_dir = samples.write_exports(
        tmp_path, {"web": [s["web"][0] for s in snapshots]}, "monthly"
    )
    (forecast,) = learning.forecast_monthly_units(spark, input_dir).collect()
    assert forecast[2:] == pytest.approx((4, 896, 4))


def test_link_matching_recovers_removed_links(spark, data_dir, tmp_path):
    _, valid_links = run_sql(
        f"FROM ({linking_sql.VALID_LINKS}) ORDER BY product_id", data_dir
    )
    removed = dict(random.Random(1).sample(valid_links, len(valid_links) // 10))
    for source in SOURCES:
        table = pq.read_table(Path(data_dir) / f"{source}_export.parquet")
        if source == "link":
            removed_mask = [
                by_hand.integer(value) in removed
                for value in table["product_id"].to_pylist()
            ]
            table = table.filter(pc.invert(removed_mask))
        pq.write_table(table, tmp_path / f"{source}_export.parquet")
    results = learning.match_unlinked_products(spark, str(tmp_path)).collect()
    proposals = [
        (row.product_id, row.sku) for row in results if row.status == "proposed"
    ]

    links = dict(run_sql(cleaning_sql.CLEAN_LINKS, str(tmp_path))[1])
    unlinked = [row[:2] for row in run_sql(cleaning_sql.CLEAN_ERP, str(tmp_path))[1]]
    unlinked = sorted(
        (product, not online) for product, online in unlinked if product not in links
    )
    assert (
        sorted((row.product_id, row.status == "offline") for row in results) == unlinked
    )
    products, skus = map(set, zip(*proposals))
    assert len(products) == len(skus) == len(proposals)
    assert not products & links.keys() and not skus & set(links.values())
    num_correct = len(set(proposals) & removed.items())
    assert num_correct >= 0.9 * len(
        products & removed.keys()
    ) and num_correct >= 0.75 * len(removed)


def test_one_to_one_matching_falls_back_to_next_best_candidate(spark):
    confidences = {
        1: {"a": 0.9},
        2: {"a": 0.8, "b": 0.7},
        3: {"a": 0.8, "b": 0.6, "c": 0.5},
    }
    confidences[4] = {"a": 0.6}
    candidates_df = spark.createDataFrame(
        [
            ("live", product, *candidate)
            for product in confidences
            for candidate in confidences[product].items()
        ],
        ["scene", "product_id", "sku", "confidence"],
    )
    matched_df = link_matching._match_one_to_one(candidates_df)
    assert rows(matched_df, "product_id", "sku") == [(1, "a"), (2, "b"), (3, "c")]


def test_link_matching_can_include_offline_products_and_reports_undated_listings(
    spark, tmp_path
):
    sources = samples.make_catalogue([10] * 4)
    for listing, day in zip(sources["web"], ["01", "02", "03", "32"]):
        listing["post_date"] = f"2024-01-{day}"
    sources["erp"][1]["onsale_web"], sources["link"] = "0", sources["link"][::2]
    search_config = link_matching.LinkSearchConfig(
        include_offline=True, reach=0, min_confidence=0
    )
    folder = samples.write_exports(tmp_path, sources)
    result_df = learning.match_unlinked_products(spark, folder, folder, search_config)
    actual = rows(result_df, "product_id", "sku", "status")
    assert actual == [(2, "W2", "proposed"), (4, None, "no_candidate")]
    assert [listing["sku"] for listing in read_json(tmp_path / "undated_listings")] == [
        "W4"
    ]


@pytest.mark.parametrize("prices", [[], [10] * 6], ids=["empty", "one price"])
def test_models_handle_empty_or_constant_input(spark, tmp_path, prices):
    sources = samples.make_catalogue(prices)
    samples.write_exports(tmp_path, samples.with_export_month(sources, 1), "monthly")
    input_dir = samples.write_exports(tmp_path, sources)
    assert rows(learning.learn_price_tiers(spark, input_dir), "tier") == [(1,)] * len(
        prices
    )
    estimates_df = learning.estimate_missing_prices(spark, input_dir)
    assert rows(estimates_df, "predicted_price") == [(10,)] * len(prices)
    predictions_df = learning.predict_premium_listings(spark, input_dir)
    assert rows(predictions_df, "premium_score") == [(0,)] * len(prices)
    assert learning.forecast_monthly_units(spark, input_dir).isEmpty()
    assert learning.match_unlinked_products(spark, input_dir).isEmpty()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (learning.estimate_missing_prices, "predicted_price"),
        (learning.predict_premium_listings, "premium_score"),
        (learning.forecast_monthly_units, "predicted_units"),
        (learning.match_unlinked_products, "confidence"),
    ],
)
def test_predictions_are_finite_on_dirty_data(
    spark, tmp_path, as_if_large, query, column
):
    predictions = rows(
        query(spark, samples.write_dirty_exports(tmp_path, seed=6)), column
    )
    assert all(0 <= value < math.inf for (value,) in predictions)
