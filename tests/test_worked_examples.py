"""Tests for analytical queries on small synthetic tables with hand-calculated expected results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import rows
from vinledger.functions.scores import ORDINARY, PREMIUM
from vinledger.queries import history, pricing, quality
from vinledger.schemas import SOURCES

# Mean 11, standard deviation 3 and Q1 = Q3 = 10: the last price has a z-score of 3.
PRICES = [10] * 9 + [20]


def test_only_rows_received_after_cutoff_produce_corrections(spark, tmp_path):
    sources = samples.with_export_month(samples.make_catalogue([*PRICES, 10, 1000]), 1)
    late_arrival = {
        "export_month": date(2025, 1, 1),
        "received_at": datetime(2025, 1, 15, 9, 0, 1),
    }
    sources["erp"][10]["received_at"] = datetime(2025, 1, 15, 9)
    sources["erp"][11] |= late_arrival
    sources["erp"].append(
        {**late_arrival, "row_no": 0, "product_id": "1", "price": "-1"}
    )
    sources["web"].append({**late_arrival, "sku": "W2", "total_sales": "3"})
    sources["web"].append(
        {**late_arrival, "row_no": 0, "sku": "W3", "post_title": "Renamed"}
    )
    result_df = history.late_row_corrections(
        spark, samples.write_exports(tmp_path, sources, "monthly")
    )
    assert [row[1:] for row in rows(result_df)] == [
        (1, "delete", 20, None, ORDINARY, None),
        (2, "update", 20, 30, ORDINARY, ORDINARY),
        (10, "relabel", 40, 40, PREMIUM, ORDINARY),
        (12, "insert", None, 2000, None, PREMIUM),
    ]


def test_segment_migration_skips_missing_months(spark, tmp_path):
    january = samples.with_export_month(samples.make_catalogue(PRICES), 1)
    march = samples.with_export_month(
        samples.make_catalogue(["gone", 12, *PRICES[2:], 1000]), 3
    )
    sources = {source: january[source] + march[source] for source in SOURCES}
    result_df = history.segment_migration(
        spark, samples.write_exports(tmp_path, sources, "monthly")
    )
    assert rows(result_df) == [
        (date(2025, 3, 1), "ABSENT", PREMIUM, 1, 0, 2000),
        (date(2025, 3, 1), ORDINARY, "ABSENT", 1, 0, 0),
        (date(2025, 3, 1), ORDINARY, ORDINARY, 8, 7, 164),
        (date(2025, 3, 1), PREMIUM, ORDINARY, 1, 1, 40),
    ]


def test_z_score_thresholds_and_iqr_fences_are_exclusive(spark, tmp_path):
    # The quartiles are 10 and 20, so the highest IQR fence is 50, where the z-score is 2.62.
    folder = samples.write_exports(
        tmp_path, samples.make_catalogue([10] * 4 + [20] * 4 + [50])
    )
    assert rows(
        pricing.threshold_sensitivity(spark, folder).filter("premium_count > 0")
    ) == [(z, factor, 1, 100, 50) for z in (1.5, 2, 2.5) for factor in (1, 1.5)]


def test_presets_disagree_on_presence_quantity_and_segment(spark, tmp_path):
    # The last price has a z-score of 2.18 with the population stddev, 1.99 with the sample stddev.
    sources = samples.make_catalogue([7, 13, 10, 10, 10, 31])
    sources["web"][0]["total_sales"] = "3.5"
    result_df = pricing.preset_disagreements(
        spark, samples.write_exports(tmp_path, sources)
    )
    assert rows(result_df) == [
        (1, "quantity", 28, 24.5, 24.5, ORDINARY, ORDINARY, ORDINARY),
        (6, "segment", 62, 62, 62, PREMIUM, PREMIUM, ORDINARY),
    ]
    negative_price_folder = samples.write_exports(
        tmp_path, samples.make_catalogue([-1])
    )
    result_df = pricing.preset_disagreements(spark, negative_price_folder)
    assert rows(result_df) == [(1, "presence", None, None, -2, None, None, ORDINARY)]


def test_wine_can_be_premium_within_vintage_but_ordinary_overall(spark, tmp_path):
    sources = samples.make_catalogue([*PRICES, 100, 100, 100, 0])
    titles = ["1999 cuvée 2020 n° 12021"] * 10 + ["Old 1899"] * 3 + ["Free 1900"]
    for listing, title in zip(sources["web"], titles):
        listing["post_title"] = title
    actual = rows(
        pricing.segment_within_vintage(spark, samples.write_exports(tmp_path, sources))
    )
    assert actual[9] == (10, 2020, 20, pytest.approx(3), 10, PREMIUM, ORDINARY)
    assert actual[10] == (11, None, 100, None, 100, ORDINARY, ORDINARY)
    assert actual[13] == (14, 1900, 0, None, None, ORDINARY, ORDINARY)


def test_revenue_overstatement_keeps_precision_with_extreme_price(spark, tmp_path):
    sources = samples.make_catalogue([1e18, 12.5, 4, 4, 3, 9])
    for link, sku in zip(sources["link"], ["W1", "W1", "W3", "W3", "W3"]):
        link["id_web"] = sku
    assert rows(
        pricing.shared_sku_revenue(spark, samples.write_exports(tmp_path, sources))
    ) == [
        ("W1", 2, 1, 2, 12.5, 1e18, 2e18, 25),
        ("W3", 3, 3, 2, 3, 4, 22, 14),
    ]


def test_stock_cover_aggregates_stock_by_sku(spark, tmp_path):
    sources = samples.make_catalogue([4, -1, 9, 2, 2])
    sources["erp"][2]["stock_quantity"] = "-3"
    sources["link"][1]["id_web"] = sources["link"][2]["id_web"] = "W1"
    sources["web"][0]["post_date"] = "05/12/2024 23:59"
    sources["web"][3]["post_date"] = "2024-12-15"
    assert rows(
        pricing.stock_cover(spark, samples.write_exports(tmp_path, sources))
    ) == [
        ("W1", 10, 20, 2, date(2024, 12, 5), 10, 50),
        ("W4", 5, 10, 2, date(2024, 12, 15), None, None),
        ("W5", 5, 10, 2, None, None, None),
    ]


def test_event_outliers_are_high_finite_values_including_duplicates(spark, tmp_path):
    values = [*[0.0] * 32, 9.0, 9.0, -9.0, -9.0, None, math.nan, math.inf]
    events = pa.Table.from_pylist(
        [{"event_id": 1, "event_type": "a", "value": v} for v in values]
    )
    pq.write_table(events, tmp_path / "events.parquet")
    actual = rows(pricing.event_value_outliers(spark, str(tmp_path)))
    assert actual == [(1, "a", 9, pytest.approx(3), 0)] * 2


def test_numeric_coercion_report_counts_failures_and_lists_first_examples(
    spark, tmp_path
):
    sources = samples.make_catalogue(["1.5", "", "NaN", *["x"] * 9])
    sources["erp"][0] |= {"stock_quantity": "2.5", "onsale_web": None}
    sources["erp"][1] |= {"stock_quantity": "1e19", "row_no": 99}
    report_df = quality.numeric_coercion_report(
        spark, samples.write_exports(tmp_path, sources)
    )
    actual = {(source, column): rest for source, column, *rest in report_df.collect()}
    assert len(actual) == 8 and actual["erp", "onsale_web"] == [11, 0, []]
    assert actual["erp", "price"] == [12, 11, ["NaN", *["x"] * 9]]
    assert actual["erp", "stock_quantity"] == [12, 1, ["1e19"]]


def test_timestamp_coercion_report_counts_failures_and_recoverable_day_first_dates(
    spark, tmp_path
):
    unparsed = ["2023-02-29", " 31/12/1999 23:59", "31/02/2021 10:00"]
    web = [
        {"post_date": cell}
        for cell in [" 2024-02-29\t", *unparsed, "2021-03-14T02:30:00", None]
    ]
    report_df = quality.timestamp_coercion_report(
        spark, samples.write_exports(tmp_path, {"web": web})
    )
    assert rows(report_df) == [
        (
            "post_date",
            5,
            3,
            1,
            datetime(2021, 3, 14, 2, 30),
            datetime(2024, 2, 29),
            unparsed,
        ),
        ("post_modified", 0, 0, 0, None, None, []),
    ]
