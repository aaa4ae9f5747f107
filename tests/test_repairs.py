"""Tests that injected data errors are detected without false positives. All errors are synthetic."""

from tests import samples
from tests.compare import assert_matches_sql, latest_export_path, read_json, rows
from tests.sql_cases import CASES
from vinledger.plans import link_repair
from vinledger.queries import history, linking, pricing
from vinledger.sources.exports import source_paths


def _write_monthly_exports(output_dir, source, column, *monthly_values):
    """Write monthly exports where `column` for product `n` holds that month's n-th value."""
    records = []
    for month, values in enumerate(monthly_values, 1):
        products = [
            {"product_id": str(n), column: str(value)} for n, value in enumerate(values)
        ]
        records += samples.with_export_month({source: products}, month)[source]
    return samples.write_exports(output_dir, {source: records}, "monthly")


def _run_and_verify(spark, query, input_dir):
    result_df = query(spark, input_dir)
    assert_matches_sql(result_df, CASES[query], input_dir)
    return result_df


def test_recovers_french_formatted_prices(spark, tmp_path):
    sources = samples.make_catalogue(
        ["12,50", f" 9{samples.NO_BREAK_SPACE}€", "1,250", "7,5", "3,5", "free"]
    )
    sources["erp"].append({"product_id": "4", "price": "7.5"})
    del sources["link"][4]
    result_df = _run_and_verify(
        spark, pricing.recoverable_prices, samples.write_exports(tmp_path, sources)
    )
    assert rows(result_df, "product_id", "price", "revenue") == [
        (1, 12.5, 25),
        (2, 9, 18),
        (5, 3.5, None),
    ]


def test_distinguishes_decimal_shift_errors_from_price_changes(spark, tmp_path):
    monthly_prices = [20, 20, 20, 5], [2100, 100, 20, 500], [22, 20, 1.9]
    result_df = _run_and_verify(
        spark,
        history.price_slips,
        _write_monthly_exports(tmp_path, "erp", "price", *monthly_prices),
    )
    assert [
        (row[0], round(row[1], 9))
        for row in rows(result_df, "product_id", "suggested_price")
    ] == [
        (0, 21),
        (2, 19),
    ]


def test_detects_consecutive_links_shifted_by_one_row(spark, tmp_path, as_if_large):
    input_dir = _write_monthly_exports(
        tmp_path, "link", "id_web", "abcdefghijkl", "aabcXghhijjl"
    )
    result_df = _run_and_verify(spark, linking.shifted_links, input_dir)
    assert rows(
        result_df, "product_id", "previous_id_web", "offset", "run_row_no", "run_links"
    ) == [
        (1, "b", -1, 14, 3),
        (2, "c", -1, 14, 3),
        (3, "d", -1, 14, 3),
        (5, "f", 1, 18, 2),
        (6, "g", 1, 18, 2),
    ]


def test_format_match_is_not_also_reported_as_typo(spark, tmp_path):
    sources = samples.make_catalogue([1] * 4)
    for link, raw_key in zip(sources["link"], ["w1", "0W2.0\t", "1W", "W3"]):
        link["id_web"] = raw_key
    del sources["web"][2:]
    input_dir = samples.write_exports(tmp_path, sources)
    result_df = _run_and_verify(spark, linking.suggest_orphan_repairs, input_dir)
    assert rows(result_df, "id_web", "sku", "match_kind", "candidates") == [
        ("0W2.0\t", "W2", "format", 1),
        ("W3", "W1", "typo", 2),
        ("W3", "W2", "typo", 2),
        ("w1", "W1", "format", 1),
    ]


def test_link_repair_applies_only_unambiguous_matches_and_is_idempotent(
    spark, tmp_path
):
    cases = {
        1: ("alpha", "kept", "alpha", None),
        2: ("ALPHA", "repaired", "alpha", 4),
        3: ("alphx", "no_listing", None, None),
        4: ("brava", "repaired", "bravo", 8),
        5: ("brava", "repaired", "bravo", None),
        6: ("delta", "ambiguous", None, None),
        7: ("Delta1", "repaired", "delta1", 14),
        8: ("bravo", "no_product", None, None),
    }
    sources = samples.make_catalogue([1, 2, 3, 4, -5, 6, 7]) | {
        "web": [
            {"sku": sku} for sku in ("alpha", "bravo", "delta1", "delta2", "Delta12")
        ],
        "link": [
            {"product_id": str(n), "id_web": case[0]} for n, case in cases.items()
        ],
    }
    input_dir = samples.write_exports(tmp_path / "in", sources)
    output_dir = tmp_path / "out"
    actual = rows(linking.repair_link_table(spark, input_dir, str(output_dir)))
    assert actual == [(n, *case) for n, case in cases.items()]
    assert list(read_json(latest_export_path(output_dir, "summary"))[0].values()) == [
        1,
        5,
        2,
        28,
    ]
    unresolved_df = spark.read.parquet(str(latest_export_path(output_dir, "set_aside")))
    assert rows(unresolved_df, "product_id") == [(3,), (6,), (8,)]

    repaired_paths = source_paths(input_dir) | {
        "link": str(latest_export_path(output_dir, "links"))
    }
    assert (
        rows(link_repair.run_repair(spark, repaired_paths, str(output_dir)), "action")
        == [("kept",)] * 5
    )
    assert list(read_json(latest_export_path(output_dir, "summary"))[0].values()) == [
        5,
        5,
        28,
        28,
    ]
