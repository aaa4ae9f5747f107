"""Tests for the differences between the three job presets and the guarantees they share."""

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import rows, run_sql
from vinledger.plans import catalog
from vinledger.plans.cleaning import clean_sources
from vinledger.plans.presets import PRESETS, RANKED
from vinledger.queries import cleaning, cleaning_sql, linking, pricing
from vinledger.queries.inputs import exports
from vinledger.schemas import COLUMNS


@pytest.fixture
def outcome(spark, tmp_path):
    """Return a function that collects one column of the filtered products for each preset.

    Results are in preset order: ranked, first-seen, gated.
    """

    def run_presets(sources, column, condition="true"):
        raw_dfs = exports(
            spark,
            samples.write_exports(tmp_path, samples.make_catalogue([10]) | sources),
        )
        results = (
            catalog.scored_products(raw_dfs, p, [column]).filter(condition)
            for p in PRESETS
        )
        return [[value for (value,) in rows(result, column)] for result in results]

    return run_presets


def test_invalid_first_row_drops_key_only_in_first_seen_preset(outcome):
    erp = [{"product_id": "1", "price": "oops"}, {"product_id": "01.0", "price": "10"}]
    assert outcome({"erp": erp}, "price") == [[10], [], [10]]


def test_web_dedup_keeps_a_different_row_per_preset(outcome):
    duplicates = [
        ("draft", "99"),
        ("publish", "1"),
        ("publish", "5"),
        (" publish", "7"),
    ]
    web = [
        {"sku": "W1", "post_status": status, "total_sales": sales}
        for status, sales in duplicates
    ]
    assert outcome({"web": web}, "total_sales") == [[7], [99], [5]]


def test_null_placeholders_differ_by_preset(outcome):
    sources = samples.make_catalogue([10, 10])
    for sku, listing, link in zip([" NaN ", " None "], sources["web"], sources["link"]):
        listing["sku"] = link["id_web"] = sku
    assert outcome(sources, "sku") == [["NaN", "None"], ["None"], ["NaN"]]


def test_only_ranked_preset_rounds_sales_to_integers(outcome):
    web = [{"sku": "W1", "total_sales": "3.7"}]
    assert outcome({"web": web}, "total_sales") == [[4], [3.7], [3.7]]


def test_join_key_with_trailing_tab_is_unmatched_only_in_ranked_preset(outcome):
    assert outcome({"link": [{"product_id": "1", "id_web": "W1\t"}]}, "sku") == [
        [],
        ["W1"],
        ["W1"],
    ]


def test_only_gated_preset_keeps_negative_values(outcome):
    sources = {
        **samples.make_catalogue([-8]),
        "web": [{"sku": "W1", "total_sales": "-2"}],
    }
    assert outcome(sources, "revenue") == [[], [], [16]]


def test_products_that_share_a_sku_each_get_its_sales(outcome):
    sources = samples.make_catalogue([10, 30])
    sources["link"][1]["id_web"] = "W1"
    assert outcome(sources, "revenue") == [[20, 60]] * 3


@pytest.mark.parametrize(
    ("prices", "premium"),
    [
        pytest.param(
            [10] * 5 + [20] * 4 + [33], [[], [], [33]], id="the fence decides"
        ),
        pytest.param(
            [0] * 4 + [10] * 5 + [16], [[16], [], []], id="zero prices decide"
        ),
        pytest.param([10.1] * 4 + [60.3], [[], [], []], id="a z-score of exactly 2"),
        pytest.param([10] * 3, [[], [], []], id="one price"),
        pytest.param([0] * 3, [[], [], []], id="no positive price"),
    ],
)
def test_premium_classification_by_preset(outcome, prices, premium):
    assert (
        outcome(samples.make_catalogue(prices), "price", "NOT segment <=> 'ORDINAIRE'")
        == premium
    )


def test_cleaning_ignores_row_order_and_duplicates_and_is_idempotent(spark, tmp_path):
    raw_dfs = exports(spark, samples.write_dirty_exports(tmp_path, seed=2))
    clean_dfs = clean_sources(raw_dfs, RANKED)
    duplicated_dfs = {name: df.union(df).repartition(7) for name, df in raw_dfs.items()}
    string_dfs = {
        name: df.withColumns(
            {c: F.col(c).cast("string") for c in RANKED.sources[name].casts}
        )
        for name, df in clean_dfs.items()
    }
    for variant in duplicated_dfs, string_dfs:
        for name, df in clean_sources(variant, RANKED).items():
            assert rows(df) == rows(clean_dfs[name]) != []


def test_any_row_per_product_returns_one_valid_source_row_per_key(spark, tmp_path):
    input_dir = samples.write_dirty_exports(tmp_path, seed=3)
    valid_rows_sql = (
        f"SELECT {', '.join(COLUMNS['erp'])} {cleaning_sql.valid_erp('erp_export')}"
    )
    _, valid_rows = run_sql(valid_rows_sql, input_dir)
    deduplicated_rows = rows(cleaning.any_row_per_product(spark, input_dir))
    assert set(deduplicated_rows) <= set(valid_rows)
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in valid_rows}
    )


def test_quarantined_rows_preserve_raw_values(spark, tmp_path):
    sources = samples.make_catalogue(["12,50", "9"])
    sources["erp"].append({"product_id": " 2.0", "price": "8"})
    input_dir = samples.write_exports(tmp_path / "in", sources)
    cleaning.quarantine_rejected_rows(spark, input_dir, str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/erp"))
    columns = "row_no", "product_id", "price", "reason", "bad_columns", "kept_row_no"
    assert rows(quarantined_df, *columns) == [
        (1, "1", "12,50", "incomplete", ["price"], None),
        (3, " 2.0", "8", "duplicate_key", [], 2),
    ]


def test_reports_return_null_on_sales_overflow(spark, tmp_path):
    sources = samples.make_catalogue([1, 2])
    for listing in sources["web"]:
        listing["total_sales"] = str(2**63 - 1)
    input_dir = samples.write_exports(tmp_path, sources)
    assert (
        rows(linking.duplicate_listings(spark, input_dir), "group_sales")
        == [(None,)] * 2
    )
    assert (
        rows(pricing.revenue_by_segment_and_stock(spark, input_dir), "units_sold")
        == [(None,)] * 3
    )
