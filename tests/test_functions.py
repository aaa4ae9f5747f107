"""Tests for casts, text cleaning and scoring formulas."""

import sys
import unicodedata
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.samples import NO_BREAK_SPACE
from vinledger.functions import casts, lists, scores, text

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "12,5",
    "12d",
    "1f",
    "NaN",
    "inf",
    "Infinity",
    "0x10",
    "1_0",
    "9 €",
]
INVALID_NUMBERS += [".", "+", "1e", "e1", "1 2", "--1", "\x011", "1e999"]
INVALID_NUMBERS += ["\N{ARABIC-INDIC DIGIT THREE}"]


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return dict(df.select("cell", function(F.col("cell"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_to_long_is_exact_and_rounds_half_away_from_zero(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "007": 7,
        "7.0": 7,
        "7.4": 7,
        "2.5": 3,
        "-2.5": -3,
        "+.5": 1,
        "0.49999999999999999999": 0,
        "1.2E+5": 120_000,
        f"\t{NO_BREAK_SPACE}12\n": 12,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
        "9223372036854775807.5": None,
        "1e19": None,
        "0e999": 0,
        "1e-999999999": 0,
        "0" * 5000 + "1": 1,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert evaluate(spark, casts.to_long, expected) == expected


def test_to_double_accepts_only_finite_numeric_literals(spark):
    expected = {" 12.50 ": 12.5, "5.": 5.0, "-.5e1": -5.0, "1e-999": 0.0}
    expected |= dict.fromkeys(INVALID_NUMBERS)
    assert evaluate(spark, casts.to_double, expected) == expected


@given(st.lists(st.text("00159.eE+- \td", max_size=7), min_size=200, max_size=400))
def test_numeric_casts_match_reference_implementation(spark, values):
    assert evaluate(spark, casts.to_long, values) == {
        v: by_hand.integer(v) for v in values
    }
    assert evaluate(spark, casts.to_double, values) == {
        v: by_hand.number(v) for v in values
    }


def test_timestamp_cast_accepts_only_valid_dates_without_timezone(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2021-03-14T02:30:00\n": datetime(2021, 3, 14, 2, 30),
        "1500-01-01 00:00:01": datetime(1500, 1, 1, 0, 0, 1),
    }
    expected |= dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2021", "2021-1-5", "05/01/2021 10:00"]
    )
    expected |= {
        f"2021-01-05 {time}": None for time in ("10:00", "24:00:00", "10:00:00Z")
    }
    assert evaluate(spark, casts.to_timestamp_lenient, expected) == expected


def test_parses_day_first_timestamps(spark):
    expected = {" 14/03/2021 02:30": datetime(2021, 3, 14, 2, 30)}
    expected |= dict.fromkeys(
        ["31/02/2021 10:00", "03/14/2021 10:00", "14/03/2021", "2021-03-14"]
    )
    assert evaluate(spark, casts.to_timestamp_day_first, expected) == expected


def test_trim_removes_spaces_and_strip_removes_all_surrounding_whitespace(spark):
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Zs"
    }
    assert set(text.SPACES) == separators
    padded = f"{text.SPACES}\ta b\n{text.SPACES}"
    assert evaluate(spark, text.trim_text, [padded]) == {padded: "\ta b\n"}
    assert evaluate(spark, text.strip_text, [padded]) == {padded: "a b"}


@pytest.mark.parametrize(
    ("ignore_case", "kept"), [(True, {"None"}), (False, {"NaN", "None"})]
)
def test_placeholders_become_null(spark, ignore_case, kept):
    values = ["", "nan", "NaN", "None", None]
    actual = evaluate(
        spark, lambda col: text.null_tokens(col, ["nan"], ignore_case), values
    )
    assert actual == {value: value if value in kept else None for value in values}


def test_key_normalisation(spark):
    expected = {" 00CV12.0\t": "cv12", "10.0.0": "10.0", "000": "", "1.00": "1.00"}
    assert evaluate(spark, text.plain_key, expected) == expected


def test_vintage_is_the_last_plausible_year(spark):
    expected = {
        "1999 cuvée 2015 1500ml": 2015,
        "x2099y": 2099,
        "20155": None,
        "1899 2100": None,
    }
    assert evaluate(spark, text.vintage, expected) == expected


def test_title_words_ignore_case_accents_order_and_duplicates(spark):
    expected = {
        "Rosé, CHÂTEAU rosé 2019": ["2019", "chateau", "rose"],
        "rose\N{COMBINING ACUTE ACCENT}s &amp; Sœurs": ["amp", "roses", "sœurs"],
        "\N{WINE GLASS}!": [],
        None: None,
    }
    assert evaluate(spark, text.title_words, expected) == expected


@pytest.mark.parametrize(
    ("price", "sales", "revenue", "z"),
    [(225.0, 5, 1125.0, 6.926939127609111), (88.4, 0, 0.0, 2.011686386285743)],
)
def test_formulas_match_reference_values(spark, price, sales, revenue, z):
    metrics_df = spark.range(1).select(
        scores.line_revenue(F.lit(price), F.lit(sales)),
        scores.z_score(
            F.lit(price), F.lit(32.493137254901946), F.lit(27.791042941002914)
        ),
        *scores.iqr_fences(F.lit(14.1), F.lit(42.175)),
    )
    assert tuple(metrics_df.first()) == pytest.approx(
        (revenue, z, -28.0125, 84.2875), abs=1e-9
    )


def test_exceeds_is_strict_and_never_null(spark):
    expected = {2.0: False, 2 + 1e-12: False, 2 + 1e-8: True, None: False}
    assert (
        evaluate(spark, lambda z: scores.exceeds(z, 2), expected, "double") == expected
    )
    assert not spark.range(1).select(scores.exceeds(F.lit(float("nan")), 2)).first()[0]


def test_metrics_round_half_away_from_zero(spark):
    metrics_df = spark.range(1).select(
        scores.round_metric(F.lit(1.005), 2),
        scores.round_metric(F.lit(-0.12499999999999), 2),
        scores.percentage(F.lit(1), F.lit(800)),
        scores.percentage(F.lit(0), F.lit(0)),
    )
    assert tuple(metrics_df.first()) == (1.01, -0.13, 0.13, 0.0)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([1e12, *[0.001] * 5], 1e12 + 0.01), ([1e40, 1.0], 1e40), ([], None)],
)
def test_sum_money_preserves_precision(spark, amounts, total):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert df.agg(scores.sum_money(F.col("amount"))).first()[0] == total


def test_matching_condition_names_lists_true_conditions_alphabetically(spark):
    conditions = {
        "z": F.lit(True),
        "a": F.lit(True),
        "f": F.lit(False),
        "n": F.lit(None) == 1,
    }
    assert spark.range(1).select(lists.matching_condition_names(conditions)).first()[
        0
    ] == ["a", "z"]


def test_extra_date_formats_are_used_only_as_fallbacks(spark):
    formats = ["dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm", "yyyy-dd-MM"]
    expected = {
        "2024-02-03": datetime(2024, 2, 3),
        "2024-13-03": datetime(2024, 3, 13),
        f"{NO_BREAK_SPACE}03/02/2024 10:00\n": datetime(2024, 2, 3, 10),
        "02/13/2024 10:00": datetime(2024, 2, 13, 10),
        "14/03/2021 02:30": datetime(2021, 3, 14, 2, 30),
    }
    invalid_dates = (
        "31/02/2024 10:00",
        "01/01/2024 24:00",
        "01/01/0000 10:00",
        "01/01/+99999999 10:00",
    )
    expected |= dict.fromkeys([None, "", "01/01/2024 10:00 h", *invalid_dates])
    actual = evaluate(
        spark, lambda col: casts.to_timestamp_lenient(col, formats), expected
    )
    assert actual == expected
