"""Tests for period-over-period comparisons with missing snapshots."""

from datetime import date

from tests.compare import rows
from vinledger.operators import periods

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def _make_snapshots(spark, values_by_month):
    records = [("a", month, value) for month, value in values_by_month.items()]
    return spark.createDataFrame(records, "key string, month date, value long")


def test_compare_periods_detects_removed_and_readded_key(spark):
    df = _make_snapshots(spark, {JANUARY: 1, APRIL: 2, MAY: 3})
    changes_df = periods.compare_periods(
        df, "key", "month", [JANUARY, MARCH, APRIL, MAY], ["value"]
    )
    assert rows(changes_df, "month", "before.value", "after.value") == [
        (MARCH, 1, None),
        (APRIL, None, 2),
        (MAY, 2, 3),
    ]


def test_validity_periods_span_gaps_and_split_on_every_value_change(spark):
    df = _make_snapshots(spark, {JANUARY: 7, MARCH: 7, APRIL: 8, MAY: 7})
    assert rows(periods.validity_periods(df, "key", "month", "value").drop("key")) == [
        (JANUARY, APRIL, 7, None, 2),
        (APRIL, MAY, 8, 7, 1),
        (MAY, None, 7, 8, 1),
    ]


def test_counter_increments_require_readings_exactly_one_month_apart(spark):
    readings = {JANUARY: 10, date(2025, 1, 20): 12, FEBRUARY: 15, APRIL: 30, MAY: 4}
    increments_df = periods.counter_increments(
        _make_snapshots(spark, readings), ["key"], "month", "value"
    )
    assert rows(increments_df, "month", "increment", "counter_reset") == [
        (FEBRUARY, 5, False),
        (MAY, 4, True),
    ]
