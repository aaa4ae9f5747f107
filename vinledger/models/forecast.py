"""Forecasts next month's units per SKU by exponential smoothing, tuning the decay by backtest."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.operators.periods import counter_increments
from vinledger.operators.rows import filter_non_negative
from vinledger.plans.cleaning import clean_source
from vinledger.plans.presets import RANKED
from vinledger.runtime import materialize
from vinledger.schemas import MONTH_COL

# Candidate weights of a month relative to the next. The first is used if no backtest is possible.
DECAYS = (0.9, 1.0, 0.8, 0.65, 0.5, 0.25)


def monthly_units(web_monthly: DataFrame) -> DataFrame:
    """Return `units` sold per SKU and month, where derivable from the cumulative sales counter."""
    cleaned = clean_source(web_monthly, RANKED.sources["web"], [MONTH_COL])
    readings = filter_non_negative(cleaned, ["total_sales"])
    increments = counter_increments(readings, ["sku"], MONTH_COL, "total_sales")
    return increments.select("sku", MONTH_COL, F.col("increment").alias("units"))


def forecast_latest_month(web_monthly: DataFrame) -> DataFrame:
    """Return each SKU's `predicted_units` for the latest export month, using only earlier months.

    `last_units` is the naive baseline and `actual_units` is the observed value, if available.
    """
    (target_month,) = web_monthly.agg(F.max(MONTH_COL)).first()
    units = materialize(monthly_units(web_monthly))
    is_before_target = F.col(MONTH_COL) < F.lit(target_month)
    decay = _select_best_decay(units.filter(is_before_target))
    forecast = units.groupBy("sku").agg(
        F.lit(target_month).cast("date").alias("target_month"),
        F.max_by("units", F.when(is_before_target, F.col(MONTH_COL))).alias(
            "last_units"
        ),
        _units_in_month(target_month).alias("actual_units"),
        _exponentially_weighted_units(target_month, decay).alias("predicted_units"),
    )
    return forecast.filter(F.isnotnull("last_units"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the naive last-month baseline."""
    actual = F.col("actual_units")
    return forecast.agg(
        F.count(actual).alias("test_rows"),
        F.avg(F.abs(F.col("predicted_units") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("last_units") - actual)).alias("baseline_error"),
    )


def _units_in_month(month: date | None) -> Column:
    return F.max(F.when(F.col(MONTH_COL) == F.lit(month), F.col("units")))


def _exponentially_weighted_units(month: date | None, decay: float) -> Column:
    """Aggregate a SKU's units before `month` into an exponentially weighted average."""
    age_months = F.round(F.datediff(F.lit(month), MONTH_COL) / (365.25 / 12))
    weight = F.when(
        F.col(MONTH_COL) < F.lit(month),
        F.greatest(F.pow(decay, age_months), F.lit(1e-300)),
    )
    return F.sum(weight * F.col("units")) / F.sum(weight)


def _select_best_decay(history: DataFrame) -> float:
    """Return the decay with the lowest mean absolute error on the last month of `history`."""
    (last_month,) = history.agg(F.max(MONTH_COL)).first()
    abs_errors = F.array(
        *(
            F.abs(
                _exponentially_weighted_units(last_month, decay)
                - _units_in_month(last_month)
            )
            for decay in DECAYS
        )
    )
    sku_errors = history.groupBy("sku").agg(abs_errors.alias("misses"))
    mean_errors = sku_errors.agg(
        *(F.avg(F.col("misses")[i]) for i in range(len(DECAYS)))
    ).first()
    return min(
        zip(DECAYS, mean_errors), key=lambda candidate: round(candidate[1] or 0, 9)
    )[0]
