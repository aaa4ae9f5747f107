"""Formulas for revenue, outlier scores and report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two segment labels, as they appear in every export.
PREMIUM = "PREMIUM"
ORDINARY = "ORDINAIRE"

# Differences below this are floating-point error and must not affect the segment label.
TOLERANCE = 1e-9


def line_revenue(price: Column, quantity: Column) -> Column:
    """Return price times quantity, without rounding."""
    return price * quantity


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is zero or null."""
    return F.try_divide(value - mean, stddev)


def iqr_fences(
    q1: Column, q3: Column, factor: Column | float = 1.5
) -> tuple[Column, Column]:
    """Return Tukey's lower and upper fences, `factor` interquartile ranges beyond the quartiles."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check if `value` is at least `TOLERANCE` above `threshold`; false for null or NaN inputs."""
    return F.coalesce(F.nanvl(value - threshold, F.lit(0.0)) >= TOLERANCE, F.lit(False))


def segment_label(is_premium: Column) -> Column:
    """Return `PREMIUM` where the condition is true, otherwise `ORDINARY`; never null."""
    return F.when(is_premium, PREMIUM).otherwise(ORDINARY)


def status_priority(status: Column, preferred: str) -> Column:
    """Return a sort key that ranks the preferred status before all others, including null."""
    return F.when(status == preferred, 1).otherwise(2)


def round_metric(value: Column, scale: int) -> Column:
    """Round a report metric to `scale` decimal places, half away from zero.

    Floating-point error is removed first, so an exact half computed as 0.12499999999999 rounds up.
    """
    return F.round(F.round(value, scale + 8), scale)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimals, or 0 if the denominator is 0."""
    return F.coalesce(
        round_metric(F.try_divide(numerator * 100.0, denominator), 2), F.lit(0.0)
    )


def sum_money(amount: Column) -> Column:
    """Sum monetary amounts to the cent, independently of row order.

    Amounts are summed as decimals, falling back to doubles only if they are too large for that.
    """
    exact_sum = F.round(F.try_sum(amount.try_cast("decimal(38,8)")), 2).cast("double")
    return F.coalesce(F.when(F.max(F.abs(amount)) < 1e29, exact_sum), F.sum(amount))
