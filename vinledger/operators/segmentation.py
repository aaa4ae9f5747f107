"""Premium and ordinary rows, told apart by z-score and quartile fence."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import scores
from vinledger.operators import statistics
from vinledger.operators.joins import attach_stats
from vinledger.operators.rows import filter_positive
from vinledger.operators.tally import combine_aggregates
from vinledger.runtime import Tables, materialize


@dataclass(frozen=True)
class PremiumRule:
    """When a price is premium: above the z-score threshold and, if there is one, above the fence.

    `positive_only` leaves prices of 0 and below out of the statistics; they are still scored.
    `rank_error` asks for approximate quartiles in place of exact ones.
    """

    z_threshold: float = 2.0
    fence_factor: float | None = 1.5
    sample_deviation: bool = False
    positive_only: bool = False
    rank_error: float | None = None

    def population(self, df: DataFrame, column: str) -> DataFrame:
        """The rows that the statistics cover."""
        return filter_positive(df, column) if self.positive_only else df

    def outlier_flags(self, column: str) -> dict[str, Column]:
        """The rule's conditions by name, for rows that have their `z_score` and `upper_fence`."""
        flags = {"above_z": scores.exceeds(F.col("z_score"), self.z_threshold)}
        if self.fence_factor is not None:
            flags["above_fence"] = scores.exceeds(F.col(column), F.col("upper_fence"))
        return flags

    def holds(self, column: str) -> Column:
        """Whether all of the rule's conditions hold."""
        flags = self.outlier_flags(column)
        return flags["above_z"] & flags.get("above_fence", F.lit(True))


def fence_columns(factor: float) -> dict[str, Column]:
    """`iqr` and both fences, for rows that have `q1` and `q3`."""
    q1, q3 = F.col("q1"), F.col("q3")
    lower, upper = scores.iqr_fences(q1, q3, factor)
    return {"iqr": q3 - q1, "lower_fence": lower, "upper_fence": upper}


def price_stats(
    df: DataFrame, column: str, rule: PremiumRule, by: Sequence[str] = ()
) -> DataFrame:
    """What the rule needs, per group: `mean_price`, `stddev_price` and, for a fence, quartiles."""
    population = rule.population(df, column)
    deviation = "stddev_samp" if rule.sample_deviation else "stddev_pop"
    figures = [
        *by,
        F.col("mean").alias("mean_price"),
        F.col(deviation).alias("stddev_price"),
    ]
    if rule.fence_factor is None:
        return statistics.compute_moments(population, column, by).select(*figures)
    if rule.rank_error is None:
        described = statistics.describe(population, column, by)
    else:
        sketched = statistics.approx_quartiles(population, column, rule.rank_error, by)
        described = combine_aggregates(
            [statistics.compute_moments(population, column, by), sketched], by
        )
    fences = fence_columns(rule.fence_factor)
    return described.select(*figures, *statistics.QUARTILES).withColumns(fences)


def label(df: DataFrame, column: str, rule: PremiumRule) -> DataFrame:
    """Add `z_score`, the outlier flags and `segment` to rows that carry their `price_stats`."""
    z_score = scores.z_score(F.col(column), F.col("mean_price"), F.col("stddev_price"))
    verdict = {
        **rule.outlier_flags(column),
        "segment": scores.segment_label(rule.holds(column)),
    }
    return df.withColumn("z_score", z_score).withColumns(verdict)


def segment(
    df: DataFrame,
    column: str,
    rule: PremiumRule,
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Score and label every row by the statistics of its group.

    `df` is read more than once, so it should be a stored table. `spread_by` names the columns that
    tell a group's rows apart; it is used to divide a very large group among tasks.
    """
    stats = price_stats(df, column, rule, by)
    if by:
        # Once their size is known, a few groups' statistics are broadcast and no row is shuffled.
        stats = materialize(stats)
    return label(attach_stats(df, stats, by, spread_by), column, rule)


def split_segments(df: DataFrame) -> Tables:
    """The labelled rows as the two tables 'premium' and 'ordinary'."""
    return {
        "premium": df.filter(F.col("segment") == scores.PREMIUM),
        "ordinary": df.filter(F.col("segment") == scores.ORDINARY),
    }


def assign_premium_tiers(df: DataFrame, column: str, rule: PremiumRule) -> DataFrame:
    """Apply a fenced rule again and again to the rows that it has not yet called premium.

    Adds `tier`, the pass that took the row, and its `z_score` in that pass; both are null for rows
    that never stand out. A pass always takes everything above some price, so the passes read only
    the histogram of prices, and the rows themselves are labelled in one last scan.
    """
    counts = materialize(
        statistics.compute_histogram(rule.population(df, column), column)
    )
    size, lowest = counts.agg(F.count("*"), F.min("value")).first()
    price = F.col(column)
    tier = F.when(F.lit(False), F.lit(None).cast("int"))
    z_score = F.when(F.lit(False), F.lit(None).cast("double"))
    number, cut = 0, math.inf
    while size:
        remaining = counts.filter(F.col("value") < cut)
        stats = _histogram_stats(remaining, size, lowest, rule)
        taken = split_segments(label(attach_stats(remaining, stats), "value", rule))[
            "premium"
        ]
        cut, mean, deviation = (
            taken.groupBy().min("value", "mean_price", "stddev_price").first()
        )
        if cut is None:
            break
        number += 1
        tier = tier.when(price >= cut, number)
        z_score = z_score.when(
            price >= cut, scores.z_score(price, F.lit(mean), F.lit(deviation))
        )
    return df.withColumns({"tier": tier, "z_score": z_score})


def _histogram_stats(
    counts: DataFrame, size: int, lowest: float, rule: PremiumRule
) -> DataFrame:
    """`price_stats` from a histogram. Measuring from the lowest value keeps the squares precise."""
    weight = F.col("weight")
    offset = F.col("value") - lowest
    rows = F.sum(weight)
    offsets = F.sum(weight * offset)
    squares = F.sum(weight * offset * offset) - offsets * offsets / rows
    variance = F.try_divide(
        F.greatest(squares, F.lit(0.0)), rows - int(rule.sample_deviation)
    )
    moments = counts.agg(
        (offsets / rows + lowest).alias("mean_price"),
        F.sqrt(variance).alias("stddev_price"),
    )
    quartiles = statistics.histogram_quartiles(counts, size)
    return combine_aggregates([moments, quartiles]).withColumns(
        fence_columns(rule.fence_factor)
    )
