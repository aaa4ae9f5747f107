"""Price tiers learnt from the catalogue: one-dimensional k-means on log prices.

Spark aggregates the products into a bounded number of narrow price bins. In one dimension the
optimal clusters are contiguous ranges of bins, so dynamic programming finds them without random
initialization or further passes over the data.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.ordering import rank_rows
from vinledger.operators.statistics import compute_histogram

# Number of equal-width bins and of quantile bins. Combining them gives at most twice as many bins.
_NUM_BIN_SPLITS = 512


def learn_tiers(df: DataFrame, price_col: str, num_tiers: int = 4) -> DataFrame:
    """Add `tier` (1 is the cheapest) and `tier_price`, the geometric mean of the tier's prices.

    Prices must be positive. With fewer distinct prices than `num_tiers`, each gets its own tier.
    """
    bins = _price_bins(df, price_col).toArrow().sort_by("lowest")
    min_prices, weights, log_prices = (
        bins[name].to_numpy() for name in ("lowest", "weight", "level")
    )
    breaks = _find_optimal_breaks(
        weights, log_prices.round(12), min(num_tiers, len(bins))
    )
    centroids = np.add.reduceat(weights * log_prices, breaks) / np.add.reduceat(
        weights, breaks
    )
    threshold_flags = (
        (F.col(price_col) >= threshold).cast("int")
        for threshold in min_prices[breaks].tolist()
    )
    tier = sum(threshold_flags, F.lit(0))
    tier_prices = F.lit(np.exp(centroids).tolist()).cast("array<double>")
    return df.withColumns({"tier": tier, "tier_price": F.element_at(tier_prices, tier)})


def _price_bins(df: DataFrame, price_col: str) -> DataFrame:
    """Return each bin's `lowest` price, product count (`weight`) and mean log price (`level`).

    Equal-width bins separate outliers, and quantile bins add resolution in dense price ranges.
    """
    prices = rank_rows(compute_histogram(df, price_col), ["value"]).withColumn(
        "level", F.log("value")
    )
    num_prices, log_min, log_max = prices.agg(
        F.count("*"), F.min("level"), F.max("level")
    ).first()
    width_bin = F.try_divide(
        (F.col("level") - F.lit(log_min)) * _NUM_BIN_SPLITS,
        F.lit(log_max) - F.lit(log_min),
    )
    quantile_bin = F.try_divide(
        (F.col("line_no") - 1) * _NUM_BIN_SPLITS, F.lit(num_prices)
    )
    return prices.groupBy(
        F.floor(width_bin).alias("width"), F.floor(quantile_bin).alias("share")
    ).agg(
        F.min("value").alias("lowest"),
        F.sum("weight").alias("weight"),
        (F.sum(F.col("weight") * F.col("level")) / F.sum("weight")).alias("level"),
    )


def _find_optimal_breaks(
    weights: np.ndarray, values: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return each cluster's first bin index, minimizing the weighted sum of squared deviations."""
    if not num_clusters:
        return np.zeros(0, dtype=int)
    centred = values - np.average(values, weights=weights)
    prefix_sums = [
        np.concatenate([[0], np.cumsum(weights * centred**power)]) for power in range(3)
    ]
    count, total, sum_squares = (sums[None, :] - sums[:, None] for sums in prefix_sums)
    # cost[i, j] is the cost of a cluster spanning bins [i, j).
    cost = np.where(count > 0, sum_squares - total**2 / np.maximum(count, 1), np.inf)
    min_cost, backpointers = cost[0], []
    for _ in range(num_clusters - 1):
        candidate_costs = min_cost[:, None] + cost
        min_cost = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    boundaries = [len(weights)]
    for best_start in reversed(backpointers):
        boundaries.insert(0, best_start[boundaries[0]])
    return np.array([0, *boundaries[:-1]])
