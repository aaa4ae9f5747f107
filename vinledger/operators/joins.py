"""Many-to-one joins that handle skewed keys.

Adaptive execution only splits a skewed join when both sides come directly from a shuffle. Here one
side is nearly always a deduplication or an aggregate, so hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.runtime import BROADCAST_GROUPS, HOT_KEY_ROWS, get_int_setting

MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, and the salt bucket count (`ways`)."""

    hashes: tuple[int, ...] = ()
    ways: int = 1


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], ignore_nulls: bool = False
) -> HotKeys:
    """Count the rows per key and return the keys that would overload a task.

    A hot key holds more than 1 / `MAX_HOT_KEYS` of the rows, which bounds the number of hot keys.
    """
    num_rows = df.count()
    max_task_rows = max(
        get_int_setting(df.sparkSession, HOT_KEY_ROWS),
        math.ceil(num_rows / MAX_HOT_KEYS),
    )
    if num_rows <= max_task_rows:
        return HotKeys()
    keyed = df.dropna(subset=keys) if ignore_nulls else df
    key_counts = keyed.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        F.count("*").alias("size")
    )
    hot_counts = dict(key_counts.filter(F.col("size") > max_task_rows).collect())
    return HotKeys(
        tuple(sorted(hot_counts)),
        math.ceil(max(hot_counts.values(), default=1) / max_task_rows),
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join `facts` to `lookup`, salting hot keys. Only `lookup` must be unique on the join key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Fact rows with a hot key are salted with a
    hash of the `spread_by` columns, which should distinguish them, and the key's lookup row is
    replicated to every salt bucket. The salt depends only on the row, so it is deterministic across
    task retries. All other keys are joined unsalted and keep their existing partitioning.
    Hot keys are detected in `facts` unless `hot` is provided.
    """
    hot = find_hot_keys(facts, on) if hot is None else hot
    if not hot.hashes:
        return _join(facts, lookup, on, how, null_safe)
    # Align the key types so that equal keys have the same hash on both sides.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in on}
    )
    is_hot = F.xxhash64(*on).isin(*hot.hashes)
    salted = facts.filter(is_hot).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), hot.ways)
    )
    salt_values = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hot.ways - 1)))
    replicated = lookup.filter(is_hot).withColumn("_salt", salt_values)
    unsalted_result = _join(
        facts.filter(~is_hot), lookup.filter(~is_hot), on, how, null_safe
    )
    return unsalted_result.union(
        _join(salted, replicated, [*on, "_salt"], how, null_safe)
    )


def _join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    joined = facts.join(lookup.withColumnsRenamed(aliases), conditions, how)
    return joined.drop("_salt", *aliases.values())


def attach_stats(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of `stats`, which has one row per group, to `df`. Null is its own group.

    Without groups, the single row is collected eagerly and inlined as literals, so no join is
    planned and every later action sees the same values. With groups, `stats` should be
    materialized: it is counted and, if small enough, broadcast to avoid shuffling `df`.
    """
    if not by:
        (stats_row,) = stats.collect()
        return df.withColumns(
            {
                field.name: F.lit(stats_row[field.name]).cast(field.dataType)
                for field in stats.schema
            }
        )
    hot = None
    if stats.count() <= get_int_setting(df.sparkSession, BROADCAST_GROUPS):
        stats, hot = F.broadcast(stats), HotKeys()
    spread_by = spread_by or df.columns
    return lookup_join(
        df, stats, by, "left", spread_by=spread_by, hot=hot, null_safe=True
    )


def with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join group aggregates to each row, avoiding a window that puts a whole group in one task."""
    return lookup_join(df, df.groupBy(*by).agg(*aggregates), by, spread_by=spread_by)
