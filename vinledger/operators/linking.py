"""Reconcile two tables through a link table, reporting matches and why other rows are unmatched."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.joins import HotKeys, find_hot_keys, lookup_join


@dataclass(frozen=True)
class BridgeJoin:
    """A join of two tables through a link table.

    `left` and `links` are unique on `left_on`, and `right` is unique on `right_on`; no key is
    null. Any number of links may reference the same right row, so that join salts hot keys.
    They are detected in `census`: either the links or a superset that is cheaper to compute.
    """

    left: DataFrame
    links: DataFrame
    right: DataFrame
    left_on: list[str]
    right_on: list[str]
    census: DataFrame

    @cached_property
    def _hot(self) -> HotKeys:
        return find_hot_keys(self.census, self.right_on, ignore_nulls=True)

    def _join_right(self, linked: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            linked, right, self.right_on, how, spread_by=self.left_on, hot=self._hot
        )

    def joined(self) -> DataFrame:
        """Return one row per link that matches on both sides, with the columns of all three tables.

        `left` and `links` are joined first: both were just deduplicated on the join key, so they
        are co-partitioned, and the wide right rows go through only one join.
        """
        return self._join_right(
            self.left.join(self.links, self.left_on), self.right, "inner"
        )

    def valid_links(self) -> DataFrame:
        """Return the links that match on both sides."""
        left_matched = self.links.join(
            self.left.select(*self.left_on), self.left_on, "left_semi"
        )
        return self._join_right(
            left_matched, self.right.select(*self.right_on), "left_semi"
        )

    def link_status(self) -> DataFrame:
        """Return one row per link, with the flags `missing_left` and `missing_right`.

        Unlike `joined`, this does not fan out on duplicate keys, so a quality gate can detect them.
        """
        left = self.left.select(
            *self.left_on, F.lit(False).alias("missing_left")
        ).distinct()
        right = self.right.select(
            *self.right_on, F.lit(False).alias("missing_right")
        ).distinct()
        status = self._join_right(
            self.links.join(left, self.left_on, "left"), right, "left"
        )
        return status.fillna(True, ["missing_left", "missing_right"])

    def orphan_rows(self) -> DataFrame:
        """Return the links unmatched on at least one side, with the flags from `link_status`."""
        return self.link_status().filter(F.col("missing_left") | F.col("missing_right"))

    def unmatched_left(self) -> DataFrame:
        """Return the left rows with no right match; `linked` flags those referenced by a link."""
        right = self.right.select(*self.right_on, F.lit(True).alias("_resolves"))
        return _find_unmatched_rows(
            self.left, self._join_right(self.links, right, "left"), self.left_on
        )

    def unmatched_right(self) -> DataFrame:
        """Return the right rows with no left match; `linked` flags those referenced by a link."""
        left = self.left.select(*self.left_on, F.lit(True).alias("_resolves"))
        return _find_unmatched_rows(
            self.right, self.links.join(left, self.left_on, "left"), self.right_on
        )


def _find_unmatched_rows(df: DataFrame, links: DataFrame, on: list[str]) -> DataFrame:
    match_counts = links.groupBy(*on).agg(F.count("_resolves").alias("_resolved"))
    unmatched = df.join(match_counts, on, "left").filter(
        F.coalesce("_resolved", F.lit(0)) == 0
    )
    return unmatched.select(*df.columns, F.isnotnull("_resolved").alias("linked"))


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct `child` keys missing from `parent`, each with its `child_rows` count.

    Both sides are reduced to distinct keys before the join, so either may contain duplicates.
    Keys containing a null reference nothing and are not treated as orphans.
    """
    child_keys = (
        child.dropna(subset=on).groupBy(*on).agg(F.count("*").alias("child_rows"))
    )
    return child_keys.join(parent.select(*on).distinct(), list(on), "left_anti")
