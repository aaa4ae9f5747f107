"""Incremental reconciliation of monthly revenue from three independently arriving feeds.

A stream-stream join is append-only, but here a late row can supersede the best record for a key and
so update or retract earlier results. Each batch therefore upserts into a table of best records per
source, then recomputes only the affected products. All tables are partitioned by month, and a batch
reads and rewrites only the months it contains. Every step is idempotent, so a batch can be retried
after failing at any point.
"""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.dedup import dedup_priority
from vinledger.operators.joins import lookup_join
from vinledger.operators.periods import distinct_periods
from vinledger.operators.rows import union_all, union_with_label
from vinledger.plans import catalog, ranked_job
from vinledger.plans.cleaning import dedup_order, valid_rows
from vinledger.plans.presets import RANKED
from vinledger.runtime import Materialize, Tables, run_in_parallel, scratch_tables
from vinledger.schemas import MONTH_COL, SOURCES
from vinledger.sources.exports import SourcePaths
from vinledger.sources.merge_table import MergeTable, keep_latest_by_key
from vinledger.streaming.feeds import StreamJob, read_monthly_feed

_PRODUCT_KEYS = [MONTH_COL, "product_id"]
_BEST_RECORD_SCHEMAS = {
    "erp": "product_id long, price double",
    "web": "sku string, post_title string, post_status string, total_sales long",
    "link": "product_id long, id_web string",
}
_REVENUE_SCHEMA = (
    "export_month date, product_id long, sku string, post_title string, unit_price double,"
    " quantity_sold long, revenue double, deleted boolean"
)


class MonthlyReconciliation(StreamJob):
    """Upserts and deletes rows in the `revenue` table as export rows arrive."""

    def start(self, sources: SourcePaths) -> Self:
        """Start reading the three feeds."""
        feeds = {
            name: valid_rows(
                read_monthly_feed(self.spark, name, sources[name], self.pace), rules
            )
            for name, rules in RANKED.sources.items()
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables(self.spark) as materialize:
                self._update(materialize(batch_df), materialize)

        return self._launch(union_with_label(feeds, "source_name"), process_batch)

    def revenue(self) -> DataFrame:
        """Return one row per month and product that currently joins and has valid revenue."""
        return self._revenue.read().drop("deleted")

    def _update(self, batch_df: DataFrame, materialize: Materialize) -> None:
        updates = {
            name: batch_df.filter(F.col("source_name") == name) for name in SOURCES
        }
        months, *_ = run_in_parallel(
            self.spark,
            partial(distinct_periods, batch_df, MONTH_COL),
            *(partial(self._winners[name].merge, updates[name]) for name in SOURCES),
        )
        best_records = {
            name: table.read(months) for name, table in self._winners.items()
        }
        affected_df = materialize(_get_affected_products(updates, best_records["link"]))
        links_df = materialize(
            best_records["link"].join(affected_df, _PRODUCT_KEYS, "left_semi")
        )
        changes_df = affected_df.join(
            _compute_revenue(links_df, best_records), _PRODUCT_KEYS, "left"
        )
        self._revenue.merge(
            materialize(changes_df.withColumn("deleted", F.isnull("revenue")))
        )

    @cached_property
    def _winners(self) -> dict[str, MergeTable]:
        tables = {}
        for source, rules in RANKED.sources.items():
            deduplicate = partial(
                dedup_priority, keys=[MONTH_COL, rules.key], order_by=dedup_order(rules)
            )
            schema = f"export_month date, row_no long, {_BEST_RECORD_SCHEMAS[source]}"
            tables[source] = self._table(
                f"{source}_winners", schema, deduplicate, period=MONTH_COL
            )
        return tables

    @cached_property
    def _revenue(self) -> MergeTable:
        merge_fn = keep_latest_by_key(_PRODUCT_KEYS)
        return self._table(
            "revenue", _REVENUE_SCHEMA, merge_fn, period=MONTH_COL, tombstone="deleted"
        )


def _get_affected_products(updates: Tables, links_df: DataFrame) -> DataFrame:
    """Return the keys of products updated directly or linked to an updated SKU."""
    skus_df = updates["web"].select(MONTH_COL, F.col("sku").alias("id_web")).distinct()
    linked_df = lookup_join(
        links_df, skus_df, [MONTH_COL, "id_web"], "left_semi", spread_by=["product_id"]
    )
    affected_dfs = updates["erp"], updates["link"], linked_df
    return union_all(df.select(*_PRODUCT_KEYS) for df in affected_dfs).distinct()


def _compute_revenue(links_df: DataFrame, best_records: Tables) -> DataFrame:
    """Compute revenue for the given links, filtering out unrelated records at the scan."""
    skus_df = links_df.select(MONTH_COL, F.col("id_web").alias("sku")).distinct()
    filtered_tables = {
        "erp": best_records["erp"].join(links_df, _PRODUCT_KEYS, "left_semi"),
        "web": best_records["web"].join(skus_df, [MONTH_COL, "sku"], "left_semi"),
        "link": links_df,
    }
    return ranked_job.revenue_rows(
        catalog.link_sources(filtered_tables, [MONTH_COL]).joined(), [MONTH_COL]
    )
