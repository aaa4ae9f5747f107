"""Streaming deduplication of web shop rows by SKU."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.dedup import dedup_priority
from vinledger.plans.cleaning import dedup_order, valid_rows
from vinledger.plans.presets import RANKED
from vinledger.schemas import MONTH_COL
from vinledger.sources.merge_table import MergeTable
from vinledger.streaming.feeds import StreamJob, read_monthly_feed

_DEDUP_RULES = RANKED.sources["web"]
_SCHEMA = (
    "sku string, export_month date, row_no long, post_title string, post_status string,"
    " total_sales long"
)


class WebDeduplication(StreamJob):
    """Keeps the highest-priority row from each SKU's latest export in the `winners` table.

    Priority depends only on row values, so arrival order and duplicates do not affect the result,
    and the job needs no state besides the table.
    """

    def start(self, web_path: str) -> Self:
        """Start the streaming query on the web shop feed."""
        valid_df = valid_rows(
            read_monthly_feed(self.spark, "web", web_path, self.pace), _DEDUP_RULES
        )
        return self._launch(valid_df, lambda batch_df, _: self._winners.merge(batch_df))

    def winners(self) -> DataFrame:
        """Return the deduplicated rows, one per SKU."""
        return self._winners.read()

    @cached_property
    def _winners(self) -> MergeTable:
        deduplicate = partial(
            dedup_priority,
            keys=["sku"],
            order_by=[F.desc(MONTH_COL), *dedup_order(_DEDUP_RULES)],
        )
        return self._table("winners", _SCHEMA, deduplicate)
