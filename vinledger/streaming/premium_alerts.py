"""Alerts on incoming ERP prices that qualify as premium under the last full run's statistics."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators import segmentation
from vinledger.operators.joins import attach_stats, lookup_join
from vinledger.plans.cleaning import valid_rows
from vinledger.plans.presets import RANKED
from vinledger.runtime import scratch_tables
from vinledger.schemas import MONTH_COL, ROW_NO_COL
from vinledger.streaming.append_log import AppendLog
from vinledger.streaming.feeds import StreamJob, read_monthly_feed

_SCHEMA = (
    "row_no long, export_month date, product_id long, price double, z_score double,"
    " base_segment string"
)


class PremiumAlerts(StreamJob):
    """Appends one alert per premium-priced ERP row to the `alerts` table."""

    def start(self, erp_path: str, scored_df: DataFrame) -> Self:
        """Start reading the ERP feed, using price statistics from a full run's scored products."""
        stat_columns = "mean_price", "stddev_price", "upper_fence"
        stat_exprs = (F.max(name).alias(name) for name in stat_columns)
        feed_df = read_monthly_feed(self.spark, "erp", erp_path, self.pace)
        enriched_df = attach_stats(
            valid_rows(feed_df, RANKED.sources["erp"]), scored_df.agg(*stat_exprs)
        )
        labelled_df = segmentation.label(enriched_df, "price", RANKED.premium_rule)
        premium_df = segmentation.split_segments(labelled_df)["premium"]
        segments_df = scored_df.select(
            "product_id", F.col("segment").alias("base_segment")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Join per batch, because a stream-static join could not salt a skewed product key.
            with scratch_tables(self.spark) as materialize:
                deduped_df = materialize(batch_df.distinct())
                # A small batch is broadcast here, which avoids shuffling the other products.
                product_ids_df = deduped_df.select("product_id").distinct()
                lookup_df = segments_df.join(product_ids_df, "product_id", "left_semi")
                alerts_df = lookup_join(
                    deduped_df,
                    lookup_df,
                    ["product_id"],
                    "left",
                    spread_by=[ROW_NO_COL],
                )
                self._alerts.append(materialize(alerts_df), batch_id)

        columns = ROW_NO_COL, MONTH_COL, "product_id", "price", "z_score"
        return self._launch(premium_df.select(*columns), process_batch)

    def alerts(self) -> DataFrame:
        """Return all alerts so far, each with the product's `base_segment` from the full run."""
        return self._alerts.read()

    @cached_property
    def _alerts(self) -> AppendLog:
        return self._log("alerts", _SCHEMA, [ROW_NO_COL])
