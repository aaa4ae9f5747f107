"""Hourly delivery metrics for the three source feeds."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.rows import union_with_label
from vinledger.plans.monthly import is_late
from vinledger.plans.presets import RANKED
from vinledger.runtime import scratch_tables
from vinledger.schemas import MONTH_COL, ROW_NO_COL
from vinledger.sources.exports import SourcePaths
from vinledger.sources.merge_table import MergeTable
from vinledger.streaming.append_log import AppendLog
from vinledger.streaming.feeds import StreamJob, read_monthly_feed

_METRIC_COLUMNS = ("row_count", "missing_key_rows", "late_rows")
_HOURLY_SCHEMA = (
    "source_name string, window_start timestamp_ntz, row_count long, missing_key_rows long,"
    " late_rows long"
)
_ARRIVALS_SCHEMA = (
    "source_name string, row_no long, export_month date, received_at timestamp_ntz,"
    " missing_key boolean"
)


class DeliveryMetrics(StreamJob):
    """Maintains total, missing-key and late row counts per source and hour in the `hours` table.

    The `arrivals` table tracks processed rows so that duplicates are not counted twice.
    """

    def start(self, sources: SourcePaths) -> Self:
        """Start reading the feeds. Windows never close, so late-arriving rows are still counted."""
        feeds = {
            source: self._arrivals(source, path) for source, path in sources.items()
        }
        return self._launch(union_with_label(feeds, "source_name"), self._take_in)

    def hours(self) -> DataFrame:
        """Return one row of metrics per source and clock hour in which data was received."""
        return self._hours.read()

    def _arrivals(self, source: str, path: str) -> DataFrame:
        rules = RANKED.sources[source]
        key = rules.casts[rules.key](F.col(rules.key))
        feed_df = read_monthly_feed(self.spark, source, path, self.pace)
        return feed_df.select(
            ROW_NO_COL, MONTH_COL, "received_at", key.isNull().alias("missing_key")
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each batch commits exactly one load, so skip replays whose counts are already merged.
        if self._hours.load_count() > batch_id:
            return
        with scratch_tables(self.spark) as materialize:
            new_df = self._counted.append(materialize(batch_df), batch_id)
        counts = new_df.groupBy("source_name", F.window("received_at", "1 hour")).agg(
            F.count("*").alias("row_count"),
            F.count_if("missing_key").alias("missing_key_rows"),
            F.count_if(is_late()).alias("late_rows"),
        )
        self._hours.merge(counts.withColumn("window_start", F.col("window.start")))

    @cached_property
    def _counted(self) -> AppendLog:
        return self._log("arrivals", _ARRIVALS_SCHEMA, ["source_name", ROW_NO_COL])

    @cached_property
    def _hours(self) -> MergeTable:
        return self._table("hours", _HOURLY_SCHEMA, _sum_hourly_counts)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    return counts.groupBy("source_name", "window_start").agg(*sums)
