"""Streaming job that tracks which uploads have a valid workbook for all three sources."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.functions.lists import matching_condition_names
from vinledger.plans import uploads
from vinledger.schemas import SOURCES
from vinledger.sources.merge_table import MergeTable, keep_latest_by_key
from vinledger.streaming.feeds import StreamJob, read_feed

_FEED_SCHEMA = "file_id long, upload_id long, source_name string, uploaded_at timestamp_ntz, file_bytes binary"
_SCHEMA = (
    "upload_id long, file_count long, rejected_files long, waiting_for array<string>,"
    " ready boolean, ready_at timestamp_ntz"
)


class UploadReadiness(StreamJob):
    """Validates incoming workbooks and upserts each upload's readiness into the `uploads` table."""

    def start(self, uploads_path: str) -> Self:
        """Start the streaming query on the uploads feed.

        State per upload is limited to the total and rejected file counts and the latest file
        for each of the three sources.
        """
        manifest_df = uploads.manifest(
            uploads.scan(read_feed(self.spark, uploads_path, _FEED_SCHEMA, self.pace))
        )
        pending_sources = matching_condition_names(
            {name: ~F.col(name)["status"].eqNullSafe(uploads.OK) for name in SOURCES}
        )
        is_ready = F.size(pending_sources) == 0
        latest_uploaded_at = F.greatest(
            *(F.col(name)["uploaded_at"] for name in SOURCES)
        )
        readiness_df = (
            manifest_df.groupBy("upload_id")
            .agg(
                F.count("*").alias("file_count"),
                F.count_if(F.col("status") != uploads.OK).alias("rejected_files"),
                *uploads.latest_file_aggregates("status", "uploaded_at"),
            )
            .withColumns(
                {
                    "waiting_for": pending_sources,
                    "ready": is_ready,
                    "ready_at": F.when(is_ready, latest_uploaded_at),
                }
            )
        )
        return self._launch(
            readiness_df, lambda batch_df, _: self._uploads.merge(batch_df)
        )

    def uploads(self) -> DataFrame:
        """Return one row per upload, with missing or invalid sources listed in `waiting_for`."""
        return self._uploads.read()

    @cached_property
    def _uploads(self) -> MergeTable:
        return self._table("uploads", _SCHEMA, keep_latest_by_key(["upload_id"]))
