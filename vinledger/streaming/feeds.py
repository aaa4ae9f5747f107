"""Streaming Parquet file sources and the base class for streaming jobs.

Each job stores its checkpoint alongside its tables and resumes from it when restarted with the same
output directory. No job uses a watermark, so late rows and duplicates are always processed.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vinledger.schemas import MONTH_COL, ROW_NO_COL, REQUIRED_COLUMNS
from vinledger.sources import files
from vinledger.sources.exports import add_missing_optional_columns
from vinledger.sources.merge_table import MergeFunction, MergeTable
from vinledger.streaming.append_log import AppendLog

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    Without `interval`, the job processes all available files and stops. With one, such as
    '5 minutes', it keeps running. In both modes a batch reads at most `files_per_batch` files.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


def read_feed(spark: SparkSession, path: str, schema: str, trigger: Pace) -> DataFrame:
    """Read the Parquet files at `path` as a stream with the given schema."""
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob, but not a single file path.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # The default `maxFileAge` would skip new files whose modification time is over a week old.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_monthly_feed(
    spark: SparkSession, source: str, path: str, trigger: Pace
) -> DataFrame:
    """Read one source's monthly exports as a stream."""
    source_fields = ", ".join(f"{name} string" for name in REQUIRED_COLUMNS[source])
    schema = f"{ROW_NO_COL} long, {MONTH_COL} date, received_at timestamp_ntz, {source_fields}"
    return add_missing_optional_columns(
        {source: read_feed(spark, path, schema, trigger)}
    )[source]


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint under `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str, trigger: Pace = Pace()):
        self.spark = spark
        self.output_dir = output_dir
        self.pace = trigger
        self.query: StreamingQuery | None = None

    def wait(self) -> Self:
        """Block until the running query terminates, and raise if it failed."""
        self.query.awaitTermination()
        return self

    def stop(self) -> None:
        """Stop the running query. A restart resumes from the checkpoint."""
        self.query.stop()

    def _path(self, *parts: str) -> str:
        return files.join(self.output_dir, *parts)

    def _table(
        self, name: str, schema: str, merge_fn: MergeFunction, **options
    ) -> MergeTable:
        table_schema = StructType.fromDDL(schema)
        return MergeTable(
            self.spark, self._path(name), table_schema, merge_fn, **options
        )

    def _log(self, name: str, schema: str, keys: list[str]) -> AppendLog:
        return AppendLog(self.spark, self._path(name), StructType.fromDDL(schema), keys)

    def _launch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> Self:
        """Start the query in update mode, passing each batch and its ID to `process_batch`."""
        interval = self.pace.interval
        conf = self.spark.conf
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(processingTime=interval, availableNow=None if interval else True)
            .option("checkpointLocation", self._path("checkpoint"))
            .foreachBatch(process_batch)
        )
        # A query copies the session config when it starts, so these keys can be unset afterwards.
        temporary_keys = [
            key for key in _STATE_STORE_CONF if conf.get(key, None) is None
        ]
        try:
            for key in temporary_keys:
                conf.set(key, _STATE_STORE_CONF[key])
            self.query = writer.start()
        finally:
            for key in temporary_keys:
                conf.unset(key)
        return self
