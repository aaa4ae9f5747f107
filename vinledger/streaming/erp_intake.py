"""Streaming ingestion of ERP rows."""

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.plans.cleaning import cast_source_rows
from vinledger.plans.monthly import is_late
from vinledger.plans.presets import RANKED
from vinledger.runtime import run_in_parallel, scratch_tables
from vinledger.schemas import COLUMNS, ROW_NO_COL
from vinledger.streaming.append_log import AppendLog
from vinledger.streaming.feeds import StreamJob, read_monthly_feed

_ACCEPTED_SCHEMA = (
    "row_no long, export_month date, received_at timestamp_ntz, product_id long, onsale_web long,"
    " price double, stock_quantity long, stock_status string, late boolean"
)
_RAW_CELL_FIELDS = ", ".join(f"{name}: string" for name in COLUMNS["erp"])
_QUARANTINE_SCHEMA = f"{_ACCEPTED_SCHEMA}, raw_cells struct<{_RAW_CELL_FIELDS}>"


class ErpIngestion(StreamJob):
    """Casts and deduplicates rows, appending them to `accepted` or, if incomplete, `quarantine`."""

    def start(self, erp_path: str) -> Self:
        """Start reading the ERP feed. Duplicates are identical, so they route to the same table."""
        feed_df = read_monthly_feed(self.spark, "erp", erp_path, self.pace)
        annotated_df = feed_df.withColumns(
            {"late": is_late(), "raw_cells": F.struct(*COLUMNS["erp"])}
        )
        typed_df = cast_source_rows(annotated_df, RANKED.sources["erp"])
        raw_if_incomplete = F.when(F.col("incomplete"), F.col("raw_cells"))
        return self._launch(
            typed_df.withColumn("raw_cells", raw_if_incomplete), self._take_in
        )

    def accepted(self) -> DataFrame:
        """Return the complete rows ingested so far, cast to their target types."""
        return self._accepted.read()

    def quarantined(self) -> DataFrame:
        """Return the incomplete rows ingested so far, with best-effort casts and `raw_cells`."""
        return self._quarantine.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            df = materialize(batch_df)
            is_incomplete = F.col("incomplete")
            run_in_parallel(
                self.spark,
                partial(self._accepted.append, df.filter(~is_incomplete), batch_id),
                partial(self._quarantine.append, df.filter(is_incomplete), batch_id),
            )

    @cached_property
    def _accepted(self) -> AppendLog:
        return self._log("accepted", _ACCEPTED_SCHEMA, [ROW_NO_COL])

    @cached_property
    def _quarantine(self) -> AppendLog:
        return self._log("quarantine", _QUARANTINE_SCHEMA, [ROW_NO_COL])
