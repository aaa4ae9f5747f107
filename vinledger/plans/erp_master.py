"""ERP master table holding the latest clean values for every product ever exported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinledger.operators.dedup import dedup_priority
from vinledger.plans.cleaning import clean_source, valid_rows
from vinledger.plans.presets import RANKED
from vinledger.schemas import ERP_VALUE_COLUMNS, MONTH_COL, ROW_NO_COL
from vinledger.sources.merge_table import LOAD_NO_COL, MergeTable

_RULES = RANKED.sources["erp"]
_SCHEMA = (
    "product_id long, onsale_web long, price double, stock_quantity long, stock_status string,"
    " last_month date, in_base boolean"
)


class ErpMaster:
    """The ERP master table stored at `path`.

    The latest month takes precedence regardless of load order, so loads are idempotent and may
    arrive out of order. A failed load leaves the table unchanged. Products are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, StructType.fromDDL(_SCHEMA), _latest_values
        )

    def load_base(self, erp_export: DataFrame) -> None:
        """Upsert the baseline export. Values from any monthly export take precedence over it."""
        lineage_columns = {
            "last_month": F.lit(None).cast("date"),
            "in_base": F.lit(True),
        }
        self._table.merge(clean_source(erp_export, _RULES).withColumns(lineage_columns))

    def load_months(self, erp_monthly: DataFrame) -> None:
        """Upsert one or more complete monthly exports."""
        order_by = [F.desc(MONTH_COL), ROW_NO_COL]
        latest_df = dedup_priority(
            valid_rows(erp_monthly, _RULES), ["product_id"], order_by
        )
        self._table.merge(
            latest_df.withColumns(
                {"last_month": F.col(MONTH_COL), "in_base": F.lit(False)}
            )
        )

    def read(self) -> DataFrame:
        """Return one row per product, including its `last_month` and `in_base` flag."""
        return self._table.read()


def _latest_values(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_month", LOAD_NO_COL, *ERP_VALUE_COLUMNS)).alias(
        "latest"
    )
    products = rows.groupBy("product_id").agg(
        latest, F.bool_or("in_base").alias("in_base")
    )
    return products.select("product_id", "latest.*", "in_base")
