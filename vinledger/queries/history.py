"""Queries over the monthly exports: backfills, master table upserts and change detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.plans import monthly
from vinledger.plans.erp_master import ErpMaster
from vinledger.queries.inputs import export, exports, resolve_output_dir
from vinledger.schemas import MONTH_COL
from vinledger.sources import files
from vinledger.sources.exports import source_paths
from vinledger.sources.tables import TableStore


def backfill_monthly_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Run the recommended job for all months at once, or just `month`; save results by month."""
    sources = source_paths(data_dir, "monthly")
    return monthly.backfill(
        spark, sources, resolve_output_dir(spark, output_dir), month
    )


def upsert_erp_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ERP master table in three loads: base export, earlier months and latest month."""
    master = ErpMaster(
        spark, files.join(resolve_output_dir(spark, output_dir), "erp_master")
    )
    master.load_base(export(spark, data_dir, "erp"))
    monthly_df = export(spark, data_dir, "erp", "monthly")
    (latest_month,) = monthly_df.agg(F.max(MONTH_COL)).first()
    master.load_months(monthly_df.filter(F.col(MONTH_COL) < F.lit(latest_month)))
    master.load_months(monthly_df.filter(F.col(MONTH_COL) == F.lit(latest_month)))
    return master.read()


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each product's price validity periods and save them as `price_history`."""
    history = monthly.price_history(export(spark, data_dir, "erp", "monthly"))
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    return store.save({"price_history": history})["price_history"]


def price_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly prices that are off by a factor of 10 or 100, with the likely correct value."""
    return monthly.find_decimal_shift_errors(export(spark, data_dir, "erp", "monthly"))


def monthly_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each monthly ERP export."""
    return monthly.catalog_changes(export(spark, data_dir, "erp", "monthly"))


def monthly_revenue_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly units sold and revenue from the shop's cumulative sales counters."""
    return monthly.revenue_from_cumulative_sales(
        exports(spark, data_dir, kind="monthly")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that change segment each month, and those that do so at the same price."""
    return monthly.segment_migration(exports(spark, data_dir, kind="monthly"))


def late_row_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections to each month's published results caused by late-arriving rows."""
    return monthly.late_corrections(exports(spark, data_dir, kind="monthly"))
