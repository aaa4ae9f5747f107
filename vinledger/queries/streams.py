"""Run the streaming jobs until all available files in the data directory are processed.

When rerun with the same `output_dir`, each job resumes and ingests only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.operators.rows import union_all
from vinledger.plans import catalog
from vinledger.plans.presets import RANKED
from vinledger.queries.inputs import exports, resolve_output_dir
from vinledger.schemas import COLUMNS, MONTH_COL, ROW_NO_COL
from vinledger.sources.exports import source_paths, table_path
from vinledger.streaming.delivery_metrics import DeliveryMetrics
from vinledger.streaming.erp_intake import ErpIngestion
from vinledger.streaming.premium_alerts import PremiumAlerts
from vinledger.streaming.reconciliation import MonthlyReconciliation
from vinledger.streaming.upload_readiness import UploadReadiness
from vinledger.streaming.web_winners import WebDeduplication


def stream_erp_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ERP rows and return them deduplicated and typed, with `accepted` and `late` flags."""
    job = ErpIngestion(spark, resolve_output_dir(spark, output_dir))
    job.start(table_path(data_dir, "erp_monthly")).wait()
    outputs = (job.accepted(), True), (job.quarantined(), False)
    return union_all(
        df.select(
            ROW_NO_COL,
            MONTH_COL,
            *COLUMNS["erp"],
            F.lit(accepted).alias("accepted"),
            "late"
        )
        for df, accepted in outputs
    )


def stream_web_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top-ranked web row for each SKU from the latest export that has one."""
    job = WebDeduplication(spark, resolve_output_dir(spark, output_dir))
    return job.start(table_path(data_dir, "web_monthly")).wait().winners()


def stream_delivery_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of total, missing-key and late rows for each of the three sources."""
    job = DeliveryMetrics(spark, resolve_output_dir(spark, output_dir))
    return job.start(source_paths(data_dir, "monthly")).wait().hours()


def stream_premium_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming ERP price classed as premium by the base exports' statistics."""
    baseline_df = catalog.scored_products(exports(spark, data_dir), RANKED)
    job = PremiumAlerts(spark, resolve_output_dir(spark, output_dir))
    return job.start(table_path(data_dir, "erp_monthly"), baseline_df).wait().alerts()


def stream_monthly_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue per product from ERP, web and link rows arriving in any order."""
    job = MonthlyReconciliation(spark, resolve_output_dir(spark, output_dir))
    return job.start(source_paths(data_dir, "monthly")).wait().revenue()


def stream_upload_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each upload has all three valid workbooks and which are still missing."""
    job = UploadReadiness(spark, resolve_output_dir(spark, output_dir))
    return job.start(table_path(data_dir, "workbook_uploads")).wait().uploads()
