"""ML models for tiers, prices, labels, forecasts and links. Each reports its holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.models import forecast, link_matching, price_tiers, titles
from vinledger.models.link_matching import LinkSearchConfig
from vinledger.models.training import TrainingConfig
from vinledger.operators.rows import filter_positive
from vinledger.plans import catalog
from vinledger.plans.cleaning import clean_sources
from vinledger.plans.presets import RANKED
from vinledger.queries.inputs import export, exports, resolve_output_dir
from vinledger.runtime import materialize
from vinledger.sources import files
from vinledger.sources.json_files import write_metrics, write_reports


def _write_accuracy_report(metrics_df: DataFrame, output_dir: str | None) -> None:
    output_path = resolve_output_dir(metrics_df.sparkSession, output_dir)
    write_metrics(metrics_df, files.join(output_path, "accuracy"))


def _load_listings_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned web listings and linked product prices, cleaning the listings only once."""
    cleaned = catalog.materialize_clean_sources(
        exports(spark, data_dir), RANKED, ["post_title"]
    )
    priced_df = catalog.with_revenue(catalog.link_sources(cleaned).joined(), RANKED)
    return cleaned["web"], priced_df.select("product_id", "sku", "price")


def learn_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four price tiers to the catalog as a more granular alternative to the two segments."""
    priced_df = filter_positive(
        catalog.materialize_priced_products(exports(spark, data_dir), RANKED), "price"
    )
    return price_tiers.learn_tiers(priced_df, "price").withColumnRenamed(
        "price", "unit_price"
    )


def estimate_missing_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Predict each listing's price from its title to estimate the revenue of unpriced listings."""
    estimates_df, fit_summary = titles.estimate_prices(
        *_load_listings_and_prices(spark, data_dir), training
    )
    estimates_df = materialize(estimates_df)
    _write_accuracy_report(
        titles.price_errors(estimates_df).withColumns(fit_summary.columns()), output_dir
    )
    return estimates_df


def predict_premium_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Predict each listing's premium probability to prioritize repairs of unmatched listings."""
    web_df, priced_df = _load_listings_and_prices(spark, data_dir)
    scored_df = catalog.score(materialize(priced_df), RANKED)
    predictions_df, fit_summary = titles.score_premium(web_df, scored_df, training)
    predictions_df = materialize(predictions_df)
    _write_accuracy_report(
        titles.evaluate_premium_auc(predictions_df).withColumns(fit_summary.columns()),
        output_dir,
    )
    return predictions_df


def forecast_monthly_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast units sold per SKU for the latest month, training on the preceding months."""
    web_monthly_df = export(spark, data_dir, "web", "monthly")
    forecast_df = materialize(forecast.forecast_latest_month(web_monthly_df))
    _write_accuracy_report(forecast.forecast_errors(forecast_df), output_dir)
    return forecast_df


def match_unlinked_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: LinkSearchConfig = LinkSearchConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each unlinked ERP product with a candidate web listing or the reason none was found.

    Unlinked listings with unparseable dates are not proposed and are written to `undated_listings`.
    """
    cleaned = clean_sources(exports(spark, data_dir), RANKED)
    match_results = link_matching.propose_links(cleaned, search, training)
    products_df = match_results.pop("products")
    write_reports(match_results, resolve_output_dir(spark, output_dir))
    return products_df
