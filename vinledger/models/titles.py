"""Models that predict a wine's price and premium status from its listing title.

A title names the producer, area, grade, vintage and bottle size, each of which scales the price, so
both models are linear in the title's words. Feature hashing avoids building a vocabulary and bounds
the model size, and L2 regularization limits the influence of rare words.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions.scores import PREMIUM
from vinledger.functions.text import title_words
from vinledger.models.training import FitSummary, TrainingConfig
from vinledger.runtime import materialize

TRAIN, TEST = "train", "test"
FOLDS = 5

# Regularization strength, as an equivalent number of listings. Divided by the training row count.
_PRICE_REG_PARAM = 1.0
_PREMIUM_REG_PARAM = 1.0


def fold(key: str, num_folds: int = FOLDS) -> Column:
    """Assign a deterministic fold from 0 to `num_folds` - 1 by hashing the key."""
    return F.pmod(F.xxhash64(key), F.lit(num_folds))


def with_words(listings: DataFrame) -> DataFrame:
    """Tokenize `post_title` into `words`, the models' input column."""
    return listings.withColumn("words", title_words(F.col("post_title")))


def _assign_split(label_col: str, unlabelled_role: str) -> Column:
    return (
        F.when(F.isnull(label_col), unlabelled_role)
        .when(fold("sku") == 0, TEST)
        .otherwise(TRAIN)
    )


def word_hasher(training: TrainingConfig) -> HashingTF:
    """Build the transformer that hashes `words` into `features`."""
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**training.hash_bits
    )


def fit_price_model(
    train_df: DataFrame, price_col: str, training: TrainingConfig
) -> tuple[Callable[[DataFrame], DataFrame], FitSummary]:
    """Regress log price on `words`; return a function adding `predicted_price` and a fit summary.

    Prices must be positive. Predictions are clipped to the training price range, and default to 1
    if the training set is empty.
    """
    num_rows, min_price, max_price = train_df.agg(
        F.count("*"), F.min(price_col), F.max(price_col)
    ).first()
    if min_price == max_price:
        return (
            lambda df: df.withColumn("predicted_price", F.lit(min_price or 1.0)),
            FitSummary(),
        )
    hasher = word_hasher(training)
    model, fit_summary = training.fit(
        LinearRegression(
            regParam=_PRICE_REG_PARAM / num_rows, standardization=False, solver="l-bfgs"
        ),
        hasher.transform(train_df.select("words", F.log(price_col).alias("label"))),
    )
    clipped_price = F.least(
        F.greatest(F.exp("prediction"), F.lit(min_price)), F.lit(max_price)
    )

    def predict(df: DataFrame) -> DataFrame:
        predictions = model.transform(hasher.transform(df))
        return predictions.select(*df.columns, clipped_price.alias("predicted_price"))

    return predict, fit_summary


def estimate_prices(
    web: DataFrame,
    priced_products: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> tuple[DataFrame, FitSummary]:
    """Compute `predicted_price` for every listing and `estimated_revenue` for the unpriced ones.

    A listing's `known_price` is its lowest positive price in `priced_products`. A fifth of the
    listings with a known price are held out from training, with `data_role` 'test'.
    """
    known_prices = (
        priced_products.filter(F.col("price") > 0)
        .groupBy("sku")
        .agg(F.min("price").alias("known_price"))
    )
    listings = materialize(
        with_words(web)
        .select("sku", "words", "total_sales")
        .join(known_prices, "sku", "left")
        .withColumn("data_role", _assign_split("known_price", "unpriced"))
    )
    train_df = listings.filter(F.col("data_role") == TRAIN)
    predict, fit_summary = fit_price_model(train_df, "known_price", training)
    sales = F.col("total_sales")
    revenue = F.when(
        F.isnull("known_price") & (sales >= 0), F.col("predicted_price") * sales
    )
    estimates = predict(listings).select(
        "sku",
        "known_price",
        "data_role",
        "predicted_price",
        revenue.alias("estimated_revenue"),
    )
    return estimates, fit_summary


def price_errors(estimates: DataFrame) -> DataFrame:
    """Compute test mean absolute log error for the model and a median training price baseline."""
    train_df, test_df = (
        estimates.filter(F.col("data_role") == role) for role in (TRAIN, TEST)
    )
    median = train_df.agg(F.percentile_approx("known_price", 0.5)).scalar()
    errors = test_df.select(
        F.abs(F.log("predicted_price") - F.log("known_price")).alias("model"),
        F.abs(F.log(median) - F.log("known_price")).alias("baseline"),
    )
    return errors.agg(
        F.count("*").alias("test_rows"),
        F.avg("model").alias("test_error"),
        F.avg("baseline").alias("baseline_error"),
    )


def score_premium(
    web: DataFrame,
    scored_products: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> tuple[DataFrame, FitSummary]:
    """Compute each listing's `premium_score`, a probability predicted from its title alone.

    A listing is `known_premium` if any of its products in `scored_products` is premium. A fifth of
    the labelled listings are held out from training, with `data_role` 'test'.
    """
    known_labels = scored_products.groupBy("sku").agg(
        F.bool_or(F.col("segment") == PREMIUM).alias("known_premium")
    )
    listings = materialize(
        with_words(web)
        .select("sku", "words")
        .join(known_labels, "sku", "left")
        .withColumn("data_role", _assign_split("known_premium", "unlabelled"))
    )
    label = F.col("known_premium").cast("double").alias("label")
    train_df = listings.filter(F.col("data_role") == TRAIN).select("words", label)
    num_rows, premium_rate = train_df.agg(F.count("*"), F.avg("label")).first()
    if premium_rate in (None, 0, 1):
        probability = F.lit(premium_rate or 0.0)
        fit_summary = FitSummary()
    else:
        hasher = word_hasher(training)
        regression = LogisticRegression(
            regParam=_PREMIUM_REG_PARAM / num_rows, standardization=False
        )
        model, fit_summary = training.fit(regression, hasher.transform(train_df))
        listings = model.transform(hasher.transform(listings))
        probability = vector_to_array(F.col("probability"))[1]
    score = probability.alias("premium_score")
    return listings.select("sku", "known_premium", "data_role", score), fit_summary


def evaluate_premium_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test set; null unless it contains both classes."""
    label = F.col("known_premium").cast("double").alias("label")
    test_df = predictions.filter(F.col("data_role") == TEST).select(
        "premium_score", label
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="premium_score", numBins=0
    ).evaluate(test_df)
    has_both_classes = F.min("label") < F.max("label")
    return test_df.agg(
        F.count("*").alias("test_rows"), F.when(has_both_classes, auc).alias("test_auc")
    )
