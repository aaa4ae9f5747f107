"""Propose shop listings for ERP products that have no link.

The two systems share no text to match on, but a wine's product id and listing are created at about
the same time. Known links therefore act as anchors between the two orderings: a product whose id
lies between two anchors most likely matches an unlinked listing posted between theirs. Counting
forward from one anchor, counting backward from the other, and interpolating between them each
predict one listing. A classifier scores these candidates and their neighbours by position and by
how well the title predicts the ERP price.

The classifier is trained and evaluated in a backtest (the 'rehearsal' scene): a copy of the
catalogue with some known links held out. Candidate generation takes two sorts and a few equi-joins,
with no cross join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions.casts import to_timestamp_day_first, to_timestamp_lenient
from vinledger.models import titles
from vinledger.models.training import FitSummary, TrainingConfig
from vinledger.operators.dedup import dedup_priority
from vinledger.operators.joins import lookup_join
from vinledger.operators.ordering import rank_rows
from vinledger.operators.rows import union_all, union_with_label
from vinledger.operators.tally import MetricCollector
from vinledger.runtime import Tables, materialize

PROPOSED = "proposed"

# The backtest holds out three of twenty folds of the known links: one for training, one for
# testing, and one whose listings are removed so the classifier also sees products with no match.
_FOLDS = 20
_TRAIN_FOLD, _TEST_FOLD, _DELISTED_FOLD = range(3)


@dataclass(frozen=True)
class LinkSearchConfig:
    """Product eligibility, search radius and confidence threshold for link proposals.

    Products that are not on sale online seldom have a listing, so they are skipped unless
    `include_offline` is set. Candidates lie within `reach` unlinked listings of a prediction.
    """

    include_offline: bool = False
    reach: int = 1
    min_confidence: float = 0.5

    def takes_part(self) -> Column:
        """Return a predicate for the products that are eligible for matching."""
        return F.lit(self.include_offline) | (F.col("onsale_web") != 0)


def propose_links(
    clean_tables: Mapping[str, DataFrame],
    search: LinkSearchConfig = LinkSearchConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> Tables:
    """Propose listings for unlinked products.

    Returns the unlinked 'products', the 'undated_listings' that cannot be ordered, and 'accuracy'
    metrics. Each product has a `status`: 'proposed', with a listing; 'offline'; 'no_candidate', if
    no unlinked listing is within the search radius; 'unlikely', if none meets the confidence
    threshold; or 'outbid', if all that do were assigned to other products. Without a proposal,
    `confidence` is that of the product's best candidate. A listing is proposed at most once, and
    never if it is already linked.
    """
    listings, unlinked, price_fit_summary = _prepare_catalogue(clean_tables, training)
    dated = listings.filter(F.isnotnull("posted"))
    candidates, fit_summary = _with_confidence(
        materialize(_generate_candidates(dated, unlinked, search)), training
    )
    candidates = materialize(candidates)
    meets_threshold = F.col("confidence") >= search.min_confidence
    matches = _match_one_to_one(candidates.filter(meets_threshold))
    is_backtest = F.col("scene") == "rehearsal"

    best_scores = candidates.filter(~is_backtest).groupBy("product_id")
    best_scores = best_scores.agg(F.max("confidence").alias("best"))
    listing_cols = "sku", "post_title", "predicted_price", "confidence"
    status = (
        F.when(F.isnotnull("sku"), PROPOSED)
        .when(~search.takes_part(), "offline")
        .when(F.isnull("best"), "no_candidate")
        .when(F.col("best") >= search.min_confidence, "outbid")
        .otherwise("unlikely")
    )
    products = (
        unlinked.join(best_scores, "product_id", "left")
        .join(
            matches.filter(~is_backtest).select("product_id", *listing_cols),
            "product_id",
            "left",
        )
        .withColumn("confidence", F.coalesce("confidence", "best", F.lit(0.0)))
        .select("product_id", "price", *listing_cols, status.alias("status"))
    )

    undated = listings.filter(F.isnull("posted") & F.isnull("fold")).select(
        "sku", "post_title"
    )
    metrics = MetricCollector()
    test_matches = matches.filter(is_backtest & (F.col("fold") == _TEST_FOLD))
    num_held_out = metrics.count(listings, F.col("fold") == _TEST_FOLD)
    num_proposed = metrics.count(test_matches)
    num_correct = metrics.count(test_matches, F.col("label") == 1)
    accuracy = metrics.select(
        num_held_out.alias("hidden_links"),
        F.try_divide(num_correct, num_proposed).alias("precision"),
        F.try_divide(num_correct, num_held_out).alias("recall"),
    ).withColumns(fit_summary.columns() | price_fit_summary.columns("price_model_"))
    return {"products": products, "undated_listings": undated, "accuracy": accuracy}


def _prepare_catalogue(
    clean_tables: Mapping[str, DataFrame], training: TrainingConfig
) -> tuple[DataFrame, DataFrame, FitSummary]:
    """Return listings with predicted prices, unlinked products and the price model's fit summary.

    Only listings that are unlinked, or linked to exactly one priced product (`owner`), are kept.
    """
    erp = clean_tables["erp"].select("product_id", "onsale_web", "price")
    links = clean_tables["link"]
    products = materialize(
        erp.join(links.select("product_id", "id_web"), "product_id", "full")
    )
    owners = products.filter(F.isnotnull("id_web")).groupBy(
        F.col("id_web").alias("sku")
    )
    owners = owners.agg(
        F.count("*").alias("links"), F.max(F.struct(*erp.columns)).alias("owner")
    )
    post_date = F.col("post_date")
    posted_at = F.coalesce(
        to_timestamp_lenient(post_date), to_timestamp_day_first(post_date)
    )
    epoch_seconds = (posted_at - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")
    has_single_owner = (F.col("links") == 1) & F.isnotnull("owner.price")
    listings = materialize(
        titles.with_words(clean_tables["web"])
        .select("sku", "post_title", "words", epoch_seconds.alias("posted"))
        .join(owners, "sku", "left")
        .filter(F.isnull("links") | has_single_owner)
        .withColumn("fold", F.when(has_single_owner, titles.fold("sku", _FOLDS)))
    )
    train_df = listings.filter(
        (F.col("fold") > _DELISTED_FOLD) & (F.col("owner.price") > 0)
    )
    predict, fit_summary = titles.fit_price_model(train_df, "owner.price", training)
    priced_listings = materialize(predict(listings).drop("words", "links"))
    return (
        priced_listings,
        products.filter(F.isnull("id_web")).drop("id_web"),
        fit_summary,
    )


def _generate_candidates(
    listings: DataFrame, unlinked: DataFrame, search: LinkSearchConfig
) -> DataFrame:
    """Generate candidate product-listing pairs for the live catalogue and the backtest."""
    fold = F.col("fold")
    scenarios = {
        "live": listings.withColumn("free", fold.isNull().cast("int")),
        "rehearsal": listings.filter(~fold.eqNullSafe(_DELISTED_FOLD)).withColumn(
            "free", (fold.isNull() | (fold < _DELISTED_FOLD)).cast("int")
        ),
    }
    ranked_listings = rank_rows(
        union_with_label(scenarios, "scene"),
        ["scene", "posted", "sku"],
        running=["free"],
    )
    # `slot` is the running count of unlinked listings; `shelf` is the running count of anchors.
    ranked_listings = materialize(
        ranked_listings.withColumn("shelf", F.col("line_no") - F.col("running_free"))
        .withColumnRenamed("running_free", "slot")
        .drop("line_no")
    )
    anchors = ranked_listings.filter(F.col("free") == 0).select(
        "scene", "owner.product_id", "posted", "slot", "shelf", F.lit(1).alias("anchor")
    )
    held_out = listings.filter(fold <= _DELISTED_FOLD).select("owner.*", "fold")
    backtest_products = union_all([unlinked, held_out])
    products_to_match = union_with_label(
        {"live": unlinked, "rehearsal": backtest_products}, "scene"
    )
    products = union_all([anchors, products_to_match.filter(search.takes_part())])
    predictions = materialize(_predict_slots(products, search.reach))
    unlinked_listings = ranked_listings.filter(F.col("free") == 1).drop("fold")
    pairs = lookup_join(
        predictions, unlinked_listings, ["scene", "slot"], spread_by=["product_id"]
    )
    return pairs.select(
        *(
            "scene",
            "fold",
            "product_id",
            "price",
            "sku",
            "post_title",
            "predicted_price",
        ),
        _build_features().alias("features"),
        F.equal_null("product_id", "owner.product_id").cast("double").alias("label"),
    )


def _predict_slots(products: DataFrame, radius: int) -> DataFrame:
    """Return one row per non-anchor product and candidate slot, with the surrounding anchors."""
    ranked = rank_rows(products, ["scene", "product_id"], running=["anchor"])
    ranked = materialize(ranked.withColumnRenamed("running_anchor", "gap"))
    anchors = ranked.filter(F.isnotnull("anchor"))
    unlinked = ranked.filter(F.isnull("anchor"))
    anchor_position = F.struct("line_no", "posted", "slot", "shelf")
    gap_keys = ["scene", "gap"]
    gap_bounds = anchors.select(*gap_keys, anchor_position.alias("before")).join(
        anchors.select(
            "scene", (F.col("gap") - 1).alias("gap"), anchor_position.alias("after")
        ),
        gap_keys,
        "full",
    )
    line_no = F.col("line_no")
    before = F.col("before")
    after = F.col("after")
    gap_fraction = (line_no - before["line_no"]) / (
        after["line_no"] - before["line_no"]
    )
    slots = {
        "forward": before["slot"] + line_no - before["line_no"],
        "backward": after["slot"] + line_no - after["line_no"] + 1,
        "between": before["slot"]
        + F.ceil(gap_fraction * (after["slot"] - before["slot"])),
    }
    slot_ranges = (
        F.sequence(F.col(name) - radius, F.col(name) + radius) for name in slots
    )
    candidate_slots = F.array_distinct(
        F.flatten(F.array_compact(F.array(*slot_ranges)))
    )
    return (
        lookup_join(
            unlinked.drop("posted", "slot", "shelf"),
            gap_bounds,
            gap_keys,
            spread_by=["product_id"],
        )
        .withColumns({"share": gap_fraction, **slots})
        .withColumn("slot", F.explode(candidate_slots))
    )


def _build_features() -> Column:
    before, after = F.col("before"), F.col("after")
    follows_anchor = F.col("shelf") == before["shelf"]
    precedes_anchor = F.col("shelf") == after["shelf"] - 1
    is_forward = F.col("slot") == F.col("forward")
    is_backward = F.col("slot") == F.col("backward")
    time_fraction = F.try_divide(
        F.col("posted") - before["posted"], after["posted"] - before["posted"]
    )
    is_interpolated = F.col("slot") == F.col("between")
    flags = (
        follows_anchor,
        precedes_anchor,
        follows_anchor & is_forward,
        precedes_anchor & is_backward,
        is_forward & is_backward,
        is_interpolated,
    )
    residuals = time_fraction - F.col("share"), F.log(F.abs("price")) - F.log(
        "predicted_price"
    )
    return F.array(
        *(flag.eqNullSafe(True).cast("double") for flag in flags),
        *(F.least(F.abs(residual), F.lit(1.0)) for residual in residuals),
    )


def _with_confidence(
    candidates: DataFrame, training: TrainingConfig
) -> tuple[DataFrame, FitSummary]:
    """Add the match probability as `confidence`; 0 unless the training set has both classes."""
    vectorized = candidates.withColumn("features", array_to_vector(F.col("features")))
    train_df = vectorized.filter(F.col("fold").isin(_TRAIN_FOLD, _DELISTED_FOLD))
    num_rows, positive_rate = train_df.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0, 1):
        return candidates.withColumn("confidence", F.lit(0.0)), FitSummary()
    model, fit_summary = training.fit(
        LogisticRegression(regParam=0.1 / num_rows, standardization=False), train_df
    )
    confidence = vector_to_array(F.col("probability"))[1].alias("confidence")
    return (
        model.transform(vectorized).select(
            *candidates.drop("features").columns, confidence
        ),
        fit_summary,
    )


def _match_one_to_one(candidates: DataFrame) -> DataFrame:
    """Greedily match products to listings one-to-one by confidence.

    In each pass, every product selects its best candidate and every selected listing keeps its best
    product. Unmatched products retry with the remaining listings. They lose a candidate in every
    pass, so the number of passes is bounded by the number of candidates per product.
    """
    product_keys = ["scene", "product_id"]
    listing_keys = ["scene", "sku"]
    top_candidates = dedup_priority(
        candidates, product_keys, [F.desc("confidence"), "sku"]
    )
    matched = materialize(
        dedup_priority(
            top_candidates, listing_keys, [F.desc("confidence"), "product_id"]
        )
    )
    unmatched = candidates.join(matched, product_keys, "left_anti")
    remaining = materialize(
        lookup_join(
            unmatched,
            matched.select(*listing_keys),
            listing_keys,
            "left_anti",
            spread_by=product_keys,
        )
    )
    return (
        matched
        if remaining.isEmpty()
        else matched.unionByName(_match_one_to_one(remaining))
    )
