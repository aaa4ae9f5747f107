"""Link table maintenance: repair typos and find duplicate listings, shifted links, shared SKUs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinledger.functions.scores import line_revenue
from vinledger.functions.text import plain_key, title_words
from vinledger.operators import near_keys
from vinledger.operators.components import connected_components
from vinledger.operators.dedup import dedup_priority
from vinledger.operators.joins import lookup_join, with_group_totals
from vinledger.operators.linking import find_orphan_keys
from vinledger.operators.ordering import rank_rows
from vinledger.operators.rows import is_non_negative, union_all, union_with_label
from vinledger.operators.tally import MetricCollector
from vinledger.plans import catalog
from vinledger.plans.presets import RANKED
from vinledger.runtime import Tables, run_in_parallel, materialize
from vinledger.schemas import MONTH_COL, ROW_NO_COL
from vinledger.sources import files
from vinledger.sources.exports import (
    SourcePaths,
    read_sources,
    add_missing_optional_columns,
)
from vinledger.sources.json_files import write_metrics
from vinledger.sources.publishing import publish
from vinledger.sources.tables import TableStore

KEPT, REPAIRED = "kept", "repaired"


def suggest_repairs(links: DataFrame, web: DataFrame) -> DataFrame:
    """Match each orphaned `id_web` to all SKUs that differ only in formatting or by one edit."""
    skus = materialize(web.select("sku"))
    orphan_keys = find_orphan_keys(
        links, skus.withColumnRenamed("sku", "id_web"), ["id_web"]
    )
    orphans = materialize(orphan_keys.withColumnRenamed("child_rows", "link_rows"))
    normalized_id = plain_key(F.col("id_web"))
    no_format_match = (normalized_id != plain_key(F.col("sku"))) | (normalized_id == "")
    matches = {
        "format": near_keys.match_reformatted(orphans, "id_web", skus, "sku"),
        "typo": near_keys.match_one_edit(orphans, "id_web", skus, "sku").filter(
            no_format_match
        ),
    }
    pairs = materialize(union_with_label(matches, "match_kind"))
    suggestions = with_group_totals(
        pairs, ["id_web"], [F.count("*").alias("candidates")], ["sku"]
    )
    return suggestions.select("id_web", "sku", "match_kind", "link_rows", "candidates")


def repair_links(clean: Tables) -> DataFrame:
    """Return each link's `action`, `new_id_web` and, if it is repaired, `recovered_revenue`.

    A link with an unknown product is 'no_product'. A link with an unknown SKU is 'repaired' if it
    has exactly one candidate, 'ambiguous' if it has several and 'no_listing' if it has none.
    Candidates are its format matches, falling back to typo matches that no 'kept' link references.
    """
    status = materialize(catalog.link_status(catalog.link_sources(clean)))
    no_product = F.col("missing_in_erp")
    no_sku = F.col("missing_in_web")
    broken_links = status.filter(~no_product & no_sku)
    linked_skus = (
        status.filter(~no_product & ~no_sku)
        .select(F.col("id_web").alias("sku"))
        .distinct()
    )
    listings = clean["web"].select("sku", "total_sales")
    listings = listings.join(
        linked_skus.withColumn("taken", F.lit(True)), "sku", "left"
    )
    pairs = lookup_join(
        suggest_repairs(broken_links, listings), listings, ["sku"], spread_by=["id_web"]
    )
    candidates_by_kind = (
        pairs.filter((F.col("match_kind") == "format") | F.isnull("taken"))
        .groupBy("id_web", (F.col("match_kind") == "typo").alias("is_typo"))
        .agg(
            F.count("*").alias("choices"),
            F.min(F.struct("sku", "total_sales")).alias("choice"),
        )
    )
    candidates = dedup_priority(candidates_by_kind, ["id_web"], ["is_typo"]).select(
        "*", "choice.*"
    )
    priced = broken_links.join(clean["erp"].select("product_id", "price"), "product_id")
    with_candidates = lookup_join(
        priced, candidates, ["id_web"], "left", spread_by=["product_id"]
    )

    is_repairable = F.col("choices") == 1
    action = (
        F.when(no_product, "no_product")
        .when(~no_sku, KEPT)
        .when(is_repairable, REPAIRED)
        .when(F.col("choices") > 1, "ambiguous")
        .otherwise("no_listing")
    )
    revenue = line_revenue(F.col("price"), F.col("total_sales"))
    recovered_revenue = F.when(
        is_repairable & is_non_negative(catalog.REVENUE_FACTORS), revenue
    )
    return union_all([status.filter(no_product | ~no_sku), with_candidates]).select(
        "product_id",
        F.col("id_web").alias("old_id_web"),
        action.alias("action"),
        F.when(action == KEPT, F.col("id_web"))
        .when(is_repairable, F.col("sku"))
        .alias("new_id_web"),
        recovered_revenue.alias("recovered_revenue"),
    )


def run_repair(spark: SparkSession, sources: SourcePaths, output_dir: str) -> DataFrame:
    """Run `repair_links`, publish the outputs under `exports/` and return the per-link actions.

    Publishes the corrected `links` table, which any job accepts as its link source, the unresolved
    links in `set_aside`, and a `summary` of valid link counts and revenue before and after repair.
    """
    clean = catalog.materialize_clean_sources(
        add_missing_optional_columns(read_sources(spark, sources)), RANKED
    )
    actions = materialize(repair_links(clean))
    is_resolved = F.isnotnull("new_id_web")
    tables = {
        "links": actions.filter(is_resolved).select(
            "product_id", F.col("new_id_web").alias("id_web")
        ),
        "set_aside": actions.filter(~is_resolved).select(
            "product_id", "old_id_web", "action"
        ),
    }
    collector = MetricCollector()
    priced = catalog.with_revenue(catalog.link_sources(clean).joined(), RANKED)
    revenue_before = collector.total(priced, F.sum("revenue"))
    summary = collector.select(
        collector.count(actions, F.col("action") == KEPT).alias("valid_links_before"),
        collector.count(actions, is_resolved).alias("valid_links_after"),
        revenue_before.alias("revenue_before"),
        (revenue_before + collector.total(actions, F.sum("recovered_revenue"))).alias(
            "revenue_after"
        ),
    )
    with publish(spark, output_dir) as export_dir:
        run_in_parallel(
            spark,
            partial(TableStore(spark, export_dir).save, tables),
            partial(write_metrics, summary, files.join(export_dir, "summary")),
        )
    return actions


def duplicate_listings(web: DataFrame) -> DataFrame:
    """Find SKUs whose titles contain the same set of words, with totals for each duplicate group.

    Titles are grouped by the SHA-256 digest of their words to avoid shuffling long strings.
    `group_sales` is null if the sum overflows a 64-bit integer.
    """
    title_hash = F.unhex(
        F.sha2(F.array_join(title_words(F.col("post_title")), " "), 256)
    )
    listings = materialize(
        web.select("sku", "total_sales", title_hash.alias("wording"))
    )
    titled_listings = listings.filter(
        F.col("wording") != F.unhex(F.sha2(F.lit(""), 256))
    )
    group_aggs = [
        F.min("sku").alias("group_sku"),
        F.count("*").alias("listings"),
        F.try_sum("total_sales").alias("group_sales"),
    ]
    grouped = with_group_totals(
        titled_listings, ["wording"], group_aggs, spread_by=["sku"]
    )
    return grouped.filter(F.col("listings") > 1).drop("wording", "total_sales")


def find_shifted_links(links: DataFrame) -> DataFrame:
    """Find runs of consecutive monthly links where each product has an adjacent row's previous SKU.

    This happens when a column is pasted off by one row; `previous_id_web` is then the correct SKU.
    `offset` is -1 if the SKUs came from the row above and 1 if from the row below. A run is
    identified by its first row number, `run_row_no`, and needs at least two links, since a single
    match may be a coincidence.
    """
    product_window = Window.partitionBy("product_id").orderBy(MONTH_COL)
    with_previous = links.withColumn(
        "previous_id_web", F.lag("id_web").over(product_window)
    )
    ranked = rank_rows(with_previous, [MONTH_COL, ROW_NO_COL]).withColumnRenamed(
        "line_no", "line"
    )
    previous_skus = ranked.select(MONTH_COL, "line", "previous_id_web").toDF(
        MONTH_COL, "neighbour", "id_web"
    )
    adjacent_matches = (
        ranked.filter(F.col("id_web") != F.col("previous_id_web"))
        .withColumn("offset", F.explode(F.lit([-1, 1])))
        .withColumn("neighbour", F.col("line") + F.col("offset"))
        .join(previous_skus, previous_skus.columns)
    )
    shifted = dedup_priority(adjacent_matches, ["line"], ["offset"])
    # Gaps and islands: the line number minus the rank among shifted links is constant within a run.
    run_key = F.col("line") - F.col("line_no")
    runs = materialize(
        rank_rows(shifted, ["offset", "line"]).withColumn("run", run_key)
    )
    run_aggs = [F.min(ROW_NO_COL).alias("run_row_no"), F.count("*").alias("run_links")]
    with_run_stats = with_group_totals(
        runs, [MONTH_COL, "offset", "run"], run_aggs, spread_by=["line"]
    )
    shift_columns = "previous_id_web", "offset", "run_row_no", "run_links"
    return with_run_stats.filter(F.col("run_links") > 1).select(
        *links.columns, *shift_columns
    )


def find_identity_groups(links: DataFrame) -> DataFrame:
    """Group products into connected components, linked transitively by shared SKUs.

    Each SKU becomes an edge from each of its products to its lowest product ID, so the edge count
    grows linearly rather than quadratically with the number of products per SKU.
    """
    pairs = materialize(links.select("product_id", "id_web").distinct())
    min_product_id = F.min("product_id").alias("anchor")
    with_anchor = with_group_totals(pairs, ["id_web"], [min_product_id], ["product_id"])
    edges = materialize(with_anchor.drop("id_web"))
    components = connected_components(edges, "product_id", "anchor")
    # Attribute each SKU to its lowest product ID so it is counted only once.
    sku_count = F.count_if(F.col("product_id") == F.col("anchor")).alias("own_skus")
    members = materialize(
        edges.groupBy("product_id")
        .agg(sku_count)
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .select(
            "product_id",
            F.coalesce("component", "product_id").alias("group_id"),
            "own_skus",
        )
    )
    group_aggs = [
        F.count("*").alias("group_products"),
        F.sum("own_skus").alias("group_skus"),
    ]
    return with_group_totals(members, ["group_id"], group_aggs, ["product_id"]).drop(
        "own_skus"
    )
