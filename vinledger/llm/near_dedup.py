"""Clusters exact and near-duplicate documents.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. An LSH forest generates candidate pairs, and each connected component of those pairs is a family.
   Where a prefix bucket is too dense to pair all its documents, prefix filtering on their rarest
   shingles connects every similar pair, regardless of what sorts between them.
3. Each text is shuffled to its family once, where edges are verified on the full shingle sets.
4. A large family is verified in blocks, with its most central document replicated to each. Documents
   connected to that centre are resolved, so a dense cluster costs one comparison per document. An
   unresolved document is replicated to the blocks with which it shares a prefix in some tree, so
   its edges are not lost to blocking or to the prefix depth of a dense region.

Only the cross-block comparisons can be quadratic: when many documents are similar to each other
but fall below the threshold.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.batches import rows
from vinledger.llm.lsh_forest import (
    LshForestConfig,
    candidate_pairs,
    find_dense_prefix_documents,
    compute_signatures,
)
from vinledger.llm.rare_shingles import find_connecting_pairs
from vinledger.llm.word_shingles import SimilarityConfig, ShingleSetIndex
from vinledger.llm.workspace import workspace
from vinledger.operators.components import connected_components
from vinledger.runtime import Materialize, materialize

# Families are split into blocks of about _BLOCK_DOCUMENTS documents, up to _FAMILY_TASKS blocks.
# More are added only to keep a block's shingles within a task's memory (_BLOCK_SHINGLES).
_BLOCK_DOCUMENTS = 128
_FAMILY_TASKS = 32
_BLOCK_SHINGLES = 1_000_000
_BLOCK_KEY = ["family", "block"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    The component id is the lowest id in the connected component, and that document is kept. A text
    that is null or has no words matches nothing. Neither does a row with a null id: it is kept, with
    a null component. Rows that share an id count as one document, with the edges of all its texts.
    """
    with workspace(docs.sparkSession) as store:
        signatures = store(compute_signatures(docs, similarity, forest))
        eligible = signatures.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        min_doc = F.min(F.struct("doc_id", "n_shingles", "labels", "sketch")).alias(
            "lowest"
        )
        unique_docs = store(
            eligible.groupBy("set_key").agg(min_doc).select("set_key", "lowest.*")
        )
        set_roots = unique_docs.select("set_key", F.col("doc_id").alias("root"))
        exact_edges = eligible.join(set_roots, "set_key").select("doc_id", "root")

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        dense_docs = store(find_dense_prefix_documents(unique_docs, forest, store))
        dense_texts = texts.join(dense_docs, "doc_id", "left_semi")
        dense_pairs = find_connecting_pairs(dense_texts, similarity, store).withColumn(
            "margin", F.lit(0)
        )
        candidates = store(
            candidate_pairs(unique_docs, similarity, forest).unionByName(dense_pairs)
        )
        members = store(
            _assign_blocks(candidates, unique_docs, store).join(texts, "doc_id")
        )
        block_clusters = store(_cluster_within_blocks(members, similarity))
        edges = exact_edges.union(block_clusters.select("doc_id", "root"))
        if not block_clusters.filter("left_over").isEmpty():
            split_members = members.filter(F.col("blocks") > 1).join(
                block_clusters, "doc_id"
            )
            edges = edges.union(
                _find_cross_block_edges(store(split_members), similarity, forest, store)
            )

        components = connected_components(store(edges), "doc_id", "root")
        grouped = signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
        return materialize(grouped)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, deduplicated by id and text."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity, forest)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("doc")
    )
    retained_docs = keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
    return retained_docs.dropDuplicates(["doc_id", "text_key"]).select("doc.*")


def _assign_blocks(
    candidates: DataFrame, unique_docs: DataFrame, store: Materialize
) -> DataFrame:
    """Assign each candidate a `family` and `block`, with the family's `blocks` count and `centre`."""
    endpoints = candidates.select(
        F.explode(F.array("one", "other")).alias("doc_id"), "margin"
    )
    families = connected_components(candidates, "one", "other").toDF("doc_id", "family")
    members = store(
        endpoints.groupBy("doc_id")
        .agg(F.sum("margin").alias("closeness"))
        .join(families, "doc_id", "left")
        .withColumn("family", F.coalesce("family", "doc_id"))
        .join(unique_docs.select("doc_id", "n_shingles", "labels"), "doc_id")
    )
    parallelism = F.least(F.count("*") / _BLOCK_DOCUMENTS, F.lit(_FAMILY_TASKS))
    layouts = members.groupBy("family").agg(
        F.ceil(F.greatest(parallelism, F.sum("n_shingles") / _BLOCK_SHINGLES)).alias(
            "blocks"
        ),
        F.max(F.struct("closeness", "doc_id"))["doc_id"].alias("centre"),
    )
    with_layout = members.join(store(layouts), "family").drop("closeness", "n_shingles")
    return with_layout.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _cluster_within_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find each member's `root` within its block; `left_over` flags it for cross-block matching."""

    def cluster_block(block: Iterator[dict]) -> Iterator[dict]:
        docs = list({(doc["doc_id"], doc["text"]): doc for doc in block}.values())
        centre = docs[0]["centre"]
        is_split = docs[0]["blocks"] > 1
        shingle_sets = [similarity.shingles(doc["text"]) for doc in docs]
        index = ShingleSetIndex(shingle_sets, similarity.min_percent)
        ids = np.array([doc["doc_id"] for doc in docs])
        roots = ids.copy()
        for i, shingles in enumerate(shingle_sets):
            # Edges from the centre's cluster to another document are found when that one is queried.
            if ids[i] == centre or roots[i] != centre:
                matched_roots = roots[index.alike(shingles)]
                roots[np.isin(roots, matched_roots)] = (
                    centre if centre in matched_roots else matched_roots.min()
                )
        for doc_id, root in dict(zip(ids.tolist(), roots.tolist())).items():
            if doc_id != centre or docs[0]["at_home"]:
                yield {
                    "doc_id": doc_id,
                    "root": root,
                    "left_over": is_split and root != centre,
                }

    is_centre = F.col("doc_id") == F.col("centre")
    own_block = F.col("home")
    target_blocks = F.when(
        is_centre, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(own_block))
    replicated = members.withColumnRenamed("block", "home").withColumn(
        "block", F.explode(target_blocks)
    )
    replicated = replicated.withColumns(
        {"at_home": F.col("block") == own_block, "later": ~is_centre}
    )
    return _map_blocks(
        replicated.drop("labels"),
        cluster_block,
        "doc_id long, root long, left_over boolean",
    )


def _find_cross_block_edges(
    members: DataFrame,
    similarity: SimilarityConfig,
    forest: LshForestConfig,
    store: Materialize,
) -> DataFrame:
    """Return the edges from unresolved (`left_over`) documents to the roots of other blocks."""

    def probe_block(block: Iterator[dict]) -> Iterator[dict]:
        for is_probe, docs in groupby(block, itemgetter("later")):
            if not is_probe:
                root_by_text = {doc["text"]: doc["root"] for doc in docs}
                index = ShingleSetIndex(
                    list(map(similarity.shingles, root_by_text)), similarity.min_percent
                )
                roots = np.array(list(root_by_text.values()))
                continue
            for doc in docs:
                for root in set(
                    roots[index.alike(similarity.shingles(doc["text"]))].tolist()
                ):
                    yield {"doc_id": doc["root"], "root": root}

    prefix = F.explode(forest.prefixes(F.col("labels"), forest.min_depth))
    entries = members.withColumn("prefix", prefix)
    prefix_blocks = store(
        entries.groupBy("family", "prefix").agg(F.collect_set("block").alias("homes"))
    )
    candidate_blocks = (
        entries.filter("left_over")
        .join(prefix_blocks, ["family", "prefix"])
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_set("homes")).alias("route"))
    )
    target_block = F.explode(F.array_except("route", F.array("block"))).alias("block")
    probe_side = members.join(candidate_blocks, "doc_id").select(
        "family", target_block, "root", "text", F.lit(True)
    )
    build_side = members.select(
        *_BLOCK_KEY, "root", "text", F.lit(False).alias("later")
    )
    return _map_blocks(
        build_side.union(probe_side), probe_block, "doc_id long, root long"
    ).distinct()


def _map_blocks(
    docs: DataFrame, block_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each block's rows through `block_fn`, with rows flagged `later` sorted last."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(rows(batches), itemgetter(*_BLOCK_KEY))
        results = (result for _, block in blocks for result in block_fn(block))
        return map(pa.RecordBatch.from_pylist, batched(results, 10_000))

    sorted_docs = docs.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "later"
    )
    return sorted_docs.mapInArrow(process_partition, schema)
