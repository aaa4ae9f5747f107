"""Generates near-duplicate candidates by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Under a global shingle ordering, two sets that share k shingles share one that is not among the last
k - 1 of either. Rare shingles sort first, so boilerplate common to many documents connects only
those that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.batches import parts
from vinledger.llm.word_shingles import SimilarityConfig
from vinledger.runtime import Materialize


def find_connecting_pairs(
    texts: DataFrame, similarity: SimilarityConfig, store: Materialize
) -> DataFrame:
    """Return (`one`, `other`) pairs that put any two similar texts in one connected component.

    For each of its rarest shingles, a document is paired only with the lowest-id document containing
    that shingle, so the number of pairs grows linearly with the size of a dense cluster.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for sub_batch in parts(batch):
                shingle_sets = [
                    similarity.shingles(text).view(np.int64)
                    for text in sub_batch["text"].to_pylist()
                ]
                shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
                yield pa.record_batch(
                    {"doc_id": sub_batch["doc_id"], "shingles": shingles}
                )

    shingle_sets = texts.mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )
    min_overlap = F.ceil(F.size("shingles").cast("long") * similarity.min_percent / 100)
    shingle_sets = store(
        shingle_sets.withColumns(
            {"set_no": F.monotonically_increasing_id(), "needed": min_overlap}
        )
    )
    keys = ["set_no", "doc_id", "needed"]
    postings = shingle_sets.select(*keys, F.explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    # A shingle unique to one document sorts first and produces no pairs, so it can be dropped.
    shared_shingles = postings.join(
        store(doc_freqs.filter(F.col("holders") > 1)), "shingle"
    )
    min_ids_by_freq = F.sort_array(F.collect_list(F.struct("holders", "first")))[
        "first"
    ]
    ranked = shared_shingles.groupBy(*keys).agg(min_ids_by_freq.alias("firsts"))
    prefix_length = F.greatest(F.size("firsts") - F.col("needed") + 1, F.lit(0)).cast(
        "int"
    )
    candidate_id = F.explode(
        F.array_distinct(F.slice("firsts", 1, prefix_length))
    ).alias("one")
    return ranked.select(candidate_id, F.col("doc_id").alias("other")).filter(
        F.col("one") != F.col("other")
    )
