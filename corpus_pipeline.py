"""Turn raw documents into packed training sequences in five stages, materializing each one.

Every stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input schema, including extra columns, and all return an empty DataFrame for empty
input. Texts are never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.llm import line_dedup, mixing, near_dedup, quality_rules, queries
from vinledger.llm.workspace import workspace
from vinledger.queries.inputs import table
from vinledger.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and blank texts. Duplicates are kept."""
    return quality_rules.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each group of near-duplicate lines and recompute `n_chars`.

    A document is dropped if all its words are removed. Null and blank texts pass through unchanged,
    and rows with the same id and text keep the same lines.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate rows by id and text.

    Rows with a null id or no words belong to no group and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the target source weights.

    Null is treated as a separate source. Upsampled copies keep their id, and duplicate input rows
    are sampled individually.
    """
    return mixing.mix_documents(docs, queries.source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, duplicates included, into 2,048-token sequences. Null text is one EOS token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results to Parquet."""
    docs = table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
