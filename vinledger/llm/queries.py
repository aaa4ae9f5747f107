"""Runs the training-data operators with production settings on a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.llm import (
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    url_filter,
)
from vinledger.llm.spans import SpanPattern
from vinledger.llm.tokens import Vocabulary
from vinledger.llm.url_filter import ALLOW, BLOCK, UrlRule
from vinledger.operators.ordering import rank_rows
from vinledger.queries.inputs import table

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.near_duplicate_groups(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    return packing_manifest(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and if it is kept."""
    assessed = quality_rules.assess_quality(table(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return assessed.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule if any."""
    return url_filter.classify_urls(table(spark, data_dir, "pages"), URL_RULES).drop(
        "url"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, training on the 80% that are not `held_out`."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, source_weights(docs))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and of terms that could disclose it."""
    sanitized = personal_data.sanitize(table(spark, data_dir, "documents"))
    return _span_report(sanitized, personal_data.PII_PATTERNS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of known secret patterns and random-looking tokens."""
    docs = table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    return _span_report(
        secret_scan.scan_secrets(docs, model), secret_scan.KNOWN_SECRET_PATTERNS
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    ranked = rank_rows(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("line_no") - 1) % len(SOURCE_WEIGHTS)]
    return ranked.select("source", weight.alias("weight"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the rows of `packing.pack_documents`, with a checksum in place of the token ids."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir, by_word=True)
    chunks = packing.pack_documents(docs, vocabulary)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _span_report(annotated: DataFrame, patterns: Sequence[SpanPattern]) -> DataFrame:
    """Return counts and a digest of the patterns' spans, and list all spans without their text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    kinds = [pattern.kind for pattern in patterns]
    return annotated.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
