"""Test winnowing against a brute-force reference and verify its match detection guarantee."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from vinledger.llm.winnowing import (
    Winnower,
    WinnowingConfig,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)


def _brute_force_fingerprint(text, config):
    """Compute a reference fingerprint, hashing n-grams separately to also verify the rolling hash."""
    ngram_size = config.gram_chars
    winnower = Winnower(config)
    ngrams = (
        [text[n : n + ngram_size] for n in range(max(len(text) - ngram_size + 1, 1))]
        if text
        else []
    )
    hashes = {ngram: int(winnower.gram_hashes(ngram)[0]) for ngram in set(ngrams)}
    candidates = [(hashes[ngram], -position) for position, ngram in enumerate(ngrams)]
    window_starts = (
        range(max(len(candidates) - config.window + 1, 1)) if candidates else ()
    )
    window_minima = dict.fromkeys(
        min(candidates[start : start + config.window]) for start in window_starts
    )
    return [(hash_value, -position) for hash_value, position in window_minima]


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(2, 5), WinnowingConfig(1, 1)]
)
def test_selects_rightmost_minimum_hash_per_window(spark, odd_docs, winnowing):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab\N{WINE GLASS}", k=n)) for n in (*range(60), 33_000)
    ]
    docs = odd_docs.select("text").union(
        corpus.documents(spark, enumerate(texts)).select("text")
    )
    for text, actual in docs.select(
        "text", fingerprint(F.col("text"), winnowing)
    ).collect():
        assert list(map(tuple, actual)) == _brute_force_fingerprint(text, winnowing)


def test_detects_every_shared_passage_at_guarantee_threshold(spark):
    passages = [corpus.generate_text(n)[:35] for n in range(100)]
    padded_texts = [
        f"{'#' * n}{passage}{corpus.generate_text(-n).upper()}"
        for n, passage in enumerate(passages)
    ]
    docs = corpus.documents(spark, enumerate([*passages, *padded_texts]))
    rows_by_id = corpus.collect_by_id(fingerprint_documents(docs))
    for n in range(100):
        ((hash_value, position),) = rows_by_id[n].fingerprint
        assert (hash_value, position + n) in rows_by_id[100 + n].fingerprint


def test_similarity_reflects_text_overlap(spark, odd_docs, no_docs):
    text = corpus.generate_text(1, 900)
    other_text = corpus.generate_text(2, 900)
    pairs = [
        (text, text),
        (text, text[:2500] + other_text[2500:]),
        (text, other_text),
        ("", None),
        ("", "a"),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = pairs_df.select(
        fingerprint_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    ).collect()
    assert [row[0] for row in actual] == [1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0]
    assert len(fingerprint_documents(odd_docs).collect()) == 11
    assert fingerprint_documents(no_docs).collect() == []
