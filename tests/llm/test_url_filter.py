"""Test URL rules against a Python reference and models on held-out data. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import queries
from vinledger.llm.url_filter import MarkovModel, fit_url_model, classify_urls


def _expected_rule_match(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def _assert_url_verdicts(actual, urls):
    assert len(actual) == len(urls)
    for row in actual:
        host, path, rule, verdict = _expected_rule_match(urls[row.page_id])
        fallback_verdict = (
            "block" if row.block_probability > 0.5 or not host else "allow"
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule,
            verdict or fallback_verdict,
        )


def test_verdicts_match_reference_on_sample_pages(spark, data_dir):
    urls = {page["page_id"]: page["url"] for page in corpus.supplied(data_dir, "pages")}
    actual = queries.url_verdicts(spark, data_dir).collect()
    _assert_url_verdicts(actual, urls)
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://xorg/",
        ),
        *(
            "HTTP://WWW.Example.ORG/en/12?a=/#b",
            "http://É.org/ES/",
            "http://a.com?/de/",
        ),
        *("http://a.com:80/de/", "x?u=ftp://b.com/fr/\n://c"),
        "http://example.org/es/" + "é" * 99_999,
    ]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    pages = corpus.with_conflicting_columns(pages).withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    _assert_url_verdicts(classify_urls(pages, queries.URL_RULES).collect(), urls)


def test_probability_is_neutral_when_training_data_has_one_class(spark):
    records = [
        (None, "http://a.net/"),
        (1, "http://a.com/de/"),
        (1, "http://a.com/de/"),
    ]
    pages = spark.createDataFrame(records, "page_id long, url string")
    actual = rows(
        classify_urls(pages, queries.URL_RULES),
        "page_id",
        "verdict",
        "block_probability",
    )
    assert actual == [(None, "allow", 0.5), (1, "block", 0.5), (1, "block", 0.5)]
    assert classify_urls(pages.limit(0), []).collect() == []


@pytest.mark.parametrize("max_grams", [1_000_000, 2000])
def test_classifies_unseen_urls_with_calibrated_probabilities(spark, max_grams):
    rng = random.Random(0)
    topics = {
        "allow": ["wine", "news", "docs", "blog"],
        "block": ["pills", "bet", "xx", "win"],
    }

    def generate_samples(count):
        for _ in range(count):
            true_label, flipped_label = rng.sample(list(topics), 2)
            host = "-".join(rng.choices(topics[true_label], k=2))
            noisy_label = flipped_label if rng.random() < 0.1 else true_label
            yield f"http://{host}.example/{rng.getrandbits(20):x}", noisy_label, true_label

    columns = ["url", "verdict", "kind"]
    train_df, test_df = (
        spark.createDataFrame([*generate_samples(n)], columns) for n in (4000, 400)
    )
    model = fit_url_model(train_df, max_grams=max_grams)
    predictions = test_df.select(
        "kind", model.probability(model.score(F.col("url")))
    ).collect()
    confidence = np.array(
        [
            prob if true_label == "block" else 1 - prob
            for true_label, prob in predictions
        ]
    )
    assert (confidence > 0.5).mean() >= 0.9
    # With 10% label noise, a higher mean would indicate an overconfident model.
    assert 0.65 <= confidence.mean() <= 0.93


def test_smoothed_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    ngram_counts = {b"\x01a": 5, b"\x01b": 2, b"\x01ab": 2, b"\x01aa": 3}
    model = MarkovModel(
        np.array([*map(int.from_bytes, ngram_counts)]),
        np.array([*ngram_counts.values()]),
    )
    next_bytes = np.arange(256)
    for context in b"\x01a", b"\x01z":
        ngrams_by_order = [
            1 << 8 | next_bytes,
            int.from_bytes(context) << 8 | next_bytes,
        ]
        assert np.exp(model.log_likelihoods(ngrams_by_order)).sum() == pytest.approx(1)
