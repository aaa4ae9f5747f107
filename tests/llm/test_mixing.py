"""Test source mixing: targets against a Python reference, source balance and unbiased sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import mixing, queries


def _expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(weights.pop(source) * scale, 3 * sizes[source])
    return targets


def _assert_balanced(plan, records, doc_count_tolerance):
    sizes = Counter()
    doc_counts = Counter()
    sampled_words = Counter()
    sampled_docs = Counter()
    for doc_id, text, _, source in records:
        row = plan[doc_id]
        assert row.size == len(corpus.words(text)) and 0 <= row.copies <= 3
        sizes[source] += row.size
        doc_counts[source] += 1
        sampled_words[source] += row.size * row.copies
        sampled_docs[source] += row.copies
    for source, target in _expected_targets(sizes).items():
        source_rows = [row for row in plan.values() if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert (
            abs(sampled_words[source] - target)
            <= max(row.size for row in source_rows) / 2
        )
        expected = doc_counts[source] * target / (sizes[source] or 1)
        assert abs(sampled_docs[source] - expected) <= doc_count_tolerance


def test_balances_sample_corpus(spark, data_dir):
    plan = corpus.collect_by_id(queries.source_mix(spark, data_dir))
    _assert_balanced(
        plan, [list(doc.values())[:4] for doc in corpus.supplied(data_dir)], 2
    )
    assert all(row.taken == row.size * row.copies for row in plan.values())


def test_multilevel_sampling_of_skewed_source_is_balanced_and_deterministic(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = [
        *["hot"] * 600,
        *["Z", "é", "\N{WINE GLASS}", "\uffee", None] * 60,
        "tiny",
    ]
    texts = ("w " * int(rng.lognormvariate(3, 1)) for _ in sources)
    records = [
        (n, text, None, source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    records += [(-1, None, None, "wordless"), (-2, "", None, "hot")]
    docs = corpus.documents(spark, records)
    weights = queries.source_weights(docs)
    plan = mixing.plan_mix(docs, weights, block_documents=16)
    _assert_balanced(corpus.collect_by_id(plan), records, 2)
    assert rows(
        mixing.plan_mix(docs.repartition(5), weights, block_documents=16)
    ) == rows(plan)


def test_duplicate_rows_are_sampled_individually(spark):
    docs = corpus.documents(
        spark, [*[(None, "w", None, "a")] * 90, *[(1, "w", None, "b")] * 90]
    )
    mixed_df = mixing.mix_documents(
        docs, queries.source_weights(docs), block_documents=16
    )
    assert rows(mixed_df.groupBy("source").count()) == [("a", 60), ("b", 120)]


def test_upsamples_whole_documents_and_drops_unweighted_sources(spark, odd_docs):
    weights = spark.createDataFrame(
        [("web", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mixing.mix_documents(odd_docs, weights, budget=10)
    assert rows(mixed_df) == rows(odd_docs.filter("source = 'web'")) * 3


@pytest.mark.parametrize(
    "sizes", [[90, 40, 33, 20, 9, 9, 4, 0], [7] * 8, [50, *[3] * 7]]
)
def test_cube_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probs = np.array(sizes, float), np.array(
        [0.3, 0.5, 0.9, 0.1, 1, 0.4, 0.6, 0.2]
    )
    rng = np.random.default_rng(0)
    samples = np.array(
        [mixing.run_cube_flight_phase(probs, sizes, rng) for _ in range(3000)]
    )
    assert samples.sum(axis=1) == pytest.approx(probs.sum())
    assert samples @ sizes == pytest.approx(probs @ sizes)
    assert ((samples % 1 != 0).sum(axis=1) <= 2).all() and (
        np.abs(samples - 0.5) <= 0.5
    ).all()
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.03)
