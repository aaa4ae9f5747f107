"""Test near-duplicate detection against a brute-force comparison of all pairs."""

import random

import numpy as np

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import near_dedup, queries
from vinledger.llm.lsh_forest import LshForestConfig, find_neighbours
from vinledger.llm.word_shingles import ShingleSetIndex


def _shingles(text):
    words = corpus.words((text or "").encode().lower().decode())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _expected_groups(records):
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in records}
    roots = corpus.brute_force_components(shingle_sets, 75)
    return sorted(
        (n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()
    )


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    records = [(doc["doc_id"], doc["text"]) for doc in corpus.supplied(data_dir)]
    assert rows(queries.near_duplicates(spark, data_dir)) == _expected_groups(records)


def test_clusters_chains_and_threshold_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_DOCUMENTS", 20)
    rng = random.Random(1)
    original = corpus.generate_text(1, 80)
    chain_words = corpus.generate_text(2, 900).split()
    threshold_words = corpus.generate_text(3, 104).split()
    texts = [
        *(
            corpus.mutate_text(original, rng, rng.uniform(0.02, 0.1))
            for _ in range(400)
        ),
        *(" ".join(chain_words[n : n + 60]) for n in range(0, 800, 7)),
        *(
            f"{corpus.generate_text(4, 40)} {corpus.generate_text(100 + n // 2, 25 + n % 2)}"
            for n in range(200)
        ),
        *[corpus.generate_text(5)] * 300,
        *(
            corpus.generate_text(5).upper().replace(" ", "\n"),
            " ".join(threshold_words),
            " ".join(threshold_words[:79]),
        ),
        *(
            " ".join(threshold_words[-78:]),
            "two words",
            "Two\twords",
            "two wordÉ",
            "two wordé",
        ),
        *(
            corpus.generate_text(6, 30_000),
            corpus.generate_text(6, 29_000),
            *corpus.EDGE_CASE_TEXTS * 2,
        ),
    ]
    records = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    groups_df = near_dedup.near_duplicate_groups(corpus.documents(spark, records))
    assert rows(groups_df) == _expected_groups(records)


def test_finds_threshold_pairs_among_many_documents_sharing_a_passage(spark):
    cluster_size, texts = 4000, []
    for cluster_id in range(3):
        passage = corpus.generate_text(cluster_id, 64)
        # The first and last texts in each cluster share 60 of their 80 distinct shingles.
        for n_unique_words in (10, *[45] * (cluster_size - 2), 10):
            texts.append(
                f"{passage} {corpus.generate_text(10 + len(texts), n_unique_words)}"
            )
    groups_df = near_dedup.near_duplicate_groups(
        corpus.documents(spark, enumerate(texts))
    )
    dropped = rows(groups_df.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [
        (first + cluster_size - 1, first)
        for first in range(0, len(texts), cluster_size)
    ]


def test_handles_null_and_duplicate_ids(spark, odd_docs):
    text_a = corpus.generate_text(1)
    text_b = corpus.generate_text(2)
    records = [
        (None, text_a),
        (20, text_a),
        (21, text_a),
        (21, text_b),
        (22, text_b + " more"),
    ]
    docs = odd_docs.union(
        corpus.with_conflicting_columns(corpus.documents(spark, records))
    )
    expected_df = docs.distinct().filter("doc_id IS NULL OR doc_id NOT IN (21, 22)")
    assert rows(near_dedup.drop_near_duplicates(docs)) == rows(expected_df)


def test_lsh_forest_uses_longer_prefixes_in_dense_regions():
    config = LshForestConfig(trees=2, depth=6, min_depth=2, region_size=4)
    samples = np.random.default_rng(0).choice(3, (300, 7), p=[0.75, 0.2, 0.05])
    labels = sorted(map(tuple, samples.tolist()))

    def in_same_region(a, b):
        prefixes = (a[: 1 + n] for n in range(2, 7) if a[: 1 + n] == b[: 1 + n])
        return any(
            sum(label[: len(prefix)] == prefix for label in labels) <= 4
            for prefix in prefixes
        )

    expected = {
        (left, right)
        for left, a in enumerate(labels)
        for right, b in enumerate(labels[left + 1 : left + 9], left + 1)
        if in_same_region(a, b) or right == left + 1 and a[:3] == b[:3]
    }
    assert set(zip(*find_neighbours(np.array(labels), config))) == expected
    assert not len(find_neighbours(np.array(labels[:1]), config)[0])


def test_shingle_set_index_matches_exact_jaccard():
    rng = random.Random(2)
    sets = [
        {n for n in range(40) if rng.random() < (0.9 if n < 30 else 0.2)}
        for _ in range(60)
    ]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in sets]
    index = ShingleSetIndex(arrays[:40], 75)
    for query, array in zip(sets, arrays):
        assert list(index.alike(array)) == [
            4 * len(query & s) >= 3 * len(query | s) for s in sets[:40]
        ]
