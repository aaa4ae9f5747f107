"""Test line deduplication and its union-find against brute-force reference implementations."""

import random
import string
from collections import Counter

import pytest

from tests import by_hand
from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import line_dedup, queries
from vinledger.llm.line_signatures import LineMatchingConfig
from vinledger.llm.union_find import find_roots
from vinledger.llm.workspace import workspace


def _shingles(line):
    encoded = line.encode("utf-16-le")
    return {encoded[n : n + 16] for n in range(0, max(len(encoded) - 15, 1), 2)}


def _expected_dedup_result(spark, records, banded=True):
    """Deduplicate by comparing all line pairs or, if `banded`, only those sharing an LSH bucket."""
    lines = {
        (doc_id, line_num): stripped
        for doc_id, text in sorted(records)
        for line_num, line in enumerate((text or "").split("\n"))
        if (stripped := line.strip(" \t\v\f\r"))
    }
    first_seen = {line: pos for pos, line in reversed(lines.items())}
    shingle_sets = {pos: _shingles(line) for line, pos in first_seen.items()}
    distinct_df = corpus.documents(spark, enumerate(first_seen)).withColumnRenamed(
        "text", "line"
    )
    signatures_df = LineMatchingConfig().signatures(distinct_df, ["line"])
    buckets = {
        first_seen[row.line]: set(row.buckets if banded else [0])
        for row in signatures_df.collect()
    }
    roots = corpus.brute_force_components(
        shingle_sets, 75, lambda a, b: buckets[a] & buckets[b]
    )
    removed = lines.keys() - set(roots.values())

    def build_expected_row(doc_id, text):
        numbered = list(enumerate((text or "").split("\n")))
        deduped_text = "\n".join(
            line for n, line in numbered if (doc_id, n) not in removed
        )
        return (
            doc_id,
            text and deduped_text,
            [n for n, _ in numbered if (doc_id, n) in removed],
        )

    return [build_expected_row(*record) for record in sorted(records)]


def test_matches_brute_force_on_sample_corpus(spark, data_dir, stays_in_the_jvm):
    records = [(doc["doc_id"], doc["text"]) for doc in corpus.supplied(data_dir)]
    actual = rows(queries.deduplicated_lines(spark, data_dir))
    assert actual == _expected_dedup_result(spark, records)
    exhaustive = _expected_dedup_result(spark, records, banded=False)
    assert sum(len(row[2]) for row in actual) >= 0.997 * sum(
        len(row[2]) for row in exhaustive
    )


def test_large_cluster_without_original_line_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 16)
    rng = random.Random(1)
    original = corpus.generate_text(1, 30)
    variants = (
        corpus.mutate_text(original, rng, rng.uniform(0.1, 0.3)) for _ in range(500)
    )
    records = [
        (n - 250, f"{corpus.generate_text(n + 2, 8)}\n\n{line}")
        for n, line in enumerate(variants)
    ]
    actual = rows(line_dedup.dedup_lines(corpus.documents(spark, records)))
    assert actual == _expected_dedup_result(spark, records)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark, odd_docs):
    boilerplate = corpus.generate_text(1, 25)
    long_line = corpus.generate_text(2, 20_000)
    cases = {
        20: (
            f"{boilerplate}\nown\n\n\nown\r\n{long_line}",
            f"{boilerplate}\nown\n\n\n{long_line}",
        ),
        21: (f"  {boilerplate} 2024\nOwn\n{long_line}!\nword", "Own"),
        22: (f"{boilerplate}\n \n", None),
    }
    extra_docs = corpus.documents(spark, [(n, text) for n, (text, _) in cases.items()])
    actual = line_dedup.drop_repeated_lines(
        odd_docs.union(corpus.with_conflicting_columns(extra_docs))
    )
    assert actual.columns == odd_docs.columns
    actual = rows(actual)
    assert [row for row in actual if row[0] not in cases] == rows(odd_docs)
    assert [row[:2] for row in actual if row[0] in cases] == [
        (n, cases[n][1]) for n in (20, 21)
    ]


def test_hashes_duplicate_lines_once_and_preserves_session_config(spark, monkeypatch):
    line_counts = []
    original_signatures = LineMatchingConfig.signatures

    def spy_signatures(config, lines, keys):
        line_counts.append(lines.count())
        return original_signatures(config, lines, keys)

    monkeypatch.setattr(LineMatchingConfig, "signatures", spy_signatures)
    unique_lines = [corpus.generate_text(n, 12) for n in range(20)]
    boilerplate = corpus.generate_text(99, 12)
    docs = corpus.documents(
        spark, [(n, f"{line}\n{boilerplate}") for n, line in enumerate(unique_lines)]
    )
    original_conf = spark.conf.getAll
    actual = rows(line_dedup.dedup_lines(docs))
    assert actual == [
        (0, f"{unique_lines[0]}\n{boilerplate}", []),
        *((n, unique_lines[n], [1]) for n in range(1, 20)),
    ]
    assert line_counts == [21]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("share, fullest", [(0.0, 10), (1.0, 1), (0.5, 1000)])
def test_bucket_collisions_are_independent_of_hot_bucket_sampling(
    spark, monkeypatch, share, fullest
):
    monkeypatch.setattr(line_dedup, "_SAMPLED_SHARE", share)
    monkeypatch.setattr(line_dedup, "_FULLEST_BUCKETS", fullest)
    lines = [(n, [-1 if n % 3 else n, 1000 + n // 2, 2000 + n]) for n in range(61)]
    entries = [
        (n, band, bucket) for n, buckets in lines for band, bucket in enumerate(buckets)
    ]
    bucket_sizes = Counter(bucket for *_, bucket in entries)
    with workspace(spark) as store:
        signatures_df = spark.createDataFrame(lines, "id long, buckets array<long>")
        actual = rows(
            line_dedup._find_bucket_collisions(signatures_df, store),
            "id",
            "band",
            "bucket",
        )
    assert actual == [entry for entry in entries if bucket_sizes[entry[2]] > 1]


def test_banding_recall_at_similarity_threshold(spark):
    config, lines = LineMatchingConfig(), []
    for pair_id in range(1500):
        line = corpus.generate_text(pair_id, 12 + pair_id % 90)
        n_changed = (len(line) - 7) // 7
        lines += [
            (pair_id, 0, line),
            (pair_id, 1, line[:-n_changed] + line[-n_changed:].upper()),
        ]
    signatures_df = config.signatures(
        spark.createDataFrame(lines, ["n", "side", "line"]), ["n", "side"]
    )
    actual = rows(signatures_df, "n", "side", "buckets")
    n_collisions = sum(
        bool(set(a[2]) & set(b[2])) for a, b in zip(actual[::2], actual[1::2])
    )
    assert n_collisions >= 0.99 * 1500


def test_banding_recall_for_short_lines_at_similarity_threshold(spark):
    rng, n_pairs, texts = random.Random(5), 3000, []
    # Lengths of the common prefix and each line's suffix, giving exactly 75% Jaccard similarity.
    cases = [
        (13, 1, 1),
        (19, 2, 2),
        (25, 3, 3),
        (31, 4, 4),
        (37, 5, 5),
        (13, 0, 2),
        (34, 0, 9),
    ]
    for prefix_len, left_suffix_len, right_suffix_len in cases:
        for _ in range(n_pairs):
            prefix = "".join(rng.choices(string.ascii_lowercase, k=prefix_len))
            texts += [
                prefix + "ABCDEFGHI"[:left_suffix_len],
                prefix + "123456789"[:right_suffix_len],
            ]
    lines_df = corpus.documents(spark, enumerate(texts)).withColumnRenamed(
        "text", "line"
    )
    actual = rows(
        LineMatchingConfig().signatures(lines_df, ["doc_id"]), "doc_id", "buckets"
    )
    missed_ids = (
        a[0] for a, b in zip(actual[::2], actual[1::2]) if not set(a[1]) & set(b[1])
    )
    miss_counts = Counter(cases[doc_id // (2 * n_pairs)] for doc_id in missed_ids)
    assert max(miss_counts.values(), default=0) <= 0.01 * n_pairs, miss_counts


def test_long_repetitive_lines_share_a_bucket_with_short_variants(spark):
    sentences = [corpus.generate_text(n, 20) + ". " for n in range(100)]
    texts = [
        text
        for n, s in enumerate(sentences)
        for text in (s * 2, "So: " + s * (3 + 5 * n))
    ]
    lines_df = corpus.documents(spark, enumerate(texts)).withColumnRenamed(
        "text", "line"
    )
    actual = rows(
        LineMatchingConfig().signatures(lines_df, ["doc_id"]), "doc_id", "buckets"
    )
    assert all(
        set(short[1]) & set(long[1]) for short, long in zip(actual[::2], actual[1::2])
    )


def test_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        *((rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(80)),
        (5000, 5000),
    ]
    with workspace(spark) as store:
        actual = rows(
            find_roots(store(spark.createDataFrame(edges * 2, "a long, b long")), store)
        )
    assert actual == sorted(by_hand.find_component_roots(edges).items())
