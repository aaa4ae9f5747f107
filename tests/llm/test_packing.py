"""Test sequence packing for an exact round trip of token ids and for packing efficiency."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import queries, tokens
from vinledger.llm.packing import best_two_fit, pack_documents
from vinledger.llm.tokens import Encoder, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE, by_word=True)


def _reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encoded]


def _expected_chunks(vocabulary, records, capacity):
    for (doc_id, _), ids in zip(
        records, _reference_token_ids(vocabulary, [text for _, text in records])
    ):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def _sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_packs_sample_corpus_losslessly_and_efficiently(spark, data_dir, vocabulary):
    actual = queries.packed_sequences(spark, data_dir).collect()
    records = [(doc["doc_id"], doc["text"]) for doc in corpus.supplied(data_dir)]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in _expected_chunks(vocabulary, records, 2048)
    ]
    assert sorted(chunk[:5] for chunk in actual) == sorted(expected)
    lengths = _sequence_lengths(actual)
    assert max(lengths) == 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_packs_edge_case_rows_across_pools_regardless_of_partitioning(
    spark, odd_docs, vocabulary
):
    boundary_docs = corpus.documents(
        spark, [(200 + n, "a " * n) for n in (62, 63, 64, 127)]
    )
    docs = odd_docs.union(corpus.with_conflicting_columns(boundary_docs))
    packed_df = pack_documents(docs, vocabulary, capacity=64, pool_documents=4)
    actual = packed_df.collect()
    expected = _expected_chunks(vocabulary, rows(docs, "doc_id", "text"), 64)
    assert Counter(chunk[:5] for chunk in actual) == Counter(expected)
    assert max(_sequence_lengths(actual)) == 64
    repacked_df = pack_documents(
        docs.repartition(3), vocabulary, capacity=64, pool_documents=4
    )
    assert Counter(repacked_df.collect()) == Counter(actual)


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    fragments = [*"aJsß酒İΣ.,!#)'\"7 \n\t\x1f\x85\xa0\u2003\u0301\u030c"]
    fragments += ["'ll", "<|endoftext|>", "wine "]
    random_texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(2000)]
    texts = [
        text or ""
        for text in (
            *corpus.EDGE_CASE_TEXTS,
            *random_texts,
            corpus.generate_text(1, 3000),
            "",
        )
    ]
    encoder = Encoder(vocabulary)
    for batch in texts[:1], texts[:900], texts[700:]:
        actual = encoder.encode([text.encode() for text in batch])
        assert [ids.tolist() for ids in actual] == _reference_token_ids(
            vocabulary, batch
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    vocabulary = replace(Vocabulary.load("byte_bpe_50k.json"), end_id=50256)
    texts = ["two  spaces\n", ""]
    actual = Encoder(vocabulary).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == _reference_token_ids(vocabulary, texts)


def test_best_two_fit_replaces_shortest_item_with_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 4, 2]]
    assert list(best_two_fit([], 10)) == []


@pytest.mark.parametrize("seed", range(20))
def test_every_item_is_packed_once_and_no_bin_overflows(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([5, 20, 30])) for _ in range(seed * 10)]
    bins = list(best_two_fit(lengths, 30))
    assert sorted(i for indices in bins for i in indices) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in indices) <= 30 for indices in bins)
