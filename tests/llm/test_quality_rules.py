"""Test quality rule counts against a Python reference and verdicts against the corpus labels."""

import random
from collections import Counter

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import queries
from vinledger.llm.quality_rules import QualityRule, assess_quality, drop_low_quality

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def _counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "é|\t", "\n", "a\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 9, 1, 1, 1, 1], k=n)) for n in range(120)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        corpus.generate_text(1, 40_000) * 3,
    ]
    quality_df = assess_quality(corpus.documents(spark, enumerate(texts)))
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *_counts(text)) for n, text in enumerate(texts)
    ]


def test_verdicts_match_sample_corpus_labels(spark, data_dir, stays_in_the_jvm):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert "Exchange" not in corpus.get_executed_plan(verdicts_df)
    rows_by_id = corpus.collect_by_id(verdicts_df)
    for doc in corpus.supplied(data_dir):
        counts = _counts(doc["text"])
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert rows_by_id[doc["doc_id"]][1:7] == (*counts, failed)
    for label in corpus.supplied(data_dir, "labels"):
        verdict = rows_by_id[label["doc_id"]]
        assert verdict.kept == (label["quality"] == 1 and not verdict.base_failed)


def test_each_rule_flags_violations_and_bounds_are_inclusive(spark):
    text = corpus.generate_text(1)
    failing_texts = {
        "too_short": corpus.generate_text(1, 9),
        "repeated_words": f"{corpus.generate_text(1, 44)} {corpus.generate_text(1, 5)}",
        "word_length": " ".join(f"{n}" + "w" * 20 for n in range(12)),
        "symbols": text.replace("a", "#"),
        "few_stop_words": " ".join(
            word for word in corpus.generate_text(1, 90).split() if len(word) > 3
        ),
        "shouting": text.upper(),
        "repeated_lines": "\nmenu\nhome\nhelp\n".join(
            corpus.generate_text(n, 9) for n in range(9)
        ),
        "short_lines": text.replace(" ", "\n"),
    }
    boundary_texts = [
        corpus.generate_text(1, 10),
        f"{corpus.generate_text(1, 45)} {corpus.generate_text(1, 5)}",
    ]
    quality_df = assess_quality(
        corpus.documents(spark, enumerate([*failing_texts.values(), *boundary_texts]))
    )
    expected = [*([rule_name] for rule_name in failing_texts), [], []]
    assert [
        violations for _, violations in rows(quality_df, "doc_id", "broken_rules")
    ] == expected


def test_filtering_preserves_extra_columns_and_duplicate_rows(odd_docs, no_docs):
    assert rows(drop_low_quality(odd_docs)) == rows(odd_docs.filter("doc_id = 100"))
    assert (
        drop_low_quality(odd_docs, []).count() == assess_quality(odd_docs).count() == 11
    )
    custom_rules = [QualityRule("wordy", "n_words", at_least=2, at_most=2)]
    assert rows(drop_low_quality(odd_docs, custom_rules), "text") == [("12 34",)]
    assert assess_quality(no_docs).isEmpty() and drop_low_quality(no_docs).isEmpty()
