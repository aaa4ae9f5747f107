"""Test secret scanning against reference regexes and held-out data. All keys are synthetic."""

import hashlib
import random
import re
import string

import pytest

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import queries
from vinledger.llm.secret_scan import (
    fit_randomness_model,
    generate_labelled_samples,
    scan_secrets,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}

NON_SECRET_TOKENS = """
    internationalization AbstractSingletonProxyFactoryBean getElementsByTagName MAX_RETRY_ATTEMPTS
    read_workbook_files content-security-policy usr/share/dictionaries Kraftfahrzeughaftpflicht
    quarterly_report_2024 NullPointerException x-forwarded-proto shouldComponentUpdate
""".split()


def _find_known_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fit_randomness_model(generate_labelled_samples(docs, sample_documents=100))


def test_secret_spans_match_reference_on_sample_corpus(
    spark, data_dir, stays_in_the_jvm
):
    report_df = queries.secret_spans(spark, data_dir)
    assert "Exchange" not in corpus.get_executed_plan(report_df)
    rows_by_id = corpus.collect_by_id(report_df)
    for doc in corpus.supplied(data_dir):
        known_secrets, row = _find_known_secrets(doc["text"]), rows_by_id[doc["doc_id"]]
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in known_secrets]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in known_secrets) for kind in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not doc["text"][int(start) + 1 : int(end)].isalpha()


def test_handles_adjacent_overlapping_and_invalid_secrets(spark, model):
    rng = random.Random(0)
    fragments = [*"=: '\"\nZ\N{WINE GLASS}", "Token", "secret", "to\N{KELVIN SIGN}en"]
    fragments += ["API_KEY", "AKIA", "0123456789abcdef", "12345678"]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(3000)]
    texts.append("token=secret: abcdefghij")
    for row in scan_secrets(corpus.documents(spark, enumerate(texts)), model).collect():
        known_secrets = [
            (s.kind, s.start, s.end) for s in row.spans if s.kind != "random"
        ]
        assert known_secrets == _find_known_secrets(texts[row.doc_id])


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_uppercase, "abcdef"]
)
def test_detects_random_tokens_and_ignores_unseen_identifiers(spark, model, letters):
    rng = random.Random(1)
    keys = ["".join(rng.choices(letters + string.digits, k=24)) for _ in range(300)]
    docs = corpus.documents(
        spark, enumerate(f"é {token}." for token in [*keys, *NON_SECRET_TOKENS])
    )
    actual = [text for _, text in rows(scan_secrets(docs, model), "doc_id", "text")]
    assert actual[:300].count("é [random].") >= 0.97 * 300
    assert actual[300:] == [f"é {token}." for token in NON_SECRET_TOKENS]


def test_handles_edge_case_rows_with_model_fitted_on_empty_corpus(odd_docs, no_docs):
    model = fit_randomness_model(generate_labelled_samples(no_docs))
    docs = odd_docs.filter("doc_id IS DISTINCT FROM 7")
    actual = rows(scan_secrets(docs, model), "doc_id", "text", "spans")
    assert actual == [(n, text or "", []) for n, text in rows(docs, "doc_id", "text")]
    assert (
        len(
            scan_secrets(
                odd_docs, fit_randomness_model(generate_labelled_samples(odd_docs))
            ).collect()
        )
        == 11
    )
    assert scan_secrets(no_docs, model).collect() == []
