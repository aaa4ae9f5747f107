"""Test PII detection and redaction against reference regexes. All names and numbers are synthetic."""

import hashlib
import math
import random
import re

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import personal_data, queries
from vinledger.llm.personal_data import SanitizationPolicy, sanitize


def _is_card_number(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    checksum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


ENTITY_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def _find_entities(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in ENTITY_PATTERNS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_on_sample_corpus(spark, data_dir, stays_in_the_jvm):
    rows_by_id = corpus.collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in corpus.supplied(data_dir):
        entities, row = _find_entities(doc["text"]), rows_by_id[doc["doc_id"]]
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in entities
        )
        assert row[1:5] == tuple(
            sum(entity[0] == kind for entity in entities) for kind in ENTITY_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans) and bool(row.spans) == bool(
            expected_spans
        )


def test_handles_adjacent_overlapping_and_invalid_entities(spark):
    rng = random.Random(0)
    fragments = [*"a.@+- (\n0_\N{WINE GLASS}", "@b.c", "1.2.", "255", "256", "+33"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)]
    texts += ["a@b.c+d@e.f", "0001.2.3.0000000000255", "1.2.3.99999999999999999999"]
    docs = corpus.documents(spark, enumerate(texts))
    for row in sanitize(docs, SanitizationPolicy(min_texts=10**6)).collect():
        text = texts[row.doc_id]
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == _find_entities(text)
        redacted_offsets = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for offset, char in enumerate(text) if offset not in redacted_offsets
        )
        assert re.sub(r"\[\w+\]", "", row.text) == remaining_text


def test_generalizes_or_removes_quasi_identifiers(spark):
    filler = " ".join(f"filler{n}" for n in range(60))
    identifying_texts = [
        f"Zyxor of Marlowick n{n} wrote from z@example.org. {filler} Zyxor"
        for n in range(5)
    ]
    duplicate_texts = ["Quillon wrote from q@example.org"] * 5
    background_texts = [
        f"the market of {corpus.generate_text(n, 2)} wrote from here"
        for n in range(1, 200)
    ]
    texts = [*identifying_texts, *duplicate_texts, "Zyxor alone", *background_texts]
    actual = rows(sanitize(corpus.documents(spark, enumerate(texts))), "doc_id", "text")
    prefix, _, suffix = actual[0][1].partition("[email]")
    assert prefix == "[removed] of Mar* n0 wrote from "
    assert suffix == "." + " [removed]" * 61
    assert actual[5][1] == "Quillon wrote from [email]"
    assert [text for _, text in actual[10:]] == texts[10:]


def test_removes_quasi_identifiers_far_from_the_entity(spark):
    body = corpus.generate_text(0, 200)
    near_texts = [f"Zyxor z@example.org {body} n{n}" for n in range(3)]
    far_texts = [
        f"Zyxor {body} z@example.org",
        *(f"Quix {body} m{n} q@example.org" for n in range(3)),
    ]
    texts = [*near_texts, *far_texts, *(f"{body} o{n}" for n in range(100))]
    actual = rows(sanitize(corpus.documents(spark, enumerate(texts))), "doc_id", "text")
    texts_without_names = (re.sub("Zyxor|Quix", "[removed]", text) for text in texts)
    assert [text for _, text in actual] == [
        re.sub(r"\w@\S+", "[email]", text) for text in texts_without_names
    ]


def test_overlapping_contact_lists_match_brute_force_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(personal_data, "_BLOCK_ENTITIES", 3)
    rng = random.Random(4)
    contacts = [
        f"{corpus.generate_text(n, 3)} _{n}@example.org _{n}@example.com"
        for n in range(60)
    ]
    texts = [" ".join(rng.sample(contacts, rng.randint(1, 12))) for _ in range(40)]
    texts += [
        *texts[:10],
        *(corpus.generate_text(rng.randrange(90), 9) for _ in range(150)),
    ]
    words_by_doc = [set(re.findall("[a-z0-9]+", text)) for text in texts]
    terms_by_doc = [
        words | {f"{word[:3]}*" for word in words} for words in words_by_doc
    ]
    entities_by_doc = [set(re.findall(r"_\S+", text)) for text in texts]

    def identifies_entity(term, entity):
        cooccurrences = [
            text
            for n, text in enumerate(texts)
            if entity in entities_by_doc[n] and term in terms_by_doc[n]
        ]
        if len(set(cooccurrences)) < 3:
            return False
        information_content = math.log(
            len(texts) / sum(entity in entities for entities in entities_by_doc)
        )
        return (
            1
            + math.log(
                len(cooccurrences) / sum(term in terms for terms in terms_by_doc)
            )
            / information_content
            >= 0.9
        )

    def sanitize_word(word, entities):
        if word in entities:
            return "[email]"
        safe_terms = (
            term
            for term in (word, f"{word[:3]}*")
            if not any(identifies_entity(term, e) for e in entities)
        )
        return next(safe_terms, "[removed]")

    actual = rows(sanitize(corpus.documents(spark, enumerate(texts))), "doc_id", "text")
    expected = (
        " ".join(sanitize_word(w, entities) for w in t.split())
        for t, entities in zip(texts, entities_by_doc)
    )
    assert actual == list(enumerate(expected))


def test_handles_edge_case_rows_and_long_inputs(spark, odd_docs, no_docs):
    contacts = " ".join(
        f"\N{ZERO WIDTH NO-BREAK SPACE}u{n}@example.org" for n in range(20_000)
    )
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
    ]
    long_docs = corpus.documents(
        spark, enumerate([contacts, "a@b" + ".c" * 100_000, *repetitive_texts], 200)
    )
    actual = rows(
        sanitize(odd_docs.union(corpus.with_conflicting_columns(long_docs))),
        "doc_id",
        "text",
    )
    assert actual[:11] == [
        (n, text or "") for n, text in rows(odd_docs, "doc_id", "text")
    ]
    redacted = re.sub(r"u\S+", "[email]", contacts)
    assert [text for _, text in actual[11:]] == [redacted, "[email]", *repetitive_texts]
    assert sanitize(no_docs).collect() == []
