"""Test language identification on held-out documents and texts with known language proportions."""

import zlib

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpus
from vinledger.llm import language_id, queries
from vinledger.llm.language_id import fit_language_model, identify_languages

# Synthetic languages that share a text generator and differ only in their vowels.
VOWELS = {"xa": "aeiou", "xb": "aäyöü", "xc": "éèiôw"}


def _generate_language_text(lang, seed, n_words):
    return corpus.generate_text(seed, n_words).translate(
        str.maketrans("aeiou", VOWELS[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, _generate_language_text(lang, n, 500), lang)
        for lang in VOWELS
        for n in range(30)
    ]
    return fit_language_model(
        corpus.documents(spark, [*records, (1, None, "xd"), (2, "text", None)])
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    docs = corpus.supplied(data_dir)
    predictions = corpus.collect_by_id(queries.document_languages(spark, data_dir))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {n for n, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.97 * len(held_out)
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(40)]
    langs = ["xb" if is_held_out else "xa" for is_held_out in held_out]
    docs = corpus.documents(
        spark,
        [
            (n, _generate_language_text(lang, n, 50), lang)
            for n, lang in enumerate(langs)
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert set(rows(queries.document_languages(spark, str(tmp_path)), "lang_pred")) == {
        ("xa",)
    }


@pytest.mark.parametrize(
    "shares", [{"xb": 1}, {"xa": 0.9, "xc": 0.1}, {"xc": 0.5, "xb": 0.3, "xa": 0.2}]
)
def test_mixture_recovers_languages_and_proportions(model, shares):
    parts = {
        lang: _generate_language_text(lang, 99, int(600 * share))
        for lang, share in shares.items()
    }
    text = " ".join(parts.values())
    byte_shares = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    actual = dict(model.mixture(text))
    assert list(actual) == list(shares) and actual == pytest.approx(
        byte_shares, abs=0.03
    )


def test_single_foreign_word_does_not_add_a_language(model):
    assert model.mixture(
        f"{_generate_language_text('xa', 99, 600)} {_generate_language_text('xb', 98, 1)}"
    ) == [("xa", 1)]


def test_texts_without_letters_are_undetermined(model, odd_docs, no_docs):
    assert model.languages == tuple(VOWELS)
    predictions = identify_languages(odd_docs, model).collect()
    assert len(predictions) == 11
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, [])} == {
        None,
        0,
        1,
        2,
        4,
    }
    untrained_predictions_df = identify_languages(odd_docs, fit_language_model(no_docs))
    assert set(rows(untrained_predictions_df, "lang_pred")) == {("und",)}
    assert identify_languages(no_docs, model).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = corpus.documents(spark, [(1, "same", "b"), (2, "same", "a"), (3, "", "c")])
    assert fit_language_model(docs).mixture("same") == [("a", 1)]


def test_rejects_high_cardinality_language_column(spark):
    ids_df = spark.range(language_id.MAX_LANGUAGES + 1).selectExpr("string(id) AS lang")
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(ids_df.withColumn("text", F.lit("text")))
