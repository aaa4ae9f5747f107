"""Identify the languages in a document and estimate their proportions.

Each language is modelled as a distribution over byte n-grams, and each document as a mixture of a
few languages (Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014). Mixture weights are estimated with expectation-maximisation (EM).
Starting from the most likely single language, languages are added greedily while the gain in
log-likelihood exceeds a penalty.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.batches import unique_counts, values

UNDETERMINED = "und"
# The model takes 1 MB per language and is shipped to every executor.
MAX_LANGUAGES = 256

_HASH_BITS = 18
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_MAX_NGRAM_BYTES = 4
# Smoothing weight for n-grams from other languages, such as those in names and loanwords.
_FOREIGN_SHARE = 0.01
_CONVERGENCE_TOLERANCE = 1e-4
_LETTERS_ONLY = bytes(
    n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)
)


@dataclass(frozen=True)
class LanguagePenalty:
    """Log-likelihood gain, in nats, required to add another language to a mixture."""

    per_log_gram: float = 3.0
    per_gram: float = 0.02

    def of(self, num_ngrams: float) -> float:
        """Return the penalty for a text with `num_ngrams` n-grams."""
        return self.per_log_gram * math.log(1 + num_ngrams) + self.per_gram * num_ngrams


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed n-gram `likelihoods`, with one column per entry in `languages`."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    def mixture(
        self, text: str | None, penalty: LanguagePenalty = LanguagePenalty()
    ) -> list[tuple[str, float]]:
        """Return (language, byte share) pairs, largest first, or [] if the text has no letters."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return []
        buckets, counts = unique_counts(_hash_ngrams(text))
        likelihoods = np.ascontiguousarray(
            self.likelihoods.take(buckets, axis=0).T, np.float64
        )
        selected, weights = _select_languages(
            likelihoods, counts.astype(np.float64), penalty.of(counts.sum())
        )
        detected = [
            (self.languages[i], float(weight)) for i, weight in zip(selected, weights)
        ]
        return sorted(detected, key=lambda entry: (-entry[1], entry[0]))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit n-gram likelihoods per `lang` on the full `text`, skipping rows where either is null."""
    labelled = docs.select("lang", "text").dropna()
    num_languages = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, slot long, grams long"
    )
    totals = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((_NUM_HASH_BUCKETS, len(languages)), np.float32)
    counts[totals["slot"], pc.index_in(totals["lang"], languages)] = totals["grams"]
    frequencies = counts / counts.sum(axis=0, dtype=np.float64)
    background = (frequencies.sum(axis=1, keepdims=True) + 1 / _NUM_HASH_BUCKETS) / (
        len(languages) + 1
    )
    likelihoods = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE * background
    return LanguageModel(tuple(languages.to_pylist()), likelihoods.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: LanguagePenalty = LanguagePenalty()
) -> DataFrame:
    """Return `doc_id`, the primary language `lang_pred`, its share `score`, and all `languages`.

    Each row is classified independently, using only its text. Ties are broken by language name.
    If the text is null or has no letters, or the model is empty, the prediction is `UNDETERMINED`
    with a score of 0.
    """

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def infer_mixtures(texts: pa.Array) -> pa.Array:
        return_type = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
        return pa.array(
            [model.mixture(text, penalty) for text in values(texts)], return_type
        )

    primary = F.get("languages", 0)
    return docs.select("doc_id", infer_mixtures("text").alias("languages")).select(
        "doc_id",
        F.coalesce(primary["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(primary["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash all 2- to 4-byte n-grams after lowercasing and joining words with single spaces."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    ngrams = [text_bytes]
    for offset in range(1, _MAX_NGRAM_BYTES):
        ngrams.append(ngrams[-1][:-1] << 8 | text_bytes[offset:])
    return np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(_NUM_HASH_BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(values(batch["lang"]), values(batch["text"])):
            np.add.at(counts_by_lang[lang], _hash_ngrams(text), 1)
    for lang, counts in counts_by_lang.items():
        (buckets,) = counts.nonzero()
        lang_column = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": lang_column, "slot": buckets, "grams": counts[buckets]}
        )


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select languages by penalised log-likelihood; return row indices and weights."""
    num_ngrams = counts.sum()
    monolingual_scores = np.log(likelihoods) @ counts
    selected, weights, log_likelihood = (
        [int(monolingual_scores.argmax())],
        np.ones(1),
        monolingual_scores.max(),
    )
    while True:
        # Jensen's inequality bounds each language's gain, which prunes most candidates before EM.
        max_gain = num_ngrams * np.log(
            likelihoods @ (counts / (weights @ likelihoods[selected])) / num_ngrams
        )
        candidates = [
            [*selected, int(i)]
            for i in np.flatnonzero(max_gain > penalty)
            if i not in selected
        ]
        fits = [
            (*_estimate_mixture_weights(likelihoods[candidate], counts), candidate)
            for candidate in candidates
        ]
        best_fit = max(fits, key=lambda fit: fit[0], default=None)
        if best_fit is None or best_fit[0] - penalty <= log_likelihood:
            return selected, weights
        log_likelihood, weights, selected = best_fit


def _estimate_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM to convergence and return the log-likelihood and mixture weights."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    max_delta = math.inf
    while max_delta > _CONVERGENCE_TOLERANCE:
        new_weights = weights * (likelihoods @ (counts / (weights @ likelihoods)))
        new_weights /= new_weights.sum()
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return np.log(weights @ likelihoods) @ counts, weights
