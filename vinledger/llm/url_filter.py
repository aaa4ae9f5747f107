"""Allows or blocks URLs by rule, falling back to a classifier trained on rule-labelled URLs.

A byte-level variable-order Markov model with Witten-Bell smoothing is trained for each class,
accepted and rejected. A URL's score is its log-likelihood ratio per byte. A logistic curve fitted
on a holdout set calibrates the score into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.batches import offsets, parts, unique_counts
from vinledger.llm.columns import lower_ascii
from vinledger.llm.workspace import workspace

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_REGEX = r"://([^/?#]*)([^?#]*)"
# Start and end sentinels for a URL. These bytes never occur in valid UTF-8.
_BEFORE, _BEHIND = b"\xfe", b"\xff"
_HOLDOUT_MODULUS = 5
_SCORE_DIGITS = 3
# URLs are full of serial numbers, so a context must recur often before it outweighs a shorter one.
_ESCAPES_PER_SUCCESSOR = 16


@dataclass(frozen=True)
class UrlRule:
    """Assigns a `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, concatenated."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


class MarkovModel:
    """Predicts each byte from the longest known context, backing off to shorter ones.

    Each n-gram is packed into an integer: a leading 1, the context bytes, then the next byte.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        sort_order = np.argsort(grams)
        self._grams = grams[sort_order]
        self._counts = counts[sort_order]
        self._contexts, successor_counts = unique_counts(self._grams >> 8)
        self._totals = np.diff(offsets(self._counts)[offsets(successor_counts)])
        # A context is itself a shorter n-gram, so its count shows how much was lost to pruning.
        indices, found = _search_sorted(self._grams, self._contexts)
        pruned_counts = np.maximum(found * self._counts[indices] - self._totals, 0)
        self._escapes = _ESCAPES_PER_SUCCESSOR * successor_counts + pruned_counts

    def log_likelihoods(self, grams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return each byte's log-probability, given the n-grams ending at it, shortest first."""
        probs = np.full(len(grams_by_order[0]), 1 / 256)
        for grams in grams_by_order if len(self._grams) else ():
            gram_indices, gram_found = _search_sorted(self._grams, grams)
            context_indices, context_found = _search_sorted(self._contexts, grams >> 8)
            escapes = self._escapes[context_indices]
            mass = gram_found * self._counts[gram_indices] + escapes * probs
            probs = np.where(
                context_found, mass / (self._totals[context_indices] + escapes), probs
            )
        return np.log(probs)


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and the logistic calibration of their log-likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, url: Column) -> Column:
        """Return the URL's log-likelihood ratio of rejected versus accepted, in nats per byte."""

        @F.arrow_udf("double")
        def score_urls(urls: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([self._scores(chunk) for chunk in parts(urls)])
            )

        return score_urls(url.cast("binary"))

    def probability(self, score: Column) -> Column:
        """Convert a score to the probability that the URL should be blocked."""
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))

    def _scores(self, urls: pa.Array) -> np.ndarray:
        grams, lengths = _grams(urls, self.order)
        log_ratios = self.rejected.log_likelihoods(
            grams
        ) - self.accepted.log_likelihoods(grams)
        return np.add.reduceat(log_ratios, offsets(lengths)[:-1]) / lengths


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path` with the longest matching `rule` and its `verdict`.

    The host is parsed after the first `://` and ASCII-lowercased. A URL that is null or lacks `://`
    has an empty host and path. Ties go to the first rule listed. If no rule matches, `rule` and
    `verdict` are null.
    """
    url = F.coalesce("url", F.lit(""))
    host = lower_ascii(F.regexp_extract(url, _HOST_PATH_REGEX, 1))
    path = F.regexp_extract(url, _HOST_PATH_REGEX, 2)
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("ruling", best_match).select(*parsed.columns, "ruling.*")


def fit_url_model(
    labelled: DataFrame, order: int = 4, max_grams: int = 1_000_000
) -> UrlModel:
    """Fit a model on rows with a `url` and a `verdict`, holding out 20% of URLs for calibration.

    `order` is the maximum context length in bytes, at most 6. The models are pruned to the
    `max_grams` most frequent n-grams, so long contexts are used only where the data supports them.
    If the training data lacks either verdict, every URL gets a probability of 0.5.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    urls = labelled.select(
        "url", (F.col("verdict") == BLOCK).alias("rejected")
    ).dropna()
    is_holdout = F.pmod(F.xxhash64("url"), _HOLDOUT_MODULUS) == 0
    with workspace(labelled.sparkSession) as materialize:
        top_ngrams = _most_frequent_ngrams(
            materialize(_count_ngrams(urls.filter(~is_holdout), order)), max_grams
        )
    rejected, grams, counts = (
        top_ngrams[name].to_numpy() for name in ("rejected", "gram", "times")
    )
    model = UrlModel(
        *(MarkovModel(grams[mask], counts[mask]) for mask in (~rejected, rejected)),
        order,
    )
    if rejected.all() or not rejected.any():
        return replace(model, slope=0.0)
    score = F.round(model.score(F.col("url")), _SCORE_DIGITS).alias("score")
    score_counts = (
        urls.filter(is_holdout)
        .select(score, "rejected")
        .groupBy("score", "rejected")
        .count()
    )
    histogram = score_counts.toArrow().sort_by(
        [("score", "ascending"), ("rejected", "ascending")]
    )
    slope, intercept = _fit_logistic_curve(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    max_probability: float = 0.5,
) -> DataFrame:
    """Return the output of `apply_rules` with a `block_probability` and a verdict for every row.

    If no rule matches, a URL is blocked when its probability exceeds `max_probability` or it has no
    host, which includes null and empty URLs. If `model` is omitted, one is fitted on the rule
    verdicts for these pages. Every row is classified regardless of id, and URLs are not truncated.
    """
    labelled = apply_rules(pages, rules)
    model = model or fit_url_model(labelled)
    scored = labelled.withColumn(
        "block_probability", model.probability(model.score(F.col("url")))
    )
    should_block = (F.col("host") == "") | (
        F.col("block_probability") > max_probability
    )
    predicted_verdict = F.when(should_block, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _grams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the packed n-grams ending at each URL byte, grouped by order, and the URL lengths."""
    terminated = [
        (url or b"").replace(_BEFORE, b"?") + _BEHIND for url in urls.to_pylist()
    ]
    data = np.frombuffer(
        b"".join(_BEFORE * order + url for url in terminated), np.uint8
    )
    (positions,) = np.nonzero(data != ord(_BEFORE))
    grams, packed = [], 0
    for lag in range(order + 1):
        packed = packed | data[positions - lag].astype(np.int64) << 8 * lag
        grams.append(packed | 1 << 8 * (lag + 1))
    return grams, np.array([len(url) for url in terminated], np.int64)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in parts(batch)):
            verdicts = chunk["rejected"].to_numpy(zero_copy_only=False)
            for rejected in (False, True):
                grams_by_order, _ = _grams(
                    chunk["url"].filter(verdicts == rejected), order
                )
                grams, counts = unique_counts(np.concatenate(grams_by_order))
                labels = np.full(len(grams), rejected)
                yield pa.record_batch(
                    {"rejected": labels, "gram": grams, "times": counts}
                )

    encoded = urls.withColumn("url", F.col("url").cast("binary"))
    partial_counts = encoded.mapInArrow(
        count_batches, "rejected boolean, gram long, times long"
    )
    return partial_counts.groupBy("rejected", "gram").agg(F.sum("times").alias("times"))


def _most_frequent_ngrams(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect rows whose `times` exceeds the lowest threshold that leaves at most `max_rows`.

    With n occurrences there are fewer than sqrt(2n) distinct frequencies, so the frequency
    histogram is safe to collect to the driver.
    """
    threshold, num_rows = 0, 0
    for frequency, num_grams in sorted(
        counts.groupBy("times").count().collect(), reverse=True
    ):
        num_rows += num_grams
        if num_rows > max_rows:
            threshold = frequency
            break
    return counts.filter(F.col("times") > threshold).toArrow()


def _fit_logistic_curve(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit slope and intercept by Newton's method, L2-regularized towards (1, 0) to stay finite."""
    features = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + np.sum((coefs - prior) ** 2) / 2
        )

    coefs = prior
    while True:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + coefs - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-8 and loss(coefs - step) >= loss(coefs):
            step /= 2
        if np.abs(step).max() <= 1e-8:
            return coefs.tolist()
        coefs = coefs - step
