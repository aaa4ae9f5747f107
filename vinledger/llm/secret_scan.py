"""Detects keys and passwords using known patterns and a token randomness score.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A token is flagged if it is much more likely under the first than the second.
Training and scanning are DataFrame operations. Only the transition counts (two per character pair)
are collected to the driver, and their log ratios are passed to the scan as a single array literal.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.columns import let, find_matches, total, text_or_empty
from vinledger.llm.spans import (
    SpanPattern,
    find_spans,
    placeholder,
    replace_spans,
    sort_spans,
)

RANDOM = "random"

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT, 1)) >= 8,
        clue="[:=]",
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{12,}"),
    SpanPattern("hex", "[0-9a-f]{32,}"),
)

# A character's state is its 1-based index in the alphabet. State 0 is the start-of-token state.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = ["^", *(chars for chars in _CHAR_CLASSES for _ in chars)]
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)

# Matches two or three words. Anchoring at a word start keeps the search linear on long words.
_PHRASE = "(?<![A-Za-z])[A-Za-z]{2,}+(?: [A-Za-z]++){1,2}"

# Common identifier words, added to supplement corpora that contain few of them.
_IDENTIFIER_WORDS = """
    abstract access account add address application array authentication background base buffer
    build button cache callback change check class client code column config connection content
    context controller count create current customer data database default delete description
    directory document download element environment error event exception export factory field file
    filter find first format from function get group handler header helper image import index
    information input instance interface item json key language last length library list listener
    load local manager maximum message method model module name network number object options order
    output package page parameter parse path position process product profile project property
    provider public query read request resource response result search server service session set
    settings size source start state status stream string system table template test text time
    type update user validate value version view window with worker write
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers, in nats."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of a non-empty token."""
        ratios = F.transform(
            _transitions(token), lambda transition: self._table[transition]
        )
        return total(ratios, "double") / F.length(token)

    @cached_property
    def _table(self) -> Column:
        """The log ratios as one array literal; a list would create one expression per element."""
        return F.lit(np.array(self.log_ratios, np.float32))


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 2000
) -> DataFrame:
    """Generate synthetic `token` and `is_random` training rows for use without labelled data.

    About `sample_documents` documents are sampled by hash. Their phrases are formatted in common
    identifier styles as negatives, and the phrase digests in common key encodings as positives.
    """
    sample_modulus = max(math.ceil(docs.count() / sample_documents), 1)
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), sample_modulus) == 0
    ).select("text")
    texts = sampled_docs.union(
        docs.sparkSession.range(1).select(F.lit(_IDENTIFIER_WORDS))
    )
    phrase = F.explode(find_matches(F.col("text"), _PHRASE))
    phrases = texts.select(phrase.alias("phrase")).select(
        F.lower("phrase").alias("phrase")
    )

    words = F.col("phrase")
    numeric_suffix = F.pmod(F.hash("phrase"), 2100).cast("string")
    pascal_case = F.replace(F.initcap(words), F.lit(" "))
    identifier_styles = [
        *(F.translate(words, " ", separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.translate(words, " ", separator)) for separator in ("", "_")),
        *(
            F.translate(F.concat_ws(" ", words, numeric_suffix), " ", separator)
            for separator in "_-"
        ),
        pascal_case,
        F.concat(F.substring(words, 1, 1), F.substr(pascal_case, F.lit(2))),
    ]
    digest = F.sha1(words)
    encoded = F.base64(F.unhex(digest))
    url_safe = F.translate(encoded, "+/=", "-_")
    alphanumeric = F.translate(encoded, "+/=", "")
    key_styles = [
        digest,
        encoded,
        url_safe,
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        token = F.elt(F.pmod(F.xxhash64(words), len(styles)).cast("int") + 1, *styles)
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    sample_pair = F.array(
        build_sample(identifier_styles, False), build_sample(key_styles, True)
    )
    return phrases.distinct().select(F.inline(sample_pair))


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.3) -> RandomnessModel:
    """Fit both Markov chains on rows with a non-empty `token` and a non-null `is_random` label.

    `smoothing` is the interpolation weight given to character-class transitions, so that an unseen
    letter sequence still scores as more word-like than a mix of cases and digits.
    """
    transitions = samples.filter(
        (F.col("token") != "") & F.col("is_random").isNotNull()
    ).select("is_random", F.explode(_transitions(F.col("token"))).alias("transition"))
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True], smoothing),
        _transition_probabilities(counts[False], smoothing),
    )
    return RandomnessModel(
        tuple(
            math.log(p_random / p_identifier) for p_random, p_identifier in prob_pairs
        )
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    known_patterns: Sequence[SpanPattern] = KNOWN_SECRET_PATTERNS,
    min_chars: int = 16,
    min_log_ratio: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, detected secret `spans` and redacted `text`.

    In addition to the known patterns, a token of at least `min_chars` characters that contains a
    letter and scores at least `min_log_ratio` yields a `RANDOM` span. Spans of different kinds may
    overlap; they are sorted by start, then by pattern order. Null text is returned as an empty
    string. Rows are scanned independently, regardless of id, with no shuffle.
    """

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) >= min_log_ratio)

    random_pattern = SpanPattern(
        RANDOM, f"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}", looks_random
    )
    text = F.col("text")
    spans = sort_spans(
        find_spans(text, [*known_patterns, random_pattern]),
        lambda span: [span["start"]],
    )
    annotated_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "spans", spans
    )
    redacted = replace_spans(text, F.col("spans"), placeholder)
    return annotated_docs.select("doc_id", "spans", redacted.alias("text"))


def _transitions(token: Column) -> Column:
    def to_transition_ids(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )
    return let(states, to_transition_ids)


def _transition_probabilities(counts: Counter, smoothing: float) -> list[float]:
    """Return the smoothed transition probabilities, indexed by transition id."""
    state_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_pair_counts[
            _CHAR_CLASS_BY_STATE[state], _CHAR_CLASS_BY_STATE[next_state]
        ] += count
        class_totals[_CHAR_CLASS_BY_STATE[state]] += count

    def estimate_probability(state: int, next_state: int) -> float:
        source = _CHAR_CLASS_BY_STATE[state]
        target = _CHAR_CLASS_BY_STATE[next_state]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES) + 1
        )
        backoff_prob = class_prob / len(target)
        state_prob = (counts[state, next_state] + backoff_prob) / (
            state_totals[state] + 1
        )
        return (1 - smoothing) * state_prob + smoothing * backoff_prob

    return [
        estimate_probability(*pair) for pair in product(range(_NUM_STATES), repeat=2)
    ]
