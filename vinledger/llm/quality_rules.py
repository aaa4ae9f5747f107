"""Filters low-quality documents using thresholds on length and on symbol, stop-word and line ratios.

The rules compile into one expression over the text, so assessing a corpus is a single projection
of built-in functions: no shuffle, no Python UDFs, and O(n log n) work for a text of n words.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.columns import WORD, let, find_matches, total, text_or_empty

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    al como con de del el en es la las lo los más no para por que se su un una y
    """.split())

# Each ratio's numerator and denominator. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or ratio, applied to texts of at least `from_words` words."""

    name: str
    measure: str
    at_least: float = 0
    at_most: float = float("inf")
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a text with these metrics violates the rule."""
        in_range = metrics[self.measure].between(self.at_least, self.at_most)
        return (metrics["n_words"] >= self.from_words) & ~in_range


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_words", "repeat_word_ratio", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "mean_word_length", at_least=2, at_most=15),
    QualityRule("symbols", "symbol_ratio", at_most=0.25),
    QualityRule("few_stop_words", "stop_word_ratio", at_least=0.03, from_words=50),
    QualityRule("shouting", "capital_ratio", at_most=0.4),
    QualityRule("repeated_lines", "dup_line_ratio", at_most=0.5),
    QualityRule("short_lines", "words_per_line", at_least=2, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, counts and `RATIOS`, and the names of its `broken_rules`.

    Words are separated by ASCII whitespace, and only lines containing a word are counted.

    - `word_chars`, `n_symbols`, `n_capitals`: characters in words, in `SYMBOLS`, and in A-Z.
    - `n_stop_words`: words whose lowercase form is in `stop_words`.
    - `n_dup_lines`: lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any 5-gram that occurs more than once.

    All counts are 0 for a null or blank text. Rows are assessed independently, regardless of id.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_build_assessment(rules, stop_words)))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule. By default, null and blank texts fail as too short."""
    return docs.filter(
        F.size(_build_assessment(rules, stop_words)["broken_rules"]).eqNullSafe(0)
    )


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def with_ratios(counts: Column) -> Column:
        metrics = counts
        for name, (numerator, denominator) in RATIOS.items():
            ratio = F.zeroifnull(F.try_divide(counts[numerator], counts[denominator]))
            metrics = metrics.withField(name, ratio)
        return metrics

    def with_violations(metrics: Column) -> Column:
        names = F.array(*(F.when(rule.is_broken(metrics), rule.name) for rule in rules))
        violations = F.filter(
            names.cast("array<string>"), lambda name: name.isNotNull()
        )
        return metrics.withField("broken_rules", violations)

    return let(let(_counts(text_or_empty(), stop_words), with_ratios), with_violations)


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_ascii_chars(char_class: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, f"{char_class}+", "")
        )

    def build_counts(words: Column, lines: Column) -> Column:
        matched_stop_words = F.filter(
            words, lambda word: F.lower(word).isin(sorted(stop_words))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_ascii_chars(SYMBOLS),
            "n_capitals": count_ascii_chars("[A-Z]"),
            "n_stop_words": F.size(matched_stop_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        find_matches(text, WORD),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, found by sorting their hashes. Overlaps count once."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_hash) | entry["window"].eqNullSafe(
                next_hash
            )

        return F.filter(sorted_entries, is_duplicate)

    def count_new_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return F.transform(
            starts, lambda start, i: F.least(ngram_size, start - F.get(starts, i - 1))
        )

    def count_covered_words(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("window"), i.alias("start"))
        )
        starts = F.sort_array(let(F.sort_array(entries), keep_duplicates)["start"])
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_duplicates, total(let(starts, count_new_words))).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_covered_words)
    ).otherwise(0)
