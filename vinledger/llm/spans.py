"""Finds and replaces spans of a text with built-in functions, in about linear time.

A span is a struct of `start` and `end`, in code points from 0 and with the end excluded, its
`kind`, and the `value` that stands there.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinledger.llm.columns import (
    let,
    find_matches,
    prefix_scan,
    slice_utf32,
    encode_utf32,
)


@dataclass(frozen=True)
class SpanPattern:
    """A kind of span: the leftmost matches of `regex` that don't overlap and pass `accepts`.

    The regex must not match the empty text. `clue` is a cheaper one that every match contains; it
    spares most texts the search.
    """

    kind: str
    regex: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)
    clue: str = ""


def span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    """One span."""
    fields = {"start": start, "end": end, "kind": kind, "value": value}
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def find_spans(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """The spans in a text that is not null, by pattern and then by start."""
    return F.concat(*(_find_pattern_spans(text, pattern) for pattern in patterns))


def _find_pattern_spans(text: Column, pattern: SpanPattern) -> Column:
    """A match ends where the lengths of all matches and gaps up to it add up to."""

    def located(value: Column, end: Column) -> Column:
        return span(end - F.length(value), end, F.lit(pattern.kind), value)

    def accepted(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(values, prefix_scan(steps, operator.add), located)
        return F.when(
            F.exists(values, pattern.accepts),
            F.filter(spans, lambda found: pattern.accepts(found["value"])),
        )

    searched = F.when(
        text.rlike(pattern.clue), let(find_matches(text, pattern.regex), accepted)
    )
    return F.coalesce(searched, F.array())


def replace_spans(
    text: Column, spans: Column, substitute: Callable[[Column], Column]
) -> Column:
    """The text with `substitute(span)` in place of each span.

    Where spans overlap, the one that starts first or else is longer prevails, and the other is cut
    to what lies beyond it.
    """

    def spliced(ordered: Column, reached: Column, wide: Column) -> Column:
        def piece(found: Column, place: Column) -> Column:
            done = F.coalesce(F.get(reached, place - 1), F.lit(0))
            beyond = found.withField("start", F.greatest(found["start"], done))
            gap = slice_utf32(wide, done, found["start"])
            return F.when(found["end"] > done, F.concat(gap, substitute(beyond)))

        tail = slice_utf32(wide, F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), tail)

    def splice(ordered: Column) -> Column:
        ends = prefix_scan(ordered["end"], F.greatest)
        return let(
            ends,
            lambda reached: let(
                encode_utf32(text), lambda w: spliced(ordered, reached, w)
            ),
        )

    longest_first = sort_spans(spans, lambda found: [found["start"], -found["end"]])
    return F.when(F.size(spans) > 0, let(longest_first, splice)).otherwise(text)


def sort_spans(spans: Column, keys: Callable[[Column], Sequence[Column]]) -> Column:
    """The spans ordered by their integer `keys`; ties keep their order."""

    def keyed(found: Column, place: Column) -> Column:
        return F.struct(F.array(*keys(found), place).alias("key"), found.alias("span"))

    return F.sort_array(F.transform(spans, keyed))["span"]


def placeholder(found: Column) -> Column:
    """The span's kind in square brackets."""
    return F.concat(F.lit("["), found["kind"], F.lit("]"))
