"""Lenient casts for spreadsheet cells: unparseable values become null instead of failing the job.

Each cast is guarded by a regex, because Spark's built-in casts are both too permissive ('12d' and
'NaN' are doubles, '2021' is a timestamp) and too strict ('7.0' is not an integer). None depends on
ANSI mode or the session time zone. The most common format is checked first and cast directly as a
fast path; only the remaining cells need trimming and range checks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinledger.functions.text import WHITE_SPACE

_SHORT_INTEGER = r"^-?[0-9]{1,18}\z"
_SHORT_DECIMAL = r"^-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_EURO_AMOUNT = r"([0-9]{1,9}(?:[.,][0-9]{1,2})?)\s*+€?"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_SIGNED_YEAR = r"(?:\+|(?<![0-9A-Za-z])-)[0-9]{6}"
_DAY_FIRST = r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})"


def _allow_padding(pattern: str) -> str:
    return rf"(?U)^\s*+{pattern}\s*+\z"


def _trim_whitespace(cell: Column) -> Column:
    return F.btrim(cell, F.lit(WHITE_SPACE))


def to_double(cell: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    value = _trim_whitespace(cell).try_cast("double")
    is_finite = cell.rlike(_allow_padding(_NUMBER)) & (F.abs(value) < math.inf)
    return F.when(cell.rlike(_SHORT_DECIMAL), cell.try_cast("double")).when(
        is_finite, value
    )


def to_euro_amount(cell: Column) -> Column:
    """Parse a manually entered amount such as '12,50' or '9 €'. The ambiguous '1,250' is null."""
    amount = F.regexp_extract(cell, _allow_padding(_EURO_AMOUNT), 1)
    return F.when(amount != "", F.translate(amount, ",", ".").try_cast("double"))


def to_long(cell: Column) -> Column:
    """Parse a number as a long, rounding half away from zero. Exact over the full 64-bit range.

    Fractions and exponents are cast via decimal because a double loses precision above 2^53. The
    double is only used to exclude extreme exponents from decimal arithmetic.
    """
    trimmed = _trim_whitespace(cell)
    magnitude = F.abs(trimmed.try_cast("double"))
    return (
        F.when(cell.rlike(_SHORT_INTEGER), cell.try_cast("long"))
        .when(~cell.rlike(_allow_padding(_NUMBER)), None)
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e19, trimmed.try_cast("decimal(38,0)").try_cast("long"))
    )


def to_timestamp_lenient(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid `yyyy-MM-dd` date with an optional `HH:mm:ss` as `timestamp_ntz`.

    Other cells are trimmed and parsed with the first Spark datetime pattern in `formats` that
    fully matches, so appending a format never changes a date that already parsed.
    """
    text = F.when(cell.rlike(rf"^{_TIMESTAMP}\z"), cell)
    iso_timestamp = text.when(
        cell.rlike(_allow_padding(_TIMESTAMP)), _trim_whitespace(cell)
    ).try_cast("timestamp_ntz")
    return F.coalesce(
        iso_timestamp,
        *(_parse_with_format(_trim_whitespace(cell), pattern) for pattern in formats),
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse `text` as `timestamp_ntz` using `pattern`, returning null if it is invalid.

    Only the time-zone-aware parser has a `try_` variant, and even that raises on six-digit years.
    """
    timestamp_ltz = F.when(
        ~text.rlike(_SIGNED_YEAR), F.try_to_timestamp(text, F.lit(pattern))
    )
    return F.when(
        F.year(timestamp_ltz).between(1, 9999), F.to_timestamp_ntz(text, F.lit(pattern))
    )


def to_timestamp_day_first(cell: Column) -> Column:
    """A real `dd/MM/yyyy HH:mm`, as a timestamp without zone."""
    pattern = _allow_padding(_DAY_FIRST)
    iso_text = F.regexp_replace(cell, pattern, "$3-$2-$1 $4:00")
    return F.when(cell.rlike(pattern), to_timestamp_lenient(iso_text))
