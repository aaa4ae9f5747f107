"""String and array column expressions shared by the operators. All are evaluated in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's regular expressions treat only the space and U+0009 to U+000D as whitespace.
WORD = r"\S+"

_BYTES_PER_CHAR = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def find_matches(text: Column, regex: str) -> Column:
    """Return all non-overlapping matches of `regex`, from left to right."""
    return F.regexp_extract_all(text, F.lit(regex), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def apply_scan_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    def scan(items: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        )
        strides = F.transform(passes, lambda n: F.pow(2, n).cast("int"))
        return F.aggregate(strides, items, apply_scan_pass)

    return let(values, scan)


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32, whose fixed four bytes per character allow slicing without a scan."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based character range [`start`, `end`) from UTF-32 bytes."""
    byte_slice = F.substring(
        encoded,
        start * _BYTES_PER_CHAR + 1,
        F.greatest(end - start, F.lit(0)) * _BYTES_PER_CHAR,
    )
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")
