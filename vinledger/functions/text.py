"""Column expressions for cleaning text, normalizing keys and extracting attributes from titles."""

from collections.abc import Sequence
from itertools import chain, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's space separators (category Zs), and all characters with its White_Space property.
SPACES = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
WHITE_SPACE = SPACES + "".join(map(chr, [*range(0x09, 0x0E), 0x85, 0x2028, 0x2029]))


def _trim_characters(cell: Column, characters: str) -> Column:
    """Trim `characters` from both ends of a cell.

    Searching the character set is slow, so cells with visible ASCII at both ends skip the trim.
    """
    last_byte = F.substring(cell.cast("binary"), -1, 1)
    is_trimmed = cell.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, cell).otherwise(F.btrim(cell, F.lit(characters)))


def trim_text(cell: Column) -> Column:
    """Trim leading and trailing spaces, including non-breaking ones; keep tabs and line breaks."""
    return _trim_characters(cell, SPACES)


def strip_text(cell: Column) -> Column:
    """Trim all leading and trailing whitespace."""
    return _trim_characters(cell, WHITE_SPACE)


def null_tokens(
    text: Column, tokens: Sequence[str] = (), ignore_case: bool = False
) -> Column:
    """Replace empty strings and the missing-value placeholders in `tokens` with null."""
    if not tokens:
        return F.nullif(text, F.lit(""))
    if ignore_case:
        # Enumerating a short token's case variants is cheaper than lowercasing every long string.
        case_variants = (
            product(*zip(token.lower(), token.upper())) for token in tokens
        )
        tokens = sorted(
            {"".join(letters) for letters in chain.from_iterable(case_variants)}
        )
    return F.when((text != "") & ~text.isin(*tokens), text)


def plain_key(key: Column) -> Column:
    """Normalize a spreadsheet key: trim, lowercase, and drop a trailing '.0' and leading zeros."""
    normalized = F.regexp_replace(F.lower(strip_text(key)), r"\.0\z", "")
    return F.regexp_replace(normalized, "^0+", "")


def vintage(title: Column) -> Column:
    """Extract the last year between 1900 and 2099 in a title, ignoring parts of longer numbers."""
    years = F.regexp_extract_all(title, F.lit("(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"))
    return F.try_element_at(years, F.lit(-1)).cast("int")


def _normalize_nfd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFD")


def title_words(title: Column) -> Column:
    """Tokenize a title into sorted, distinct, lowercase words with accents removed.

    Spark has no built-in Unicode normalization, so that step runs as a vectorized Arrow kernel.
    """
    decomposed = F.arrow_udf(_normalize_nfd, "string")(F.lower(title))
    unaccented = F.regexp_replace(decomposed, r"\p{M}+", "")
    words = F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.sort_array(F.array_distinct(words))
