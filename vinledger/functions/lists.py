"""Array expressions for listing affected columns or sources in reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_array(values: Iterable[str] = ()) -> Column:
    """Build an array literal typed as `array<string>`, even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true, in alphabetical order."""
    names = F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    return F.array_except(names, F.array(F.lit(None).cast("string")))
