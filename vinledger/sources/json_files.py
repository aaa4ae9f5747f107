"""Read and write audit records and reports as JSON."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinledger.runtime import run_in_parallel
from vinledger.sources import files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the audit document"

# Matches the opening quote of a string value that could be mistaken for a number or an object.
_AMBIGUOUS_STRING_PATTERN = r':\s*+"(?=[-0-9{\\])'


def write_metrics(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one UTF-8 JSON object per row, keeping null fields."""
    files.safe_overwrite_writer(df, folder).json(folder, ignoreNullFields=False)


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report with `write_metrics` to a subdirectory named after it."""
    write_tasks = (
        partial(write_metrics, df, files.join(folder, name))
        for name, df in reports.items()
    )
    run_in_parallel(next(iter(reports.values())).sparkSession, *write_tasks)


def read_metrics(
    spark: SparkSession, path: str, schema: StructType | str, indented: bool = False
) -> DataFrame:
    """Read JSON Lines or, if `indented` is set, one multiline JSON record per file."""
    return spark.read.json(path, schema, multiLine=indented)


def parse_numeric_members(json_text: Column, nested: str) -> Column:
    """Parse each member's `name` and `number`; null unless `json_text` is one complete JSON object.

    For an object value, the number comes from its `nested` key. Any other non-numeric value, such
    as the string "12", gives a null number. For duplicate names, the last occurrence is kept.
    """
    # Values are parsed as strings, so add a leading space to distinguish "12" from 12.
    tagged_json = F.regexp_replace(json_text, _AMBIGUOUS_STRING_PATTERN, ':" ')
    # Spark stops at the first complete value, so append a sentinel to detect trailing content.
    json_array = F.concat(F.lit("["), tagged_json, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    objects = F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_metrics(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), _END_SENTINEL
        )
        metrics = F.transform(
            F.map_entries(F.get(parsed, 0)), lambda m, i: _parse_metric(m, i, nested)
        )
        return F.when(is_valid, _evaluate_once(metrics, _deduplicate_by_name))

    return _evaluate_once(objects, extract_metrics)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def _parse_metric(member: Column, position: Column, nested: str) -> Column:
    nested_entries = F.map_entries(F.from_json(member["value"], "map<string,string>"))
    last_match = F.try_element_at(
        F.filter(nested_entries, lambda entry: entry["key"] == nested), F.lit(-1)
    )
    value = F.when(member["value"].startswith("{"), last_match["value"]).otherwise(
        member["value"]
    )
    number = F.when(value.rlike("^[-0-9]"), value.try_cast("double"))
    return F.struct(
        member["key"].alias("name"), position.alias("place"), number.alias("number")
    )


def _deduplicate_by_name(figures: Column) -> Column:
    def keep_last_per_name(sorted_metrics: Column) -> Column:
        return F.filter(
            sorted_metrics,
            lambda m, i: ~m["name"].eqNullSafe(F.get(sorted_metrics, i + 1)["name"]),
        )

    has_unique_names = F.size(F.array_distinct(figures["name"])) == F.size(figures)
    return F.when(has_unique_names, figures).otherwise(
        _evaluate_once(F.sort_array(figures), keep_last_per_name)
    )
