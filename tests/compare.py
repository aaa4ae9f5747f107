"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from vinledger.sources.publishing import get_latest_export_dir

# Force the large-data code paths on small inputs: salting, sliced quartiles and many tasks.
LARGE_DATA_CONF = {
    "spark.vinledger.hotKeyRows": 3,
    "spark.vinledger.quartileSliceValues": 25,
    "spark.vinledger.broadcastGroups": 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(_plain, side), key=_sort_key) for side in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def read_json(directory: Path) -> list[dict]:
    """Read all records from a JSON Lines output directory."""
    texts = (
        path.read_text(encoding="utf-8") for path in sorted(directory.glob("*.json"))
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def latest_export_path(output_dir: Path, name: str = "") -> Path:
    """Return the path of the named export in a job's most recently published output."""
    return Path(get_latest_export_dir(SparkSession.active(), str(output_dir)), name)


def _plain(value: object) -> object:
    """Normalize structs, lists and JSON summaries to nested tuples."""
    if isinstance(value, str) and value.startswith('{"comparison"'):
        value = json.loads(value)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float | list | tuple)
    ]
    float_values = [value for value in row if isinstance(value, float)]
    return [(type(value).__name__, value) for value in exact_values], float_values


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
