"""Input readers and output directory resolution for the entry points."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.runtime import Tables, new_shared_path
from vinledger.schemas import SOURCES
from vinledger.sources.exports import (
    read_sources,
    source_paths,
    table_path,
    add_missing_optional_columns,
)


def exports(
    spark: SparkSession, data_dir: str, *sources: str, kind: str = "export"
) -> Tables:
    """Read the raw exports of the given sources, defaulting to all three."""
    paths = source_paths(data_dir, kind)
    return add_missing_optional_columns(
        read_sources(spark, {s: paths[s] for s in sources or SOURCES})
    )


def export(
    spark: SparkSession, data_dir: str, source: str, kind: str = "export"
) -> DataFrame:
    """Read the raw export of a single source."""
    return exports(spark, data_dir, source, kind=kind)[source]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory by name."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path under the shared directory."""
    return output_dir or new_shared_path(spark, "output")
