"""Read the three raw source exports from Parquet tables, XLSX workbooks or CSV files."""

import hashlib
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions.lists import matching_condition_names
from vinledger.operators.rows import union_all, union_with_label, add_missing_columns
from vinledger.runtime import Tables, run_in_parallel, materialize
from vinledger.schemas import COLUMNS, ROW_NO_COL, REQUIRED_COLUMNS, SOURCES
from vinledger.sources import csv_files, files, workbooks

SourcePaths = Mapping[str, str]

# Shop columns that workbooks store as Excel serial dates.
DATE_COLUMNS = ("post_date", "post_modified", "post_date_gmt", "post_modified_gmt")

_RESERVED_NAMES = (ROW_NO_COL, "file_path", "sheet_row")


class MissingSources(FileNotFoundError):
    """Raised when inputs do not exist. `missing` maps each missing source name to its path."""

    def __init__(self, missing: SourcePaths):
        details = ", ".join(f"{source} ({path})" for source, path in missing.items())
        super().__init__(f"Missing sources: {details}")
        self.missing = dict(missing)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return files.join(data_dir, f"{table}.parquet")


def source_paths(data_dir: str, kind: str = "export") -> dict[str, str]:
    """Return the three source paths under `data_dir`. `kind` is 'export' or 'monthly'."""
    return {source: table_path(data_dir, f"{source}_{kind}") for source in SOURCES}


def check_sources_present(spark: SparkSession, paths: SourcePaths) -> None:
    """Raise `MissingSources` unless every source exists."""
    if missing := {
        name: path for name, path in paths.items() if not files.exists(spark, path)
    }:
        raise MissingSources(missing)


def read_sources(spark: SparkSession, paths: SourcePaths) -> Tables:
    """Check that all sources exist, then read them in parallel with `read_source`."""
    check_sources_present(spark, paths)
    read_tasks = (
        partial(read_source, spark, source, path) for source, path in paths.items()
    )
    return dict(zip(paths, run_in_parallel(spark, *read_tasks)))


def read_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read a source as string columns, with a `row_no` that preserves the export order.

    A path or glob ending in `.xlsx` is read as workbooks. One ending in `.csv`, or a directory of
    such files, is read as CSV, and anything else as Parquet. If the data has no `row_no` column,
    it is derived from the file path and the row's position in the file.
    """
    if str(path).lower().endswith(".xlsx"):
        return _read_workbook_source(spark, source, str(path))
    if str(path).lower().endswith(".csv") or files.exists(
        spark, files.join(path, "*.csv")
    ):
        return _read_csv_source(spark, source, str(path))
    df = spark.read.parquet(str(path))
    dtypes = dict(df.dtypes)
    column_exprs = {
        name: F.col(name).cast("string")
        for name in COLUMNS[source]
        if dtypes.get(name, "string") != "string"
    }
    if ROW_NO_COL not in dtypes:
        column_exprs[ROW_NO_COL] = F.struct(
            "_metadata.file_path", "_metadata.row_index"
        )
    return df.withColumns(column_exprs) if column_exprs else df


def add_missing_optional_columns(raw_tables: Mapping[str, DataFrame]) -> Tables:
    """Add each source's missing optional columns as nulls."""
    return {
        name: add_missing_columns(
            df, (c for c in COLUMNS[name] if c not in REQUIRED_COLUMNS[name])
        )
        for name, df in raw_tables.items()
    }


def rename_conflicting_columns(
    raw_tables: Mapping[str, DataFrame], reserved: Iterable[str] = ()
) -> Tables:
    """Rename extra columns so that the sources can be joined without name collisions.

    An extra column whose name is reserved or belongs to another source is suffixed with its source.
    """
    used_names = {*reserved, *(name for names in COLUMNS.values() for name in names)}

    def rename_conflicts(source: str, df: DataFrame) -> DataFrame:
        conflicts = used_names - set(COLUMNS[source])
        existing_names = {name.lower() for name in df.columns}

        def add_suffix(name: str) -> str:
            return (
                add_suffix(f"{name}_{source}")
                if name.lower() in existing_names | used_names
                else name
            )

        names = (
            add_suffix(name) if name.lower() in conflicts else name
            for name in df.columns
        )
        return df.toDF(*names)

    return {source: rename_conflicts(source, df) for source, df in raw_tables.items()}


def _read_csv_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read and union the CSV files, dropping required columns that are missing from any file."""

    def add_row_no(df: DataFrame) -> DataFrame:
        if ROW_NO_COL in df.columns:
            return df.withColumn(ROW_NO_COL, F.col(ROW_NO_COL).cast("long"))
        position = F.monotonically_increasing_id().alias("place")
        return df.withColumn(ROW_NO_COL, F.struct("_metadata.file_path", position))

    dfs = csv_files.read_csv_by_header(spark, path) or [spark.range(0).toDF(ROW_NO_COL)]
    missing_cols = {
        name for df in dfs for name in set(REQUIRED_COLUMNS[source]) - set(df.columns)
    }
    return materialize(union_all(map(add_row_no, dfs)).drop(*missing_cols))


def _read_workbook_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read and union the workbooks, dropping required columns that are missing from any workbook.

    An unreadable file raises an error, since the source would be incomplete without it.
    """
    workbook_files = workbooks.read_workbook_files(spark, path)
    resolver = workbooks.HeaderNameResolver(
        preferred=COLUMNS[source], reserved=_RESERVED_NAMES
    )
    columns = resolver.columns(workbook_files)
    scanned_df = materialize(
        workbooks.scan_workbooks(
            workbook_files, columns, DATE_COLUMNS, find_columns=resolver.find
        )
    )
    is_missing = {
        name: ~F.array_contains("column_names", name)
        for name in REQUIRED_COLUMNS[source]
    }
    read_error, missing_cols = (
        workbooks.extract_file_summaries(scanned_df)
        .agg(
            F.min(F.concat("file_path", F.lit(": "), "problem")),
            matching_condition_names(
                {name: F.bool_or(cond) for name, cond in is_missing.items()}
            ),
        )
        .first()
    )
    if read_error:
        raise ValueError(f"Unreadable workbook {read_error}")
    df = workbooks.extract_sheet_rows(scanned_df).withColumn(
        ROW_NO_COL, F.struct("file_path", "sheet_row")
    )
    return df.drop("file_path", "sheet_row", *missing_cols)


def fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return a hash of the tables' schemas and contents, independent of row order."""

    def hash_rows(df: DataFrame) -> DataFrame:
        renamed_df = df.toDF(*map(str, range(len(df.columns))))
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*renamed_df.columns, *map(F.isnull, renamed_df.columns))
        return renamed_df.select(row_hash.cast("decimal(20)").alias("row"))

    hashes = union_with_label(
        {name: hash_rows(df) for name, df in tables.items()}, "name"
    )
    checksums = sorted(
        map(tuple, hashes.groupBy("name").agg(F.count("*"), F.sum("row")).collect())
    )
    schemas = sorted((name, df.dtypes) for name, df in tables.items())
    return hashlib.sha256(repr((schemas, checksums)).encode()).hexdigest()[:16]
