"""Row-level projections and filters. None of them triggers a shuffle."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Cast = Callable[[Column], Column]


def apply_schema(
    df: DataFrame, casts: Mapping[str, Cast], required: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns named in `casts`, leaving the others unchanged.

    With `required`, adds an `incomplete` flag that is true if any required column is null after
    casting. The flag and values share one projection, so Spark parses each value once, in a
    separate generated method. This keeps the generated code below the JVM's JIT size limit.
    """
    exprs = {
        name: _cached_cast(df.sparkSession, cast, name) for name, cast in casts.items()
    }
    if required:
        exprs["incomplete"] = is_incomplete([exprs[name] for name in required])
    return df.withColumns(exprs)


@lru_cache(maxsize=256)
def _cached_cast(session: SparkSession, cast: Cast, column: str) -> Column:
    """Return a cast expression, cached per session because building it takes many JVM calls."""
    return cast(F.col(column))


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any `columns` missing from `df` as null string columns."""
    existing = set(df.columns)
    missing = {
        name: F.lit(None).cast("string") for name in columns if name not in existing
    }
    return df.withColumns(missing) if missing else df


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the `columns` that exist in `df`, in the given order."""
    existing = set(df.columns)
    return df.select(*(name for name in columns if name in existing))


def is_incomplete(required: Sequence[Column | str]) -> Column:
    """Return a predicate that is true if any required column is null."""
    return reduce(operator.or_, map(F.isnull, required))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(~is_incomplete(required))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly cast columns while preventing predicate pushdown.

    Spark pushes a plain `where` below the projection and duplicates the casts, parsing each value
    twice with no benefit to the scan. Exploding to zero or one row keeps the predicate in place.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def is_non_negative(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if all `columns` are non-negative."""
    return reduce(operator.and_, (F.col(name) >= 0 for name in columns))


def filter_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null and non-negative."""
    return df.filter(is_non_negative(columns))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is greater than 0."""
    return df.filter(F.col(column) > 0)


def filter_record_type(df: DataFrame, column: str, record_type: str) -> DataFrame:
    """Keep rows of the given `record_type` from an export with mixed record types."""
    return df.filter(F.col(column) == record_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each source's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
