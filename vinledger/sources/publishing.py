"""Publish a job's exports atomically, so that readers never see a partial set.

Each run writes to its own directory, `exports/run-<number>`, and is published by a single marker
file. The published run with the highest number is the current one. No file is moved or
overwritten, so publishing is also atomic on object stores and earlier runs are left unchanged.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from vinledger.sources import files

_PUBLISHED = "_PUBLISHED"
_RUN_NUMBER_WIDTH = 6


@contextmanager
def publish(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run directory, then publish it on success or delete it on error."""
    run_dir = _run_dir(
        output_dir, max(_list_run_numbers(spark, output_dir), default=0) + 1
    )
    fs, hadoop_path = files.get_fs_and_path(spark, run_dir)
    try:
        yield run_dir
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    files.write_bytes(spark, files.join(run_dir, _PUBLISHED), b"")


def get_latest_export_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the latest published run directory, or None if nothing has been published."""
    run_dirs = (
        _run_dir(output_dir, run_number)
        for run_number in reversed(_list_run_numbers(spark, output_dir))
    )
    return next(
        (d for d in run_dirs if files.exists(spark, files.join(d, _PUBLISHED))), None
    )


def _list_run_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    names = files.list_names(
        spark, files.join(output_dir, "exports"), "run-" + "[0-9]" * _RUN_NUMBER_WIDTH
    )
    return [int(name.removeprefix("run-")) for name in names]


def _run_dir(output_dir: str, run_number: int) -> str:
    return files.join(output_dir, "exports", f"run-{run_number:0{_RUN_NUMBER_WIDTH}d}")
