"""Tests for scratch storage and the library's SparkSession requirements."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import vinledger
from vinledger import runtime
from vinledger.sources import files

_DEFAULT_SESSION_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from vinledger.queries import linking, transfers

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
for query in (
    linking.duplicate_listings,
    linking.link_identity_groups,
    transfers.export_consolidated_workbooks,
):
    assert query(spark, sys.argv[2]).count() > 0
"""


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scoped_scratch_tables_are_deleted_on_context_exit(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_tables(spark) as materialize:
        path = materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and unscoped_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_runs_in_default_local_session_without_package_on_workers(test_data, tmp_path):
    environment = {
        name: str(tmp_path) for name in ("SPARK_CONF_DIR", "TMPDIR", "PYTHONPATH")
    }
    arguments = Path(vinledger.__file__).parents[1], test_data / "sf0.001"
    # Reading the output to EOF also waits for the JVM, which exits shortly after Python.
    process = subprocess.run(
        [sys.executable, "-c", _DEFAULT_SESSION_SCRIPT, *arguments],
        cwd=tmp_path,
        env=os.environ | environment,
        capture_output=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr.decode()
    remaining_entries = [
        path.name for path in tmp_path.glob("vinledger-*/*/vinledger/*")
    ]
    assert remaining_entries and not any(
        name.startswith("scratch") for name in remaining_entries
    )
