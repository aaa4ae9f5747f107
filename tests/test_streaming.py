"""Streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import samples
from tests.compare import assert_matches_sql, rows
from tests.sql_cases import CASES
from vinledger.queries import streams
from vinledger.schemas import SOURCES
from vinledger.sources.exports import source_paths
from vinledger.sources.merge_table import MergeTable, keep_latest_by_key
from vinledger.streaming.append_log import AppendLog
from vinledger.streaming.feeds import Pace
from vinledger.streaming.reconciliation import MonthlyReconciliation
from vinledger.streaming.web_winners import WebDeduplication

MONTHLY_STREAMS = [query for query in CASES if query.__module__ == streams.__name__]


def _write_feed_file(data_dir: Path, feed_name: str, table: pa.Table) -> None:
    """Write the table as a new Parquet file in the feed's directory."""
    feed_dir = data_dir / f"{feed_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


@pytest.fixture
def arrive_in_thirds(tmp_path):
    """Provide a function that writes a third of each shuffled monthly table and returns the data directory."""
    full_dir = Path(samples.write_dirty_exports(tmp_path / "whole", seed=5))
    data_dir = tmp_path / "in"
    for source in SOURCES:
        _write_feed_file(
            data_dir,
            f"{source}_export",
            pq.read_table(full_dir / f"{source}_export.parquet"),
        )

    def write_batch(batch_id):
        for source in SOURCES:
            table = pq.read_table(full_dir / f"{source}_monthly.parquet")
            _write_feed_file(data_dir, f"{source}_monthly", table[batch_id::3])
        return str(data_dir)

    return write_batch


@pytest.mark.parametrize("query", MONTHLY_STREAMS)
def test_restarts_and_batch_replays_are_idempotent(
    spark, tmp_path, arrive_in_thirds, query
):
    for batch_id in range(3):
        data_dir = arrive_in_thirds(batch_id)
        result_df = query(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(result_df, CASES[query], data_dir)
        assert not result_df.isEmpty()
        # Delete the checkpoint commit file so that this batch is replayed on restart.
        commit_file = tmp_path / f"out/checkpoint/commits/{batch_id}"
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


def test_late_rows_insert_update_and_delete_reconciled_rows(
    spark, tmp_path, monkeypatch
):
    def after(**new_records):
        records = samples.with_export_month(
            {**samples.make_catalogue([]), **new_records}, 1
        )
        staging_dir = samples.write_exports(tmp_path / "staged", records, "monthly")
        for source, path in source_paths(staging_dir, "monthly").items():
            _write_feed_file(tmp_path / "in", f"{source}_monthly", pq.read_table(path))
        result_df = streams.stream_monthly_reconciliation(
            spark, str(tmp_path / "in"), str(tmp_path)
        )
        return rows(result_df, "product_id", "revenue")

    links = [
        {"row_no": 10 + n, "product_id": str(n), "id_web": "box"} for n in (1, 2, 3)
    ]
    assert after(link=links, web=[{"sku": "box"}]) == []
    products = [{"row_no": 10 + n, "product_id": str(n)} for n in (1, 2, 3)]
    assert after(erp=products) == [(1, 20), (2, 20), (3, 20)]

    original_merge = MergeTable.merge

    def fail_on_revenue_merge(table, changes):
        if table.path.endswith("revenue"):
            raise OSError("made-up storage failure")
        original_merge(table, changes)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "merge", fail_on_revenue_merge)
        after(web=[{"row_no": 2, "sku": "box", "total_sales": "5"}])
    assert after() == [(1, 50), (2, 50), (3, 50)]
    unmatched_link = {"product_id": "1", "id_web": "gone"}
    negative_price = {"product_id": "2", "price": "-1"}
    assert after(link=[unmatched_link], erp=[negative_price]) == [(3, 50)]


def test_replacement_files_update_upload_readiness(spark, tmp_path):
    valid_files = {
        name: samples.build_source_workbook(name, r)
        for name, r in samples.make_catalogue([1]).items()
    }

    def upload_and_get_readiness(*files):
        columns = "file_id", "upload_id", "source_name", "uploaded_at", "file_bytes"
        records = [
            (n, 1, source, datetime(2025, 1, n), content)
            for n, source, content in files
        ]
        _write_feed_file(
            tmp_path / "in",
            "workbook_uploads",
            pa.table([*map(list, zip(*records))], columns),
        )
        (state,) = rows(
            streams.stream_upload_readiness(spark, str(tmp_path / "in"), str(tmp_path))
        )
        return state[1:]

    assert upload_and_get_readiness(
        (2, "erp", valid_files["erp"]), (3, "web", b"")
    ) == (2, 1, ["link", "web"], False, None)
    replacements = (
        (5, "web", valid_files["web"]),
        (4, "link", valid_files["link"]),
        (1, "erp", b""),
    )
    assert upload_and_get_readiness(*replacements) == (
        5,
        2,
        [],
        True,
        datetime(2025, 1, 5),
    )
    assert upload_and_get_readiness((6, "link", valid_files["erp"])) == (
        6,
        3,
        ["link"],
        False,
        None,
    )


def test_continuous_job_ingests_files_as_they_arrive(spark, tmp_path, arrive_in_thirds):
    data_dir = arrive_in_thirds(0)
    job = WebDeduplication(
        spark, str(tmp_path / "out"), Pace("100 milliseconds", files_per_batch=1)
    )
    job.start(source_paths(data_dir, "monthly")["web"])
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_matches_sql(job.winners(), CASES[streams.stream_web_winners], data_dir)
    finally:
        job.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_does_not_read_or_rewrite_other_month_partitions(spark, tmp_path):
    def load_month(month, prices):
        records = samples.with_export_month(samples.make_catalogue(prices), month)
        staging_dir = samples.write_exports(tmp_path / "staged", records, "monthly")
        for source, path in source_paths(staging_dir, "monthly").items():
            _write_feed_file(tmp_path / "in", f"{source}_monthly", pq.read_table(path))
        streams.stream_monthly_reconciliation(
            spark, str(tmp_path / "in"), str(tmp_path)
        )

    load_month(1, [5])
    january_files = {
        file: file.read_bytes() for file in tmp_path.glob("*/*=2025-01-01/*/*.parquet")
    }
    for file in january_files:
        file.write_bytes(b"unreadable, for the test")
    load_month(2, [7])
    assert (
        len(january_files) == 4
        and set(tmp_path.glob("*/*=2025-01-01/*/*.parquet")) == january_files.keys()
    )
    for file, content in january_files.items():
        file.write_bytes(content)
    assert rows(MonthlyReconciliation(spark, str(tmp_path)).revenue(), "revenue") == [
        (10,),
        (14,),
    ]


def test_directories_and_tombstones_stay_bounded_over_twenty_loads(spark, tmp_path):
    schema = StructType.fromDDL("key long, value long, gone boolean")
    table = MergeTable(
        spark, str(tmp_path), schema, keep_latest_by_key(["key"]), tombstone="gone"
    )
    assert rows(table.read()) == []
    for load in range(1, 21):
        changes_sql = (
            f"VALUES (-1, {load}, false), ({load}, 0, false), ({load - 1}, 0, true)"
        )
        table.merge(spark.sql(changes_sql).toDF(*schema.names).to(schema))
        assert rows(table.read(), "key", "value") == [(-1, load), (load, 0)]
        assert len(list(tmp_path.iterdir())) <= 4
    assert spark.read.parquet(*table.read().inputFiles()).count() == 2
    assert len(table.superseded_folders()) == 2


def test_small_merges_preserve_large_directory_and_other_writers_files(spark, tmp_path):
    schema = StructType.fromDDL("id long")
    MergeTable(spark, str(tmp_path), schema).merge(spark.range(100_000))
    MergeTable(spark, str(tmp_path), schema).merge(spark.range(1))
    existing_dirs = set(tmp_path.iterdir())
    table = MergeTable(spark, str(tmp_path), schema)
    for _ in range(3):
        table.merge(spark.range(1))
    assert table.read().count() == 100_004 and existing_dirs <= set(tmp_path.iterdir())
    assert str(min(existing_dirs)) not in table.superseded_folders()
    assert str(max(existing_dirs)) in table.superseded_folders()


def test_append_log_bounds_directory_count_and_pushes_down_key_range(spark, tmp_path):
    def make_batch(start):
        month = F.lit(date(2025, 1, 1)).alias("export_month")
        return (
            spark.range(start, start + 15, numPartitions=1)
            .toDF("row_no")
            .select("*", month)
        )

    log = AppendLog(spark, str(tmp_path), make_batch(0).schema, ["row_no"])
    for batch_id in range(20):
        appended_df = log.append(make_batch(10 * batch_id), batch_id)
    assert rows(appended_df, "row_no") == [(n,) for n in range(195, 205)]
    assert (
        "GreaterThanOrEqual(row_no,190)"
        in appended_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(log.read(), "row_no") == [(n,) for n in range(205)]
    assert len(list(tmp_path.glob("export_month=*/*"))) <= 5


@pytest.mark.parametrize(
    "base_prices", [[], [10, 10]], ids=["no deviation", "zero deviation"]
)
def test_no_alerts_when_stddev_is_null_or_zero(spark, tmp_path, base_prices):
    samples.write_exports(
        tmp_path, samples.with_export_month(samples.make_catalogue([500]), 1), "monthly"
    )
    data_dir = samples.write_exports(tmp_path, samples.make_catalogue(base_prices))
    assert streams.stream_premium_alerts(spark, data_dir).isEmpty()
