"""Tests for verifying run outputs, replaying quality gates and merging intermediate CSV files."""

import shutil

import pytest

from tests import samples
from tests.compare import latest_export_path, read_json, rows
from vinledger.operators.quality import GateFailed
from vinledger.plans import csv_merge, gated_job, verification
from vinledger.queries import audits, jobs
from vinledger.schemas import SOURCES


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    sources = samples.make_catalogue([*range(10, 19), 90])
    sources["web"][0]["post_title"] = "two\nlines"
    jobs.run_gated_job(
        spark, samples.write_exports(folder / "in", sources), str(folder / "out")
    )
    return folder / "out"


@pytest.fixture
def run(original, tmp_path):
    """Return a copy of the run output that a test can safely modify or corrupt."""
    return shutil.copytree(original, tmp_path / "out")


def _statuses_by_metric(reports):
    return {metric: rest for metric, _, *rest in reports["comparison"].collect()}


def test_verify_detects_deleted_row_without_modifying_outputs(spark, run):
    part_file = max(
        latest_export_path(run, "premium").glob("*.csv"),
        key=lambda path: path.stat().st_size,
    )
    part_file.write_text(part_file.read_text().splitlines(keepends=True)[0])
    mtimes_before = {path: path.stat().st_mtime_ns for path in run.rglob("*")}
    reports = verification.verify(spark, str(run))
    assert _statuses_by_metric(reports) == {
        "rows_final": [10, 10, "agrees"],
        "rows_used": [10, 10, "agrees"],
        "ca_total": [432, 432, "agrees"],
        "premium_count": [1, 0, "differs"],
        "ordinary_count": [9, 9, "agrees"],
        "total_count": [10, 9, "differs"],
        "mean_price": [21.6, 14, "differs"],
        "std_price": [24.1716, 2.7386, "differs"],
    }
    assert (
        rows(reports["gates"], "verdict") == [("passed",)]
        and reports["unreadable"].isEmpty()
    )
    assert reports["summary"].first().actual["ca_total"] == 432
    assert {path: path.stat().st_mtime_ns for path in run.rglob("*")} == mtimes_before


def test_verify_reports_missing_and_corrupt_outputs(spark, run):
    next(latest_export_path(run, "consolidation").glob("*.xlsx")).write_bytes(b"")
    with max(latest_export_path(run, "revenue").glob("*.csv")).open("a") as part_file:
        part_file.write("too,few,fields\n")
    latest_export_path(run, "premium").rename(run / "elsewhere")
    for metrics_file in run.glob("audit/*/zscore_metrics/*.json"):
        metrics_file.write_text(metrics_file.read_text()[:30])
    reports = verification.verify(spark, str(run))
    statuses = _statuses_by_metric(reports)
    assert {status for *_, status in statuses.values()} == {"unreadable"}
    assert (statuses["ca_total"][:2], statuses["ordinary_count"][:2]) == (
        [432, None],
        [None, 9],
    )
    unreadable_outputs = [name for name, _ in rows(reports["unreadable"])]
    assert unreadable_outputs == [
        "consolidation",
        "premium",
        "revenue",
        "zscore_metrics",
    ]
    assert rows(reports["gates"], "verdict") == [("incomplete",)]


def test_verify_marks_all_metrics_unreadable_for_empty_directory(spark, tmp_path):
    statuses = _statuses_by_metric(verification.verify(spark, str(tmp_path)))
    assert list(statuses.values()) == [[None, None, "unreadable"]] * 8


def test_gate_replay_reads_multiple_run_directories(spark, run, tmp_path):
    incomplete_run = shutil.copytree(
        run, tmp_path / "other", ignore=shutil.ignore_patterns("join_*")
    )
    replay_df = audits.audit_gate_replay(spark, str(tmp_path / "o*"), loose_files=True)
    assert rows(replay_df, "shop_id", "verdict") == [
        (f"file:{incomplete_run}", "incomplete"),
        (f"file:{run}", "passed"),
    ]
    assert gated_job.published_audit_dir(spark, str(run)) == str(*run.glob("audit/*"))


def test_csv_merge_validates_inputs_before_merging(spark, tmp_path):
    csv_contents = {
        "erp": "price,product_id,onsale_web,stock_quantity,stock_status\n"
        "-1,9007199254740993,1,1,a\n",
        "web": "post_title,sku,total_sales\n NaN ,007,1.5\nWine,7,2\n",
        "link": "product_id,id_web\n9007199254740993,\t007 \n",
    }
    sources = {source: str(tmp_path / f"{source}.csv") for source in SOURCES}
    out = tmp_path / "out"
    for source, text in csv_contents.items():
        (tmp_path / f"{source}.csv").write_text(text)
    merged_df = csv_merge.run(spark, sources, str(out))
    expected = [(2**53 + 1, -1, "007", " NaN ", 1.5)]
    assert (
        rows(merged_df, "product_id", "price", "id_web", "post_title", "total_sales")
        == expected
    )
    assert read_json(latest_export_path(out, "audit/valid_links")) == [
        {"valid_rows": 1}
    ]
    assert len(read_json(out / "gates")) == 8

    previous_export = latest_export_path(out)
    (tmp_path / "web.csv").write_text(csv_contents["web"] + "Again,7,many\n")
    with pytest.raises(GateFailed) as exc_info:
        csv_merge.run(spark, sources, str(out))
    assert (
        exc_info.value.failed_checks == ["null_cells", "web_unique"]
        and latest_export_path(out) == previous_export
    )
