"""End-to-end job tests covering tables, reports, exports, failure handling, reruns and resuming."""

import csv
import os
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import latest_export_path, read_json, rows
from vinledger import cli
from vinledger.operators.linking import BridgeJoin
from vinledger.operators.quality import GateFailed
from vinledger.plans import first_seen_job, gated_job, gated_stages, monthly, ranked_job
from vinledger.plans.checkpoints import StageCheckpoints
from vinledger.plans.erp_master import ErpMaster
from vinledger.queries import history, linking, pricing, quality, transfers
from vinledger.queries.inputs import export
from vinledger.schemas import SOURCES
from vinledger.sources import workbooks
from vinledger.sources.exports import MissingSources, source_paths
from vinledger.sources.tables import get_database_name

PRICES = [*range(10, 19), 90]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that overwrites the source files and returns their paths."""

    def write_sources(sources, kind="export"):
        return source_paths(samples.write_exports(tmp_path / "in", sources, kind), kind)

    return write_sources


def _read_csv_column(folder, column):
    csv_contents = (
        path.read_text("utf-8-sig") for path in sorted(folder.glob("*.csv"))
    )
    return [
        record[column]
        for text in csv_contents
        for record in csv.DictReader(text.splitlines())
    ]


def _read_workbook_column(spark, folder, column):
    scanned_df = workbooks.scan_workbooks(
        workbooks.read_workbook_files(spark, str(folder)), [column]
    )
    return [float(row[-1]) for row in rows(workbooks.extract_sheet_rows(scanned_df))]


def _get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def _make_monthly_sources(**prices_by_month):
    snapshots = [
        samples.with_export_month(
            samples.make_catalogue(prices), int(name.removeprefix("m"))
        )
        for name, prices in prices_by_month.items()
    ]
    return {
        source: [row for snapshot in snapshots for row in snapshot[source]]
        for source in SOURCES
    }


@pytest.mark.parametrize("job", [ranked_job, first_seen_job, gated_job])
def test_job_fails_fast_and_lists_all_missing_sources(spark, deliver, out, job):
    with pytest.raises(MissingSources) as exc_info:
        job.run(spark, deliver({"web": []}), str(out))
    assert list(exc_info.value.missing) == ["erp", "link"]
    assert not out.exists()


def test_ranked_job_rerun_replaces_tables_reports_and_exports(spark, deliver, out):
    ranked_job.run(spark, deliver(samples.make_catalogue(range(1, 40))), str(out))
    sources = samples.make_catalogue([*PRICES, -5])
    sources["erp"] += sources["erp"][:1] * 2
    sources["link"] += [
        {"product_id": "98", "id_web": "W1"},
        {"product_id": "99", "id_web": "?"},
    ]
    ranked_job.run(spark, deliver(sources), str(out), database="cellar")

    assert rows(spark.table("cellar.premium"), "product_id") == [(10,)]
    assert rows(spark.table("cellar.total_revenue")) == [(432,)]
    assert spark.table("cellar.stg_erp").count() == 13
    assert list(read_json(out / "reports/summary")[0].values()) == [
        11,
        11,
        11,
        11,
        432,
        1,
        9,
    ]
    assert list(read_json(out / "reports/findings")[0].values()) == [1, 0, 0, 2, 1]
    failed_checks = [
        c["check_name"] for c in read_json(out / "reports/quality") if not c["passed"]
    ]
    assert failed_checks == ["erp_price_sign"]
    assert _read_workbook_column(
        spark, latest_export_path(out, "consolidation"), "product_id"
    ) == [*range(1, 12)]
    assert (
        _read_workbook_column(spark, latest_export_path(out, "revenue"), "unit_price")
        == PRICES[::-1]
    )
    assert _read_csv_column(latest_export_path(out, "premium"), "product_id") == ["10"]
    assert _read_csv_column(latest_export_path(out, "ordinary"), "product_id") == list(
        "987654321"
    )


def test_failed_quality_gate_stops_ranked_job_before_export(
    spark, deliver, out, monkeypatch
):
    original_clean_sources = ranked_job.clean_sources
    monkeypatch.setattr(
        ranked_job,
        "clean_sources",
        lambda *args: {
            name: df.union(df) for name, df in original_clean_sources(*args).items()
        },
    )
    with pytest.raises(GateFailed) as exc_info:
        ranked_job.run(spark, deliver(samples.make_catalogue(PRICES)), str(out))
    assert exc_info.value.failed_checks == [
        "erp_unique",
        "link_unique",
        "same_count",
        "web_unique",
    ]
    assert (out / "reports/quality").exists() and not (out / "exports").exists()
    with pytest.raises(GateFailed):
        monthly.backfill(
            spark, deliver(_make_monthly_sources(m1=PRICES), "monthly"), str(out)
        )
    assert not (out / "scores").exists()
    with pytest.raises(GateFailed):
        quality.ranked_quality_report(spark, str(out.with_name("in")), enforce=True)


@pytest.mark.parametrize("job", [ranked_job, first_seen_job, gated_job])
def test_failed_export_leaves_previous_exports_intact(
    spark, deliver, out, monkeypatch, job
):
    def raise_storage_error(*_):
        raise OSError("made-up storage failure")

    options = {"retry_seconds": 0} if job is gated_job else {}
    job.run(spark, deliver(samples.make_catalogue(PRICES)), str(out), **options)
    previous_export = latest_export_path(out)
    export_mtimes = _get_file_mtimes(out / "exports")
    monkeypatch.setattr(job, "write_workbooks", raise_storage_error)
    with pytest.raises(OSError, match="made-up"):
        job.run(spark, deliver(samples.make_catalogue([1, 2])), str(out), **options)
    assert (
        latest_export_path(out) == previous_export
        and _get_file_mtimes(out / "exports") == export_mtimes
    )


def test_typed_parquet_without_row_numbers_is_read_in_file_order(spark, deliver, out):
    sources = deliver(samples.make_catalogue([1]))
    erp_row = {
        "product_id": 1,
        "onsale_web": 1,
        "stock_quantity": 1,
        "stock_status": "instock",
    }
    pq.write_table(
        pa.Table.from_pylist([{**erp_row, "price": p} for p in (7.5, 3.0)]),
        sources["erp"],
    )
    assert rows(first_seen_job.run(spark, sources, str(out)), "price") == [(7.5,)]


def test_first_seen_job_reports_quality_issues_without_failing(spark, deliver, out):
    sources = samples.make_catalogue([*PRICES, -5, "oops"])
    sources["web"] += [{"sku": "W1", "post_type": "attachment"}, {"sku": "W2"}]
    first_seen_job.run(spark, deliver(sources), str(out))
    (findings,) = read_json(out / "reports/findings")
    assert {name: count for name, count in findings.items() if count} == {
        "erp_incomplete_rows": 1,
        "web_product_rows": 13,
        "web_product_surplus_rows": 1,
        "link_clean_rows": 12,
        "negative_price": 1,
        "links_missing_in_erp": 1,
        "unusable_for_revenue": 1,
    }
    assert read_json(out / "reports/summary")[0]["total_revenue"] == 432
    assert (
        sum(
            source["identical_rows"] for source in read_json(out / "reports/duplicates")
        )
        == 1
    )
    assert read_json(out / "reports/missing_values")
    assert (
        sorted(
            _read_workbook_column(
                spark, latest_export_path(out, "consolidation"), "price"
            )
        )
        == PRICES
    )
    assert (
        _read_workbook_column(spark, latest_export_path(out, "revenue"), "unit_price")
        == PRICES[::-1]
    )
    assert {
        path.read_bytes()[:3] for path in latest_export_path(out).glob("*/*.csv")
    } == {b"\xef\xbb\xbf"}


def test_staging_tables_are_replaced_from_another_session(spark, tmp_path, out):
    input_dir = samples.write_exports(
        tmp_path / "in", samples.make_catalogue([1, 2, 3])
    )
    transfers.stage_raw_tables(spark, input_dir, str(out))
    samples.write_exports(tmp_path / "in", {"erp": [{"price": ""}, {"price": None}]})
    other_session = spark.newSession()
    other_session.sql(f"DROP TABLE {get_database_name(str(out))}.stg_erp")
    transfers.stage_raw_tables(other_session, input_dir, str(out))
    staged_df = other_session.table(f"{get_database_name(str(out))}.stg_erp")
    assert rows(staged_df, "row_no", "price") == [(1, ""), (2, None)]


def test_gated_job_publishes_only_when_every_gate_passes(spark, deliver, out):
    sources = deliver(samples.make_catalogue(PRICES))
    run = gated_job.run(spark, sources, str(out), expected={"ca_total": 1})
    assert {status for (status,) in rows(run.stage_status(), "status")} == {"passed"}
    assert _read_csv_column(latest_export_path(out, "premium"), "sku") == ["W10"]
    assert (
        len(_read_csv_column(latest_export_path(out, "revenue"), "shipping_class"))
        == 10
    )
    assert (
        sorted(
            _read_workbook_column(
                spark, latest_export_path(out, "consolidation"), "price"
            )
        )
        == PRICES
    )
    assert _read_csv_column(latest_export_path(out, "dashboard"), "actual") == [
        *["10.0"] * 5,
        "432.0",
        "1.0",
    ]
    (summary,) = read_json(latest_export_path(out, "summary"))
    assert summary["comparison"][5] == {
        "metric": "ca_total",
        "expected": 1,
        "actual": 432,
    }
    table_schemas = {
        path.parent.name: pq.read_schema(path)
        for path in out.glob("tables/*/*.parquet")
    }
    wide_tables = {
        name for name, schema in table_schemas.items() if "post_title" in schema.names
    }
    assert wide_tables == {"web_clean", "merged"}
    (audit_dir,) = (out / "audit").iterdir()
    assert read_json(audit_dir / "input_manifest")[0]["liaison.xlsx"]["rows"] == 10
    assert len(read_json(audit_dir / "gates")) == 13

    export_mtimes = _get_file_mtimes(out / "exports")
    with pytest.raises(gated_job.RunStoppedError) as exc_info:
        gated_job.run(spark, deliver(samples.make_catalogue([-1, 5])), str(out))
    statuses = [row[2:] for row in rows(exc_info.value.run.stage_status())]
    assert statuses[:4] == [("passed", [])] * 4
    assert statuses[4:] == [
        ("failed", ["negative_revenue"]),
        ("skipped", []),
        ("skipped", []),
    ]
    assert _get_file_mtimes(out / "exports") == export_mtimes
    (second_audit,) = set((out / "audit").iterdir()) - {audit_dir}
    assert (second_audit / "ca_metrics").exists() and not (
        second_audit / "zscore_metrics"
    ).exists()


def test_gate_failures_from_unenforced_run_stop_enforced_rerun(spark, deliver, out):
    sources = deliver(samples.make_catalogue([-1, 5]))
    statuses = rows(
        gated_job.run(spark, sources, str(out), enforce=False).stage_status()
    )
    assert statuses[4] == (5, "revenue", "flagged", ["negative_revenue"])
    assert statuses[6] == (7, "export", "passed", [])
    with pytest.raises(gated_job.RunStoppedError) as exc_info:
        gated_job.run(spark, sources, str(out))
    assert "revenue" in exc_info.value.run.reused


def test_missing_columns_and_empty_sources_fail_the_first_gate(
    spark, deliver, tmp_path, out
):
    sources = deliver({**samples.make_catalogue(PRICES), "link": []})
    pq.write_table(
        pq.read_table(sources["web"]).drop_columns(["post_type", "sku"]), sources["web"]
    )
    with pytest.raises(gated_job.RunStoppedError) as exc_info:
        gated_job.run(spark, sources, str(out))
    assert exc_info.value.failed_checks == ["empty_sources", "missing_columns"]
    assert not (out / "tables").exists()
    failed_checks_df = quality.gated_quality_report(spark, str(tmp_path / "in")).filter(
        ~F.col("passed")
    )
    assert dict(rows(failed_checks_df, "check_name", "observed")) == {
        "empty_sources": 1,
        "missing_columns": 2,
        "merged_rows": 0,
        "price_deviation": None,
    }


def test_resume_reuses_only_intact_checkpoints_with_unchanged_inputs(
    spark, deliver, out
):
    sources = deliver(samples.make_catalogue(PRICES))
    gated_job.run(spark, sources, str(out), stop_after="revenue")
    assert not (out / "exports").exists()
    max((out / "tables/revenue").glob("*.parquet")).write_bytes(
        b"half-written, for the test"
    )
    resumed_run = gated_job.run(spark, sources, str(out))
    assert resumed_run.reused == {
        "erp_clean",
        "web_clean",
        "link_clean",
        "valid_links",
        "merged",
    }
    assert rows(resumed_run.scored_products(), "price") == [
        (price,) for price in PRICES
    ]

    export_mtimes = _get_file_mtimes(out / "exports")
    downstream_tables = {"revenue", "price_stats", "premium", "ordinary"}
    assert (
        gated_job.run(spark, sources, str(out)).reused
        == resumed_run.reused | downstream_tables
    )
    assert _get_file_mtimes(out / "exports") == export_mtimes

    changed_input_run = gated_job.run(
        spark, deliver(samples.make_catalogue([1, 2])), str(out)
    )
    assert not changed_input_run.reused
    assert sorted(_read_csv_column(latest_export_path(out, "ordinary"), "price")) == [
        "1.0",
        "2.0",
    ]


def test_input_change_is_detected_with_same_file_size_and_mtime(spark, deliver, out):
    sizes = set()
    for price in (12, 17):
        sources = deliver(samples.make_catalogue([10, price, 90]))
        for path in sources.values():
            os.utime(path, (0, 0))
        sizes.add(os.path.getsize(sources["erp"]))
        run = gated_job.run(spark, sources, str(out), stop_after="cleaning")
        assert not run.reused and (price,) in rows(run.tables["erp_clean"], "price")
    assert len(sizes) == 1


def test_permanent_error_is_not_retried(spark, out):
    errors = [FileExistsError("made up")] * 2

    def raise_next_error():
        raise errors.pop()

    with pytest.raises(FileExistsError):
        StageCheckpoints(spark, str(out), "inputs").complete("stage", raise_next_error)
    assert errors


@pytest.mark.parametrize("breaks", [3, 4])
def test_failing_stage_is_attempted_up_to_four_times(
    spark, deliver, out, monkeypatch, breaks
):
    attempts = []

    def build(tables, by):
        attempts.append(1)
        if len(attempts) <= breaks:
            raise OSError("made-up storage failure")
        return {}

    monkeypatch.setattr(
        gated_job, "STAGES", (replace(gated_stages.INPUTS, build=build),)
    )
    job_args = spark, deliver(samples.make_catalogue(PRICES)), str(out)
    if breaks == 4:
        with pytest.raises(OSError, match="made-up"):
            gated_job.run(*job_args, stop_after="inputs", retry_seconds=0)
    else:
        gated_job.run(*job_args, stop_after="inputs", retry_seconds=0)
    assert len(attempts) == 4


def test_backfill_overwrites_only_the_requested_month(spark, deliver, out):
    monthly.backfill(
        spark,
        deliver(_make_monthly_sources(m1=[1, 2], m2=[3], m3=[4]), "monthly"),
        str(out),
    )
    sources = deliver(_make_monthly_sources(m1=[5], m2=[6, 7], m3=["oops"]), "monthly")
    assert monthly.backfill(spark, sources, str(out), date(2025, 2, 1)).count() == 2
    assert monthly.backfill(spark, sources, str(out), date(2025, 3, 1)).count() == 0
    scores_df, summary_df = (
        spark.read.parquet(str(out / name)) for name in ("scores", "summary")
    )
    month = F.month("export_month")
    assert rows(scores_df.select(month, "unit_price")) == [
        (1, 1),
        (1, 2),
        (2, 6),
        (2, 7),
    ]
    assert rows(summary_df.select(month, "total_revenue")) == [(1, 6), (2, 26), (3, 0)]


def test_erp_master_loads_are_atomic_idempotent_and_order_independent(
    spark, deliver, tmp_path, out
):
    deliver(samples.make_catalogue([1, 1, 1]))
    deliver(_make_monthly_sources(m1=[2, 2, "oops", 2], m2=[3]), "monthly")
    base_df, monthly_df = (
        export(spark, str(tmp_path / "in"), "erp", k) for k in ("export", "monthly")
    )
    january_df, february_df = (
        monthly_df.filter(F.month("export_month") == month) for month in (1, 2)
    )
    master = ErpMaster(spark, str(out))
    master.load_months(february_df)
    master.load_base(base_df)
    rows_before = rows(master.read())
    with pytest.raises(Exception, match="made-up failure"):
        error_expr = F.raise_error("made-up failure").cast("string")
        master.load_months(january_df.withColumn("price", error_expr))
    assert rows(master.read()) == rows_before
    master.load_months(january_df)
    master.load_months(january_df)
    master_df = (
        ErpMaster(spark, str(out)).read().withColumn("month", F.month("last_month"))
    )
    assert rows(master_df, "product_id", "price", "month", "in_base") == [
        (1, 3, 2, True),
        (2, 2, 1, True),
        (3, 1, None, True),
        (4, 2, 1, False),
    ]


def test_cli_runs_jobs_on_workbooks(spark, tmp_path, out, capsys):
    options = ["--output", str(out)]
    for source in SOURCES:
        options += [f"--{source}", str(tmp_path / f"{source}.xlsx")]
    assert cli.main(["ranked", *options]) == cli.EXIT_MISSING_SOURCES
    for source, records in samples.make_catalogue([*PRICES, -5]).items():
        (tmp_path / f"{source}.xlsx").write_bytes(
            samples.build_source_workbook(source, records)
        )
    assert cli.main(["gated", *options]) == cli.EXIT_GATE_FAILED
    assert "negative_revenue" in capsys.readouterr().err
    assert cli.main(["ranked", *options]) == 0
    assert _read_csv_column(latest_export_path(out, "premium"), "sku") == ["W10"]


def test_gated_job_passes_through_extra_workbook_columns(spark, tmp_path, out):
    sources = samples.make_catalogue([1, 2])
    first_row, second_row = sources["web"]
    first_row |= {
        "Vol. (cl)": "75",
        "Note": "dry",
        "NOTE": "red",
        "row_no": "A",
        "segment": "bio",
    }
    second_row |= {"note": "sweet", "Price": "dear", "Vol. (cl)": "75"}
    (tmp_path / "web 2.xlsx").write_bytes(
        samples.build_source_workbook("web", [second_row])
    )
    options = ["--output", str(out), "--expect", "merged_rows=3"]
    for source, records in (sources | {"web": [first_row]}).items():
        (tmp_path / f"{source} 1.xlsx").write_bytes(
            samples.build_source_workbook(source, records)
        )
        options += [f"--{source}", str(tmp_path / f"{source}*.xlsx")]
    assert cli.main(["gated", *options]) == 0
    assert _read_workbook_column(
        spark, latest_export_path(out, "consolidation"), "Vol. (cl)"
    ) == [75, 75]
    columns = "sku", "Price_web", "note", "NOTE_2", "row_no_2", "segment_web"
    assert sorted(
        zip(
            *(
                _read_csv_column(latest_export_path(out, "ordinary"), name)
                for name in columns
            )
        )
    ) == [
        ("W1", "", "dry", "red", "A", "bio"),
        ("W2", "dear", "sweet", "", "", ""),
    ]
    assert (
        _read_csv_column(latest_export_path(out, "dashboard"), "expected")[4] == "3.0"
    )

    (tmp_path / "erp 2.xlsx").write_bytes(b"")
    with pytest.raises(ValueError, match="erp%202.xlsx"):
        cli.main(["gated", *options])


def test_cli_consolidates_a_directory_of_workbooks(spark, tmp_path, out):
    input_dir = tmp_path / "uploads"
    input_dir.mkdir()
    for source, records in samples.make_catalogue(PRICES).items():
        names = (
            f"lyon_{source}",
            f"perpignan {source.upper()}2",
            f"webster-{SOURCES.index(source)}",
        )
        for branch_index, name in enumerate(names):
            content = samples.build_source_workbook(source, records[branch_index::3])
            (input_dir / f"{name}.xlsx").write_bytes(content)
    (input_dir / "nice_web.xlsx").write_bytes(b"")
    ambiguous_workbook = samples.build_source_workbook(
        "erp", [{"product_id": "11", "id_web": "W1"}]
    )
    (input_dir / "erp_link.xlsx").write_bytes(ambiguous_workbook)
    assert cli.main(["workbooks", str(input_dir), "--output", str(out)]) == 0
    assert read_json(out / "reports/summary")[0]["consolidated_rows"] == 10
    rejected = read_json(out / "reports/rejected_files")
    assert sorted(file["status"] for file in rejected) == [
        "unknown_source",
        "unreadable",
    ]


def test_csv_sources_map_columns_by_header_and_preserve_row_order(spark, tmp_path, out):
    csv_contents = {
        "erp [1]/a.csv": "product_id,price,onsale_web,stock_quantity,stock_status\n"
        "1,5,1,1,a\n1,6,1,1,a",
        "erp [1]/b c.csv": "price,stock_status,stock_quantity,onsale_web,product_id\r\n"
        "7,a,1,1,2\r\n",
        "web.csv": "\ufeffsku,post_title,post_status,post_type,total_sales\n"
        '007,"A\n""B""",,product,2\n',
        "link.csv": "id_web,product_id\r\n007,1\r\n007,2.0\r\n",
    }
    (tmp_path / "erp [1]").mkdir()
    for name, text in csv_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    sources = {source: f"{tmp_path}/{source}.csv" for source in SOURCES}
    scored_df = first_seen_job.run(
        spark, sources | {"erp": f"{tmp_path}/erp*"}, str(out)
    )
    actual = rows(scored_df, "product_id", "post_title", "revenue")
    assert actual == [(1, 'A\n"B"', 10), (2, 'A\n"B"', 14)]


@pytest.mark.parametrize("prices", [[3, -1, 8, 0], []])
def test_product_revenue_stores_total_and_exports_rows(spark, tmp_path, out, prices):
    input_dir = samples.write_exports(tmp_path, samples.make_catalogue(prices))
    pricing.product_revenue(spark, input_dir, str(out))
    assert rows(spark.read.parquet(str(out / "tables/total_revenue"))) == [
        (22 if prices else 0,)
    ]
    assert _read_workbook_column(spark, out / "exports/revenue", "revenue") == (
        prices and [16, 6, 0]
    )


def test_join_that_drops_rows_fails_row_count_gate(spark, tmp_path, monkeypatch):
    original_joined = BridgeJoin.joined
    monkeypatch.setattr(
        BridgeJoin,
        "joined",
        lambda bridge: original_joined(bridge).filter("product_id > 1"),
    )
    input_dir = samples.write_exports(tmp_path, samples.make_catalogue([1, 2]))
    with pytest.raises(GateFailed, match="same_count"):
        linking.consolidate_products(spark, input_dir)


def test_price_history_is_overwritten_on_rerun(spark, tmp_path, out):
    for sources in _make_monthly_sources(m1=[1, 9], m2=[2]), _make_monthly_sources(
        m1=[4], m2=[4], m3=[5]
    ):
        history.price_history(
            spark, samples.write_exports(tmp_path, sources, "monthly"), str(out)
        )
    history_df = spark.read.parquet(str(out / "price_history"))
    assert sorted(rows(history_df, "price", "months_seen")) == [(4, 2), (5, 1)]


def test_cli_lists_and_runs_entry_points(spark, tmp_path, out, capsys):
    assert cli.main(["list"]) == 0
    assert "orphan_links" in capsys.readouterr().out
    input_dir = samples.write_exports(tmp_path / "in", samples.make_catalogue([4]))
    assert (
        cli.main(["query", "clean_links", "--data", input_dir, "--save", str(out)]) == 0
    )
    assert rows(spark.read.parquet(str(out))) == [(1, "W1")]


def test_directory_with_unrelated_files_is_not_overwritten(spark, deliver, out):
    notes_file = out / "reports/summary/tasting-notes.txt"
    notes_file.parent.mkdir(parents=True)
    notes_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="reports/summary"):
        first_seen_job.run(spark, deliver(samples.make_catalogue(PRICES)), str(out))
    assert notes_file.read_text() == "keep me"


def test_readme_lists_every_entry_point():
    readme = Path(cli.__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert set(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == set(
        cli.entry_points()
    )
