"""Test audit record parsing. All JSON payloads, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from tests import samples
from tests.compare import read_json, rows
from vinledger.queries import audits, quality
from vinledger.sources.json_files import read_metrics

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    "[{}]",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{}',
    "{}, {}",
]
INVALID_PAYLOADS += [
    '{"a": 1}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": [1',
]


@pytest.fixture
def store(spark, tmp_path):
    """Provide a function that writes payloads as successive attempts of one stage and returns the data folder."""

    def write_audit_records(payloads, stage="erp_metrics"):
        records = [
            (n, 1, date(2025, 1, 1), stage, n, payload)
            for n, payload in enumerate(payloads, 1)
        ]
        schema = "record_id long, shop_id long, run_month date, stage_name string, attempt int"
        df = spark.createDataFrame(records * 2, f"{schema}, json_text string")
        df.write.parquet(str(tmp_path / "audit_records.parquet"))
        return str(tmp_path)

    return write_audit_records


def test_extracts_only_numeric_values_as_metrics(spark, store):
    fields = {
        "whole": 12,
        "Whole": -1.5e3,
        "huge": 10**30,
        "erp.xlsx": {"rows": 7},
        "text": "12",
        'quote " and \\': 3,
        "ends in:": '{"rows": 1}',
        "flag": True,
        "none": None,
        "list": [1],
        "no rows": {"Rows": 1, "rows": "2"},
    }
    payload = ' {"twice": 1, "twice": 2,' + json.dumps(fields, indent=2)[1:] + "\n"
    metrics_df = audits.read_audit_records(spark, store([payload]))
    expected = {"whole": 12, "Whole": -1500, "huge": 1e30, "erp.xlsx": 7, "twice": 2}
    expected['quote " and \\'] = 3
    assert rows(metrics_df, "metric", "metric_value") == sorted(expected.items())


def test_parses_valid_json_edge_cases(spark, store):
    tiny_decimal = "0." + "0" * 60 + "1"
    payload = f'{{"": -0, "a.b": 1E2, "tiny": {tiny_decimal}, "erp.xlsx": {{"rows": 1, "rows": 2}}}}'
    metrics_df = audits.read_audit_records(spark, store([payload]))
    expected = {"": 0, "a.b": 100, "erp.xlsx": 2, "tiny": 1e-61}
    assert dict(rows(metrics_df, "metric", "metric_value")) == expected


def test_reads_all_fields_of_wide_record(spark, store):
    payload = json.dumps({f"field{n}": n for n in range(200_000)})
    metrics_df = audits.read_audit_records(spark, store([payload]))
    assert rows(metrics_df.groupBy().sum("metric_value")) == [(sum(range(200_000)),)]


def test_uses_latest_valid_attempt_and_quarantines_invalid_payloads(
    spark, store, tmp_path
):
    folder = store(['{"a": 1, "b": 1}', '{"a": 2, "b": null}', *INVALID_PAYLOADS])
    metrics_df = audits.read_audit_records(spark, folder, str(tmp_path / "out"))
    assert rows(metrics_df, "metric", "metric_value", "attempt") == [("a", 2, 2)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert [
        payload for _, payload in rows(quarantine_df, "record_id", "json_text")
    ] == INVALID_PAYLOADS


def test_reports_run_with_no_valid_records(spark, store, tmp_path):
    folder = store(INVALID_PAYLOADS)
    (replay,) = audits.audit_gate_replay(spark, folder).collect()
    assert replay[2:] == (False, None, None, None, None, "failed")
    (summary,) = audits.audit_summary_documents(
        spark, folder, str(tmp_path / "out")
    ).collect()
    (written_summary,) = read_json(tmp_path / "out/summaries")
    assert summary.missing_figures == 7
    assert list(written_summary["actual"].values()) == [None] * 7
    assert json.loads(summary.summary_json).items() <= written_summary.items()


def test_stage_metrics_preserve_nulls_and_round_trip(spark, tmp_path):
    folder = samples.write_exports(tmp_path / "in", samples.make_catalogue([10]))
    quality.stage_metrics(spark, folder, str(tmp_path / "out"))
    path = tmp_path / "out/audit/zscore_metrics"
    assert read_json(path)[0]["std_price"] is None
    assert rows(
        read_metrics(spark, str(path), "mean_price double, total_count long")
    ) == [(10, 1)]
    assert read_json(tmp_path / "out/audit/liaison_metrics") == [
        {"raw_rows": 1, "clean_rows": 1, "duplicates_remaining": 0, "null_keys": 0}
    ]


def test_reads_multiline_json_as_one_record_per_file(spark, tmp_path):
    (tmp_path / "record.json").write_text(json.dumps({"valid_rows": 3}, indent=2))
    assert rows(
        read_metrics(spark, str(tmp_path), "valid_rows long", indented=True)
    ) == [(3,)]
