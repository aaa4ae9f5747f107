"""Test CSV exports and handoff files. The malformed files are synthetic."""

import csv
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import assert_same_rows, read_json, rows
from vinledger.plans import handoffs
from vinledger.queries import jobs, transfers
from vinledger.sources import csv_files

BOM = csv_files.BYTE_ORDER_MARK
HEADER = ",".join(handoffs.FIELDS)
FILES = {
    "good.csv": (
        f"{BOM}{HEADER}\r\n\r\n"
        '1,10,1,"",007,"a,""b""\r\nc",2,2021-01-01\r\n'
        '2,20,x,, s\\,5" tall,1,'
    ),
    "cut.csv": f'{HEADER}\n3,-1,1,a,b,c,1,\n4,1,1,a,b\n5,2,1,a,b,c,1,,\n6,1,1,a,b,c,1,"2021',
    "header.csv": HEADER,
    "empty.csv": "",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


def _written_records(folder, encoding="utf-8"):
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding=encoding) as csv_file:
            records += csv.DictReader(csv_file)
    return records


@given(st.lists(st.text('aa,,""\n\r\\', max_size=14), min_size=200, max_size=400))
def test_split_records_matches_reference_parser(spark, texts):
    files = [(n, f"h\n{text}") for n, text in enumerate(texts)]
    records_df = csv_files.split_records(
        spark.createDataFrame(files, "n int, file_text string"), 2
    )
    assert rows(records_df, "n", "record_no", "fields") == [
        (
            n,
            record_no,
            [field or None for field in fields] if len(fields or ()) == 2 else None,
        )
        for n, text in files
        for record_no, fields in enumerate(by_hand.parse_csv_records(text), 1)
    ]


def test_long_fields_and_records_do_not_cause_stack_overflow(spark):
    field = 'ab"\n' * 200_000
    text = f"""h\n"{field.replace('"', '""')}",x\n{"," * 200_000}\n"""
    records_df = csv_files.split_records(
        spark.createDataFrame([(text,)], "file_text string"), 2
    )
    assert rows(records_df, "record_no", "fields") == [(1, [field, "x"]), (2, None)]


def test_reads_folder_and_quarantines_malformed_records(spark, folder, tmp_path):
    records_df = transfers.read_csv_handoffs(
        spark, folder, str(tmp_path / "out"), loose_files=True
    )
    assert rows(
        records_df, "product_id", "stock_quantity", "stock_status", "sku", "post_title"
    ) == [
        (1, 1, None, "007", 'a,"b"\r\nc'),
        (2, None, None, " s\\", '5" tall'),
        (3, 1, "a", "b", "c"),
    ]
    quarantined = read_json(tmp_path / "out/quarantine")
    assert sorted(entry["malformed_record"][0] for entry in quarantined) == [
        "4",
        "5",
        "6",
    ]
    assert all(entry["file_id"].endswith("cut.csv") for entry in quarantined)


def test_replay_audits_all_files_and_exports_only_passing_files(
    spark, folder, tmp_path
):
    scored_df = handoffs.replay(
        handoffs.read_handoff_files(spark, folder), str(tmp_path / "out")
    )
    assert rows(scored_df, "product_id", "gates_passed") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    exported = _written_records(tmp_path / "out/exports/ordinary")
    assert sorted(record["product_id"] for record in exported) == ["1", "2"]
    audit_records = read_json(tmp_path / "out/audit/ca_metrics")
    assert sorted(record["ca_total"] for record in audit_records) == [-1, 40]
    assert len(read_json(tmp_path / "out/audit/zscore_metrics")) == 2


@pytest.fixture(scope="module")
def supplied(test_data):
    files = pq.read_table(test_data / "sf0.1/csv_handoffs.parquet").to_pylist()
    return {
        file["file_id"]: by_hand.parse_handoff_rows(file["file_text"]) for file in files
    }


def test_parsing_matches_reference_on_sample_handoffs(spark, test_data, supplied):
    actual = transfers.read_csv_handoffs(spark, str(test_data / "sf0.1")).collect()
    assert_same_rows(
        actual,
        [(file_id, *row) for file_id, records in supplied.items() for row in records],
    )


def test_replay_matches_reference_on_sample_handoffs(spark, test_data, supplied):
    expected = []
    for file_id, records in supplied.items():
        valid_rows = [
            (product_id, sku, price, sales, price * sales)
            for product_id, price, _, _, sku, _, sales, _ in records
            if None not in (price, sales)
        ]
        z_scores = by_hand.sample_z_scores([row[2] for row in valid_rows])
        gates_passed = None not in z_scores and all(row[-1] >= 0 for row in valid_rows)
        for row, z in zip(valid_rows, z_scores):
            expected.append(
                (
                    file_id,
                    *row,
                    z,
                    "PREMIUM" if (z or 0) > 2 else "ORDINAIRE",
                    gates_passed,
                )
            )
    actual_df = jobs.segment_from_csv_handoffs(spark, str(test_data / "sf0.1"))
    assert_same_rows(actual_df.collect(), expected)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rng, alphabet = random.Random(5), f'a ,"\\\n\r\t#\0\N{WINE GLASS}{BOM}\x85'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(6000)]
    records = [(texts[n], n, texts[-n]) for n in range(len(texts))]
    df = spark.createDataFrame(records, "first string, n int, last string")
    csv_files.write_csv(df, str(tmp_path), ["n"])
    actual_df = csv_files.read_csv(spark, str(tmp_path), df.schema)
    assert rows(actual_df, "n", "first", "last") == [
        (n, a or None, b or None) for a, n, b in records
    ]
    assert [
        (r["first"], int(r["n"]), r["last"]) for r in _written_records(tmp_path)
    ] == records


@pytest.mark.parametrize("bom", [False, True])
def test_write_csv_sorts_rows_applies_bom_and_overwrites(
    spark, tmp_path, as_if_large, monkeypatch, bom
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 7)
    header = f"{BOM if bom else ''}id\n".encode()
    for row_count in (200, 0):
        csv_files.write_csv(
            spark.range(row_count).repartition(3), str(tmp_path), [F.desc("id")], bom
        )
        contents = [path.read_bytes() for path in tmp_path.glob("*.csv")]
        assert len(contents) > row_count // 7 and all(
            content.startswith(header) for content in contents
        )
        written_ids = [
            int(record["id"]) for record in _written_records(tmp_path, "utf-8-sig")
        ]
        assert written_ids == list(reversed(range(row_count)))
        bom_df = csv_files.detect_byte_order_marks(spark, str(tmp_path))
        assert set(rows(bom_df, "file_has_bom")) == {(bom,)}


@pytest.mark.parametrize("bom", [False, True])
def test_detects_bom_on_hadoop_filesystem(spark, tmp_path, configure, bom):
    configure({f"fs.viewfs.mounttable.store{int(bom)}.link./in": tmp_path.as_uri()})
    df = spark.range(3).select(F.lit("é\r\n").alias("text"))
    csv_files.write_csv(df, str(tmp_path / "csv"), bom=bom)
    bom_df = csv_files.detect_byte_order_marks(
        spark, f"viewfs://store{int(bom)}/in/csv"
    )
    assert set(rows(bom_df, "file_has_bom")) == {(bom,)}


def test_rejects_bom_when_first_column_name_needs_quoting(spark, tmp_path):
    with pytest.raises(ValueError, match="first column"):
        csv_files.write_csv(spark.range(1).toDF("a,b"), str(tmp_path), bom=True)


def test_ordered_write_caps_partition_count_to_keep_filenames_sortable(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_ORDERED_PARTS", 3)
    csv_files.write_csv(spark.range(200).repartition(5), str(tmp_path), ["id"])
    assert len(list(tmp_path.glob("*.csv"))) == 3
    assert [int(record["id"]) for record in _written_records(tmp_path)] == list(
        range(200)
    )
