"""Tests for reading and writing workbooks. The corrupt files are synthetic test data."""

import statistics
import zipfile
from collections import defaultdict
from datetime import date, datetime
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import by_hand, samples
from tests.compare import assert_same_rows, read_json, rows
from tests.samples import build_text_row_xml, build_workbook
from vinledger.plans import uploads
from vinledger.queries import jobs, streams, transfers
from vinledger.schemas import REQUIRED_COLUMNS, SOURCES
from vinledger.sources import workbooks
from vinledger.sources.xlsx_writer import write_workbook

UPLOADS_SCHEMA = "file_id long, upload_id long, source_name string, file_bytes binary"


def _scan(spark, content, *columns):
    files_df = spark.createDataFrame([(1, content)], "file_id int, file_bytes binary")
    return workbooks.scan_workbooks(files_df, columns, ["day"])


def _uploads(spark, sources_by_upload):
    files = [
        (
            upload_id * 10 + i,
            upload_id,
            source,
            samples.build_source_workbook(source, records),
        )
        for upload_id, sources in sources_by_upload.items()
        for i, (source, records) in enumerate(sources.items())
    ]
    return spark.createDataFrame(files, UPLOADS_SCHEMA)


def test_parses_all_cell_types(spark):
    cells = {
        '<c t="s"><v>0</v></c>': " rich text",
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>': "a\rb_x0041_",
        '<c t="inlineStr"><is><t>Na</t></is></c>': "Na",
        '<c t="inlineStr"><is><t/></is></c>': None,
        '<c t="str"><f>A1</f><v>007</v></c>': "007",
        '<c t="e"><v>#REF!</v></c>': None,
        '<c t="b"><v>0</v></c>': "0",
        "<c><f>99+1</f><v>100.0</v></c>": "100",
        "<c><v>24.199999999999999</v></c>": "24.2",
        "<c><v>1E+21</v></c>": "1" + "0" * 21,
        "<c><v>-1.5e-7</v></c>": "-0.00000015",
    }
    shared_strings = [
        "<r><t> rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh>",
        "<t>N/A</t>",
    ]
    content = build_workbook(
        build_text_row_xml("x") + "".join(f"<row>{cell}</row>" for cell in cells),
        shared_strings,
    )
    result_df = workbooks.extract_sheet_rows(_scan(spark, content, "x"))
    assert rows(result_df, "sheet_row", "x") == list(enumerate(cells.values(), 2))


def test_matches_columns_by_exact_name_and_preserves_row_numbers(spark):
    content = build_workbook(
        build_text_row_xml("A", "", "a", "a")
        + '<row r="3"><c r="A3" s="1"/></row>'
        + '<row r="5"><c r="C5"><v>1</v></c><c><v>2</v></c></row>'
        + '<row><c r="AB6"><v>3</v></c></row>'
    )
    scanned_df = _scan(spark, content, "a", "b")
    assert rows(workbooks.extract_sheet_rows(scanned_df)) == [
        (1, 5, "1", None),
        (1, 6, None, None),
    ]
    assert rows(workbooks.extract_file_summaries(scanned_df)) == [
        (1, 2, ["A", "a", "a"], None)
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ("", "2022-06-03 16:12:17"),
        ('<workbookPr date1904="1"/>', "2026-06-04 16:12:17"),
    ],
)
def test_converts_serial_dates_only_in_date_columns(spark, options, expected):
    serial = "<c><v>44715.67519676</v></c>"
    content = build_workbook(
        build_text_row_xml("day", "x") + f"<row>{serial}{serial}</row>", options=options
    )
    result_df = workbooks.extract_sheet_rows(_scan(spark, content, "day", "x"))
    assert rows(result_df, "day", "x") == [(expected, "44715.67519676")]


def test_invalid_files_do_not_fail_the_job(spark, tmp_path):
    header = build_text_row_xml("product_id", "id_web")
    link = build_text_row_xml("1", "W1")
    valid_workbook = build_workbook(header + link)
    files = {
        "a_liaison.xlsx": (valid_workbook, "ok"),
        "b_link.XLSX": (build_workbook(header), "empty"),
        "c_link.xlsx": (
            build_workbook(build_text_row_xml("PRODUCT_ID", "id_web") + link),
            "missing_columns",
        ),
        "d_link.xlsx": (
            build_workbook('<row r="2"><c><v>1</v></c></row>'),
            "missing_columns",
        ),
        "e_link.xlsx": (valid_workbook[:-30], "unreadable"),
        "f_link.xlsx": (valid_workbook.replace(b">W1<", b">W2<"), "unreadable"),
        "g_link.xlsx": (build_workbook(header + link * 12_000 + "<row>"), "unreadable"),
        "h_link.xlsx": (b"product_id;id_web", "unreadable"),
        "i_link.xlsx": (b"", "unreadable"),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _) in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    files_df = uploads.read_workbook_files(spark, str(tmp_path / "in"))
    manifest_rows = rows(uploads.manifest(uploads.scan(files_df)), "file_id", "status")
    assert [status for _, status in manifest_rows] == [
        status for _, status in files.values()
    ]
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    assert transfers.read_workbooks(spark, *folders, loose_files=True).count() == 3
    assert len(read_json(tmp_path / "out/unreadable_files")) == 5


def test_round_trip_preserves_all_data_types(spark, tmp_path):
    timestamp = datetime(2021, 3, 14, 2, 30, 59)
    records = [
        (2**53, 0.1 + 0.2, True, timestamp, date(2025, 1, 1), " =1+1\r\n<b>&amp;\t"),
        (2**53 + 1, -1e-300, False, None, None, "NA"),
        (
            -(2**63),
            float("inf"),
            None,
            None,
            None,
            "\x00\x1b_x0041__x000D\x01\N{WINE GLASS}",
        ),
        (7, 1e22, None, None, None, "long " * 20_000),
    ]
    schema = (
        "id long, x double, flag boolean, at timestamp_ntz, day date, `a <b>.c` string"
    )
    df = spark.createDataFrame(records, schema)
    workbooks.write_workbooks(df, str(tmp_path), "report", ["id"])
    result_df = workbooks.read_typed_workbooks(spark, str(tmp_path), df.schema)
    assert rows(result_df.drop("file_path")) == sorted(records)

    (path,) = tmp_path.glob("*.xlsx")
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None and archive.comment == path.read_bytes()[-1:]
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].findall(".//{*}sheet")
    assert sheet.get("name") == "report"
    id_cells = [
        row[0] for row in parts["xl/worksheets/sheet1.xml"].findall(".//{*}row")
    ]
    assert [cell.get("t") for cell in id_cells[1:]] == [
        "inlineStr",
        "n",
        "n",
        "inlineStr",
    ]


def test_reference_parser_reads_all_cells_of_wide_sheet(spark, tmp_path):
    cells = {f"column{n}": f"text {n}" if n % 7 else None for n in range(60)}
    df = spark.createDataFrame([cells], ", ".join(f"{name} string" for name in cells))
    workbooks.write_workbooks(df.coalesce(1), str(tmp_path), "wide")
    (path,) = tmp_path.glob("*.xlsx")
    non_empty_cells = {name: text for name, text in cells.items() if text}
    assert by_hand.sheet(path.read_bytes()) == (list(cells), {2: non_empty_cells})


def test_full_sheets_roll_over_in_order_and_rerun_overwrites_output(
    spark, tmp_path, as_if_large
):
    for size in (300, 5, 0):
        df = spark.range(size).repartition(5)
        workbooks.write_workbooks(df, str(tmp_path), "ids", ["id"], max_rows=3)
        files_df = workbooks.read_workbook_files(spark, str(tmp_path))
        scanned_df = workbooks.scan_workbooks(files_df, ["id"])
        assert [
            int(row[-1]) for row in rows(workbooks.extract_sheet_rows(scanned_df))
        ] == list(range(size))
        summaries = rows(
            workbooks.extract_file_summaries(scanned_df), "row_count", "column_names"
        )
        assert summaries and all(
            count <= 3 and names == ["id"] for count, names in summaries
        )
        assert not list(tmp_path.glob("part-*"))


def test_reading_corrupt_export_raises(spark, tmp_path):
    (tmp_path / "ids.xlsx").write_bytes(b"cut off")
    with pytest.raises(PySparkException, match="ids.xlsx"):
        workbooks.read_typed_workbooks(
            spark, str(tmp_path), spark.range(0).schema
        ).collect()


def _make_wide_batch(num_rows):
    return pa.record_batch({"text": ["wine " * 100] * num_rows})


def _parse_workbook(content):
    parser = workbooks._SheetParser(["text"], set(), {""}, workbooks.find_exactly)
    return parser.scan([pa.record_batch({"file_id": [1], "file_bytes": [content]})])


def test_writer_memory_usage_is_bounded():
    baseline_bytes = pa.total_allocated_bytes()
    memory_usage = []

    def generate_batches():
        for _ in range(50):
            memory_usage.append(pa.total_allocated_bytes() - baseline_bytes)
            yield _make_wide_batch(1000)

    sheets = workbooks._split_into_sheets(
        generate_batches(), workbooks.MAX_SHEET_DATA_ROWS
    )
    assert len([write_workbook("sheet", ["text"], sheet) for sheet in sheets]) == 1
    assert (
        len(memory_usage) == 50
        and max(memory_usage) < 5 * _make_wide_batch(1000).nbytes
    )


def test_reader_memory_usage_is_bounded():
    input_batch = _make_wide_batch(10_000)
    content = write_workbook("sheet", ["text"], [input_batch] * 10)
    baseline_bytes = pa.total_allocated_bytes()
    row_numbers = []
    for batch in _parse_workbook(content):
        assert pa.total_allocated_bytes() - baseline_bytes < 5 * input_batch.nbytes
        row_numbers += batch["sheet_row"].to_pylist()
    assert row_numbers == [*range(2, 100_002), None]
    assert batch["_summary"][-1]["row_count"].as_py() == 100_000


def test_large_sheet_with_checksum_mismatch_returns_no_rows():
    content = bytearray(write_workbook("sheet", ["text"], [_make_wide_batch(25_000)]))
    # Corrupt the sheet's checksum in the ZIP central directory.
    content[content.rindex(b"PK\x01\x02") + 16] ^= 1
    (row,) = pa.Table.from_batches(_parse_workbook(bytes(content))).to_pylist()
    assert row["sheet_row"] is None and "CRC" in row["_summary"]["problem"]


def test_oversized_cells_are_reported_without_truncation(spark, tmp_path):
    texts = ["é" * 32_767, "a" * 40_000, "\N{WINE GLASS}" * 16_384, None]
    df = spark.createDataFrame(enumerate(texts), "id long, `long.text` string")
    assert workbooks.write_workbooks(df, str(tmp_path), "sheet", ["id"]) == {
        "long.text": 2
    }
    assert read_json(tmp_path) == [{"long.text": 2}]
    result_df = workbooks.read_typed_workbooks(spark, str(tmp_path), df.schema)
    assert rows(result_df.drop("file_path")) == rows(df)


def test_writes_manifest_as_json(spark, test_data, tmp_path):
    manifest_df = transfers.workbook_manifest(
        spark, str(test_data / "sf0.001"), str(tmp_path)
    )
    records = read_json(tmp_path / "manifest")
    assert records
    assert_same_rows(
        [tuple(record.values()) for record in records], manifest_df.collect()
    )


def test_upload_failures_are_isolated_and_rerun_overwrites_upload(
    spark, tmp_path, as_if_large
):
    valid = samples.make_catalogue([10] * 9 + [90])
    failure_cases = {
        "missing_source": {"web": valid["web"]},
        "bad_file": {**valid, "erp": []},
        "erp_orphans": {**valid, "erp": valid["erp"][1:], "web": valid["web"][1:]},
        "web_orphans": {**valid, "web": valid["web"][1:]},
        "no_valid_links": {**valid, "link": [{"product_id": "x", "id_web": "W1"}]},
        "negative_revenue": samples.make_catalogue([-1, -1]),
        "no_variance": samples.make_catalogue([0.1] * 7),
    }
    initial_uploads = {
        **dict(enumerate(failure_cases.values())),
        7: valid,
        8: valid,
        50_000: valid,
    }
    outcomes_df = uploads.run_per_upload(
        _uploads(spark, initial_uploads), str(tmp_path)
    )
    assert [row[1] for row in rows(outcomes_df)] == [*failure_cases, *["completed"] * 3]
    assert rows(outcomes_df)[0][2:] == (["erp", "link"], None, None, None)
    assert rows(outcomes_df)[-1][2:] == ([], 10, 360, 1)

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    audit_counts = dict(
        read_table("audit_records").groupBy("upload_id").count().collect()
    )
    assert [audit_counts[upload_id] for upload_id in range(8)] == [
        1,
        1,
        7,
        7,
        9,
        10,
        11,
        11,
    ]
    assert rows(read_table("premium"), "upload_id", "price") == [
        (7, 90),
        (8, 90),
        (50_000, 90),
    ]

    rerun_uploads = {
        7: samples.make_catalogue([10] * 9 + [70]),
        50_000: failure_cases["no_variance"],
    }
    uploads.run_per_upload(_uploads(spark, rerun_uploads), str(tmp_path))
    assert rows(read_table("premium"), "upload_id", "price") == [(7, 70), (8, 90)]
    assert (read_table("merged").count(), read_table("outcomes").count()) == (20, 10)


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def supplied(folder):
    """Return the test dataset's workbooks in arrival order, parsed with the reference parser."""
    files = (
        pq.read_table(f"{folder}/workbook_uploads.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    for file in files:
        parsed = by_hand.sheet(file["file_bytes"])
        file["status"] = by_hand.expected_workbook_status(file["source_name"], parsed)
        file["header"], file["rows"] = parsed or (None, {})
    return files


@pytest.fixture(scope="module")
def current(supplied):
    latest_files = defaultdict(dict)
    for file in supplied:
        latest_files[file["upload_id"]][file["source_name"]] = file
    return latest_files


def test_read_workbooks_matches_reference(spark, folder, supplied):
    expected = [
        (
            file["file_id"],
            row_number,
            file["source_name"],
            *map(row.get, transfers.WORKBOOK_COLUMNS),
        )
        for file in supplied
        for row_number, row in file["rows"].items()
    ]
    assert_same_rows(transfers.read_workbooks(spark, folder).collect(), expected)


def test_workbook_manifest_matches_reference(spark, folder, supplied):
    expected = []
    for file in supplied:
        metadata = [
            file[name] for name in ("file_id", "upload_id", "source_name", "status")
        ]
        missing = sorted(
            set(REQUIRED_COLUMNS[file["source_name"]]) - set(file["header"] or ())
        )
        details = len(file["rows"]), file["header"], missing
        expected.append(
            (*metadata, *([None] * 3 if file["header"] is None else details))
        )
    assert_same_rows(transfers.workbook_manifest(spark, folder).collect(), expected)


def test_ranked_job_from_workbooks_matches_reference(spark, folder, supplied, tmp_path):
    valid_files = [file for file in supplied if file["status"] == "ok"]
    source_rows = (
        [
            row
            for file in valid_files
            if file["source_name"] == source
            for row in file["rows"].values()
        ]
        for source in SOURCES
    )
    prices, listings, links = by_hand.clean_sources(*source_rows, audited=False)
    valid_links = {
        key: sku for key, sku in links.items() if key in prices and sku in listings
    }
    joined = [
        (key, sku, prices[key], *listings[sku]) for key, sku in valid_links.items()
    ]
    revenue_rows = [
        (key, sku, title, price, qty, price * qty)
        for key, sku, price, title, qty in joined
        if min(price, qty) >= 0
    ]
    positive_prices = [row[3] for row in revenue_rows if row[3] > 0]
    mean = statistics.mean(positive_prices)
    stddev = statistics.pstdev(positive_prices)
    q1, _, q3 = statistics.quantiles(positive_prices, method="inclusive")
    upper_fence, expected = q3 + 1.5 * (q3 - q1), []
    for row in revenue_rows:
        z = (row[3] - mean) / stddev
        segment = "PREMIUM" if z > 2 and row[3] > upper_fence else "ORDINAIRE"
        expected.append((*row, mean, stddev, q1, q3, q3 - q1, z, upper_fence, segment))
    result_df = jobs.run_ranked_job_from_workbooks(spark, folder, str(tmp_path))
    assert_same_rows(result_df.collect(), expected)
    assert len(read_json(tmp_path / "reports/rejected_files")) == len(supplied) - len(
        valid_files
    )


def test_gated_job_per_upload_matches_reference(spark, folder, current):
    expected = []
    for upload_id, files in current.items():
        if missing := sorted(set(SOURCES) - files.keys()):
            outcome, *metrics = "missing_source", None, None, None
        elif any(file["status"] != "ok" for file in files.values()):
            outcome, *metrics = "bad_file", None, None, None
        else:
            sources = (files[source]["rows"].values() for source in SOURCES)
            outcome, *metrics = by_hand.expected_audit_outcome(*sources)
        expected.append((upload_id, outcome, missing, *metrics))
    assert_same_rows(jobs.run_gated_job_per_upload(spark, folder).collect(), expected)


def test_upload_readiness_matches_reference(spark, folder, supplied, current):
    expected = []
    for upload_id, files in current.items():
        statuses = [
            file["status"] for file in supplied if file["upload_id"] == upload_id
        ]
        pending = sorted(
            s for s in SOURCES if s not in files or files[s]["status"] != "ok"
        )
        ready_at = (
            None if pending else max(file["uploaded_at"] for file in files.values())
        )
        rejected_count = len(statuses) - statuses.count("ok")
        expected.append(
            (upload_id, len(statuses), rejected_count, pending, not pending, ready_at)
        )
    assert_same_rows(streams.stream_upload_readiness(spark, folder).collect(), expected)
