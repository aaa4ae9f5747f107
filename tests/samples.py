"""Builders for small test datasets. All values, including malformed ones, are synthetic."""

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vinledger.schemas import COLUMNS, REQUIRED_COLUMNS, SOURCES

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_INGESTION_FIELDS = {"export_month": pa.date32(), "received_at": pa.timestamp("us")}
_DEFAULTS = {
    "erp": {
        "onsale_web": "1",
        "price": "10",
        "stock_quantity": "5",
        "stock_status": "instock",
    },
    "web": {
        "post_title": "Wine",
        "post_status": "publish",
        "post_type": "product",
        "total_sales": "2",
    },
    "link": {},
}

_BAD_NUMBERS = (
    "",
    " ",
    "NaN",
    "inf",
    "12d",
    "1,5",
    "0x1F",
    "1e999",
    "-",
    "0",
    "-0",
    "-3",
    "2.5",
)
_BAD_TEXTS = (
    "",
    " ",
    "\t",
    NO_BREAK_SPACE,
    "nan",
    "NaN",
    "None",
    "<NA>",
    " NAN\n",
    "#1",
    "=1+1",
)
_FREE_TEXTS = (
    'a "quoted", word',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\r\nreturn\r",
    " <b>&amp;</b> ",
    "\N{WINE GLASS}\x1b_x0041_",
    '""',
)
_DATES = (
    "2021-03-14 02:30:00",
    "2021-11-07T01:30:00",
    " 2024-02-29\t",
    "2023-02-29",
    "0000-00-00 00:00:00",
    "2021-01-05 24:00:00",
    "31/12/2021 23:59",
    "31/02/2021 10:00",
    "2021",
)


def write_table(
    folder: Path, source: str, records: Sequence[Mapping], kind: str
) -> None:
    """Write a source's records to Parquet, defaulting `row_no` to each record's 1-based position."""
    is_monthly = kind == "monthly"
    source_fields = dict.fromkeys(
        (REQUIRED_COLUMNS if is_monthly else COLUMNS)[source], pa.string()
    )
    schema = pa.schema(
        {
            "row_no": pa.int64(),
            **(_INGESTION_FIELDS if is_monthly else {}),
            **source_fields,
        }
    )
    rows = [
        {"row_no": n, **_DEFAULTS[source], **record}
        for n, record in enumerate(records, 1)
    ]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / f"{source}_{kind}.parquet"
    )


def make_catalogue(prices: Sequence[object]) -> dict[str, list[dict]]:
    """Build fully matching ERP, web and link records. Product `n` has SKU `Wn` and the n-th price."""
    ids = range(1, len(prices) + 1)
    return {
        "erp": [
            {"product_id": str(n), "price": str(price)} for n, price in zip(ids, prices)
        ],
        "web": [{"sku": f"W{n}"} for n in ids],
        "link": [{"product_id": str(n), "id_web": f"W{n}"} for n in ids],
    }


def write_exports(
    folder: Path, sources: Mapping[str, Sequence[Mapping]], kind: str = "export"
) -> str:
    for source, records in sources.items():
        write_table(folder, source, records, kind)
    return str(folder)


def with_export_month(
    sources: Mapping[str, Sequence[Mapping]], month: int
) -> dict[str, list[dict]]:
    """Add a default `export_month` and on-time `received_at` for the given month of 2025."""
    metadata = {
        "export_month": date(2025, month, 1),
        "received_at": datetime(2025, month, 10),
    }
    return {
        name: [{**metadata, **r} for r in records] for name, records in sources.items()
    }


def write_dirty_exports(folder: Path, seed: int, products: int = 150) -> str:
    """Write exports with about 10% dirty values, skewed so one SKU accounts for a third of the rows."""
    rng = random.Random(seed)
    write_exports(folder, _generate_dirty_sources(rng, products))
    monthly_sources = {source: [] for source in SOURCES}
    for month in (1, 2, 3, 5, 11):
        cutoff = datetime(2025, month, 15, 9)
        for source, records in _generate_dirty_sources(rng, products // 2).items():
            for record in records:
                delay = rng.choice([0, 0, 1, -3600, rng.randint(-1_200_000, 400_000)])
                record["row_no"] = len(monthly_sources[source])
                record["export_month"] = date(2025, month, 1)
                record["received_at"] = cutoff + timedelta(seconds=delay)
                monthly_sources[source] += [record] * rng.choice([1, 1, 1, 2])
    for records in monthly_sources.values():
        rng.shuffle(records)
    return write_exports(folder, monthly_sources, "monthly")


def _generate_dirty_sources(rng: random.Random, products: int) -> dict[str, list[dict]]:
    def maybe_corrupt(value: object, replacements: Sequence[str]) -> str | None:
        if rng.random() < 0.06:
            return rng.choice([None, *replacements])
        padding = (
            rng.choice([" ", NO_BREAK_SPACE, "\t", "\n"]) if rng.random() < 0.05 else ""
        )
        return f"{padding}{value}{padding}"

    def make_product_id(index: int) -> str | None:
        key = index + (2**53 if index % 17 == 0 else -5)
        key_variants = [key, key, f"{key}.0", f"{key}.4", f"{key}0e-1"]
        return maybe_corrupt(rng.choice(key_variants), _BAD_NUMBERS)

    def make_sku(index: int) -> str:
        return "gift-box" if index % 3 == 0 else f"0{index * 7:04d}"

    sources = {source: [] for source in SOURCES}
    for index in [*range(products), *rng.choices(range(products), k=products // 2)]:
        base_price = 400 if index % 29 == 0 else 5 + index % 40
        price = rng.choice(
            [base_price, base_price, round(base_price * rng.lognormvariate(0, 0.6), 2)]
        )
        erp = {
            "onsale_web": maybe_corrupt(rng.randint(0, 1), _BAD_NUMBERS),
            "price": maybe_corrupt(price, _BAD_NUMBERS),
            "stock_quantity": maybe_corrupt(rng.randint(-1, 3), _BAD_NUMBERS),
            "stock_status": maybe_corrupt(
                rng.choice(["instock", "INSTOCK", "ALL"]), _BAD_TEXTS
            ),
        }
        estate = rng.choice(
            ["Château Rosé", "ROSE\N{COMBINING ACUTE ACCENT} chateau", "!?"]
        )
        year = rng.choice(["", "2019", "2020", "1999 n° 12020", "1899"])
        web = {
            **{name: rng.choice([None, "", *_FREE_TEXTS]) for name in COLUMNS["web"]},
            "sku": maybe_corrupt(make_sku(index), _BAD_TEXTS),
            "post_title": maybe_corrupt(
                f"{estate} {year}{rng.choice(_FREE_TEXTS)}", _BAD_TEXTS
            ),
            "post_status": maybe_corrupt(
                rng.choice(["publish", "publish", "draft"]), _BAD_TEXTS
            ),
            "post_type": maybe_corrupt("product", ["attachment", "Product", ""]),
            "total_sales": maybe_corrupt(rng.randint(0, 9), _BAD_NUMBERS),
            "average_rating": maybe_corrupt(rng.randint(0, 50) / 10, _BAD_NUMBERS),
            "rating_count": maybe_corrupt(rng.randint(0, 9), _BAD_NUMBERS),
            "post_date": rng.choice(_DATES),
            "post_modified": rng.choice([None, *_DATES]),
        }
        link_sku = rng.choice(
            [
                *[make_sku(index)] * 12,
                make_sku(index)[1:],
                make_sku(index).upper() + ".0",
            ]
        )
        sources["erp"].append({"product_id": make_product_id(index), **erp})
        sources["web"] += [dict(web) for _ in range(rng.choice([1, 1, 1, 2]))]
        link = {
            "product_id": make_product_id(index),
            "id_web": maybe_corrupt(link_sku, _BAD_TEXTS),
        }
        sources["link"].append(link)
    for records in sources.values():
        rng.shuffle(records)
    return sources


def build_workbook(
    rows_xml: str, shared_strings: Sequence[str] = (), options: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet holds `rows_xml` but is stored after the empty second sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries_xml = "".join(
            f'<Relationship Id="rId{n}" Type="{rels_namespace}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{entries_xml}</Relationships>"

    sheets_xml = '<sheets><sheet name="Data" r:id="rId2"/><sheet name="Notes" r:id="rId1"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{options}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "notes.xml"),
            ("worksheet", "/xl/data.xml"),
            ("sharedStrings", "texts.xml"),
        ),
        "xl/notes.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/data.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/texts.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_text_row_xml(*texts: str) -> str:
    cells = "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
    return f"<row>{cells}</row>"


def build_source_workbook(source: str, records: Sequence[Mapping]) -> bytes:
    """Build a workbook from a source's records, with the required columns plus any extra fields."""
    columns = dict.fromkeys(chain(REQUIRED_COLUMNS[source], *records))
    rows = ({**_DEFAULTS[source], **record} for record in records)
    return build_workbook(
        build_text_row_xml(*columns)
        + "".join(build_text_row_xml(*map(r.get, columns)) for r in rows)
    )
