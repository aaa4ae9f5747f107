"""Row-by-row Python reference implementations of logic that cannot be expressed in SQL."""

import io
import math
import re
import statistics
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from xml.dom import minidom

import numpy as np

from vinledger.schemas import REQUIRED_COLUMNS

_SPACES = " \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    return float(text) if math.isfinite(float(text)) else None


def integer(cell: str | None) -> int | None:
    value = number(cell)
    if not value:
        return None if value is None else 0
    exact = Fraction(Decimal(cell.strip()))
    rounded = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
    return rounded if -(2**63) <= rounded < 2**63 else None


def timestamp(cell: str | None) -> datetime | None:
    text = (cell or "").strip()
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def parse_csv_records(text: str) -> list[list[str] | None]:
    """Parse the records after the header into fields. A record with an unclosed quote is None."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    records, fields, state = [], [""], "line start"
    for pos, char in enumerate(text):
        if state == "quoted":
            state = "after quote" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "after quote" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == "\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif text[pos : pos + 2] != "\r\n":
            fields[-1] += char
            state = "bare"
    if state != "line start":
        records.append(None if state == "quoted" else fields)
    return records[1:]


def parse_handoff_rows(text: str) -> list[tuple]:
    casts = integer, number, integer, str, str, str, number, timestamp
    valid = (
        fields
        for fields in parse_csv_records(text)
        if fields and len(fields) == len(casts)
    )
    return [
        tuple(cast(f) if f else None for cast, f in zip(casts, fields))
        for fields in valid
    ]


def sheet(content: bytes) -> tuple[list[str], dict[int, dict]] | None:
    """Return the first sheet's header and rows keyed by row number, or None if not a workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_elements(part: str, tag: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            c.data for e in element.getElementsByTagName(tag) for c in e.childNodes
        )

    def parse_cell(cell, column: str | None) -> str | None:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type:
            value = {"inlineStr": get_text(cell, "t"), "e": ""}.get(
                cell_type, raw_value
            )
            value = shared_strings[int(raw_value)] if cell_type == "s" else value
            return None if value in ("", "NA", "N/A", "nan", "NaN", "NULL") else value
        if column == "post_date":
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(float(raw_value) * 86400))
            )
        return np.format_float_positional(float(raw_value), trim="-")

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    header, rows = {}, {}
    for cell in read_elements(f"xl/{first_sheet_path}", "c"):
        col, row_num = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        if row_num == "1":
            header[col] = parse_cell(cell, None)
        else:
            rows.setdefault(int(row_num), {})[header.get(col)] = parse_cell(
                cell, header.get(col)
            )
    return list(header.values()), rows


def expected_workbook_status(source: str, parsed: tuple | None) -> str:
    if parsed is None:
        return "unreadable"
    header, rows = parsed
    if not rows:
        return "empty"
    return "ok" if set(REQUIRED_COLUMNS[source]) <= set(header) else "missing_columns"


def clean_sources(
    erp: list[dict], web: list[dict], link: list[dict], audited: bool
) -> tuple[dict, ...]:
    """Return price by product, (title, sales) by SKU and SKU by product from rows in file order."""
    prices, listings, links = {}, {}, {}
    for row in erp:
        values = [
            integer(row.get(name))
            for name in ("product_id", "onsale_web", "stock_quantity")
        ]
        price = number(row.get("price"))
        status = (row.get("stock_status") or "").strip(_SPACES)
        if None not in (*values, price) and status:
            prices.setdefault(values[0], price)
    for row in link:
        product_id, sku = integer(row.get("product_id")), (
            row.get("id_web") or ""
        ).strip(_SPACES)
        if product_id is not None and sku:
            links.setdefault(product_id, sku.strip() if audited else sku)
    null_markers = {"", "nan", "None", "<NA>"} if audited else {""}
    for row in web:
        texts = (row.get(name) or "" for name in ("sku", "post_title", "post_type"))
        sku, title, post_type = (
            text.strip(None if audited else _SPACES) for text in texts
        )
        status = (row.get("post_status") or "").strip("" if audited else _SPACES)
        sales = (number if audited else integer)(row.get("total_sales"))
        if (
            post_type == "product"
            and not null_markers & {sku, title}
            and sales is not None
        ):
            listings.setdefault(sku, []).append((status == "publish", sales, title))
    deduped = {
        sku: max(candidates, key=lambda x: x[:2])
        for sku, candidates in listings.items()
    }
    return (
        prices,
        {sku: (title, sales) for sku, (_, sales, title) in deduped.items()},
        links,
    )


def sample_z_scores(prices: list[float]) -> list[float | None]:
    if len(set(prices)) < 2:
        return [None] * len(prices)
    mean = statistics.mean(prices)
    stddev = statistics.stdev(prices)
    return [(price - mean) / stddev for price in prices]


def expected_audit_outcome(erp: list[dict], web: list[dict], link: list[dict]) -> tuple:
    """Return an upload's audit outcome, merged row count, revenue and premium count."""
    prices, listings, links = clean_sources(erp, web, link, audited=True)
    if links.keys() - prices.keys():
        return "erp_orphans", None, None, None
    orphan_rate = Decimal(100 * len(set(links.values()) - listings.keys())) / max(
        len(links), 1
    )
    merged = [
        (prices[key], listings[sku][1]) for key, sku in links.items() if sku in listings
    ]
    z_scores = sample_z_scores([price for price, _ in merged])
    failures = {
        "web_orphans": orphan_rate.quantize(Decimal("0.01"), ROUND_HALF_UP) > 5,
        "no_valid_links": not merged,
        "negative_revenue": any(price * sales < 0 for price, sales in merged),
        "no_variance": None in z_scores,
    }
    for outcome in filter(failures.get, failures):
        return outcome, None, None, None
    revenue = sum(price * sales for price, sales in merged)
    return "completed", len(merged), revenue, sum(z - 2 >= 1e-9 for z in z_scores)


def iterative_z_score_tiers(prices: list[float]) -> dict[float, tuple[int, float]]:
    """Return the tier and z-score of each price flagged as an outlier in any iteration."""
    remaining, outliers = np.array([price for price in prices if price > 0]), {}
    for tier in range(1, len(prices) + 1):
        if len(set(remaining)) < 2:
            break
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        z = (remaining - remaining.mean()) / remaining.std()
        mask = (z - 2 >= 1e-9) & (remaining - (q3 + 1.5 * (q3 - q1)) >= 1e-9)
        if not mask.any():
            break
        outliers |= {
            p: (tier, score)
            for p, score in zip(remaining[mask].tolist(), z[mask].tolist())
        }
        remaining = remaining[~mask]
    return outliers


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
