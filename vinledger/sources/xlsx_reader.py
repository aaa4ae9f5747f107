"""Streaming parser for the first sheet of a single XLSX file."""

import math
import posixpath
import re
import zipfile
from collections.abc import Buffer, Collection, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain
from xml.etree import ElementTree

import pyarrow as pa

# A row's cell values, keyed by column number.
Cells = dict[int, str]
Rows = Iterator[tuple[int, Cells]]

# Epochs for serial dates: the default, and the one for workbooks flagged `date1904`.
EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

_CHUNK_BYTES = 2**14

# Most control characters are illegal in XML, so OOXML escapes them, e.g. as `_x001B_`.
_OOXML_ESCAPE_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def read_sheet(
    content: Buffer, date_columns: Collection[str] = ()
) -> tuple[Cells, Rows]:
    """Return the first sheet's header and an iterator of non-empty data rows with row numbers.

    Error cells become empty strings. Numeric cells in `date_columns` are parsed as dates.
    Raises if `content` is corrupt or truncated, possibly after some rows have been yielded.
    """
    rows = _iter_rows(content, date_columns)
    row_number, cells = next(rows, (1, {}))
    if row_number != 1:
        return {}, chain([(row_number, cells)], rows)
    return {column: name for column, name in sorted(cells.items()) if name}, rows


def _iter_rows(content: Buffer, date_columns: Collection[str]) -> Rows:
    with zipfile.ZipFile(pa.BufferReader(content)) as archive:
        sheet_part, shared_strings, epoch = _open_workbook(archive)
        row_number, date_positions, column_numbers = 0, set(), {}
        for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            namespace = row.tag.removesuffix("row")
            cells, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _column_number(letters)
                column = column_numbers[letters] or column + 1
                text = _parse_cell_text(
                    cell,
                    namespace,
                    shared_strings,
                    epoch if column in date_positions else None,
                )
                if text is not None:
                    cells[column] = text
            if row_number == 1:
                date_positions = {
                    column for column, name in cells.items() if name in date_columns
                }
            if cells:
                yield row_number, cells


def _open_workbook(archive: zipfile.ZipFile) -> tuple[str, list[str], datetime]:
    """Return the first sheet's part name (in tab order), the shared strings and the date epoch."""
    main_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(main_part))
    rels = _read_relationships(archive, main_part)
    first_sheet = workbook.find("{*}sheets/{*}sheet")
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    items = (
        _iter_children(archive, rels["sharedStrings"], "*")
        if "sharedStrings" in rels
        else ()
    )
    shared_strings = [
        _extract_rich_text(item, item.tag.removesuffix("si")) for item in items
    ]
    date1904_flags = {
        properties.get("date1904") for properties in workbook.findall("{*}workbookPr")
    }
    return (
        rels[rel_id],
        shared_strings,
        _EPOCH_1904 if date1904_flags & {"1", "true"} else EPOCH_1900,
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    targets = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, xpath: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at `xpath` without loading the full XML tree."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(xpath):
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(xpath):
        yield from parent


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - 64) * 26**exponent
        for exponent, letter in enumerate(letters[::-1])
    )


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate the text of all rich text runs, excluding phonetic hints."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape_ooxml(text)


def _unescape_ooxml(text: str) -> str:
    return (
        _OOXML_ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell_text(
    cell: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    epoch: datetime | None,
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _extract_rich_text(item, namespace)
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return raw_value if cell_type == "str" else None
    if cell_type == "n":
        return _format_number_or_date(float(raw_value), epoch)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "1" if raw_value in ("1", "true") else "0"
    return "" if cell_type == "e" else _unescape_ooxml(raw_value)


def _format_number_or_date(number: float, epoch: datetime | None) -> str:
    """Format `number` as a timestamp if `epoch` is set and it is a serial date within range.

    Otherwise return its shortest decimal representation, without scientific notation.
    """
    if (
        epoch
        and (datetime.min - epoch).days
        <= number
        < (datetime.max - epoch).days + 0.99999
    ):
        return (epoch + timedelta(seconds=math.floor(number * 86400 + 0.5))).isoformat(
            " "
        )
    text = repr(number)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")
