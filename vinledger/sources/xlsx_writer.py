"""Serialize Arrow record batches to a single-sheet XLSX file."""

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from itertools import chain
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc

from vinledger.sources.xlsx_reader import EPOCH_1900

# These characters are illegal in XML, so OOXML escapes them, e.g. as `_x001B_`. An underscore that
# could be mistaken for the start of an escape sequence is also escaped.
_ILLEGAL_XML_CHARS = rf"[\x00-\x08\x0b\x0c\x0e-\x1f{chr(0xFFFE)}{chr(0xFFFF)}]"
_NEEDS_ESCAPE_PATTERN = re.compile(_ILLEGAL_XML_CHARS + "|_(?=x[0-9a-fA-F]{4})")
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'

# Static parts of a single-sheet workbook, per Office Open XML. Style 1 is the date format.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name={sheet} sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}">'
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts><font><sz val="11"/></font></fonts>'
        '<fills><fill><patternFill patternType="none"/></fill></fills>'
        "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
        '<cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}


def write_workbook(
    sheet_name: str,
    header: Sequence[str],
    batches: Iterable[pa.RecordBatch],
    comment: bytes = b"",
) -> bytes:
    """Return the bytes of a single-sheet workbook containing `header` and the rows of `batches`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = comment
        for name, template in _PARTS.items():
            archive.writestr(
                name, _XML_DECLARATION + template.format(sheet=quoteattr(sheet_name))
            )
        with archive.open("xl/worksheets/sheet1.xml", "w") as stream:
            stream.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
            )
            next_row = 1
            for batch in chain(
                [pa.record_batch([[name] for name in header], header)], batches
            ):
                stream.write(_serialize_rows(batch, next_row))
                next_row += len(batch)
            stream.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _serialize_rows(batch: pa.RecordBatch, first_row: int) -> bytes:
    """Serialize a batch to XML using vectorized column operations. Empty cells are omitted."""
    row_numbers = pa.array(range(first_row, first_row + len(batch))).cast(pa.string())
    cells = (
        _concat(
            f'<c r="{_column_letters(index)}',
            row_numbers,
            '" ',
            _serialize_cell_values(column),
            "</c>",
        ).fill_null("")
        for index, column in enumerate(batch.columns)
    )
    rows = _concat('<row r="', row_numbers, '">', *cells, "</row>")
    return b"".join(rows.cast(pa.binary()).to_pylist())


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _serialize_cell_values(column: pa.Array) -> pa.Array:
    """Build the XML that follows each cell reference. Strings are never written as formulas."""
    if pa.types.is_boolean(column.type):
        return pc.if_else(column, 't="b"><v>1</v>', 't="b"><v>0</v>')
    if pa.types.is_timestamp(column.type) or pa.types.is_date(column.type):
        local_times = (
            pc.local_timestamp(column) if pa.types.is_timestamp(column.type) else column
        )
        seconds = pc.seconds_between(EPOCH_1900, local_times.cast(pa.timestamp("us")))
        return _concat(
            's="1"><v>', pc.divide(seconds, 86400.0).cast(pa.string()), "</v>"
        )
    text = column.cast(pa.string())
    inline_strings = _concat(
        't="inlineStr"><is><t xml:space="preserve">', _escape_xml(text), "</t></is>"
    )
    if pa.types.is_integer(column.type):
        is_representable = pc.and_(
            pc.greater_equal(column, -(2**53)), pc.less_equal(column, 2**53)
        )
    elif pa.types.is_floating(column.type) or pa.types.is_decimal(column.type):
        is_representable = pc.is_finite(column)
    else:
        return pc.if_else(pc.equal(text, ""), None, inline_strings)
    return pc.if_else(
        is_representable, _concat('t="n"><v>', text, "</v>"), inline_strings
    )


def _escape_xml(text: pa.Array) -> pa.Array:
    escape_mask = pc.match_substring_regex(text, f"{_ILLEGAL_XML_CHARS}|_x").fill_null(
        False
    )
    if cells := text.filter(escape_mask).to_pylist():
        escaped = [
            _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", cell)
            for cell in cells
        ]
        text = pc.replace_with_mask(text, escape_mask, pa.array(escaped))
    for character, entity in _XML_ENTITIES.items():
        text = pc.replace_substring(text, character, entity)
    return text
