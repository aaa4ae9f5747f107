"""Read multiple XLSX workbooks into a DataFrame, and write a DataFrame to multiple workbooks.

XLSX is not splittable, so the file is the unit of parallelism for both reads and writes. Tasks keep
workbooks compressed in memory and process their rows in small batches.
"""

import json
import logging
from collections.abc import Buffer, Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, count, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from vinledger.sources import files
from vinledger.sources.xlsx_reader import read_sheet
from vinledger.sources.xlsx_writer import write_workbook

log = logging.getLogger(__name__)

MAX_SHEET_DATA_ROWS = 1_048_575
MAX_CELL_CHARS = 32_767
OVERLONG_CELLS_FILE = "_overlong_cells.json"

# Resolves column names to positions, given a header that maps each position to a name.
ColumnResolver = Callable[[dict[int, str], Sequence[str]], list[int | None]]

# Cell values that are read as null.
NA_VALUES = ("NA", "N/A", "nan", "NaN", "NULL")

_MAX_SHEET_BYTES = 256 * 2**20
_CELL_MARKUP_BYTES = 64
_BATCH_ROWS = 10_000
_SPOOL_BYTES = 2**20
_RENAME_THREADS = 16
_TRAILER = b"\n"
_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)
_SUMMARY_TYPE = pa.struct(
    {
        "row_count": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# The _SUCCESS marker must not be written until the part files have been renamed.
_ONE_RECORD_PER_FILE = {
    "maxRecordsPerFile": 1,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def read_workbook_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Load `file_path` and `file_bytes` for each workbook at `path` (a file, directory or glob)."""
    binary_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.[xX][lL][sS][xX]", **options
    )
    # Spark's file scan skips zero-byte files, but a manifest must include them.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_df.inputFiles(), pa.string())})
    )
    normalized_path = F.regexp_replace("uri", "^([^/]+)///", "$1/").alias("file_path")
    empty_df = listing_df.select(normalized_path).subtract(
        binary_df.select("_metadata.file_path")
    )
    non_empty_df = binary_df.select(
        "_metadata.file_path", F.col("content").alias("file_bytes")
    )
    return non_empty_df.unionByName(empty_df.withColumn("file_bytes", F.lit(b"")))


def find_exactly(header: dict[int, str], columns: Sequence[str]) -> list[int | None]:
    """Resolve column positions by exact name, using the leftmost match for duplicate names."""
    positions = {name: position for position, name in reversed(header.items())}
    return [positions.get(name) for name in columns]


@dataclass(frozen=True)
class HeaderNameResolver:
    """Maps header cells to column names that are unique under Spark's case-insensitive matching.

    Across files, names that differ only in case map to the same column. Within a file, `reserved`
    or duplicate names get the suffix `_2`, `_3` and so on; `preferred` spellings take precedence.
    """

    preferred: Collection[str] = ()
    reserved: Collection[str] = ()

    def columns(self, workbooks_df: DataFrame) -> list[str]:
        """Return the column names of all readable workbooks, left to right. Reads headers only."""
        labels = F.posexplode(read_header_names(F.col("file_bytes"), self._labels))
        positions_df = (
            workbooks_df.select(labels.alias("place", "label"))
            .groupBy("label")
            .min("place")
        )
        canonical_names = {}
        for label, _ in sorted(positions_df.collect(), key=lambda row: row[::-1]):
            if label in self.preferred or label.lower() not in canonical_names:
                canonical_names[label.lower()] = label
        return list(canonical_names.values())

    def find(self, header: dict[int, str], columns: Sequence[str]) -> list[int | None]:
        """Resolve the positions of `columns` in one file's header, ignoring case."""
        positions = {
            label.lower(): position for position, label in self._labels(header).items()
        }
        return [positions.get(name.lower()) for name in columns]

    def _labels(self, header: dict[int, str]) -> dict[int, str]:
        labels, used_names = {}, set(self.reserved)
        for position, name in sorted(
            header.items(), key=lambda cell: cell[1] not in self.preferred
        ):
            candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
            labels[position] = next(
                label for label in candidates if label.lower() not in used_names
            )
            used_names.add(labels[position].lower())
        return labels


def scan_workbooks(
    workbooks_df: DataFrame,
    columns: Sequence[str] = (),
    date_columns: Collection[str] = (),
    na_values: Collection[str] = NA_VALUES,
    find_columns: ColumnResolver = find_exactly,
) -> DataFrame:
    """Parse each workbook once, for both `extract_sheet_rows` and `extract_file_summaries`.

    Workbooks are read from `file_bytes`; the other input columns identify the file and are passed
    through. The requested `columns` are returned as strings, and are null if a file lacks them.
    """
    schema = StructType([*workbooks_df.drop("file_bytes").schema]).add(
        "sheet_row", "integer"
    )
    for name in columns:
        schema.add(name, "string")
    summary_schema = StructType.fromDDL(
        "row_count long, column_names array<string>, problem string"
    )
    parser = _SheetParser(
        list(columns), set(date_columns), {"", *na_values}, find_columns
    )
    return workbooks_df.mapInArrow(parser.scan, schema.add("_summary", summary_schema))


@dataclass(frozen=True)
class _SheetParser:
    """Executor-side parser for `scan_workbooks`. Emits each file's rows, then a summary row."""

    columns: list[str]
    date_columns: set[str]
    missing_texts: set[str]
    find_columns: ColumnResolver

    @cached_property
    def row_schema(self) -> pa.Schema:
        return pa.schema(
            {"sheet_row": pa.int32(), **dict.fromkeys(self.columns, pa.string())}
        )

    @cached_property
    def no_row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{}], self.row_schema)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_metadata = batch.drop_columns("file_bytes")
            names = [*file_metadata.schema.names, *self.row_schema.names, "_summary"]
            chunks, file_indices, summaries = [], [], []
            for index, content in enumerate(batch["file_bytes"]):
                for rows, summary in self._rows_then_summary(
                    content.as_buffer() or b""
                ):
                    chunks.append(rows)
                    file_indices += [index] * len(rows)
                    summaries += [summary] * len(rows)
                    if len(file_indices) >= _BATCH_ROWS or (
                        summary and index == len(batch) - 1
                    ):
                        arrays = (
                            file_metadata.take(file_indices).columns
                            + pa.concat_batches(chunks).columns
                        )
                        yield pa.record_batch(
                            [*arrays, pa.array(summaries, _SUMMARY_TYPE)], names
                        )
                        chunks, file_indices, summaries = [], [], []

    def _rows_then_summary(
        self, content: Buffer
    ) -> Iterator[tuple[pa.RecordBatch, dict | None]]:
        """Yield a file's row batches, then its summary. A corrupt file yields only the summary.

        Corruption can surface as almost any exception, and as late as the final checksum. Rows are
        therefore buffered until parsing finishes, spilling to disk above `_SPOOL_BYTES`.
        """
        with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
            summary = self._parse_or_explain(content, spool)
            if "problem" not in summary:
                spool.seek(0)
                yield from ((rows, None) for rows in pa.ipc.open_stream(spool))
        yield self.no_row, summary

    def _parse_or_explain(self, content: Buffer, spool: IO[bytes]) -> dict:
        """Parse a file into `spool` and return its summary, with any parse error as `problem`.

        Out-of-memory and disk errors do not indicate a corrupt file, so they propagate.
        """
        summary = {"row_count": 0}
        batches = self._parse(content, summary)
        with pa.ipc.new_stream(spool, self.row_schema) as spool_writer:
            while True:
                try:
                    rows = next(batches, None)
                except MemoryError:
                    raise
                except Exception as error:
                    return {"problem": f"{type(error).__name__}: {error}"}
                if rows is None:
                    return summary
                if self.columns:
                    spool_writer.write_batch(rows)

    def _parse(self, content: Buffer, summary: dict) -> Iterator[pa.RecordBatch]:
        """Yield the file's rows in batches, recording the row count and header in `summary`."""
        header, rows = read_sheet(content, self.date_columns)
        positions = self.find_columns(header, self.columns)
        summary["column_names"] = list(header.values())
        for batch in batched(rows, _BATCH_ROWS):
            row_numbers, cells = zip(*batch)
            summary["row_count"] += len(row_numbers)
            arrays = (self._column(cells, position) for position in positions)
            yield pa.record_batch([row_numbers, *arrays], schema=self.row_schema)

    def _column(self, rows: Sequence[dict[int, str]], position: int | None) -> pa.Array:
        if position is None:
            return pa.nulls(len(rows), pa.string())
        values = (cells.get(position) for cells in rows)
        return pa.array(
            [None if value in self.missing_texts else value for value in values],
            "string",
        )


def read_header_names(
    file_bytes: Column, rename: Callable[[dict], dict] = dict
) -> Column:
    """Return a workbook's column names in order, or null if unreadable. Reads the header only."""

    def parse_header(content: bytes | None) -> list[str] | None:
        try:
            return [
                name
                for _, name in sorted(rename(read_sheet(content or b"")[0]).items())
            ]
        except MemoryError:
            raise
        except Exception:
            return None

    @F.arrow_udf("array<string>")
    def headers(contents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_header(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    return headers(file_bytes)


def extract_sheet_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the data rows of readable workbooks, with their file metadata and `sheet_row`."""
    return scanned_df.filter(F.isnotnull("sheet_row")).drop("_summary")


def extract_file_summaries(scanned_df: DataFrame) -> DataFrame:
    """Return one row per file with `row_count` and `column_names`, or `problem` if unreadable."""
    metadata_columns = scanned_df.columns[: scanned_df.columns.index("sheet_row")]
    return scanned_df.filter(F.isnull("sheet_row")).select(
        *metadata_columns, "_summary.*"
    )


def read_typed_workbooks(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read `write_workbooks` output as `schema` plus `file_path`. A corrupt file fails the read."""
    scanned_df = scan_workbooks(
        read_workbook_files(spark, path),
        schema.names,
        date_columns=[
            field.name for field in schema if isinstance(field.dataType, _DATE_TYPES)
        ],
        na_values=(),
    )
    error = F.concat("file_path", F.lit(": "), "_summary.problem")
    is_data_row = F.when(error.isNotNull(), F.raise_error(error)).otherwise(
        F.isnotnull("sheet_row")
    )
    typed_columns = (
        scanned_df[f"`{field.name}`"].cast(field.dataType) for field in schema
    )
    return scanned_df.filter(is_data_row).select(*typed_columns, "file_path")


def write_workbooks(
    df: DataFrame,
    folder: str,
    sheet: str,
    order_by: Sequence[Column | str] = (),
    max_rows: int = MAX_SHEET_DATA_ROWS,
) -> dict[str, int]:
    """Overwrite `folder` with `df` as single-sheet workbooks whose file names sort in row order.

    Each task serializes its partition into as many workbooks as needed. The bytes go through
    Spark's text writer, one record per file, so reruns and task retries behave as for any other
    output. The line separator that the writer appends becomes the ZIP archive comment.

    Strings over the spreadsheet cell limit are not truncated. Per-column counts of such cells are
    returned, logged, and written to `OVERLONG_CELLS_FILE` in the folder.
    """
    header = df.columns

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sheet_batches in _split_into_sheets(
            batches, min(max_rows, MAX_SHEET_DATA_ROWS)
        ):
            content = write_workbook(sheet, header, sheet_batches, _TRAILER)
            yield _to_record_batch(pa.py_buffer(content)[: -len(_TRAILER)])
            del content

    ordered_df = df.orderBy(*order_by) if order_by else df
    # Use positional column names, because `mapInArrow` fails on names that contain a dot.
    positional_df = ordered_df.toDF(*map(str, range(len(header))))
    observation = Observation()
    observed_df = positional_df.observe(
        observation, *(_overlong_cells(*column) for column in positional_df.dtypes)
    )
    workbooks_df = observed_df.mapInArrow(serialize_partition, "content binary")
    writer = files.safe_overwrite_writer(
        workbooks_df.select(F.col("content").cast("string")), folder
    )
    writer.options(**_ONE_RECORD_PER_FILE).text(
        folder, "none", lineSep=_TRAILER.decode()
    )
    _rename_part_files(
        df.sparkSession, folder, sheet, write_workbook(sheet, header, [])
    )
    overlong_counts = {
        header[int(position)]: n for position, n in observation.get.items() if n
    }
    if overlong_counts:
        log.warning(
            "Cells in %s are too long for a spreadsheet: %s", folder, overlong_counts
        )
        report = json.dumps(overlong_counts).encode()
        files.write_bytes(
            df.sparkSession, files.join(folder, OVERLONG_CELLS_FILE), report
        )
    files.write_bytes(df.sparkSession, files.join(folder, "_SUCCESS"), b"")
    return overlong_counts


def _overlong_cells(column: str, dtype: str) -> Column:
    """Build an aggregate that counts cells over the spreadsheet limit, in UTF-16 code units."""
    text = F.col(column) if dtype == "string" else F.lit("")
    code_units = F.octet_length(F.encode(text, "UTF-16LE")) / 2
    is_too_long = (F.octet_length(text) > MAX_CELL_CHARS) & (
        code_units > MAX_CELL_CHARS
    )
    return F.count_if(is_too_long).alias(column)


def _to_record_batch(content: pa.Buffer) -> pa.RecordBatch:
    """Wrap `content` in a single-row record batch without copying it."""
    offsets = pa.array([0, content.size], pa.int32()).buffers()[1]
    column = pa.Array.from_buffers(pa.binary(), 1, [None, offsets, content])
    return pa.record_batch({"content": column})


def _split_into_sheets(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches into sheets, rolling over at `max_rows` or the estimated XML size limit.

    Batches are fetched lazily, so each sheet must be fully consumed before advancing to the next.
    """

    def assign_sheet_indices() -> Iterator[tuple[int, pa.RecordBatch]]:
        sheet_index, row_count, estimated_bytes = 0, 0, 0
        for batch in batches:
            while len(batch):
                chunk = batch[: max_rows - row_count]
                batch = batch[max_rows - row_count :]
                yield sheet_index, chunk
                row_count += len(chunk)
                estimated_bytes += (
                    chunk.nbytes + _CELL_MARKUP_BYTES * len(chunk) * chunk.num_columns
                )
                if row_count == max_rows or estimated_bytes >= _MAX_SHEET_BYTES:
                    sheet_index = sheet_index + 1
                    row_count = 0
                    estimated_bytes = 0

    return (
        map(itemgetter(1), chunks)
        for _, chunks in groupby(assign_sheet_indices(), itemgetter(0))
    )


def _rename_part_files(
    spark: SparkSession, folder: str, sheet: str, empty_workbook: bytes
) -> None:
    """Rename the new part files to numbered `.xlsx` files, preserving their order."""

    def get_sort_key(name: str) -> tuple[int, int]:
        _, partition, *_, counter = name.removesuffix(".txt").split("-")
        return int(partition), int(counter.removeprefix("c"))

    def rename(file_number: int, name: str) -> None:
        target = files.join(folder, f"{sheet}-{file_number:08d}.xlsx")
        files.rename(spark, files.join(folder, name), target)

    part_files = sorted(files.list_names(spark, folder, "part-*"), key=get_sort_key)
    # Spark writes a file for the first partition even when it is empty.
    if files.get_size_bytes(spark, files.join(folder, part_files[0])) == 0:
        files.write_bytes(spark, files.join(folder, part_files[0]), empty_workbook)
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, range(1, len(part_files) + 1), part_files))
