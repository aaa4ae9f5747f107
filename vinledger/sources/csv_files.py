"""Read and write spreadsheet-style CSV: header row, comma delimiter, quotes escaped by doubling."""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vinledger.sources import files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
RECORDS_PER_FILE = 1_000_000

# Part numbers have five digits, so file names would sort out of order with more partitions.
MAX_ORDERED_PARTS = 100_000

_RECORDS_PER_CHUNK = 1000

# Spark's defaults would trim values, escape with a backslash, and alter line breaks and NUL
# characters inside quoted fields.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# CSV grammar. All quantifiers are possessive, so matching runs in linear time and uses no stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
_LENIENT_FIELD_PATTERN = rf'(?>{_FIELD_PATTERN}|"{_QUOTED_TEXT_PATTERN})'
_RECORD_PATTERN = (
    rf"\G({_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def write_csv(
    df: DataFrame, folder: str, order_by: Sequence[Column | str] = (), bom: bool = False
) -> None:
    """Overwrite `folder` with `df` as UTF-8 CSV files, sorted when read in file name order.

    Every file includes the header, and an empty DataFrame still produces one file. If `bom` is
    set, every file starts with a byte-order mark (BOM) so that spreadsheets detect UTF-8.
    """
    if order_by:
        df = _sort_for_write(df, order_by)
    if bom:
        if re.search(r'[",\r\n]', df.columns[0]):
            raise ValueError(
                "With a byte-order mark, the first column's name must need no quotes."
            )
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    files.safe_overwrite_writer(df, folder).options(
        **_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(folder)


def _sort_for_write(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        max(int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions")))
        <= MAX_ORDERED_PARTS
    ):
        return df.orderBy(*order_by)
    return df.repartitionByRange(MAX_ORDERED_PARTS, *order_by).sortWithinPartitions(
        *order_by
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read well-formed CSV using `schema`, or the header as string columns. Empty fields are null."""
    reader = spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.options(**options).csv(path, schema)


def read_csv_by_header(spark: SparkSession, path: str, **options) -> list[DataFrame]:
    """Read files with varying columns and line endings into one all-string DataFrame per header."""
    lines = spark.read.options(**options).text(path, lineSep="\n")
    indexed_lines = lines.filter(F.col("_metadata.file_block_start") == 0).select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers_df = indexed_lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header")
    )
    distinct_headers = sorted(
        header for (header,) in headers_df.select("header").distinct().collect()
    )

    def get_paths_for_header(header: str) -> list[str]:
        rows = (
            headers_df.filter(F.col("header") == header).select("file_path").collect()
        )
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in rows]

    def read_files_with_header(header: str) -> DataFrame:
        paths = get_paths_for_header(header) if len(distinct_headers) > 1 else path
        line_sep = "\r\n" if header.endswith("\r") else "\n"
        return read_csv(
            spark, paths, _schema_from_header(header), lineSep=line_sep, **options
        )

    return list(map(read_files_with_header, distinct_headers))


def _schema_from_header(header: str) -> StructType | None:
    """Build an all-string schema; return None to leave duplicate, empty or malformed names to Spark."""
    names = next(csv.reader(header.removeprefix(BYTE_ORDER_MARK).splitlines()), [""])
    if header.count('"') % 2 or len({name.lower() for name in names if name}) < len(
        names
    ):
        return None
    return StructType([StructField(name, StringType()) for name in names])


def detect_byte_order_marks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return `file_path` and `file_has_bom` for each file that `write_csv` wrote to `path`.

    Executors read only the first bytes. If only Spark can open the files, fall back to summing line
    lengths: Spark's reader skips the BOM, so the total is below the file size when one is present.
    """

    @F.arrow_udf("boolean")
    def has_bom_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(_starts_with_bom, uris.to_pylist()), pa.bool_())

    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    try:
        for (uri,) in paths_df.take(1):
            _starts_with_bom(uri)
    except (OSError, pa.ArrowException):
        lines = spark.read.text(path, lineSep="\n")
        has_bom = F.max("_metadata.file_size") > F.sum(F.octet_length("value") + 1)
        return lines.groupBy(F.col("_metadata.file_path")).agg(
            has_bom.alias("file_has_bom")
        )
    return paths_df.withColumn("file_has_bom", has_bom_udf("file_path"))


def _starts_with_bom(address: str) -> bool:
    fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", address))
    bom_bytes = BYTE_ORDER_MARK.encode()
    with fs.open_input_file(path) as file:
        return file.read(len(bom_bytes)) == bom_bytes


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at `path` as one row of `file_path` and `file_text`, for `split_records`."""
    texts_df = spark.read.text(path, wholetext=True)
    return texts_df.select("_metadata.file_path", F.col("value").alias("file_text"))


def split_records(texts_df: DataFrame, num_fields: int) -> DataFrame:
    """Split the CSV content in `file_text` into records, isolating corruption to a single record.

    Adds `record_no`, the raw `record` and its parsed `fields`, with empty fields as null.
    `fields` itself is null for a malformed record: one with an unclosed quote or a field count
    other than `num_fields`. The BOM, empty lines and the header are skipped. Spark's CSV reader
    cannot be used here because it treats a file truncated inside its last field as complete.
    """
    text = F.regexp_replace("file_text", f"^{BYTE_ORDER_MARK}", "")
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")
    id_cols = texts_df.drop("file_text").columns
    record = F.col("record")
    is_well_formed = record.rlike(
        rf"^(?:{_FIELD_PATTERN},){{{num_fields - 1}}}+{_FIELD_PATTERN}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        texts_df.select(*id_cols, F.posexplode(records).alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        # Splitting is cheap but parsing is not, so spread a large file's records across partitions.
        .repartition(*id_cols, F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
        .withColumn(
            "fields", F.when(is_well_formed, F.transform(fields, _unquote_field))
        )
    )


def _unquote_field(field: Column) -> Column:
    quoted_pattern = f'^"({_QUOTED_TEXT_PATTERN})"'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_replace(field, quoted_pattern, "")),
        )
        .otherwise(field)
    )
