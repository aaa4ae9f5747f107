"""Directory listing and marker file helpers built on the Hadoop FileSystem API that Spark uses."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# File names that an incomplete write by this library can leave in its output directory.
_OUTPUT_FILE = re.compile(
    r"part-.*|_temporary|_COMMITTED|_.*\.json|\..*\.crc|.*-[0-9]{8}\.xlsx"
)

# Reader options that skip checksum verification for local files. Hadoop would otherwise reject a
# file that no longer matches its checksum sidecar file.
SKIP_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything exists at `path`, which may be a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching `pattern`, or an empty list if `folder` is missing."""
    fs, hadoop_path = get_fs_and_path(spark, join(folder, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of a file or directory, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, or return None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file. `target` must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output, complete or partial, in `folder`.

    Raises `FileExistsError` if it holds anything else, so a mistyped path does not cause data loss.
    """
    spark = df.sparkSession
    if exists(spark, folder) and not exists(spark, join(folder, "_SUCCESS")):
        names = list_names(spark, folder)
        if is_file(spark, folder) or not all(map(_OUTPUT_FILE.fullmatch, names)):
            raise FileExistsError(
                f"{folder} holds something other than an earlier output."
            )
    return df.write.mode("overwrite")
