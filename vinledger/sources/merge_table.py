"""A keyed Parquet table that supports upserts, for clusters without a transactional table format."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinledger.operators.dedup import dedup_priority
from vinledger.operators.periods import distinct_periods
from vinledger.runtime import run_in_parallel
from vinledger.sources import files
from vinledger.sources.tables import read_folders

LOAD_NO_COL = "load_no"
_LOADS_DIR = "loads"
_COMMITTED = "_COMMITTED"

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts by keeping each key's row from the latest load."""
    return lambda df: dedup_priority(df, keys, [F.desc(LOAD_NO_COL)])


class _LoadRange(NamedTuple):
    """Identifies the directory holding loads `first` through `last` of one partition."""

    partition: str
    first: int
    last: int

    @property
    def loads(self) -> str:
        return f"{self.first:012d}-{self.last:012d}"

    @property
    def name(self) -> str:
        return f"{self.partition}{_LOADS_DIR}={self.loads}"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table: `combine` reduces all loads, tagged by `load_no`, to one row per key.

    Each load writes a new directory that becomes visible only once committed, so a failed load
    leaves the table unchanged. A directory is compacted only when the newer ones total half its
    size. A load's cost therefore scales with its size, and the directory count stays logarithmic.

    If `period` names a non-null date column, each period is an independent partition and a load
    touches only its own periods. Rows flagged in the `tombstone` column delete their key and are
    purged once no older data remains. Files are sorted by `sort_by` so range filters can skip most.

    Concurrent writers are not supported. A writer deletes only the directories it wrote, one load
    after they are superseded, which gives in-flight reads time to finish.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: MergeFunction = lambda df: df
    period: str | None = None
    tombstone: str | None = None
    sort_by: Sequence[str] = ()
    _written: set[_LoadRange] = field(default_factory=set, init=False)

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows. Filters and semi-joins on keys are pushed down below the merge."""
        active_by_partition = [
            self._current(partition) for partition in self._partitions(periods)
        ]
        df = self._stored(
            [folder for folders in active_by_partition for folder in folders]
        )
        if any(len(folders) > 1 for folders in active_by_partition):
            df = self.combine(df)
        return self._without_tombstones(df).select(*self.schema.names)

    def merge(self, df: DataFrame) -> None:
        """Merge `df` into the table. With `period`, it is read twice and periods commit separately."""
        partitions = self._partitions(
            distinct_periods(df, self.period) if self.period else None
        )
        if not partitions:
            return
        active_folders = {
            folder for partition in partitions for folder in self._current(partition)
        }
        self._clear(
            {f for f in self._written if f.partition in partitions} - active_folders
        )
        load_no = max((folder.last for folder in active_folders), default=0) + 1
        new_folders = [
            _LoadRange(partition, load_no, load_no) for partition in partitions
        ]
        load_df = df.select(
            *self.schema.names, F.lit(load_no).cast("long").alias(LOAD_NO_COL)
        )
        self._write(self.combine(load_df), new_folders)
        run_in_parallel(
            self.spark, *(partial(self._compact, partition) for partition in partitions)
        )

    def load_count(self) -> int:
        """Return the highest committed load number."""
        active_by_partition = map(self._current, self._partitions())
        return max(
            (folder.last for folders in active_by_partition for folder in folders),
            default=0,
        )

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need, for a retention policy to delete later."""
        superseded = []
        for partition in self._partitions():
            if active_folders := self._current(partition):
                candidates = (
                    f
                    for f in self._folders(partition)
                    if f.last <= active_folders[0].last
                )
                superseded += [
                    self._path(folder)
                    for folder in candidates
                    if folder not in active_folders
                ]
        return sorted(superseded)

    def _compact(self, partition: str) -> None:
        active_folders = self._current(partition)
        num_to_compact = 0
        newer_bytes = 0
        for count, folder in enumerate(active_folders, 1):
            size = files.get_size_bytes(self.spark, self._path(folder))
            num_to_compact = count if 2 * newer_bytes >= size else num_to_compact
            newer_bytes += size
        if num_to_compact > 1:
            df = self.combine(self._stored(active_folders[:num_to_compact]))
            df = (
                self._without_tombstones(df)
                if num_to_compact == len(active_folders)
                else df
            )
            self._write(
                df,
                [
                    _LoadRange(
                        partition,
                        active_folders[num_to_compact - 1].first,
                        active_folders[0].last,
                    )
                ],
            )

    def _write(self, df: DataFrame, folders: list[_LoadRange]) -> None:
        partition_by = [self.period] if self.period else []
        sorted_df = df.orderBy(*partition_by, *self.sort_by) if self.sort_by else df
        if self.period:
            writer = sorted_df.withColumn(_LOADS_DIR, F.lit(folders[0].loads)).write
            writer = writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            )
            writer.parquet(self.path, partitionBy=[self.period, _LOADS_DIR])
        else:
            files.safe_overwrite_writer(sorted_df, self._path(*folders)).parquet(
                self._path(*folders)
            )
        for folder in folders:
            files.write_bytes(
                self.spark, files.join(self._path(folder), _COMMITTED), b""
            )
        self._written.update(folders)

    def _clear(self, owned_folders: set[_LoadRange]) -> None:
        for folder in owned_folders:
            fs, hadoop_path = files.get_fs_and_path(self.spark, self._path(folder))
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _partitions(self, periods: Iterable[date] | None = None) -> list[str]:
        if not self.period:
            return [""]
        if periods is None:
            names = files.list_names(self.spark, self.path, f"{self.period}=*")
            return [f"{name}/" for name in names]
        return [f"{self.period}={period}/" for period in periods]

    def _folders(self, partition: str) -> list[_LoadRange]:
        names = files.list_names(
            self.spark, files.join(self.path, partition), f"{_LOADS_DIR}=*"
        )
        return [
            _LoadRange(partition, *map(int, name.partition("=")[2].split("-")))
            for name in names
        ]

    def _current(self, partition: str) -> list[_LoadRange]:
        """Return the minimal set of committed directories covering all loads, newest first."""
        active_folders = []
        for folder in sorted(
            self._folders(partition), key=lambda f: (-f.last, f.first)
        ):
            is_uncovered = not active_folders or folder.last < active_folders[-1].first
            if is_uncovered and files.exists(
                self.spark, files.join(self._path(folder), _COMMITTED)
            ):
                active_folders.append(folder)
        return active_folders

    def _path(self, folder: _LoadRange) -> str:
        return files.join(self.path, folder.name)

    def _stored(self, folders: Iterable[_LoadRange]) -> DataFrame:
        schema = StructType(list(self.schema)).add(LOAD_NO_COL, "long")
        names = [folder.name for folder in folders]
        return read_folders(self.spark, self.path, names, schema).select(*schema.names)

    def _without_tombstones(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(self.tombstone)) if self.tombstone else df
