"""Versioned Parquet tables, optionally partitioned by day."""

from collections import Counter
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from tickertide.functions.times import DAY, epoch_day
from tickertide.operators.columns import conform_schema, empty_table
from tickertide.session import estimate_num_partitions
from tickertide.sources.files import Location
from tickertide.sources.inputs import read_landing
from tickertide.sources.scratch import stage_and_measure
from tickertide.sources.versions import get_current_version, next_version

_DAY_PARTITION_COLUMN = "epoch_day"
_LISTING_THREADS = 8

# Minimum row count that justifies a separate output file.
_MIN_FILE_ROWS = 2_048


@dataclass(frozen=True)
class Table:
    """A table with an explicit schema. Supports concurrent readers, but only one writer at a time.

    ``key`` lists the primary key columns. With a ``time_column`` (epoch seconds, a timestamp
    or a date), rows are partitioned by UTC day, so time range reads prune partitions.
    ``key_fixes_day`` declares that a key always maps to the same day, so key lookups scan
    only that partition. A table that was never written reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ("id",)
    time_column: str | None = None
    key_fixes_day: bool = False

    @property
    def root(self) -> Location:
        return Location(self.spark, self.path)

    def version(self) -> int:
        """Return the current version number, which counts full and partial overwrites."""
        return get_current_version(self.root).number

    def identity(self) -> Column:
        """Return the struct that identifies a row: the key columns, plus the day if ``key_fixes_day`` is set."""
        partition_columns = (
            [epoch_day(self._seconds()).alias(_DAY_PARTITION_COLUMN)]
            if self.key_fixes_day
            else []
        )
        return F.struct(*self.key, *partition_columns)

    def folders(self, start: int | None = None, end: int | None = None) -> list[str]:
        """List the current data directories, relative to the root, that may contain rows in a time range."""
        version = get_current_version(self.root)
        version_dir = self.root / version.folder
        if self.time_column is None:
            return [version.folder] if version_dir.exists() else []
        partition_dirs = [
            f"{version.folder}/{name}"
            for name in version_dir.names()
            if name.startswith(_DAY_PARTITION_COLUMN)
        ]
        return [
            folder
            for folder in (*partition_dirs, *version.kept)
            if _day_overlaps_range(_parse_partition_day(folder), start, end)
        ]

    def paths(self) -> list[str]:
        """Return the current data paths, for use by plain Parquet readers."""
        return [(self.root / folder).path for folder in self.folders()]

    def is_larger_than(self, size_bytes: int) -> bool:
        """Check whether the total size of the current files exceeds ``size_bytes``."""
        return any(
            total > size_bytes
            for total in accumulate(
                (self.root / folder).size() for folder in self.folders()
            )
        )

    def read(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered from ``start`` to ``end`` (inclusive, epoch seconds).

        Later writes do not affect the returned DataFrame.
        """
        df = self._scan(self.folders(start, end))
        if start is not None:
            df = df.filter(self._seconds() >= start)
        if end is not None:
            df = df.filter(self._seconds() <= end)
        return df

    def read_appends(self) -> DataFrame:
        """Stream existing rows and all later appends. Rows rewritten by compaction are emitted again."""
        self.root.make_folder()
        return read_landing(self.spark, self.path, self.schema)

    def days(self, start: int | None = None, end: int | None = None) -> set[int | None]:
        """Return the days that have data, optionally only those overlapping a time range."""
        return {_parse_partition_day(folder) for folder in self.folders(start, end)}

    def scattered_days(self, min_versions: int) -> set[int | None]:
        """Return the days fragmented across at least ``min_versions`` version directories."""
        return {
            day
            for day, count in Counter(map(_parse_partition_day, self.folders())).items()
            if count >= min_versions
        }

    def folder_sizes(self) -> dict[str, int]:
        """Map each current data directory to its size in bytes. Every write to a day changes its entries."""
        paths = self.paths()
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return dict(
                zip(
                    paths,
                    pool.map(lambda path: Location(self.spark, path).size(), paths),
                )
            )

    def days_of(self, rows: DataFrame) -> set[int | None]:
        """Return the day partitions that ``rows`` would be written to. ``None`` represents rows without a time."""
        partition_day = epoch_day(self._seconds()) if self.time_column else F.lit(None)
        return {day for (day,) in rows.select(partition_day).distinct().collect()}

    def read_days(self, days: Collection[int | None]) -> DataFrame:
        """Read the given day partitions."""
        return self._scan(
            [
                folder
                for folder in self.folders()
                if _parse_partition_day(folder) in days
            ]
        )

    def fills_files(self, rows: DataFrame) -> bool:
        """Check whether ``rows``, evenly shuffled, give each task enough rows per day to avoid small files."""
        partition_day = epoch_day(self._seconds()) if self.time_column else F.lit(0)
        row_count, day_count = rows.agg(
            F.count("*"), F.size(F.collect_set(partition_day))
        ).first()
        return (
            row_count
            >= max(day_count, 1)
            * estimate_num_partitions(self.spark, row_count)
            * _MIN_FILE_ROWS
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema and rebalance by day to reduce the number of output files."""
        rows = conform_schema(rows, self.schema)
        if self.time_column is None:
            return rows
        # Rebalancing still splits a skewed day partition across multiple tasks.
        return (
            rows.withColumn(_DAY_PARTITION_COLUMN, epoch_day(self._seconds()))
            .hint("rebalance", _DAY_PARTITION_COLUMN)
            .drop(_DAY_PARTITION_COLUMN)
        )

    def append(self, rows: DataFrame, gather: bool = True) -> None:
        """Append rows without checking for duplicate keys. Empty input writes no files.

        With ``gather=False``, rows are not shuffled and each task writes one file per day in its data.
        """
        if self.time_column is None:
            rows, row_count = stage_and_measure(rows, F.count("*"))
            if row_count == 0:
                return
        self._write(
            self.gathered(rows) if gather else rows,
            self.root / get_current_version(self.root).folder,
        )

    def replace(
        self,
        rows: DataFrame,
        days: Collection[int | None] | None = None,
        gather: bool = True,
    ) -> None:
        """Atomically overwrite the table, or only the given day partitions. See ``append`` for ``gather``."""
        retained_dirs = (
            []
            if days is None
            else [
                folder
                for folder in self.folders()
                if _parse_partition_day(folder) not in days
            ]
        )
        with next_version(self.root, retained_dirs) as version_dir:
            self._write(self.gathered(rows) if gather else rows, version_dir)

    def compact(self, start: int, end: int) -> None:
        """Rewrite the day partitions in a time range to compact the small files left by appends."""
        days = self.days(start, end)
        self.replace(self.read_days(days), days)

    def _seconds(self) -> Column:
        column = F.col(self.time_column)
        data_type = self.schema[self.time_column].dataType
        if isinstance(data_type, DateType):
            return F.unix_date(column).cast("long") * DAY
        return (
            F.unix_seconds(column) if isinstance(data_type, TimestampType) else column
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        paths = [(self.root / folder).path for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        rows = conform_schema(rows, self.schema)
        if self.time_column is None:
            writer = rows.write
        else:
            writer = rows.withColumn(
                _DAY_PARTITION_COLUMN, epoch_day(self._seconds())
            ).write.partitionBy(_DAY_PARTITION_COLUMN)
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # With the default attempt id, a commit would also publish task output left by a killed write.
            "mapreduce.job.application.attempt.id": uuid4().int % 2**31,
        }
        writer.options(**options).mode("append").parquet(output_dir.path)


def get_changed_days(
    before: Mapping[str, int], after: Mapping[str, int]
) -> set[int | None]:
    """Return the day partitions that changed between two ``Table.folder_sizes`` snapshots."""
    return {
        _parse_partition_day(folder) for folder, _ in before.items() ^ after.items()
    }


def _parse_partition_day(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _day_overlaps_range(day: int | None, start: int | None, end: int | None) -> bool:
    if day is None:
        return start is None and end is None
    return (start is None or day >= start // DAY) and (end is None or day <= end // DAY)
