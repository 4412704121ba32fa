"""Versioned Parquet tables with atomic writes."""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from queuetally import schemas
from queuetally.operators.filters import ReadableSource, TimeRange, any_of
from queuetally.operators.limits import NO_LIMITS, ColumnLimits
from queuetally.schemas import BY_LOCAL_HOUR, BY_UTC_START, TimePartitioning
from queuetally.sources.dataset import create_empty_df, read_validated_parquet
from queuetally.sources.folder import Folder
from queuetally.sources.published import VersionedFolder, TableVersion
from queuetally.workspace import (
    new_run_path,
    small_scan_partitions,
    small_shuffle_partitions,
)

# Partition by a checksum of the queue name, since the name itself may contain arbitrary characters.
_QUEUE_KEY = "queue_key"
# Directory suffix that identifies a write as partitioned by queue.
_BY_QUEUE_SUFFIX = "-by-queue"
# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each write task sorts its rows; sorting this many takes about 300 MB.
_ROWS_PER_SORT = 1_000_000


class BatchId(NamedTuple):
    """Idempotency key used to skip replayed writes. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


class ParquetTable:
    """A versioned Parquet table at ``path``. It reads as empty until the first write.

    If ``axis`` is set, the table is partitioned by day and, with ``by_queue``, also by queue, so one queue's
    history can be read without opening other queues' files. Loads enforce the table's column ``limits``.

    Writes use optimistic concurrency control: each is based on the first version this instance read after its
    previous write, and fails if another writer has committed since. Two concurrent loads therefore cannot
    both insert the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        axis: TimePartitioning | None = None,
        by_queue: bool = False,
        limits: ColumnLimits = NO_LIMITS,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.axis = axis
        self.by_queue = by_queue
        self.limits = limits
        self._store = VersionedFolder(spark, path)
        self._first_read: TableVersion | None = None

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._store.root

    def version(self) -> TableVersion:
        """Return the latest version. Raises if the path holds unrelated data, instead of treating it as empty."""
        version = self._store.latest()
        if version.number == 0 and any(
            not name.startswith(("write=", "_", ".")) for name in self._store.children()
        ):
            raise ValueError(
                f"{self.path} holds files that are not this table's; import them into a new path"
            )
        return version

    def scan(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        """Return the current rows with the day partition column, pruning partitions by ``time_ranges`` if given."""
        version = self._version_to_read()
        if time_ranges is None:
            return self._scan(version.folders)
        return self._scan(_prune_partitions(version, time_ranges), time_ranges)

    def last_days(self, queues: Sequence[str]) -> dict[str, date]:
        """Return the latest partition date for each of ``queues``, omitting queues that never had a partition."""
        last_day_by_key = self.version().last_days
        return {
            queue: date.fromisoformat(last_day_by_key[_hash_queue(queue)])
            for queue in queues
            if _hash_queue(queue) in last_day_by_key
        }

    def read(self, days: list[date | None] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``days``. A ``None`` entry selects null timestamps."""
        partitions = self._version_to_read().folders
        if days is not None:
            requested_days = {
                day.isoformat() if day else _NULL_PARTITION for day in days
            }
            partitions = [
                partition
                for partition in partitions
                if _parse_partition_date(partition) in requested_days
            ]
        return self._scan(partitions).select(*self.schema.names)

    def written_since(self, version: TableVersion) -> DataFrame:
        """Return the current rows written after ``version``, without reading older files."""
        old_partitions = set(version.folders)
        new_partitions = [
            partition
            for partition in self.version().folders
            if partition not in old_partitions
        ]
        return self._scan(new_partitions).select(*self.schema.names)

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Collect the distinct partition dates of ``df``, at most one value per calendar day."""
        return [
            row[0] for row in df.select(to_date(self.axis.time)).distinct().collect()
        ]

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number committed by ``writer``."""
        return self.version().batches.get(writer)

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` has already been committed.

        Only a writer's last batch is ever replayed. An older number raises, because it means the writer has
        lost its progress and skipping its batches would silently drop their rows.
        """
        last_committed = self.last_batch(batch_id.writer)
        if last_committed is not None and batch_id.number < last_committed:
            raise ValueError(
                f"{self.path} has batch {last_committed} of {batch_id.writer}, but was offered batch {batch_id.number}"
            )
        return batch_id.number == last_committed

    def append(self, df: DataFrame, *batch_ids: BatchId, regroup: bool = True) -> None:
        """Append ``df`` to the table.

        Set ``regroup=False`` to skip the rebalance if ``df`` is cheap to count and already roughly ordered by
        time. It is then shuffled only if a partition is too large to sort in one task.
        """
        self._write(df, batch_ids, keep=lambda partition: True, regroup=regroup)

    def replace(self, df: DataFrame, *batch_ids: BatchId) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, batch_ids, keep=lambda partition: False)

    def replace_days(
        self, days: Iterable[date], df: DataFrame, *batch_ids: BatchId
    ) -> None:
        """Overwrite the partitions for ``days``, clearing any absent from ``df``. Rows for other days are appended."""
        replaced_days = {day.isoformat() for day in days}
        self._write(
            df,
            batch_ids,
            keep=lambda partition: _parse_partition_date(partition)
            not in replaced_days,
        )

    def clear(self) -> None:
        """Truncate the table."""
        self._publish(self._base(), kept=[], added=[])

    @contextmanager
    def appending(self, df: DataFrame, is_new: Column) -> Iterator[DataFrame]:
        """Stage ``df`` once and yield the staged rows. Rows matching ``is_new`` are committed on successful exit."""
        base_version = self._base()
        staging_dir = Folder(self.spark, new_run_path(self.spark, "batch"))
        partition_cols = {
            name: when(is_new, column) for name, column in self._places().items()
        }
        _write_partitioned(
            df, {"is_new": is_new} | partition_cols, staging_dir.root, regroup=True
        )
        reader = self.spark.read.schema(df.schema)
        write_dir = self._new_write()
        added = []
        paths = [staging_dir.root]
        if staging_dir.exists("is_new=true"):
            if staging_dir.move_to("is_new=true", self._store, write_dir):
                added = self._day_folders(write_dir)
                paths.append(f"{self.path}/{write_dir}")
            else:
                added = self.stage(
                    reader.parquet(f"{staging_dir.root}/is_new=true"), regroup=False
                )
        yield reader.option("recursiveFileLookup", True).parquet(*paths)
        self._publish(base_version, base_version.folders, added)

    def stage(self, df: DataFrame, regroup: bool = True) -> list[str]:
        """Write ``df`` without committing it and return the staged directories, which readers cannot see yet."""
        write_dir = self._new_write()
        df = df.select(*self.schema.names).to(self.schema)
        if self.axis is None:
            df.hint("rebalance").write.parquet(f"{self.path}/{write_dir}")
            return [write_dir]
        _write_partitioned(df, self._places(), f"{self.path}/{write_dir}", regroup)
        return self._day_folders(write_dir)

    def _new_write(self) -> str:
        return self._store.new_write() + (_BY_QUEUE_SUFFIX if self.by_queue else "")

    def _places(self) -> dict[str, Column]:
        queue_key = (
            {_QUEUE_KEY: expr("crc32(coalesce(queue, ''))")} if self.by_queue else {}
        )
        return {self.axis.day: to_date(self.axis.time)} | queue_key

    def _day_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._store.children(write_dir)
            if name.startswith(f"{self.axis.day}=")
        ]

    def _scan(
        self, partitions: list[str], time_ranges: Sequence[TimeRange] = (TimeRange(),)
    ) -> DataFrame:
        schema = schemas.extend_schema(
            self.schema, **({self.axis.day: DateType()} if self.axis else {})
        )

        def read_partitions(
            partition_dirs: list[str], read_schema: StructType
        ) -> DataFrame:
            paths = [f"{self.path}/{partition}" for partition in partition_dirs]
            return (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .drop("write")
            )

        dfs = []
        if by_day := [
            partition for partition in partitions if _BY_QUEUE_SUFFIX not in partition
        ]:
            dfs.append(read_partitions(by_day, schema))
        if by_queue := [
            partition for partition in partitions if _BY_QUEUE_SUFFIX in partition
        ]:
            df = read_partitions(
                by_queue, schemas.extend_schema(schema, **{_QUEUE_KEY: schemas.TEXT})
            )
            dfs.append(
                df.filter(
                    any_of(
                        [self._folder_test(time_range) for time_range in time_ranges]
                    )
                ).drop(_QUEUE_KEY)
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, schema)
        )

    def _folder_test(self, time_range: TimeRange) -> Column:
        predicate = (
            lit(True)
            if time_range.queues is None
            else col(_QUEUE_KEY).isin([*map(_hash_queue, time_range.queues)])
        )
        return (
            predicate & (col(self.axis.day) >= time_range.first.date())
            if time_range.first
            else predicate
        )

    def _version_to_read(self) -> TableVersion:
        version = self.version()
        self._first_read = self._first_read or version
        return version

    def _base(self) -> TableVersion:
        base_version, self._first_read = self._first_read or self.version(), None
        return base_version

    def _write(
        self,
        df: DataFrame,
        batch_ids: Sequence[BatchId],
        keep: Callable[[str], bool],
        regroup: bool = True,
    ) -> None:
        base_version = self._base()
        if not (batch_ids and all(map(self.has_batch, batch_ids))):
            self._publish(
                base_version,
                list(filter(keep, base_version.folders)),
                self.stage(df, regroup),
                batch_ids,
            )

    def _publish(
        self,
        base_version: TableVersion,
        kept: list[str],
        added: list[str],
        batch_ids: Sequence[BatchId] = (),
    ) -> None:
        last_days = dict(base_version.last_days) if kept else {}
        for partition in added:
            if self.by_queue and _parse_partition_date(partition) != _NULL_PARTITION:
                for key in (
                    name.removeprefix(f"{_QUEUE_KEY}=")
                    for name in self._store.children(partition)
                ):
                    last_days[key] = max(
                        last_days.get(key, ""), _parse_partition_date(partition)
                    )
        if batch_ids or kept + added != base_version.folders:
            self._store.publish(
                TableVersion(
                    base_version.number + 1,
                    kept + added,
                    base_version.batches | dict(batch_ids),
                    last_days,
                )
            )


def kpi_table(
    spark: SparkSession,
    path: str,
    by_queue: bool = True,
    limits: ColumnLimits = NO_LIMITS,
) -> ParquetTable:
    """Return the 25-column hourly KPI table, partitioned by local date and queue."""
    return ParquetTable(spark, path, schemas.KPI_TABLE, BY_LOCAL_HOUR, by_queue, limits)


def interval_table(
    spark: SparkSession, path: str, by_queue: bool = True
) -> ParquetTable:
    """Return the source table, partitioned by UTC start date and queue so loads read only each queue's range."""
    return ParquetTable(spark, path, schemas.INTERVAL_STATS, BY_UTC_START, by_queue)


def open_interval_stats(spark: SparkSession, path: str) -> ReadableSource:
    """Open ``path`` as a load source. It may hold either an ``interval_table`` or plain Parquet."""
    if VersionedFolder(spark, path).latest().number:
        return interval_table(spark, path)
    return read_validated_parquet(spark, path, schemas.INTERVAL_STATS)


def scan_interval_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return all rows of the source opened by ``open_interval_stats``."""
    source = open_interval_stats(spark, path)
    return source if isinstance(source, DataFrame) else source.scan()


def _write_partitioned(
    df: DataFrame, partition_cols: dict[str, Column], path: str, regroup: bool
) -> None:
    df = df.withColumns(partition_cols)
    # A default-sized scan or shuffle partition would hold millions of these rows, both here and in upstream stages.
    with small_scan_partitions(df.sparkSession), small_shuffle_partitions(
        df.sparkSession
    ):
        if regroup:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        else:
            df = _split_large_partitions(df, [*partition_cols, "queue"])
        # When queues share a file, sorting lets a read of one queue skip the Parquet pages of the others.
        df.sortWithinPartitions(*partition_cols, "queue").write.partitionBy(
            *partition_cols
        ).parquet(path)


def _split_large_partitions(df: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``range_cols`` if any partition is too large to sort; otherwise return it as is."""
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_rows or max_partition_rows <= _ROWS_PER_SORT:
        return df
    # The row hash acts as a salt, so even a heavily skewed queue and day can be split across ranges.
    return df.repartitionByRange(
        -(-n_rows // _ROWS_PER_SORT), *range_cols, xxhash64(*df.columns)
    )


def _hash_queue(queue: str | None) -> str:
    return str(zlib.crc32((queue or "").encode()))


def _parse_partition_date(partition: str) -> str:
    return partition.rpartition("=")[2]


def _prune_partitions(
    version: TableVersion, time_ranges: Sequence[TimeRange]
) -> list[str]:
    """Return the day partitions that may overlap ``time_ranges``, capping each queue at its latest partition date."""
    date_ranges, queue_date_ranges = set(), set()
    for time_range in time_ranges:
        start_date = (
            time_range.first.date() if time_range.first else date.min
        ).isoformat()
        end_date = (time_range.last.date() if time_range.last else date.max).isoformat()
        date_ranges.add((start_date, end_date))
        queue_keys = (
            version.last_days
            if time_range.queues is None
            else map(_hash_queue, time_range.queues)
        )
        queue_date_ranges.update(
            (start_date, min(end_date, version.last_days.get(key, "")))
            for key in queue_keys
        )

    def is_in_range(partition: str) -> bool:
        bounds = queue_date_ranges if _BY_QUEUE_SUFFIX in partition else date_ranges
        return any(
            start_date <= _parse_partition_date(partition) <= end_date
            for start_date, end_date in bounds
        )

    return list(filter(is_in_range, version.folders))
