"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and then commits a small version record that lists the folders to read.
Readers use the latest record, so they never see a partial write, and a job that fails at any
point leaves the previous version in place. Each table supports only one writer at a time.
"""

import json
import math
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from milkshed.session import default_setting, create_literal_df
from milkshed.sources.folders import OwnFolder, SharedPath, make_unique_name

# Files written and then superseded by the same run are retained for this many versions, for in-flight readers.
MAX_RETAINED_VERSIONS = 10
ROWS_PER_HASH_PARTITION = 1_000_000
HASH_PARTITION_BOUNDS = (16, 4096)
# With one open writer per partition, a task does not have to buffer and sort all its rows before writing.
MAX_OPEN_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "32")

_PARTITION_COLUMN = "table_partition"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. It depends only on the data, never on the session that writes it.

    ``partition_by`` is a low-cardinality integer SQL expression, such as the year; later updates read and
    rewrite only the affected partitions. ``bookkeeping`` is the DDL schema of metadata columns that are stored
    with the rows but returned only on request. They are null for rows written without them.
    """

    partition_by: str = ""
    bookkeeping: str = ""

    @classmethod
    def hashed(cls, key: str, row_count: int) -> "Layout":
        """Return a hash-partitioned layout sized for ``row_count``, for keys with no date component."""
        min_partitions, max_partitions = HASH_PARTITION_BOUNDS
        return cls(
            f"pmod(xxhash64({key}), {min(max(math.ceil(row_count / ROWS_PER_HASH_PARTITION), min_partitions), max_partitions)})"
        )


@dataclass(frozen=True)
class TableVersion(Layout):
    """Metadata for one table version. ``folders`` maps each data folder to its partition value.

    A view has no folders and stores its definition in ``view``.
    """

    schema: dict = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    view: Mapping | None = None
    built_from: Mapping[str, str] = field(default_factory=dict)
    number: int = 0
    stamp: str = ""

    @property
    def partitions(self) -> set[int]:
        return set(self.folders.values())

    def partition(self) -> Column:
        return expr(f"coalesce(bigint({self.partition_by}), 0)")


class VersionedTable:
    """A versioned table stored in a dedicated folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._last_seen = 0
        self._own_folders: list[OwnFolder] = []
        self._own_versions: deque[TableVersion] = deque(maxlen=MAX_RETAINED_VERSIONS)

    def exists(self) -> bool:
        return self._last_number() > 0

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        if not (version_number := self._last_number()):
            raise FileNotFoundError(f"no table has been published at {self.path}")
        record = json.loads(self._record(version_number).read_text())
        return TableVersion(
            **{f.name: record[f.name] for f in fields(TableVersion) if f.name in record}
        )

    def read(
        self, partitions: Collection[int] | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the table, or only the given partitions, as a plain Parquet scan."""
        return self._scan(self.version(), partitions, bookkeeping)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` map to. ``df`` must include the partitioning columns."""
        version = self.version()
        if not version.partition_by:
            return version.partitions | {0}
        return {
            partition
            for (partition,) in df.select(version.partition()).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        layout: Layout = Layout(),
        built_from: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` without shuffling it, and return the stored rows."""
        return self._scan(self.store(df, layout, built_from, gather=False))

    def store(
        self,
        df: DataFrame,
        layout: Layout,
        built_from: Mapping[str, str] | None = None,
        gather: bool = True,
    ) -> TableVersion:
        """Overwrite the table with ``df``. ``built_from`` is saved as lineage in the version record.

        Each task writes one file per partition it holds, so by default ``gather`` shuffles rows by partition first.
        """
        base_version = TableVersion(
            layout.partition_by, layout.bookkeeping, built_from=built_from or {}
        )
        version = replace(
            base_version,
            schema=df.drop(
                *_get_metadata_schema(base_version).names
            ).schema.jsonValue(),
        )
        return self._commit(version, self._write(df, version, gather))

    def declare_view(
        self,
        schema: StructType,
        view: Mapping,
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Commit a version that holds a view definition instead of data."""
        self._commit(
            TableVersion(
                schema=schema.jsonValue(), view=view, built_from=built_from or {}
            ),
            {},
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        version = self.version()
        if new_folders := self._write(df, version):
            self._commit(replace(version, built_from={}), version.folders | new_folders)

    def merge(self, partitions: Collection[int], merge_fn: Transform) -> None:
        """Rewrite the given partitions by applying ``merge_fn`` to their rows, including metadata columns.

        This clears ``built_from``, because the table can no longer be reproduced from its recorded inputs.
        """
        self.prepare_merge(partitions, merge_fn, built_from={})()

    def prepare_merge(
        self,
        partitions: Collection[int],
        merge_fn: Transform,
        built_from: Mapping[str, str],
        gather: bool = True,
    ) -> Callable[[], object]:
        """Write the data files for a ``merge`` and return a lightweight callback that commits them.

        With ``gather=False``, rows that ``merge_fn`` passes through are written without a shuffle.
        """
        if not partitions:
            return lambda: None
        version = replace(self.version(), built_from=built_from)
        unchanged_folders = {
            name: partition
            for name, partition in version.folders.items()
            if partition not in partitions
        }
        rewritten_folders = self._write(
            merge_fn(self._scan(version, partitions, bookkeeping=True)), version, gather
        )
        return partial(self._commit, version, unchanged_folders | rewritten_folders)

    def compact(self, max_folders: int, prune: Transform = lambda df: df) -> None:
        """Compact each partition that appends have spread over more than ``max_folders`` folders into one.

        ``prune`` may drop obsolete rows during the rewrite.
        """
        version = self.version()
        fragmented_partitions = [
            partition
            for partition, count in Counter(version.folders.values()).items()
            if count > max_folders
        ]
        self.prepare_merge(fragmented_partitions, prune, version.built_from)()

    def superseded_folders(self) -> list[str]:
        """List data folders that the current version does not reference, for cleanup by a retention policy."""
        referenced_dirs = _get_top_level_dirs([self.version()])
        return [
            str(self.path / name)
            for name in self.path.names("data-*")
            if name not in referenced_dirs
        ]

    def _record(self, version_number: int) -> SharedPath:
        return self.path / f"_versions/{version_number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a directory listing."""
        latest, step = self._last_seen, 1
        while step:
            latest, step = (
                (latest + step, step * 2)
                if self._record(latest + step).exists()
                else (latest, step // 2)
            )
        self._last_seen = latest
        return latest

    def _scan(
        self,
        version: TableVersion,
        partitions: Collection[int] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        if version.view:
            raise ValueError(f"{self.path} is a view; read it through its warehouse")
        folder_names = [
            name
            for name, partition in version.folders.items()
            if partitions is None or partition in partitions
        ]
        schema = StructType(
            [
                *StructType.fromJson(version.schema),
                *(_get_metadata_schema(version) if bookkeeping else []),
            ]
        )
        if not folder_names:
            return create_literal_df(self.spark, [], schema.toNullable().toDDL())
        return self.spark.read.schema(schema).parquet(
            *[str(self.path / name) for name in folder_names]
        )

    def _write(
        self, df: DataFrame, version: TableVersion, gather: bool = True
    ) -> dict[str, int]:
        writer = df.write
        if version.partition_by:
            # Unlike repartition, the rebalance hint splits skewed partitions across tasks.
            labelled_df = df.withColumn(_PARTITION_COLUMN, version.partition())
            writer = (
                labelled_df.hint("rebalance", _PARTITION_COLUMN)
                if gather
                else labelled_df
            ).write.partitionBy(_PARTITION_COLUMN)
        folder = self.path.new_folder("data")
        with (
            default_setting(df.sparkSession, *MAX_OPEN_WRITERS_CONF)
            if version.partition_by and not gather
            else nullcontext()
        ):
            folder.fill(writer.parquet)
        self._own_folders.append(folder)
        if not version.partition_by:
            return {folder.name: 0}
        return {
            f"{folder.name}/{name}": int(name.partition("=")[2])
            for name in folder.names(f"{_PARTITION_COLUMN}=*")
        }

    def _commit(
        self, base_version: TableVersion, folders: dict[str, int]
    ) -> TableVersion:
        # Optimistic concurrency: incrementing the version that was read fails the commit if another writer committed first.
        previous_number = base_version.number or self._last_number()
        version = replace(
            base_version,
            folders=folders,
            number=previous_number + 1,
            stamp=make_unique_name("version"),
        )
        self._record(version.number).create_text(json.dumps(asdict(version)))
        self._own_versions.append(version)
        self._remove_own_leftovers()
        return version

    def _remove_own_leftovers(self) -> None:
        referenced_dirs = _get_top_level_dirs(self._own_versions)
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced_dirs
        ]:
            folder.remove()
            self._own_folders.remove(folder)


def _get_metadata_schema(layout: Layout) -> StructType:
    return (
        StructType.fromDDL(layout.bookkeeping) if layout.bookkeeping else StructType()
    )


def _get_top_level_dirs(versions: Sequence[TableVersion]) -> set[str]:
    return {name.partition("/")[0] for version in versions for name in version.folders}
