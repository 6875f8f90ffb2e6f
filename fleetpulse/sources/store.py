"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a partition in place loses data if the job fails
midway. Every write therefore goes to new folders, and a small JSON manifest lists the folders that
make up each table::

    <store>/<table>/<write id>/_apart=<true or false>/_part=<n>/*.parquet
    <store>/_commits/<version>.json

Writes are visible immediately through the `Store` instance that made them, and to other readers
after `commit`. A run that fails before committing has no effect and is safe to retry. The store
never deletes files; `unreferenced` lists those that no longer belong to any table.

Updates are copy-on-write: changing a row rewrites the folder that contains it. To limit write
amplification, writers pass a SQL predicate `apart` that routes rows likely to be updated soon to
separate folders.
"""

import json
import math
import statistics
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fleetpulse.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    timestamp_literal,
    period_of,
)
from fleetpulse.operators.keys import (
    MAX_BROADCAST_KEYS,
    count_and_hint,
    apply_size_hint,
)
from fleetpulse.operators.periods import (
    TimeRange,
    filter_by_time_ranges,
    collect_time_ranges,
)
from fleetpulse.operators.schema import conform_to_schema, empty_frame
from fleetpulse.session import materialized, apply_tuning
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.tables import Partitioning, Table

_FORMAT_VERSION = 2
_COMMITS_DIR = "_commits"
_PARTITION_COLUMNS = ("_apart", "_part")

# Compaction skips folders larger than this multiple of their partition's median folder size.
_LARGE_FOLDER_THRESHOLD = 4

# Counters sorted by server and time compress best with Parquet's delta encoding.
PARQUET_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": {"timeZone": "UTC", "ignoreNullFields": "false"},
    "text": {"lineSep": "\f\n", "compression": "gzip"},
}

# Adds derived columns to a DataFrame.
Transform = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another run committed first. Reopen the store and retry the job."""


@dataclass(frozen=True)
class Layout:
    """Table partitioning settings, which determine the granularity of partition pruning."""

    period_days: int = 1
    shards: int = 16


@dataclass(frozen=True, eq=False)
class WriteResult:
    """The rows of a single write, read back from its output folders."""

    rows: DataFrame
    folders: Sequence[str]

    def __bool__(self) -> bool:
        return bool(self.folders)

    @cached_property
    def spans(self) -> list[TimeRange]:
        return collect_time_ranges(self.rows) if self else []


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table.

    `folders` maps each folder to an optional cutoff time. Earlier rows are logically deleted.
    """

    schema: dict
    folders: dict[str, int | None] = field(default_factory=dict)
    dropped_columns: list[str] = field(default_factory=list)


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Store:
    """The latest committed state of the store at `path`, plus the changes staged on this instance.

    `layout` applies only if the store does not exist yet. `properties` holds small JSON values
    that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = apply_tuning(spark)
        self._files = FileSystem(spark, path)
        self.path = self._files.root
        manifests = self._manifests()
        manifest = json.loads(self._files.read_text(manifests[-1])) if manifests else {}
        if manifest and manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"the store at {self.path} is not in format {_FORMAT_VERSION}"
            )
        self.version: int = manifest.get("version", 0)
        self.layout = Layout(**manifest["layout"]) if manifest else layout
        self.properties: dict = manifest.get("properties", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._committed = self._manifest(self.version)

    def reopened(self) -> "Store":
        """Return a new instance at the latest committed version, without staged changes."""
        return Store(self.spark, self.path, self.layout)

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def has_files(self, table: Table) -> bool:
        return bool(self._folders(table))

    def schema(self, table: Table) -> StructType:
        if self.has(table):
            return StructType.fromJson(self._tables[table.name].schema)
        if table.columns is None:
            raise LookupError(f"the store at {self.path} has no table {table.name}")
        return StructType.fromDDL(table.columns)

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in `[start, end)`. Other partitions are pruned before file listing."""
        min_micros = -math.inf if start is None else epoch_micros(start)
        max_micros = math.inf if end is None else epoch_micros(end) - 1
        df = self._scan(table, self._folders_during(table, [(min_micros, max_micros)]))
        if start is not None:
            df = df.filter(f"ts >= {timestamp_literal(start)}")
        return df if end is None else df.filter(f"ts < {timestamp_literal(end)}")

    def read_during(self, table: Table, time_ranges: Sequence[TimeRange]) -> DataFrame:
        """Read `time_ranges` from a time-partitioned table. May also return rows outside them."""
        return filter_by_time_ranges(
            self._scan(table, self._folders_during(table, time_ranges)), time_ranges
        )

    def read_source(self, table: Table, source: str) -> DataFrame:
        """Read one server's rows. Source-partitioned tables are pruned to a single partition."""
        folders = list(self._folders(table))
        if table.split is Partitioning.SOURCE:
            [shard] = (
                self.spark.range(1).select(self._shard_column(lit(source))).first()
            )
            folders = [
                folder for folder in folders if _parse_partition_id(folder) == shard
            ]
        return self._scan(table, folders).filter(col("source") == source)

    def declare(self, table: Table, schema: StructType) -> None:
        """Create a table or evolve its schema. Added columns are null in existing rows.

        Files are rewritten only if they would be misread: when a type changes, or when a dropped
        column is re-added while its old values are still in the files.
        """
        if not self.has(table):
            self._tables[table.name] = _ManifestEntry(schema.jsonValue())
            return
        entry = self._tables[table.name]
        types = {column.name: column.dataType for column in self.schema(table)}
        has_type_change = any(
            types.get(new.name, new.dataType) != new.dataType for new in schema
        )
        if has_type_change or set(schema.names) & set(entry.dropped_columns):
            self.replace(table, conform_to_schema(self.read(table), schema))
        else:
            entry.schema = schema.jsonValue()
            entry.dropped_columns += sorted(set(types) - set(schema.names))

    def append(
        self,
        table: Table,
        df: DataFrame,
        apart: str = "false",
        derive: Transform | None = None,
    ) -> WriteResult:
        """Append rows, creating the table if needed. `derive` adds columns after the shuffle."""
        folders = self._write(table, df, apart, derive)
        return WriteResult(self._scan(table, folders), folders)

    def unstored(
        self, table: Table, df: DataFrame, keys_first: bool = False
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table, scanning only their time ranges.

        `keys_first` costs an extra scan of `df`, but avoids shuffling it unless many keys match.
        """
        if not self.has_files(table):
            return df
        key_cols = list(table.key)
        is_time_partitioned = table.split is Partitioning.TIME
        stored_df = (
            self.read_during(table, collect_time_ranges(df))
            if is_time_partitioned
            else self.read(table)
        )
        stored_keys_df = stored_df.select(key_cols)
        if keys_first:
            stored_keys_df = count_and_hint(
                stored_keys_df.join(df.select(key_cols), key_cols, "semi")
            )
        return df.join(stored_keys_df, key_cols, "anti")

    def insert_new(self, table: Table, df: DataFrame) -> WriteResult:
        """Insert the rows whose key is not already in the table."""
        return self.append(table, self.unstored(table, df))

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table's data and schema with `df`."""
        self.drop(table)
        return self.append(table, df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        apart: str = "false",
        derive: Transform | None = None,
    ) -> WriteResult:
        """Insert rows, replacing any existing rows with the same key."""
        existing_folders = list(self._folders(table))
        written = self.append(table, df, apart, derive)
        partitions = set(map(_parse_partition_id, written.folders))
        self._remove(
            table,
            [f for f in existing_folders if _parse_partition_id(f) in partitions],
            written.rows,
            apart,
        )
        return written

    def delete(self, table: Table, keys_df: DataFrame, apart: str = "false") -> None:
        """Delete the rows whose key appears in `keys_df`."""
        self._remove(table, list(self._folders(table)), keys_df, apart)

    def delete_before(self, table: Table, cutoff: datetime) -> bool:
        """Delete rows before `cutoff` without rewriting files. Return whether any were deleted."""
        cutoff_micros = epoch_micros(cutoff)
        folders = self._folders(table)
        affected_folders = self._folders_during(table, [(-math.inf, cutoff_micros - 1)])
        if not affected_folders or self.read(table, end=cutoff).isEmpty():
            return False
        boundary_folders = set(
            self._folders_during(table, [(cutoff_micros, cutoff_micros)])
        )
        for folder in affected_folders:
            previous_cutoff = folders.pop(folder)
            if folder in boundary_folders:
                folders[folder] = (
                    cutoff_micros
                    if previous_cutoff is None
                    else max(cutoff_micros, previous_cutoff)
                )
        return True

    def compact(
        self, table: Table, max_writes: int, spare_newest: bool = False
    ) -> None:
        """Compact the small folders of each partition that has more than `max_writes` folders."""
        folders_by_partition = defaultdict(list)
        for folder in self._folders(table):
            folders_by_partition[_parse_partition_id(folder)].append(folder)
        for partition, folders in folders_by_partition.items():
            if len(folders) > max_writes and not (
                spare_newest and partition == max(folders_by_partition)
            ):
                sizes = {
                    folder: self._files.size(f"{table.name}/{folder}")
                    for folder in folders
                }
                max_size = _LARGE_FOLDER_THRESHOLD * statistics.median(sizes.values())
                small_folders = [
                    folder for folder in folders if sizes[folder] <= max_size
                ]
                self._rewrite(
                    table,
                    small_folders,
                    self._scan(table, small_folders),
                    "false",
                    gather=True,
                )

    def drop(self, table: Table) -> None:
        self._tables.pop(table.name, None)

    def commit(self) -> None:
        """Atomically commit all staged changes."""
        if self._manifest(self.version) == self._committed:
            return
        manifest = self._manifest(self.version + 1)
        try:
            self._files.create_text(
                f"{_COMMITS_DIR}/{self.version + 1:012d}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} was changed by another run"
            ) from error
        self.version += 1
        self._committed = manifest

    def unreferenced(self) -> list[str]:
        """List paths this version does not reference, safe to delete once no other run is active."""
        paths = self._manifests()[:-1]
        for name in set(self._files.names()) - {_COMMITS_DIR}:
            referenced = self._tables[name].folders if name in self._tables else {}
            for write_id in self._files.names(name):
                orphaned = (
                    set(self._written_folders(name, write_id)) - referenced.keys()
                )
                paths += [f"{name}/{folder}" for folder in orphaned]
        return sorted(f"{self.path}/{path}" for path in paths)

    def _manifests(self) -> list[str]:
        return [
            f"{_COMMITS_DIR}/{n}"
            for n in self._files.names(_COMMITS_DIR)
            if n.endswith(".json")
        ]

    def _manifest(self, version: int) -> str:
        manifest = {
            "format": _FORMAT_VERSION,
            "version": version,
            "layout": asdict(self.layout),
            "properties": self.properties,
            "tables": {name: vars(entry) for name, entry in self._tables.items()},
        }
        return json.dumps(manifest, sort_keys=True)

    def _folders(self, table: Table) -> dict[str, int | None]:
        return self._tables[table.name].folders if self.has(table) else {}

    def _folders_during(
        self, table: Table, time_ranges: Sequence[TimeRange]
    ) -> list[str]:
        partition_micros = self._part_seconds(table) * MICROS_PER_SECOND
        folders = self._folders(table)
        partitions = {
            p
            for p in set(map(_parse_partition_id, folders))
            if any(
                first < (p + 1) * partition_micros and p * partition_micros <= last
                for first, last in time_ranges
            )
        }
        return [
            folder for folder in folders if _parse_partition_id(folder) in partitions
        ]

    def _part_seconds(self, table: Table) -> int:
        return table.periods * self.layout.period_days * DAY

    def _shard_column(self, source: Column) -> Column:
        return pmod(xxhash64(source), lit(self.layout.shards))

    def _written_folders(self, name: str, write_id: str) -> list[str]:
        subdirs = [
            f"{write_id}/{subdir}"
            for subdir in self._files.names(f"{name}/{write_id}")
            if "=" in subdir
        ]
        return [
            f"{subdir}/{partition}"
            for subdir in subdirs
            for partition in self._files.names(f"{name}/{subdir}")
        ]

    def _scan(self, table: Table, folders: Iterable[str], *columns: str) -> DataFrame:
        paths_by_cutoff, scans = defaultdict(list), []
        for folder in folders:
            paths_by_cutoff[self._folders(table)[folder]].append(
                f"{self.path}/{table.name}/{folder}"
            )
        for cutoff, paths in paths_by_cutoff.items():
            options = _FORMAT_OPTIONS[table.file_format]
            df = self.spark.read.load(
                paths, table.file_format, self.schema(table), **options
            )
            df = df.selectExpr(*columns) if columns else df
            scans.append(
                df
                if cutoff is None
                else df.filter(f"ts >= timestamp_micros({cutoff}L)")
            )
        return reduce(
            DataFrame.union, scans or [empty_frame(self.spark, self.schema(table))]
        )

    def _remove(
        self, table: Table, folders: list[str], keys_df: DataFrame, apart: str
    ) -> None:
        """Delete the rows matching `keys_df` from `folders`, rewriting only the affected folders.

        The remaining rows are already partitioned, so they are shuffled only if the deleted keys
        exceed the broadcast limit.
        """
        key_cols, time_ranges = list(table.key), None
        if folders and table.split is Partitioning.TIME:
            time_ranges = collect_time_ranges(keys_df)
            folders = sorted(
                set(folders) & set(self._folders_during(table, time_ranges))
            )
        if not folders:
            return
        stored_df = self._scan(table, folders, *key_cols, "_metadata.file_path")
        matched_df = (
            filter_by_time_ranges(stored_df, time_ranges) if time_ranges else stored_df
        ).join(keys_df, key_cols, "semi")
        matched_df = materialized(matched_df)
        matches_per_file = matched_df.groupBy("file_path").count().collect()
        if affected_folders := {
            "/".join(file.split("/")[-4:-1]) for file, _ in matches_per_file
        }:
            num_deleted = sum(count for _, count in matches_per_file)
            remaining_df = self._scan(table, affected_folders).join(
                apply_size_hint(matched_df.select(key_cols), num_deleted),
                key_cols,
                "anti",
            )
            self._rewrite(
                table,
                affected_folders,
                remaining_df,
                apart,
                gather=num_deleted > MAX_BROADCAST_KEYS,
            )

    def _rewrite(
        self,
        table: Table,
        folders: Iterable[str],
        df: DataFrame,
        apart: str,
        gather: bool,
    ) -> None:
        self._write(table, df, apart, gather=gather)
        for folder in folders:
            del self._folders(table)[folder]

    def _arranged(
        self, table: Table, df: DataFrame, apart: str, gather: bool
    ) -> DataFrame:
        """Add the partition columns and sort by key within each partition.

        `gather` rebalances the rows so that small partitions share a task and large ones are split.
        """
        partition_col = self._shard_column(col("source"))
        if table.split is Partitioning.TIME:
            partition_col = expr(period_of("ts", self._part_seconds(table)))
        df = df.withColumns({"_apart": expr(apart), "_part": partition_col})
        df = df.hint("rebalance", "_part") if gather else df
        return df.sortWithinPartitions(*_PARTITION_COLUMNS, *table.key)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        apart: str,
        derive: Transform | None = None,
        gather: bool = True,
    ) -> list[str]:
        """Write `df` to new folders and register them in the manifest."""
        write_id = uuid.uuid4().hex
        path, partition_cols = (
            f"{self.path}/{table.name}/{write_id}",
            _PARTITION_COLUMNS,
        )
        schema = self.schema(table) if table.columns or self.has(table) else None
        if schema and not derive:
            df = conform_to_schema(df, schema)
        if table.split is Partitioning.NONE:
            path, partition_cols = f"{path}/_apart=false/_part=0", ()
        else:
            df = self._arranged(table, df, apart, gather)
        if derive:
            df = derive(df)
        if schema and derive:
            df = conform_to_schema(
                df, StructType([*schema, *(df.schema[name] for name in partition_cols)])
            )
        options = _FORMAT_OPTIONS[table.file_format]
        df.write.save(
            path, table.file_format, partitionBy=list(partition_cols) or None, **options
        )
        if not self.has(table):
            self.declare(table, df.drop(*_PARTITION_COLUMNS).schema.toNullable())
        folders = self._written_folders(table.name, write_id)
        self._folders(table).update(dict.fromkeys(folders))
        return folders
