"""A directory of Parquet tables with atomic multi-table commits.

Each transaction writes its data to new directories, then publishes a small JSON manifest listing
the directories that make up each table. Readers resolve tables through a manifest, so they see all
of a transaction or none of it, and an interrupted job leaves the previous snapshot intact. Nothing
is overwritten or deleted::

    <root>/log/0000000007.json
    <root>/<table>/<version>-<token>/[verdict=valid|rejected/][month=2024-11/]part-*.parquet

A warehouse supports one writing application at a time. A concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, when

from lotkeeper.functions.calendar import is_in_time_range, month_label
from lotkeeper.functions.domains import is_valid
from lotkeeper.operators.keyed import first_per_key, union_by_name
from lotkeeper.sources.exports import (
    conform_to_schema,
    to_ddl,
    get_export_path,
    create_empty_df,
)
from lotkeeper.sources.files import HadoopDirectory, write_new
from lotkeeper.sources.scratch import temporary
from lotkeeper.tables import STORED, Table

# Upserts write only changed rows (merge-on-read). Beyond this many patches, the table is compacted.
MAX_PATCHES = 16

_CONCURRENT_WRITES = 8
_PATCH_COLUMNS = {"_removed": "boolean", "_version": "bigint"}


@dataclass
class Manifest:
    """Metadata for one warehouse version. All dictionaries but ``marks`` are keyed by table name.

    Attributes:
        exports: Exported files that hold a table's initial data and are read in place.
        parts: Data directories.
        patches: Directories of upserts and deletes, merged by key on read.
        appended: Parts appended in this version, for incremental readers.
        highest_ids: Each table's id high-water mark, cached so history is scanned only once.
        uncounted: Parts appended since the id high-water mark was last updated.
        marks: Progress markers of recurring jobs, keyed by a job-defined name.
    """

    version: int = 0
    exports: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    appended: dict[str, list[str]] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)
    uncounted: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """A collection of versioned tables stored under ``root``.

    Args:
        export: A directory containing the six stored tables, which a new warehouse uses as its
            initial data without copying them. If omitted, a new warehouse is empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, export: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self._exports = {
            table.name: get_export_path(export, table) for table in STORED if export
        }
        self._writing = threading.Lock()
        log_files = self.folder.names("log")
        self._version = int(log_files[-1].removesuffix(".json")) if log_files else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a version (default: latest). Version 0 is the initial state."""
        if version is None:
            version = self._version
            while self.folder.exists(_get_log_entry_path(version + 1)):
                version += 1
            self._version = version
        if version == 0:
            return Snapshot(self, Manifest(exports=self._exports))
        return Snapshot(
            self,
            Manifest(**json.loads(self.folder.read_text(_get_log_entry_path(version)))),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use a snapshot for consistent multi-table reads."""
        return self.snapshot().read(table)

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the ``version`` of each commit."""
        self.folder.create("log")
        return self.spark.readStream.schema("version bigint").json(
            self.folder.path("log")
        )

    @contextmanager
    def change(self, afresh: bool = False) -> Iterator[Change]:
        """Open a transaction that commits atomically if the block and all its writes succeed.

        Args:
            afresh: Start from an empty warehouse, as for a full reload.
        """
        with self._writing, ExitStack() as exit_stack, ThreadPoolExecutor(
            _CONCURRENT_WRITES
        ) as pool:
            base_snapshot = self.snapshot()
            if afresh:
                base_snapshot = Snapshot(self, Manifest(base_snapshot.version))
            txn = Change(base_snapshot, pool, exit_stack)
            yield txn
            txn.commit()


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of all tables at one version, isolated from later commits."""

    warehouse: Warehouse
    manifest: Manifest

    @property
    def version(self) -> int:
        """The number of commits up to this snapshot."""
        return self.manifest.version

    def mark(self, name: str) -> int | None:
        """Return the progress marker last recorded under ``name``, if any."""
        return self.manifest.marks.get(name)

    def holds(self, table: Table) -> bool:
        """Return whether the snapshot contains any files for a table."""
        listings = self.manifest.exports, self.manifest.parts, self.manifest.patches
        return any(listing.get(table.name) for listing in listings)

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self._assemble(table, self.manifest.parts.get(table.name, []))

    def read_between(self, table: Table, start: date, end: date) -> DataFrame:
        """Read rows dated in ``[start, end)``, pruning the partitions of other months."""
        start_month = start.isoformat()[:7]
        end_month = end.isoformat()[:7]
        parts = self.manifest.parts.get(table.name, [])
        if table.by_month:
            parts = [
                part
                for part in parts
                if start_month <= _parse_partition_month(part) <= end_month
            ]
        return self._assemble(table, parts).filter(
            is_in_time_range(table.time, start, end)
        )

    def read_screened(self, table: Table) -> DataFrame:
        """Read a table's valid and quarantined rows; only the latter have a ``reason``."""
        return union_by_name(self.read(table), self.read(table.quarantine))

    def appended_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the rows appended to a table after ``version``, or None if nothing was appended."""
        parts = [
            part
            for commit_version in range(version + 1, self.version + 1)
            for part in self.warehouse.snapshot(commit_version).manifest.appended.get(
                table.name, []
            )
        ]
        return self.read_parts(table.stored_columns, parts) if parts else None

    def read_parts(self, columns: dict[str, str], parts: list[str]) -> DataFrame:
        """Read the given data directories using ``columns`` as the schema."""
        spark = self.warehouse.spark
        if not parts:
            return create_empty_df(spark, columns)
        return spark.read.schema(to_ddl(columns)).parquet(
            *map(self.warehouse.folder.path, parts)
        )

    def patched(self, df: DataFrame, table: Table, patches: list[str]) -> DataFrame:
        """Apply the upserts and deletes in ``patches`` to ``df``, using the latest for each key."""
        if not patches:
            return df
        patch_df = self.read_parts(table.stored_columns | _PATCH_COLUMNS, patches)
        unchanged_df = df.join(patch_df.select(*table.key), table.key, "left_anti")
        if len(patches) > 1:
            patch_df = first_per_key(patch_df, table.key, [desc("_version")])
        return unchanged_df.unionByName(
            patch_df.filter("NOT _removed").drop(*_PATCH_COLUMNS)
        )

    def _assemble(self, table: Table, parts: list[str]) -> DataFrame:
        columns = table.stored_columns
        if export_path := self.manifest.exports.get(table.name):
            export_df = self.warehouse.spark.read.schema(to_ddl(table.columns)).parquet(
                export_path
            )
            df = conform_to_schema(export_df, columns)
            if parts:
                df = df.unionByName(self.read_parts(columns, parts))
        else:
            df = self.read_parts(columns, parts)
        return self.patched(df, table, self.manifest.patches.get(table.name, []))


class Change:
    """A set of writes that are committed atomically.

    Each write starts immediately as a separate, concurrent Spark job. ``append`` and ``replace``
    return a future of the written rows; derive downstream tables from it to avoid recomputing
    those rows.
    """

    def __init__(
        self, base_snapshot: Snapshot, pool: ThreadPoolExecutor, exit_stack: ExitStack
    ) -> None:
        self.before = base_snapshot
        self._folder = base_snapshot.warehouse.folder
        self._next = replace(
            deepcopy(base_snapshot.manifest),
            version=base_snapshot.version + 1,
            appended={},
        )
        self._pool = pool
        self._held = exit_stack
        self._tables: dict[Table, DataFrame] = {}
        self._writes: dict[str, Future] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the start of this transaction."""
        if table not in self._tables:
            self._tables[table] = self.before.read(table)
        return self._tables[table]

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to temporary files that are deleted when the transaction ends."""
        return self._held.enter_context(temporary(df, self.before.warehouse.spark))

    def append(
        self, table: Table, df: DataFrame, screened: bool = False
    ) -> Future[DataFrame]:
        """Append rows to a table.

        Args:
            screened: Route rows with a ``reason`` to the quarantine table in the same pass.
        """
        return self._start(
            table, lambda: self._add(table, df, screened, is_append=True)
        )

    def replace(
        self, table: Table, df: DataFrame, screened: bool = False
    ) -> Future[DataFrame]:
        """Overwrite a table and, if ``screened``, its quarantine table."""
        self._forget(table)
        if screened:
            self._forget(table.quarantine)
        return self._start(
            table, lambda: self._add(table, df, screened, is_append=False)
        )

    def upsert(self, table: Table, df: DataFrame, removed: str = "false") -> None:
        """Insert or overwrite whole rows by key, writing only those rows.

        Args:
            df: The rows to upsert, at most one per key.
            removed: A SQL predicate matching the rows whose key should be deleted instead.
        """
        patch_df = df.selectExpr(
            "*", f"{removed} AS _removed", f"{self._next.version} AS _version"
        )
        self._start(table, lambda: self._patch(table, patch_df))

    def compact(self, table: Table) -> None:
        """Merge a table's patches or, if it has none, compact months that span multiple parts.

        An unpartitioned table is treated as a single partition. The data is unchanged.
        """
        parts = self._next.parts.get(table.name, [])
        parts_per_month = Counter(map(_parse_partition_month, parts))
        fragmented_parts = [
            part for part in parts if parts_per_month[_parse_partition_month(part)] > 1
        ]
        if self._next.patches.get(table.name):
            self.replace(table, _rebalance_for_write(self.read(table), table))
        elif fragmented_parts:
            self._next.parts[table.name] = [
                part
                for part in parts
                if parts_per_month[_parse_partition_month(part)] == 1
            ]
            df = _rebalance_for_write(
                self.before.read_parts(table.stored_columns, fragmented_parts), table
            )
            self._start(
                table, lambda: self._add(table, df, screened=False, is_append=False)
            )

    def highest_id(self, table: Table) -> int:
        """Return the table's id high-water mark, or 0 if it has none. Call before appending."""
        highest_ids = self._next.highest_ids
        if table.name not in highest_ids:
            max_stored_id = (
                _get_max_id(self.read(table), table)
                if self.before.holds(table)
                else None
            )
            highest_ids[table.name] = max_stored_id or 0
        if parts := self._next.uncounted.pop(table.name, None):
            appended_df = self.before.read_parts(table.stored_columns, parts)
            self.reserve_ids(table, _get_max_id(appended_df, table))
        return highest_ids[table.name]

    def note_ids(self, *tables: Table) -> None:
        """Prefetch id high-water marks while a write runs, or before a delete could free an id."""
        for table in tables:
            self.highest_id(table)

    def reserve_ids(self, table: Table, max_id: int | None) -> None:
        """Reserve ids up to ``max_id`` so new ids cannot collide with externally supplied ones."""
        if max_id is not None:
            self._next.highest_ids[table.name] = max(self.highest_id(table), max_id)

    def set_mark(self, name: str, progress: int = 1) -> None:
        """Record a job's progress in the same commit as its writes."""
        self._next.marks[name] = progress

    def commit(self) -> None:
        """Wait for all writes and publish the manifest. An empty transaction creates no version."""
        for future in self._writes.values():
            future.result()
        if self._writes or self._next.marks != self.before.manifest.marks:
            manifest_json = json.dumps(asdict(self._next))
            self._folder.publish_text(
                _get_log_entry_path(self._next.version), manifest_json
            )

    def _start(self, table: Table, write_fn: Callable) -> Future:
        if table.name in self._writes:
            raise ValueError(f"{table.name} is written twice in one change")
        inherit_job_group = inheritable_thread_target(self.before.warehouse.spark)
        self._writes[table.name] = self._pool.submit(inherit_job_group(write_fn))
        return self._writes[table.name]

    def _add(
        self, table: Table, df: DataFrame, screened: bool, is_append: bool
    ) -> DataFrame:
        part = self._new_part(table)
        _write_part(df, table, self._folder.path(part), screened)
        if screened:
            rejected_parts = self._leaves(f"{part}/verdict=rejected", table)
            self._next.parts.setdefault(table.quarantine.name, []).extend(
                rejected_parts
            )
        parts = self._leaves(f"{part}/verdict=valid" if screened else part, table)
        self._next.parts.setdefault(table.name, []).extend(parts)
        if is_append:
            self._next.appended[table.name] = parts
            if table.name in self._next.highest_ids:
                self._next.uncounted.setdefault(table.name, []).extend(parts)
        return self.before.read_parts(table.stored_columns, parts)

    def _patch(self, table: Table, patch_df: DataFrame) -> None:
        part = self._new_part(table)
        write_new(
            conform_to_schema(patch_df, table.stored_columns | _PATCH_COLUMNS),
            self._folder.path(part),
        )
        patches = self._next.patches.setdefault(table.name, [])
        patches.append(part)
        if len(patches) > MAX_PATCHES:
            self._forget(table)
            merged_df = self.before.patched(self.before.read(table), table, [part])
            self._add(table, merged_df, screened=False, is_append=False)

    def _forget(self, table: Table) -> None:
        for listing in (self._next.exports, self._next.parts, self._next.patches):
            listing.pop(table.name, None)

    def _new_part(self, table: Table) -> str:
        return f"{table.name}/{self._next.version:010d}-{uuid4().hex[:12]}"

    def _leaves(self, part: str, table: Table) -> list[str]:
        if table.by_month:
            return [f"{part}/{month}" for month in self._folder.names(part)]
        return [part] if self._folder.exists(part) else []


def _write_part(df: DataFrame, table: Table, path: str, screened: bool) -> None:
    partition_cols = {}
    if screened:
        partition_cols["verdict"] = when(is_valid(), "valid").otherwise("rejected")
    if table.by_month:
        partition_cols["month"] = month_label(table.time)
    columns = table.quarantine.columns if screened else table.stored_columns
    write_new(
        conform_to_schema(df, columns).withColumns(partition_cols),
        path,
        *partition_cols,
    )


def _rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    if table.by_month:
        return df.withColumn("month", month_label(table.time)).hint(
            "rebalance", "month"
        )
    return df.hint("rebalance")


def _parse_partition_month(part: str) -> str:
    return part.partition("/month=")[2]


def _get_max_id(df: DataFrame, table: Table) -> int | None:
    return df.agg(F.max(table.id)).first()[0]


def _get_log_entry_path(version: int) -> str:
    return f"log/{version:010d}.json"
