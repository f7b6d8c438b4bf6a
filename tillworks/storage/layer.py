"""A layer is a set of versioned Parquet tables with atomic multi-table commits.

Spark writes each result to a new, immutable folder under `data/`. A numbered JSON file under `commits/`
then lists the folders that make up each table. Readers rely only on this commit log, so they never see
partial writes from a failed run and are isolated from later runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.concurrency import run_concurrently
from tillworks.errors import (
    ConcurrentCommitError,
    MissingTablesError,
    NullConstraintError,
)
from tillworks.operators.frames import (
    Tables,
    find_columns_with_nulls,
    empty_frame,
    union_with_label,
)
from tillworks.operators.sieve import sparse_lookup
from tillworks.storage.filesystem import FileSystem
from tillworks.storage.scratch import ZSTD_PARQUET_OPTIONS

# A merge writes only the changed rows, as a patch. Above this limit, the table is compacted to keep reads simple.
MAX_PATCHES = 16
# Each append adds a folder. Above this limit, the newest folders are compacted into one.
MAX_FOLDERS = 16
TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class ParquetFileSet:
    """Parquet folders, relative to the layer root, and the schema to read them with."""

    folders: list[str]
    schema: str

    @classmethod
    def together(cls, file_sets: Iterable[ParquetFileSet]) -> ParquetFileSet:
        """Combine one or more file sets that share a schema."""
        file_sets = list(file_sets)
        return cls(
            [folder for file_set in file_sets for folder in file_set.folders],
            file_sets[0].schema,
        )


@dataclass(frozen=True)
class MergePatch:
    """A merge-on-read patch that deletes existing rows matching `keys` and inserts `rows`."""

    keys: ParquetFileSet
    rows: ParquetFileSet


@dataclass(frozen=True)
class TableDefinition:
    """A table's description, its NOT NULL columns, and the `rules` used to clean its rows."""

    description: str = ""
    required: list[str] = field(default_factory=list)
    rules: dict[str, Any] | None = None


@dataclass(frozen=True)
class TableVersion:
    """One version of a table, written by `run_id`.

    `runs` lists the last full refresh and subsequent merges. `basis` is the last commit that could have deleted rows:
    tables that reference each other are consistent only if they share it. Versions before `oldest` have expired.
    """

    number: int
    operation: str
    created_at: str
    run_id: str
    rows: ParquetFileSet
    patches: list[MergePatch]
    runs: list[str]
    basis: int
    declaration: TableDefinition = field(default_factory=TableDefinition)
    oldest: int = 1

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> TableVersion:
        patches = [
            MergePatch(ParquetFileSet(**patch["keys"]), ParquetFileSet(**patch["rows"]))
            for patch in entry["patches"]
        ]
        declaration = TableDefinition(**entry["declaration"])
        return cls(
            **entry
            | {
                "rows": ParquetFileSet(**entry["rows"]),
                "patches": patches,
                "declaration": declaration,
            }
        )

    @property
    def folders(self) -> set[str]:
        file_sets = [
            self.rows,
            *(
                file_set
                for patch in self.patches
                for file_set in (patch.keys, patch.rows)
            ),
        ]
        return {folder for file_set in file_sets for folder in file_set.folders}

    def patches_since(self, base_version: TableVersion) -> list[MergePatch] | None:
        """Return the patches added since `base_version`, or None if the table changed in any other way."""
        base_patch_count = len(base_version.patches)
        is_descendant = (
            self.rows == base_version.rows
            and self.patches[:base_patch_count] == base_version.patches
        )
        return self.patches[base_patch_count:] if is_descendant else None


class Layer:
    """The tables stored under one path. `on_commit` is called with each transaction after it commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[Transaction], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark)
        self._on_commit = on_commit

    def snapshot(self, commit: int | None = None) -> Snapshot:
        """Return a snapshot as of a commit, by default the latest. It is isolated from later commits.

        Tables whose version at that commit has expired are excluded.
        """
        latest = self._recorded(self.files.count(self.locate("commits"), "[0-9]*.json"))
        if commit is None:
            return latest
        requested = self._recorded(commit)
        unexpired = {
            name: v
            for name, v in requested.versions.items()
            if v.number >= latest.version(name).oldest
        }
        return replace(requested, versions=unexpired)

    def history(self, table: str) -> list[TableVersion]:
        """Return all unexpired versions of a table, oldest first."""
        latest = self.snapshot()
        versions = [latest.version(table)] if table in latest else []
        for commit in range(latest.commit - 1, 0, -1):
            if not versions or versions[-1].number == versions[0].oldest:
                break
            if (previous := self._recorded(commit).version(table)).number < versions[
                -1
            ].number:
                versions.append(previous)
        return versions[::-1]

    def version(self, table: str, number: int | None = None) -> TableVersion:
        """Return a table version by number, by default the current one."""
        if number is None:
            return self.snapshot().version(table)
        for version in self.history(table):
            if version.number == number:
                return version
        raise MissingTablesError(
            f"{self.path} has no version {number} of {table}, or it has expired"
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.rows_of(self.version(table, version))

    def rows_of(self, version: TableVersion) -> DataFrame:
        """Read a table version, applying all of its patches with a single join."""
        if not version.patches:
            return self.scan(version.rows)
        patches = dict(enumerate(version.patches, start=1))
        rows_df = union_with_label(
            {0: self.scan(version.rows)}
            | {n: self.scan(p.rows) for n, p in patches.items()},
            "_patch",
        )
        keys_df = union_with_label(
            {n: self.scan(patch.keys) for n, patch in patches.items()}, "_patch"
        )
        key_columns = keys_df.columns[1:]
        latest_patch_df = keys_df.groupBy(*key_columns).agg(
            F.max("_patch").alias("_latest")
        )
        return (
            sparse_lookup(rows_df, latest_patch_df, key_columns, "left", null_safe=True)
            .filter("_patch >= coalesce(_latest, 0)")
            .drop("_patch", "_latest")
        )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> ParquetFileSet:
        """Write rows to a new folder. They are not visible to readers until a transaction commits them to a table."""
        folder = self.files.make_new_folder(self.locate("data"))
        df.write.mode("append").options(**ZSTD_PARQUET_OPTIONS).partitionBy(
            *partition_by
        ).parquet(folder)
        return ParquetFileSet(
            [folder.removeprefix(self.locate(""))], df.schema.toNullable().toDDL()
        )

    def count_files(self, folders: Iterable[str]) -> int:
        return sum(
            self.files.count(self.locate(folder), "*.parquet") for folder in folders
        )

    def rewrite(
        self,
        rows: DataFrame,
        folders: Iterable[str],
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> ParquetFileSet:
        """Rewrite the rows from `folders` into files of about `target_bytes`, without increasing the file count."""
        folders = list(folders)
        total_bytes = sum(self.files.size(self.locate(folder)) for folder in folders)
        return self.write(
            rows.coalesce(
                max(min(ceil(total_bytes / target_bytes), self.count_files(folders)), 1)
            )
        )

    def scan(self, file_set: ParquetFileSet) -> DataFrame:
        if not file_set.folders:
            return empty_frame(self.spark, file_set.schema)
        schema = StructType.fromDDL(file_set.schema)
        # Partition discovery adds partition columns even when they are not in the schema.
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self.locate, file_set.folders))
            .selectExpr(*schema.names)
        )

    def part_of(
        self,
        file_set: ParquetFileSet,
        columns: Sequence[str],
        partition: str | None = None,
    ) -> ParquetFileSet:
        """Prune a file set to `columns` and, optionally, one `name=value` partition. No data is copied."""
        folders = file_set.folders
        if partition:
            candidates = (f"{folder}/{partition}" for folder in folders)
            folders = [
                folder
                for folder in candidates
                if self.files.exists(self.locate(folder))
            ]
        schema = StructType.fromDDL(file_set.schema)
        return ParquetFileSet(
            folders, StructType([schema[name] for name in columns]).toDDL()
        )

    @contextmanager
    def transaction(self, run_id: str) -> Iterator[Transaction]:
        """Update any number of tables atomically. Nothing is committed if the block raises or makes no changes."""
        base = self.snapshot()
        txn = Transaction(
            self,
            base.commit + 1,
            dict(base.versions),
            dict(base.properties),
            base,
            run_id,
        )
        yield txn
        if (txn.versions, txn.properties) == (base.versions, base.properties):
            return
        tables = {table: asdict(version) for table, version in txn.versions.items()}
        entry = json.dumps({"tables": tables, "properties": txn.properties}, indent=1)
        if not self.files.create_text(self._commit_file(txn.commit), entry):
            raise ConcurrentCommitError(
                f"Another run changed {self.path} during run {run_id}; run it again"
            )
        if self._on_commit:
            self._on_commit(txn)

    def restore(self, table: str, version: int) -> None:
        """Restore an earlier version by committing a new version with the same rows and lineage.

        The layer's properties describe the state before the restore, so they are cleared. Merges then require
        a full refresh instead of building on changes that were rolled back.
        """
        target_version = self.version(table, version)
        with self.transaction(target_version.run_id) as txn:
            restored_fields = ("rows", "patches", "runs", "basis", "declaration")
            txn.record(
                table,
                "restore",
                **{name: getattr(target_version, name) for name in restored_fields},
            )
            txn.properties.clear()

    def compact(self, table: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact a table into files of about `target_bytes`, as a new version with the same rows and lineage."""
        with self.transaction(self.version(table).run_id) as txn:
            txn.compact(table, "compact", target_bytes)

    def locate(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _commit_file(self, commit: int) -> str:
        return self.locate(f"commits/{commit:010d}.json")

    def _recorded(self, commit: int) -> Snapshot:
        if commit == 0:
            return Snapshot(self, 0, {}, {})
        entry = json.loads(self.files.read_text(self._commit_file(commit)))
        versions = {
            table: TableVersion.from_json(version)
            for table, version in entry["tables"].items()
        }
        return Snapshot(self, commit, versions, entry["properties"])


@dataclass(frozen=True)
class Snapshot:
    """The tables of a layer as of one commit, and the `properties` that jobs stored with them."""

    layer: Layer
    commit: int
    versions: dict[str, TableVersion]
    properties: dict[str, Any]

    def __contains__(self, table: str) -> bool:
        return table in self.versions

    def version(self, table: str) -> TableVersion:
        if table not in self:
            raise MissingTablesError(f"{self.layer.path} has no table {table}")
        return self.versions[table]

    def read(self, table: str) -> DataFrame:
        return self.layer.rows_of(self.version(table))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}


@dataclass(frozen=True)
class Transaction(Snapshot):
    """The next, uncommitted snapshot of a layer, with read-your-writes semantics.

    All write operations raise `NullConstraintError` if the new rows have a null in a required column.
    """

    base: Snapshot
    run_id: str

    def replace(
        self,
        table: str,
        rows: DataFrame | ParquetFileSet,
        declaration: TableDefinition | None = None,
    ) -> None:
        """Overwrite a table (full refresh). Its definition is preserved unless `declaration` is given."""
        declaration = declaration or (
            self.version(table).declaration if table in self else TableDefinition()
        )
        reset_fields = {
            "patches": [],
            "runs": [self.run_id],
            "basis": self.commit,
            "declaration": declaration,
        }
        self.record(
            table,
            "write",
            rows=self._admitted(table, rows, declaration),
            **reset_fields,
        )

    def replace_all(
        self, tables: Tables, declarations: Mapping[str, TableDefinition]
    ) -> None:
        run_concurrently(
            self.layer.spark,
            lambda table: self.replace(table, tables[table], declarations[table]),
            tables,
        )

    def append(self, table: str, rows: DataFrame | ParquetFileSet) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if table not in self:
            self.replace(table, rows)
            return
        current = self.version(table)
        rows = self._admitted(table, rows, current.declaration)
        if current.patches:
            *previous, last = current.patches
            self.record(
                table,
                "append",
                patches=[
                    *previous,
                    MergePatch(last.keys, self._extended(last.rows, rows)),
                ],
            )
        else:
            self.record(table, "append", rows=self._extended(current.rows, rows))

    def merge(
        self,
        table: str,
        rows: DataFrame | ParquetFileSet,
        keys: DataFrame | ParquetFileSet,
    ) -> None:
        """Delete the rows that match `keys` using null-safe equality, then insert `rows`."""
        self._patch(table, rows, keys, basis=self.commit)

    def upsert(
        self, table: str, rows: DataFrame | ParquetFileSet, key: Sequence[str]
    ) -> None:
        """Upsert `rows` by `key`. No keys are deleted, so `basis` is unchanged."""
        rows = self._written(rows)
        self._patch(table, rows, self.layer.part_of(rows, key))

    def compact(
        self, table: str, operation: str, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Rewrite a table with its patches applied, and record the new version as `operation`."""
        rows = self.layer.rewrite(
            self.read(table), self.version(table).folders, target_bytes
        )
        self.record(table, operation, rows=rows, patches=[])

    def record(self, table: str, operation: str, **changes: Any) -> None:
        """Stage the next version of a table by applying the given field changes to the current one."""
        number = self.base.version(table).number + 1 if table in self.base else 1
        changes |= {"number": number, "operation": operation, "run_id": self.run_id}
        changes["created_at"] = datetime.now(UTC).isoformat()
        self.versions[table] = (
            replace(self.versions[table], **changes)
            if table in self
            else TableVersion(**changes)
        )

    def _patch(
        self,
        table: str,
        rows: DataFrame | ParquetFileSet,
        keys: DataFrame | ParquetFileSet,
        **changes: int,
    ) -> None:
        if table not in self:
            self.replace(table, rows)
            return
        current = self.version(table)
        patches = [
            *current.patches,
            MergePatch(
                self._written(keys), self._admitted(table, rows, current.declaration)
            ),
        ]
        runs = (
            current.runs
            if current.runs[-1] == self.run_id
            else [*current.runs, self.run_id]
        )
        self.record(table, "merge", patches=patches, runs=runs, **changes)
        if len(patches) > MAX_PATCHES:
            self.compact(table, "merge")

    def _extended(
        self, existing: ParquetFileSet, rows: ParquetFileSet
    ) -> ParquetFileSet:
        """Extend a file set. To limit write amplification, compact an old folder only once newer ones total its size."""
        folders = existing.folders + rows.folders
        if len(folders) > MAX_FOLDERS:
            sizes = [
                self.layer.files.size(self.layer.locate(folder)) for folder in folders
            ]
            start = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            to_compact = ParquetFileSet(folders[start:], existing.schema)
            folders[start:] = self.layer.rewrite(
                self.layer.scan(to_compact), to_compact.folders
            ).folders
        return ParquetFileSet(folders, existing.schema)

    def _admitted(
        self, table: str, rows: DataFrame | ParquetFileSet, declaration: TableDefinition
    ) -> ParquetFileSet:
        if not (required := declaration.required):
            return self._written(rows)
        if isinstance(rows, ParquetFileSet):
            null_columns = find_columns_with_nulls(self.layer.scan(rows), required)
        else:
            observation = Observation()
            null_counts = (
                F.expr(f"count_if({name} IS NULL) AS {name}") for name in required
            )
            rows = self.layer.write(rows.observe(observation, *null_counts))
            null_columns = [name for name, count in observation.get.items() if count]
        if null_columns:
            raise NullConstraintError(
                f"{table} in {self.layer.path} takes no null in: {', '.join(sorted(null_columns))}"
            )
        return rows

    def _written(self, rows: DataFrame | ParquetFileSet) -> ParquetFileSet:
        return rows if isinstance(rows, ParquetFileSet) else self.layer.write(rows)
