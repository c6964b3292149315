"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and a failed overwrite destroys the table.
Each write therefore goes to a new directory and is committed by a small versioned manifest that
lists the table's data directories. Readers use the latest manifest, so they never see in-progress
or failed writes. Each table supports one writer at a time. This module never deletes files.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.concurrency import run_concurrently
from loanloom.operators.joins import lookup, semi_join, anti_join
from loanloom.sources import files
from loanloom.sources.scratch import create_temp_folder

# An upsert compacts the table once it has this many data directories.
MAX_FOLDERS = 20


@dataclass(frozen=True)
class _Manifest:
    schema: dict
    folders: list[str]
    # Merge keys. If set, rows in later directories supersede earlier rows with the same key.
    keys: list[str] = field(default_factory=list)
    version: int = 0
    notes: dict = field(default_factory=dict)
    new_notes: list[str] = field(default_factory=list)


class Table:
    """A versioned table. Its `notes` are small metadata values committed atomically with data."""

    def __init__(self, warehouse: "Warehouse", name: str):
        self.spark = warehouse.spark
        self.name = name
        self.folder = warehouse.path(name)
        self._warehouse = warehouse

    def notes(self) -> dict:
        """Return the metadata accumulated over all commits, with the latest value for each key."""
        manifest = self._manifest()
        return manifest.notes if manifest else {}

    def last_notes(self) -> dict:
        """Return only the latest commit's metadata. Older values may not match the current data."""
        manifest = self._manifest()
        return (
            {name: manifest.notes[name] for name in manifest.new_notes}
            if manifest
            else {}
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self.read_if_exists()
        if df is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return df

    def read_if_exists(self, version: int | None = None) -> DataFrame | None:
        """Read the latest or given version, falling back to the table's initial data or None."""
        manifest = self._manifest(version)
        return (
            self._rows(manifest)
            if manifest
            else self._warehouse.opening_rows(self.name)
        )

    def read_partitions(self, column: str, values: Iterable) -> DataFrame:
        """Read the given partitions written by `replace_partitions`, without listing any others."""
        manifest = self._manifest()
        partition_names = {f"{column}={value}" for value in values}
        folders = [
            path
            for path in manifest.folders
            if posixpath.basename(path) in partition_names
        ]
        return self._rows(replace(manifest, folders=folders))

    def touched_since(self, version: int) -> DataFrame | None:
        """Return the old and current rows of every key upserted since `version`.

        Returns None if the changes cannot be determined, e.g. because the table was rewritten.
        """
        base = self._manifest(version)
        current = self._manifest()
        if base is None or current.folders[: len(base.folders)] != base.folders:
            return None
        added_df = self._rows(
            _Manifest(current.schema, current.folders[len(base.folders) :])
        )
        if current.folders == base.folders:
            return added_df
        all_versions_df = self._rows(replace(current, keys=[]))
        return (
            semi_join(all_versions_df, added_df, current.keys) if current.keys else None
        )

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        manifest = self._manifest()
        return manifest.version if manifest else 0

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        manifest = self._manifest()
        return [self._path(folder) for folder in manifest.folders] if manifest else []

    def superseded_folders(self) -> list[str]:
        """List superseded and failed writes, which a retention job may delete between runs."""
        manifest = self._manifest()
        in_use = {
            folder.partition("/")[0]
            for folder in (manifest.folders if manifest else [])
        }
        write_dirs = files.glob_paths(self.spark, self._path("write=*"))
        return [self._path(path.name) for path in write_dirs if path.name not in in_use]

    def publish(self) -> str:
        """Register the table as a global temp view, refreshed on commit, and return its name."""
        self.read().createOrReplaceGlobalTempView(self._sql_name().partition(".")[2])
        return self._sql_name()

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
        **notes,
    ) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        `audit` is called on the written data before the commit, and can abort it by raising.
        """
        current = self._manifest()
        staged = _Manifest(rows.schema.jsonValue(), [self._write(rows, partition_by)])
        if audit:
            audit(self._rows(staged))
        self._commit(current, staged, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows. Existing data is rewritten only if it is initial data or has merge keys."""
        current = self._manifest()
        if current and not current.keys:
            folders = [*current.folders, self._write(rows)]
            self._commit(current, _Manifest(rows.schema.jsonValue(), folders), notes)
        else:
            existing_df = self.read_if_exists()
            self.replace(
                rows if existing_df is None else existing_df.unionByName(rows), **notes
            )

    def replace_keys(self, rows: DataFrame, keys: Sequence[str], **notes) -> None:
        """Upsert rows by key. Null keys never match existing rows.

        Uses merge-on-read: only the new rows are written, and readers filter out superseded ones.
        The table is periodically compacted to remove them.
        """
        current = self._manifest()
        existing_df = self.read_if_exists()
        keys = list(keys)
        if existing_df is None:
            return self.replace(rows, **notes)
        rows = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
        staged = _Manifest(rows.schema.jsonValue(), [self._write(rows)], keys)
        n_folders = len(current.folders) if current else 0
        if n_folders == 1 or (1 < n_folders < MAX_FOLDERS and current.keys == keys):
            self._commit(
                current,
                replace(staged, folders=current.folders + staged.folders),
                notes,
            )
        else:
            rows = self._rows(staged)
            unchanged_df = anti_join(existing_df, rows, keys)
            self.replace(
                unchanged_df.unionByName(rows, allowMissingColumns=True), **notes
            )

    def replace_partitions(self, rows: DataFrame, column: str, **notes) -> None:
        """Overwrite only the partitions of `column` present in `rows` (dynamic overwrite)."""
        current = self._manifest()
        write_dir = self._write(rows, column)
        new_paths = files.glob_paths(self.spark, self._path(write_dir, f"{column}=*"))
        partitions = {
            posixpath.basename(path): path
            for path in (current.folders if current else [])
        }
        partitions.update(
            {path.name: posixpath.join(write_dir, path.name) for path in new_paths}
        )
        self._commit(
            current,
            _Manifest(rows.schema.jsonValue(), list(partitions.values())),
            notes,
        )

    def drop_partitions(self, column: str, values: Iterable) -> None:
        """Drop the given partitions written by `replace_partitions`, without deleting files."""
        current = self._manifest()
        dropped = {f"{column}={value}" for value in values}
        folders = [
            path for path in current.folders if posixpath.basename(path) not in dropped
        ]
        self._commit(current, replace(current, folders=folders), {})

    def annotate(self, **notes) -> None:
        """Make a metadata-only commit. The table must already have been written."""
        current = self._manifest()
        self._commit(current, current, notes)

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)

    def _sql_name(self) -> str:
        path_hash = hashlib.sha256(
            files.qualify_path(self.spark, self.folder).encode()
        ).hexdigest()
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        return f"{database}.{self.name.replace('/', '_')}_{path_hash[:12]}"

    def _manifest(self, version: int | None = None) -> _Manifest | None:
        stem = "*" if version is None else f"{version:010d}"
        path = files.find_last_matching_path(
            self.spark, self._path("_manifests", f"{stem}.json")
        )
        return (
            _Manifest(**json.loads(files.read_text(self.spark, path))) if path else None
        )

    def _rows(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [*map(self._path, manifest.folders)]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(*paths)
        if manifest.keys and len(paths) > 1:
            # While the update files are small, Spark broadcasts their keys, avoiding a shuffle.
            write_seq = F.array_position(
                F.lit(manifest.folders), F.concat(F.lit("write="), "write")
            )
            updates_by_key = reader.parquet(*paths[1:]).groupBy(manifest.keys)
            df = lookup(
                df, updates_by_key.agg(F.max(write_seq).alias("_last")), manifest.keys
            )
            df = df.where(F.isnull("_last") | (F.col("_last") == write_seq))
        return df.select(schema.names)

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        write_dir = f"write={uuid.uuid4()}"
        rows.write.parquet(self._path(write_dir), partitionBy=partition_by)
        return write_dir

    def _commit(
        self, current: _Manifest | None, staged: _Manifest, notes: dict
    ) -> None:
        manifest = replace(
            staged,
            version=current.version + 1 if current else 1,
            notes={**current.notes, **notes} if current else notes,
            new_notes=list(notes),
        )
        path = self._path("_manifests", f"{manifest.version:010d}.json")
        files.write_text_atomically(self.spark, path, json.dumps(asdict(manifest)))
        if self.spark.catalog.tableExists(self._sql_name()):
            self.publish()


class Warehouse:
    """A collection of tables under one root directory, by default a temporary one deleted on exit.

    `opening_rows` maps a table name to the initial data served until the table's first write. This
    lets tables migrated from a legacy system be read in place instead of copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        opening_rows: Callable[[str], DataFrame | None] = lambda name: None,
    ):
        self.spark = spark
        self.folder = folder or create_temp_folder(spark, "warehouse")
        self.opening_rows = opening_rows

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return posixpath.join(self.folder, *parts)

    def table(self, name: str) -> Table:
        """Return a handle to the table `<layer>/<table>`, which need not exist yet."""
        return Table(self, name)

    def tables(self) -> list[Table]:
        """List all tables that have been written."""
        manifest_dirs = files.glob_paths(self.spark, self.path("*", "*", "_manifests"))
        return [
            self.table(posixpath.join(*path.parts[-3:-1])) for path in manifest_dirs
        ]

    def superseded_folders(self) -> list[str]:
        """List the superseded and failed writes of all tables, for a retention job to delete."""
        return [
            folder for table in self.tables() for folder in table.superseded_folders()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. Each table is committed independently."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        run_concurrently(self.spark, writes)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Register a query over published tables as the view `name`, and return its result.

        Other sessions can access the view in `global_temp`. Spark resolves the query on every read,
        so it reflects commits from all sessions of this application. Commits from another
        application become visible once the tables are republished.
        """
        ddl_prefixes = (
            f"CREATE OR REPLACE {scope} TEMP VIEW {name} AS" for scope in ("GLOBAL", "")
        )
        tasks = [
            partial(self.spark.sql, f"{prefix} {query}")
            for prefix in ("", *ddl_prefixes)
        ]
        return run_concurrently(self.spark, tasks)[0]
