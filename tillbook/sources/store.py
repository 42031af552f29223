"""Versioned Parquet tables with atomic multi-table commits.

Spark has no multi-table transactions, so a load writes its tables to new directories under
``data/`` and then publishes a small manifest listing them under ``versions/``. Readers use the
latest manifest, which provides snapshot isolation: incomplete loads are invisible, and running
reports stay on the version they started with. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.model import TABLES, Shop
from tillbook.session import run_concurrently
from tillbook.sources.files import HadoopFileSystem


class Store:
    """A versioned table store at ``root``. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = HadoopFileSystem(spark, root)

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if nothing has been published."""
        manifest_names = self.files.names(f"{self.root}/versions")
        if not manifest_names:
            return None
        manifest_json, _ = self.files.first_line_and_end(
            f"{self.root}/versions/{manifest_names[-1]}"
        )
        return Snapshot(self, json.loads(manifest_json))

    def read(self) -> Snapshot:
        """Return the latest snapshot, or raise FileNotFoundError if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"No store at {self.root}")
        return snapshot

    def create(self, schemas: Mapping[str, str] | None = None) -> Snapshot:
        """Publish empty tables (by default the six shop tables) unless the store already exists."""
        draft = self.draft()
        if draft.base is not None:
            return draft.base
        for name, schema in (
            schemas or {t.name: t.schema for t in TABLES.values()}
        ).items():
            draft.declare(name, StructType.fromDDL(schema))
        return draft.publish()

    def draft(self) -> DraftVersion:
        """Start the next version in a new directory. Files from aborted loads are never reused."""
        return DraftVersion(self, self.latest())

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Publish a new version that contains only ``tables``."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.publish()

    def obsolete_paths(self) -> list[str]:
        """List the files and directories used only by earlier versions or aborted loads.

        They are safe to delete once no load is running and no reader is on an earlier version.
        """
        live_paths = {path for paths in self.read().paths.values() for path in paths}
        ancestor_dirs = {
            str(parent) for path in live_paths for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(directory: str) -> Iterator[str]:
            for name in self.files.names(f"{self.root}/{directory}"):
                if (path := f"{directory}/{name}") not in live_paths:
                    yield from (
                        find_unreferenced(path)
                        if path in ancestor_dirs
                        else [f"{self.root}/{path}"]
                    )

        return list(find_unreferenced("data"))

    def scan(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


class Snapshot(Shop):
    """The tables of one published version. Later loads do not affect it."""

    def __init__(self, store: Store, manifest: Mapping[str, Any]):
        tables = manifest["tables"]
        super().__init__(lambda name: self.part(name, self.paths[name]), tables)
        self._store = store
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.schemas = {
            name: StructType.fromJson(table["schema"]) for name, table in tables.items()
        }
        self.paths: dict[str, list[str]] = {
            name: table["paths"] for name, table in tables.items()
        }

    def split(self, name: str, file_names: set[str]) -> tuple[list[str], list[str]]:
        """Split a table's paths into those that match ``file_names`` and those that do not.

        A directory with no matching files is returned as a single path.
        """
        matched_paths, unmatched_paths = [], []
        for path in self.paths[name]:
            if path.endswith(".parquet"):
                paths_by_name = {path.rpartition("/")[2]: path}
            else:
                entry_names = self._store.files.names(f"{self._store.root}/{path}")
                paths_by_name = {
                    file_name: f"{path}/{file_name}" for file_name in entry_names
                }
            if file_names.isdisjoint(paths_by_name):
                unmatched_paths.append(path)
                continue
            for file_name, file_path in paths_by_name.items():
                (matched_paths if file_name in file_names else unmatched_paths).append(
                    file_path
                )
        return matched_paths, unmatched_paths

    def part(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read a subset of a table's paths."""
        return self._store.scan(self.schemas[name], paths)


class DraftVersion:
    """An unpublished version, made up of newly written data and paths retained from ``base``."""

    def __init__(self, store: Store, base: Snapshot | None):
        self.base = base
        self._store = store
        self._version = 1 if base is None else base.version + 1
        self._folder = f"data/{self._version}-{uuid.uuid4().hex}"
        self._tables: dict[str, dict[str, Any]] = {}

    @classmethod
    def amending(cls, store: Store, base: Snapshot) -> DraftVersion:
        """Create a draft that inherits all tables and paths from ``base``."""
        draft = cls(store, base)
        for name, paths in base.paths.items():
            draft.keep(name, paths)
        return draft

    def declare(self, name: str, schema: StructType, paths: Iterable[str] = ()) -> None:
        """Set a table's schema and paths, replacing any existing entry."""
        self._tables[name] = {"schema": schema.jsonValue(), "paths": list(paths)}

    def keep(self, name: str, paths: Iterable[str]) -> None:
        """Set a table to reference only ``paths`` from the base version. No data is copied."""
        self.declare(name, self.base.schemas[name], paths)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table in this draft and return a DataFrame over the written files."""
        path = f"{self._folder}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._store.root}/{path}")
        self._tables[name]["paths"].append(path)
        return self._store.scan(df.schema, [path])

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write complete tables concurrently."""
        for name, df in tables.items():
            self.declare(name, df.schema)
        run_concurrently(lambda name: self.write(name, tables[name]), tables)

    def publish(self, **notes: Any) -> Snapshot:
        """Commit all tables atomically. Raises FileExistsError if another load committed first."""
        manifest = {"version": self._version, "notes": notes, "tables": self._tables}
        root, fs = self._store.root, self._store.files
        staging_path = f"{root}/{self._folder}/{uuid.uuid4().hex}.json"
        fs.write_new(staging_path, json.dumps(manifest))
        fs.move_to_new(staging_path, f"{root}/versions/{self._version:012d}.json")
        return Snapshot(self._store, manifest)


def parse_path_version(path: str) -> int:
    """Return the version number for which a table path was written."""
    return int(path.removeprefix("data/").partition("-")[0])
