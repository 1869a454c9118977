"""Parquet tables under a single location, updated through atomic commits.

Overwriting a Parquet folder in place loses the existing data if the write fails. Instead, every write goes to a
new folder, and a small numbered JSON commit file records which folders make up each table. A single commit
can update several tables and record a job's progress, which keeps them consistent across crashes.

Merges are merge-on-read: they append rows and record the keys they replace, and readers filter out the superseded
rows. Jobs never delete files from earlier runs; `unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from starmill.session import run_concurrently
from starmill.sources import catalog
from starmill.sources.files import FileSystem
from starmill.sources.scratch import generate_scratch_path

# Merged rows store the merge generation that wrote them; replaced keys store the generation that replaced them.
GENERATION = "dwh_generation"
REPLACED_KEY = "dwh_key"
REPLACED_IN = "dwh_replaced_in"

_SIDE = "dwh_side"
_CATALOG_MARKER = "catalog_names"
_written_in_this_run: set[str] = set()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table while this job was staging a change to it."""


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. `folders` maps each data folder to its row count, if known.

    After `generation` merges, `replaced` holds the values of the SQL expression `key` whose older rows are
    superseded. `revision` changes whenever the data may have changed.
    """

    schema: StructType
    folders: Mapping[str, int | None] = field(default_factory=dict)
    key: str | None = None
    replaced: Version | None = None
    generation: int = 0
    revision: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def row_count(self) -> int | None:
        """The row count from metadata, or None if counting requires a scan."""
        return (
            None
            if self.replaced or None in self.folders.values()
            else sum(self.folders.values())
        )

    @property
    def as_written(self) -> Version:
        """A version exposing all physically stored rows, including superseded ones."""
        schema = (
            StructType(list(self.schema)).add(GENERATION, IntegerType())
            if self.generation
            else self.schema
        )
        return Version(schema, self.folders)

    @property
    def is_replaced(self) -> str:
        """The SQL join condition that matches superseded rows in `as_written` to their replaced keys."""
        return f"({self.key}) <=> {REPLACED_KEY} AND coalesce({GENERATION}, 0) < {REPLACED_IN}"

    def plus(self, appended: Version) -> Version:
        """Return a new version that also includes the folders of `appended`. For append-only tables."""
        return Version(appended.schema, {**self.folders, **appended.folders})

    def to_json(self) -> dict[str, Any]:
        """Serialize this version for a commit file."""
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "replaced": self.replaced and self.replaced.to_json(),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Version:
        """Deserialize a version produced by `to_json`."""
        replaced = data["replaced"] and cls.from_json(data["replaced"])
        return cls(
            **{
                **data,
                "schema": StructType.fromJson(data["schema"]),
                "replaced": replaced,
            }
        )


class Warehouse:
    """The tables at `location`, named `<layer>.<table>`, as of the latest commit loaded by this instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._commit_number = 0
        self._tables: dict[str, Version] = {}
        self._markers: dict[str, Any] = {}
        self._lock = threading.RLock()
        self.reload()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, generate_scratch_path(spark, "warehouse"))

    @property
    def tables(self) -> Mapping[str, Version]:
        """The current version of each table."""
        return self._tables

    def folder_of(self, table: str) -> str:
        """Return the root folder for a table's files."""
        return f"{self.location}/{table.replace('.', '/')}"

    def marker(self, name: str) -> Any:
        """Return the progress marker last committed under `name`, or None."""
        return self._markers.get(name)

    def version_of(self, table: str) -> Version:
        """Return a table's current version, or raise `TableNotFoundError`."""
        if table not in self._tables:
            raise TableNotFoundError(f"{self.location} has no table {table}")
        return self._tables[table]

    def read(self, table: str | Version) -> DataFrame:
        """Read a table or a specific version. The DataFrame is a snapshot, unaffected by later commits."""
        version = self.version_of(table) if isinstance(table, str) else table
        if version.replaced:
            data_df = self.read(version.as_written)
            replaced_keys_df = self.read(version.replaced)
            return data_df.join(
                replaced_keys_df, F.expr(version.is_replaced), "left_anti"
            ).drop(GENERATION)
        if not version.folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in version.schema)
            )
        return self.spark.read.schema(version.schema).parquet(*version.folders)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if it does not exist yet."""
        return self.read(self._tables.get(table, Version(schema)))

    def count(self, table: str) -> int:
        """Return a table's row count, using metadata when available."""
        row_count = self.version_of(table).row_count
        return self.read(table).count() if row_count is None else row_count

    def stage(self, table: str, df: DataFrame) -> Version:
        """Write `df` to a new folder that is not visible to readers until committed."""
        folder = self._new_folder(table)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
        row_count = observation.get["rows"]
        return Version(df.schema.toNullable(), {folder: row_count} if row_count else {})

    def stage_all(self, dfs_by_table: Mapping[str, DataFrame]) -> dict[str, Version]:
        """Stage several tables concurrently."""
        writes = [partial(self.stage, table, df) for table, df in dfs_by_table.items()]
        return dict(zip(dfs_by_table, run_concurrently(self.spark, writes)))

    def stage_append(self, table: str, df: DataFrame) -> Version:
        """Stage a version that appends `df` to the table's existing rows, if any."""
        appended = self.stage(table, df)
        return self._tables[table].plus(appended) if table in self._tables else appended

    def stage_split(
        self,
        table: str,
        df: DataFrame,
        is_rejected: Column,
        schema: StructType,
        rejected_schema: StructType,
    ) -> tuple[Version, Version]:
        """Stage accepted and rejected rows in a single pass over the input, each with its own schema."""
        folder = self._new_folder(table)
        observation = Observation()
        tagged_df = df.withColumn(
            _SIDE, F.when(is_rejected, "refused").otherwise("accepted")
        )
        counts = [
            F.count_if(F.col(_SIDE) == status).alias(status)
            for status in ("accepted", "refused")
        ]
        tagged_df.observe(observation, *counts).write.partitionBy(_SIDE).parquet(folder)

        def get_partition_folders(status: str) -> dict[str, int]:
            return (
                {f"{folder}/{_SIDE}={status}": row_count}
                if (row_count := observation.get[status])
                else {}
            )

        return Version(schema, get_partition_folders("accepted")), Version(
            rejected_schema, get_partition_folders("refused")
        )

    def commit(
        self,
        tables: Mapping[str, Version | None],
        markers: Mapping[str, Any] | None = None,
        log_entry: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged table versions, markers and a log entry. A version of None drops the table."""
        with self._lock:
            expected = {name: self._tables.get(name) for name in tables}
            while True:
                self.reload()
                if conflicts := [
                    name for name in tables if self._tables.get(name) != expected[name]
                ]:
                    raise ConcurrentModificationError(
                        f"another job changed {', '.join(conflicts)}"
                    )
                with suppress(FileExistsError):
                    self._write_commit(
                        {**self._tables, **tables},
                        {**self._markers, **(markers or {})},
                        log_entry,
                    )
                    break
            self._update_catalog(tables)

    def full_refresh(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, creating it if needed. A failed write leaves the existing data intact."""
        self.commit({table: self.stage(table, df)})

    def create_missing(self, table_schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each entry in `table_schemas` that does not exist yet."""
        missing = {
            name: Version(schema)
            for name, schema in table_schemas.items()
            if name not in self._tables
        }
        if missing:
            self.commit(missing)

    def create_schema_for(self, catalog_name: str) -> None:
        """Create the catalog schema for `<schema>.<name>` if it does not exist."""
        schema = catalog_name.rpartition(".")[0]
        catalog.create_schema(self.spark, schema, f"{self.location}/schemas/{schema}")

    def expose(self, catalog_names: Mapping[str, str]) -> None:
        """Register tables in the Spark catalog. Later commits keep the catalog entries up to date."""
        registered = self.marker(_CATALOG_MARKER) or {}
        if not catalog_names.items() <= registered.items():
            self.commit({}, {_CATALOG_MARKER: {**registered, **catalog_names}})
        self._update_catalog(catalog_names)

    def log(self, schema: StructType) -> DataFrame:
        """Return the log entries of all commits."""
        commits_df = self.spark.read.schema(StructType().add("log_entry", schema)).json(
            f"{self.location}/commits"
        )
        return commits_df.filter(F.col("log_entry").isNotNull()).select("log_entry.*")

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and uncommitted writes, including those of running jobs."""
        parts = [
            part
            for version in self._tables.values()
            for part in (version, version.replaced)
            if part
        ]
        referenced = {
            path.partition(f"/{_SIDE}=")[0] for part in parts for path in part.folders
        }
        return [
            path
            for path in self._files.matching(f"{self.location}/*/*/load-*")
            if path not in referenced
        ]

    def discard_own_unused(self) -> None:
        """Delete the `unused_folders` written by this run. Only safe while no other job in the run is writing."""
        for folder in _written_in_this_run.intersection(self.unused_folders()):
            self._files.remove(folder)

    def reload(self) -> None:
        """Load the latest commit to pick up changes made by other jobs."""
        with self._lock:
            # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
            latest, step = self._commit_number, 1
            while step:
                if self._files.exists(self._commit_path(latest + step)):
                    latest, step = latest + step, step * 2
                else:
                    step //= 2
            if latest != self._commit_number:
                self._adopt(
                    latest, json.loads(self._files.read_text(self._commit_path(latest)))
                )

    def _write_commit(
        self,
        tables: Mapping[str, Version | None],
        markers: Mapping[str, Any],
        log_entry: Mapping[str, Any] | None,
    ) -> None:
        serialized_tables = {
            name: version.to_json() for name, version in tables.items() if version
        }
        state = {
            "tables": serialized_tables,
            "markers": markers,
            "log_entry": log_entry,
        }
        self._files.create_text(
            self._commit_path(self._commit_number + 1), json.dumps(state)
        )
        self._adopt(self._commit_number + 1, state)

    def _adopt(self, commit_number: int, state: Mapping[str, Any]) -> None:
        self._commit_number, self._markers = commit_number, state["markers"]
        self._tables = {
            name: Version.from_json(data) for name, data in state["tables"].items()
        }

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.location}/commits/{commit_number:010d}.json"

    def _new_folder(self, table: str) -> str:
        folder = f"{self.folder_of(table)}/load-{uuid.uuid4().hex}"
        _written_in_this_run.add(folder)
        return folder

    def _update_catalog(self, tables: Collection[str]) -> None:
        for table, catalog_name in (self.marker(_CATALOG_MARKER) or {}).items():
            if table in tables and table in self._tables:
                self.create_schema_for(catalog_name)
                self._name_in_catalog(
                    catalog_name, self._tables[table], f"{self.folder_of(table)}/empty"
                )

    def _name_in_catalog(self, name: str, version: Version, empty_folder: str) -> None:
        if not version.replaced:
            catalog.register_external_table(
                self.spark,
                name,
                version.schema,
                list(version.folders) or [empty_folder],
            )
            return
        self._name_in_catalog(f"{name}__rows", version.as_written, empty_folder)
        self._name_in_catalog(f"{name}__keys", version.replaced, empty_folder)
        join_sql = f"{name}__rows ANTI JOIN {name}__keys ON {version.is_replaced}"
        catalog.create_persistent_view(
            self.spark,
            name,
            f"SELECT {', '.join(version.schema.names)} FROM {join_sql}",
        )
