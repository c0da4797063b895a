"""A file-based table store with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes to readers and destroys the old copy if the job
fails. Instead, Spark writes every change to a new folder, and a small JSON manifest, written last,
lists the folders that make up each table::

    <root>/<table>/write=<token>/part-....parquet
    <root>/_manifests/0000000007.json

Nothing is overwritten or deleted: older manifests stay readable, and files left by a failed job are
never referenced by a manifest. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.frames import create_local_df
from tallymill.session import default_settings, new_scratch_path
from tallymill.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Compact the newer folders of an upserted table once a reader would have to merge this many.
MAX_CHANGE_FOLDERS = 16


class MissingInput(LookupError):
    """A required table or folder does not exist."""


class CorruptManifest(ValueError):
    """The latest manifest of a store cannot be parsed."""


@dataclass(frozen=True)
class Table:
    """A table's schema, location and storage layout. ``key`` is set for upserted tables."""

    schema: str
    folders: Sequence[str] = ()
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()


class Store:
    """A versioned collection of tables under one root folder.

    A ``rebuildable`` store can be recomputed from its input, so a corrupt manifest is treated as missing.
    In any other store that would silently lose data, so it raises an error.
    """

    def __init__(self, spark: SparkSession, root: str, rebuildable: bool = False):
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.qualified(root)
        self.rebuildable = rebuildable

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, label))

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Read related tables from the same snapshot for consistency."""
        name = self.files.last_name(f"{self.root}/_manifests/[0-9]*.json")
        if name is None:
            return Snapshot(self, 0)
        version = int(name.removesuffix(".json"))
        try:
            metadata = json.loads(self.files.read(self.manifest_path(version)))
            tables = {
                name: Table(**entry) for name, entry in metadata.pop("tables").items()
            }
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            if not self.rebuildable:
                raise CorruptManifest(self.manifest_path(version)) from error
            log.warning("Ignoring the corrupt manifest %s", self.manifest_path(version))
            return Snapshot(self, version)
        return Snapshot(self, version, tables, metadata)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def draft(self) -> Draft:
        """Start a transaction from the current snapshot."""
        base = self.current()
        return Draft(self, base.version + 1, base.tables, base.facts)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table, commit, and return the stored data."""
        draft = self.draft()
        draft.replace(name, df)
        return draft.commit().read(name)


@dataclass
class Snapshot:
    """One version of a store: its tables and the metadata (``facts``) committed with them."""

    store: Store
    version: int
    tables: dict[str, Table] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def was_made_by(self, run_key: str | None) -> bool:
        """Return whether this exact version was committed with ``run_key``, so a rerun can be skipped."""
        return run_key is not None and self.facts.get("run_key") == run_key

    def size_bytes(self) -> int:
        """Return the current total size of all table files, which can be used to detect missing files."""
        return sum(
            self.store.files.size(folder)
            for table in self.tables.values()
            for folder in table.folders
        )

    def read(self, name: str, partition_filter: str | None = None) -> DataFrame:
        """Read a table, optionally limited to the partitions matching ``partition_filter``.

        Partition columns with a leading underscore are only used for pruning and are not returned.
        """
        if name not in self.tables:
            raise MissingInput(f"There is no table '{name}' in {self.store.root}")
        table = self.tables[name]
        df = self._newest(name, table, partition_filter).drop(
            *(column for column in table.partition_by if column[0] == "_")
        )
        return (
            df.filter("NOT _deleted").drop("_version", "_deleted") if table.key else df
        )

    def _newest(
        self, name: str, table: Table, partition_filter: str | None = None
    ) -> DataFrame:
        """Read the stored rows, keeping only the latest version of each key, including tombstones."""
        reader = self.store.spark.read.format(table.format).schema(table.schema)
        if table.format == "json":
            # JSON tables hold manifests, and an unreadable one is treated as missing.
            reader = reader.options(ignoreCorruptFiles=True, mode="DROPMALFORMED")
        if table.partition_by:
            reader = reader.option("basePath", f"{self.store.root}/{name}")
            df = reader.load(list(table.folders)).select(
                *self._empty(table.schema).columns
            )
        else:
            df = (
                reader.load(list(table.folders))
                if table.folders
                else self._empty(table.schema)
            )
        if partition_filter:
            df = df.filter(partition_filter)
        if table.key and len(table.folders) > 1:
            latest_version_expr = (
                f"max(_version) OVER (PARTITION BY {', '.join(table.key)}) AS _newest"
            )
            df = (
                df.selectExpr("*", latest_version_expr)
                .filter("_version = _newest")
                .drop("_newest")
            )
        return df

    def _empty(self, schema: str) -> DataFrame:
        return create_local_df(self.store.spark, [], schema)


class Draft(Snapshot):
    """An open transaction for the next version. Changes are visible only to the writer until ``commit``."""

    def clear(self) -> None:
        """Remove all tables and metadata from the draft."""
        self.tables.clear()
        self.facts.clear()

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, Table(" ".join(schema.split())))

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data as a table. The data is never copied or modified."""
        schema = _schema_ddl(self.store.spark.read.parquet(path))
        self.tables[name] = Table(
            schema, [FileSystemClient(self.store.spark, path).qualified(path)]
        )

    def forget_lost_folders(self, name: str) -> None:
        """Drop a table's references to folders that were deleted externally."""
        if name in self.tables:
            existing_folders = list(
                filter(self.store.files.exists, self.tables[name].folders)
            )
            self.tables[name] = dataclasses.replace(
                self.tables[name], folders=existing_folders
            )

    def replace(self, name: str, df: DataFrame, **write_kwargs: Any) -> None:
        """Replace a table's contents with ``df``. ``write_kwargs`` are passed to ``append``."""
        self.tables.pop(name, None)
        self.append(name, df, **write_kwargs)

    def append(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append ``df`` to a table without modifying its existing files."""
        folder = self._new_folder(name)
        df.write.save(
            folder,
            format=format,
            partitionBy=list(partition_by) or None,
            **(options or {}),
        )
        self._add(name, Table(_schema_ddl(df), [folder], format, list(partition_by)))

    def append_split(
        self, df: DataFrame, destination_expr: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by the SQL expression ``destination_expr``, in a single pass.

        ``tables`` maps table names to their columns. A table that receives no rows still gets an empty file.
        """
        folder = self._new_folder("-".join(tables))
        output_columns = dict.fromkeys(
            column for columns in tables.values() for column in columns
        )
        # One concurrent writer per table avoids sorting each task's rows by destination.
        with default_settings(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 1)},
        ):
            df.selectExpr(
                *output_columns, f"{destination_expr} AS output"
            ).write.parquet(folder, partitionBy="output")
        for name, columns in tables.items():
            output_table = Table(_schema_ddl(df, columns), [f"{folder}/output={name}"])
            if not self.store.files.exists(output_table.folders[0]):
                self._empty(output_table.schema).write.parquet(output_table.folders[0])
            self._add(name, output_table)

    def replace_split(
        self, df: DataFrame, destination_expr: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Like ``append_split``, but replace the contents of each table."""
        for name in tables:
            self.tables.pop(name, None)
        self.append_split(df, destination_expr, tables)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deleted: str = "false",
        **write_kwargs: Any,
    ) -> None:
        """Upsert ``df``, which must be unique on ``key``. Only these rows are written (merge-on-read).

        Rows matching the SQL predicate ``deleted`` are tombstones that delete their key. ``write_kwargs``
        are passed to ``append``; a key must always map to the same partition.
        """
        self.append(
            name,
            df.selectExpr(
                "*", f"{self.version}L AS _version", f"{deleted} AS _deleted"
            ),
            **write_kwargs,
        )
        self.tables[name] = dataclasses.replace(self.tables[name], key=list(key))
        if len(self.tables[name].folders) >= MAX_CHANGE_FOLDERS:
            self._compact(name, write_kwargs)

    def last_written(self, name: str) -> DataFrame:
        """Return the rows added by the latest append to a table."""
        latest_write = dataclasses.replace(
            self.tables[name], folders=self.tables[name].folders[-1:]
        )
        return Snapshot(self.store, self.version, {name: latest_write}).read(name)

    def commit(self, run_key: str | None = None, **metadata: Any) -> Snapshot:
        """Commit all changes atomically. ``metadata`` carries over to later versions; ``run_key`` does not."""
        self.facts.pop("run_key", None)
        self.facts.update({**metadata, "run_key": run_key} if run_key else metadata)
        manifest = {
            **self.facts,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        self.store.files.create(
            self.store.manifest_path(self.version), json.dumps(manifest, indent=2)
        )
        return Snapshot(self.store, self.version, self.tables, self.facts)

    def _compact(self, name: str, write_kwargs: Mapping[str, Any]) -> None:
        """Compact a table's newer folders.

        Leading folders larger than all later ones combined are skipped, so cost scales with the changes.
        """
        table = self.tables[name]
        sizes = list(map(self.store.files.size, table.folders))
        start_index = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_df = self._newest(
            name, dataclasses.replace(table, folders=table.folders[start_index:])
        )
        self.tables[name] = dataclasses.replace(
            table, folders=table.folders[:start_index]
        )
        self.append(
            name,
            merged_df if start_index else merged_df.filter("NOT _deleted"),
            **write_kwargs,
        )
        self.tables[name] = dataclasses.replace(self.tables[name], key=table.key)

    def _new_folder(self, name: str) -> str:
        return f"{self.store.root}/{name}/write=v{self.version}-{uuid.uuid4().hex[:12]}"

    def _add(self, name: str, new_table: Table) -> None:
        existing_table = self.tables.get(name)
        if existing_table and existing_table.folders:
            if (existing_table.schema, list(existing_table.partition_by)) != (
                new_table.schema,
                list(new_table.partition_by),
            ):
                raise ValueError(
                    f"New rows do not match table '{name}': {new_table} against {existing_table}"
                )
            new_table = dataclasses.replace(
                new_table, folders=[*existing_table.folders, *new_table.folders]
            )
        self.tables[name] = new_table


def _schema_ddl(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    dtypes = dict(df.dtypes)
    return ", ".join(f"{name} {dtypes[name]}" for name in columns or dtypes)
