"""Publish multiple tables atomically, without overwriting or deleting data.

A job writes to a new folder and then commits a small manifest that lists the tables::

    OUTPUT_DIR/warehouse_load/000002-5f0c1e9a/inventory/part=2025-03/...
    OUTPUT_DIR/warehouse_load/_published/000002.json

Readers use the highest-numbered manifest, so they never see a partial release or files left by an
aborted job. A manifest may reference folders from earlier releases, which lets a merge or a stream
write only the affected partitions (``parts``) of a table, such as individual months.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.errors import MissingInputError, PublishConflictError
from shelfline.sources import csv_files
from shelfline.sources.parquet_files import empty_frame, read_parquet, write_parquet
from shelfline.sources.paths import StoragePath
from shelfline.sources.scratch import create_temporary_folder

_MANIFEST_DIR = "_published"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MAX_FOLDERS_PER_PART = 32


class Output:
    """The folder that the job ``name`` publishes to, under ``output_dir``.

    Without an ``output_dir``, it uses a temporary folder that is deleted when Spark exits.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.name = name
        self.path = StoragePath(
            spark, f"{output_dir or create_temporary_folder(spark)}/{name}"
        )

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Output:
        """Return the output located at ``folder``."""
        output_dir, _, name = str(StoragePath(spark, folder)).rpartition("/")
        return cls(spark, output_dir, name)

    def latest(self) -> Release | None:
        """Return the latest release, or None if nothing has been published."""
        version = max(self._numbers(), default=0)
        if not version:
            return None
        manifest = json.loads((self.path / _manifest_name(version)).read_text())
        return Release(self, version, manifest["tables"], manifest["notes"])

    def _numbers(self) -> list[int]:
        names = (self.path / _MANIFEST_DIR).names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def current(self) -> Release:
        """Return the latest release, raising ``MissingInputError`` if there is none."""
        release = self.latest()
        if release is None:
            raise MissingInputError(
                f"nothing is published in {self.path}; run {self.name} first"
            )
        return release

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old releases and aborted runs, for retention cleanup."""
        current = self.current()
        in_use = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for table in current.tables
            for folder in current.folders(table)
        }
        versions = {
            name: name.partition("-")[0]
            for name in self.path.names()
            if name not in in_use
        }
        # A higher version may belong to a run that is still writing.
        return [
            f"{self.path}/{name}"
            for name, version in versions.items()
            if version.isdigit() and int(version) <= current.number
        ]

    def superseded_manifests(self) -> list[str]:
        """List all manifests except the latest. A stream creates one per micro-batch."""
        return [
            f"{self.path}/{_manifest_name(version)}" for version in self._numbers()[:-1]
        ]

    def draft(self, *, amend: bool = False) -> Draft:
        """Start the next release, from the latest one's contents if ``amend`` is set, else empty."""
        latest = self.latest() or Release(self, 0, {}, {})
        tables, notes = (dict(latest.tables), dict(latest.notes)) if amend else ({}, {})
        return Draft(self, latest.number + 1, tables, notes)


class Release:
    """A consistent snapshot of a set of tables. ``notes`` holds job-specific metadata."""

    def __init__(self, output: Output, version: int, tables: dict, notes: dict):
        self.output = output
        self.number = version
        self.tables = tables
        self.notes = notes

    def parts(self, name: str) -> set[str]:
        """Return the values of a partitioned table's non-empty partitions."""
        return set(self._entry(name)["parts"])

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List a table's data folders, optionally limited to the given partitions."""
        return [
            f"{self.output.path}/{folder}"
            for partition, folders in sorted(self._entry(name)["parts"].items())
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._read(name, self.folders(name, partitions))

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise MissingInputError(
                f"{self.output.name} has not published a table called {name}"
            )
        return self.tables[name]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        spark = self.output.spark
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not folders:
            return empty_frame(spark, schema)
        if self.tables[name]["format"] == "csv":
            return csv_files.read_written_csv(spark, folders, schema)
        return read_parquet(spark, schema, *folders)


class Draft(Release):
    """An uncommitted release, visible only to its writer until it is published."""

    def __init__(self, output: Output, version: int, tables: dict, notes: dict):
        super().__init__(output, version, tables, notes)
        self._folder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        self.path = output.path / self._folder

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and read it back."""
        write_parquet(df, f"{self.path}/{name}")
        self._list(
            name, "parquet", df, {_DEFAULT_PARTITION: [f"{self._folder}/{name}"]}
        )
        return self.read(name)

    def write_passed(
        self, name: str, df: DataFrame, is_valid: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` once, and register ``columns`` of the rows matching ``is_valid`` as a table.

        Returns all written rows and columns, plus a ``passed`` partition column. Filtering on that
        column prunes whole files.
        """
        flagged_df = df.withColumn("passed", is_valid)
        folder = f"{name}/passed=true"
        write_parquet(flagged_df, f"{self.path}/{name}", by="passed")
        folders = [f"{self._folder}/{folder}"] if (self.path / folder).exists() else []
        self._list(name, "parquet", df.select(*columns), {_DEFAULT_PARTITION: folders})
        return self.output.spark.read.schema(flagged_df.schema).parquet(
            f"{self.path}/{name}"
        )

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        decimals: Mapping[str, int] | None = None,
        *,
        compression: str | None = None,
    ) -> DataFrame:
        """Write a table as CSV and read it back."""
        csv_files.write_csv(
            df, f"{self.path}/{name}", decimals, compression=compression
        )
        self._list(name, "csv", df, {_DEFAULT_PARTITION: [f"{self._folder}/{name}"]})
        return self.read(name)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        to_overwrite: Collection[str] = (),
    ) -> DataFrame:
        """Append rows as Parquet, partitioned by ``partition_expr``, and read the new rows back.

        Existing rows are retained, except in the partitions listed in ``to_overwrite``.
        There is no shuffle: each task writes one file per partition that it has rows for.
        """
        partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        write_parquet(partitioned_df, f"{self.path}/{name}", by=_PARTITION_COLUMN)
        new_folders = [
            entry
            for entry in (self.path / name).names()
            if entry.startswith(_PARTITION_COLUMN)
        ]

        existing = self.tables[name]["parts"] if name in self.tables else {}
        partitions = {
            key: folders for key, folders in existing.items() if key not in to_overwrite
        }
        for folder in new_folders:
            key = folder.partition("=")[2]
            partitions[key] = [
                *partitions.get(key, []),
                f"{self._folder}/{name}/{folder}",
            ]
        self._list(name, "parquet", df, partitions)
        return self._read(
            name, [f"{self.path}/{name}/{entry}" for entry in new_folders]
        )

    def compact(self) -> None:
        """Compact each partition fragmented by many small appends into a single folder."""
        for name, table in self.tables.items():
            for partition, folders in table["parts"].items():
                if len(folders) >= _MAX_FOLDERS_PER_PART:
                    compacted = f"{self._folder}/{name}-{partition}"
                    write_parquet(
                        self.read(name, [partition]), f"{self.output.path}/{compacted}"
                    )
                    table["parts"][partition] = [compacted]

    def publish(self) -> Release:
        """Commit the manifest, making all tables in this draft visible atomically."""
        staged_path = self.path / "_manifest"
        staged_path.create_text(
            json.dumps({"tables": self.tables, "notes": self.notes}, indent=1)
        )
        (self.output.path / _MANIFEST_DIR).make_folder()
        try:
            staged_path.move_to(self.output.path / _manifest_name(self.number))
        except FileExistsError as error:
            raise PublishConflictError(
                f"another run published release {self.number} of {self.output.name} first"
            ) from error
        return Release(self.output, self.number, self.tables, self.notes)

    def _list(
        self, name: str, file_format: str, df: DataFrame, partitions: dict
    ) -> None:
        schema = df.schema.jsonValue()
        self.tables[name] = {
            "format": file_format,
            "parts": partitions,
            "schema": schema,
        }


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:06d}.json"
