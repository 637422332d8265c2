"""Versioned Parquet tables whose writes are staged and then published with an atomic rename.

A table's folder contains ``version=<n>`` subfolders. The highest is current, and the catalog entry points to it.
An interrupted job therefore leaves either the old data or the new data, never a mix, and running queries can finish
on the version they started with. Nothing is deleted: ``superseded`` lists the folders eligible for retention cleanup.

Requires a single writer per table and a file system with atomic folder renames.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.runtime import PARQUET_CODEC
from starmart.sources import catalog
from starmart.sources.files import HadoopFileSystem

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Staged data up to this size is validated in a single task, which is faster than shuffling it.
_SINGLE_TASK_MAX_BYTES = 2**20


def to_schema_ddl(df: DataFrame) -> str:
    """Return the schema as a DDL string, with all columns nullable as they are in Parquet."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a staging folder, where it can be validated before it becomes visible to readers."""

    spark: SparkSession
    folder: str
    schema: str

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        return (
            df.coalesce(1)
            if HadoopFileSystem(self.spark, self.folder).size(self.folder)
            <= _SINGLE_TASK_MAX_BYTES
            else df
        )


class _VersionedTableBase:
    """Manages a table's catalog name and storage location. If no schema is declared, it is taken from the data."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str, schema: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self._schema = schema
        self._files = HadoopFileSystem(spark, folder)

    def exists(self) -> bool:
        return bool(self._versions())

    def _create_namespace(self) -> None:
        catalog.create_namespace(
            self.spark, self.name.rpartition(".")[0], self.folder.rpartition("/")[0]
        )

    def _versions(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in self._files.names(self.folder, "version=*")
        ]

    def _unpublished(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in self._files.names(self.folder, "staged-*")
        ]

    def _staging_folder(self) -> str:
        return f"{self.folder}/staged-{uuid4().hex}"

    def _publish_version(self, staging_folder: str) -> None:
        latest_version = max(
            (int(version.rpartition("=")[2]) for version in self._versions()), default=0
        )
        self._files.rename(
            staging_folder, f"{self.folder}/version={latest_version + 1:08d}"
        )


class Table(_VersionedTableBase):
    """A table that supports full overwrites and appends. Each version contains one named folder per batch."""

    def create(self) -> None:
        """Create an empty table if it does not exist, and register it in the catalog."""
        if not self.exists():
            self._files.make_folder(f"{self.folder}/version={0:08d}")
        self.register()

    def register(self) -> None:
        self._create_namespace()
        catalog.register_table(
            self.spark,
            self.name,
            self._current(),
            self._schema or to_schema_ddl(self.read()),
        )

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read a snapshot of the table, or of one batch. Later writes do not affect the result."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        folder = f"{self._current()}/{batch_name}" if batch_name else self._current()
        return (reader.schema(self._schema) if self._schema else reader).parquet(folder)

    def batches(self, pattern: str = "*") -> list[str]:
        return self._files.names(self._current(), pattern)

    def stage(self, df: DataFrame) -> StagedWrite:
        staged = StagedWrite(self.spark, self._staging_folder(), to_schema_ddl(df))
        df.write.parquet(staged.folder, compression=PARQUET_CODEC)
        return staged

    def stage_apart(
        self, df: DataFrame, condition: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage matching and non-matching rows separately in one pass. ``condition`` must not evaluate to null."""
        folder = self._staging_folder()
        df.withColumn("met", condition).write.partitionBy("met").parquet(
            folder, compression=PARQUET_CODEC
        )
        matched, unmatched = (
            StagedWrite(self.spark, f"{folder}/met={value}", to_schema_ddl(df))
            for value in ("true", "false")
        )
        self._files.make_folder(matched.folder)
        self._files.make_folder(unmatched.folder)
        return matched, unmatched

    def append(
        self, data: DataFrame | StagedWrite, batch_name: str | None = None
    ) -> None:
        """Append rows. A named batch is skipped if it already exists, which makes retries idempotent."""
        target_folder = _batch_folder(self._current(), batch_name or uuid4().hex)
        if self._files.exists(target_folder):
            return
        self._files.rename(self._as_staged(data).folder, target_folder)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, data: DataFrame | StagedWrite, batch_name: str = "base") -> None:
        """Overwrite the table with ``data``, which may be derived from the table itself."""
        staged = self._as_staged(data)
        self._schema = self._schema or staged.schema
        self.replace_batches({batch_name: staged})

    def replace_batches(self, batches: Mapping[str, StagedWrite | None]) -> None:
        """Atomically overwrite the whole table with the given batches. A value of None creates an empty batch."""
        staging_folder = self._staging_folder()
        self._files.make_folder(staging_folder)
        for batch_name, staged in batches.items():
            if staged:
                self._files.rename(
                    staged.folder, _batch_folder(staging_folder, batch_name)
                )
            else:
                self._files.make_folder(_batch_folder(staging_folder, batch_name))
        self._publish_version(staging_folder)
        self.register()

    def move_batches(self, pattern: str, target: "Table") -> None:
        """Move matching batches to ``target``. Each is renamed atomically, so it is always in exactly one table."""
        for batch_name in self.batches(pattern):
            target.append(
                StagedWrite(
                    self.spark, _batch_folder(self._current(), batch_name), self._schema
                ),
                batch_name,
            )
            self.register()

    def superseded(self) -> list[str]:
        """List the folders of earlier versions and of rejected or incomplete batches."""
        return self._versions()[:-1] + self._unpublished()

    def _current(self) -> str:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self.folder} yet"
            )
        return versions[-1]

    def _as_staged(self, data: DataFrame | StagedWrite) -> StagedWrite:
        return data if isinstance(data, StagedWrite) else self.stage(data)


class PartitionedTable(_VersionedTableBase):
    """A table partitioned by an integer column, such as a month, that supports partition-level overwrites.

    A version contains only the partitions that changed; each partition is read from the latest version that has it.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, partition_column: str
    ):
        super().__init__(spark, name, folder)
        self.column = partition_column

    def partitions(self) -> dict[int | None, str]:
        """Map each partition value to its current folder."""
        folders = {}
        for version in self._versions():
            for name in self._files.names(version, f"{self.column}=*"):
                value = name.partition("=")[2]
                folders[None if value == _NULL_PARTITION else int(value)] = (
                    f"{version}/{name}"
                )
        return folders

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Filters on the partition column benefit from partition pruning."""
        reader = self.spark.read.schema(
            f"{self._row_schema()}, {self.column} int"
        ).option("basePath", self.folder)
        return reader.parquet(*self.partitions().values()).drop("version")

    def replace(self, df: DataFrame) -> None:
        self._write(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, partition_values: Collection[int | None] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and truncate any others in ``partition_values``."""
        if not self.partitions():
            raise ValueError(
                f"Table {self.name} is not stored by {self.column} yet; replace it whole first"
            )
        self._write(df, partition_values)

    def register(self) -> None:
        self._create_namespace()
        catalog.register_partitions(
            self.spark,
            self.name,
            self._versions()[-1],
            self._row_schema(),
            self.column,
            self.partitions(),
        )

    def superseded(self) -> list[str]:
        """List the folders of overwritten data and incomplete writes."""
        current_folders = set(self.partitions().values())
        published_folders = (
            f"{version}/{name}"
            for version in self._versions()
            for name in self._files.names(version, "[!_.]*")
        )
        return [
            folder for folder in published_folders if folder not in current_folders
        ] + self._unpublished()

    def _write(self, df: DataFrame, partition_values: Collection[int | None]) -> None:
        staging_folder = self._staging_folder()
        # Rebalance so that large partitions are written in parallel and small ones produce a single file.
        df.hint("rebalance", self.column).write.partitionBy(self.column).parquet(
            staging_folder, compression=PARQUET_CODEC
        )
        self._schema = to_schema_ddl(df.drop(self.column))
        for value in partition_values:
            self._files.make_folder(self._partition_folder(staging_folder, value))
        if not self._files.names(
            staging_folder, "*=*/part-*"
        ) and self.partitions().keys() <= set(partition_values):
            # The table is about to become empty, so write a zero-row file to preserve its schema.
            df.drop(self.column).limit(0).write.mode("append").parquet(
                self._partition_folder(staging_folder, None)
            )
        self._publish_version(staging_folder)
        self.register()

    def _partition_folder(self, version_folder: str, value: int | None) -> str:
        return f"{version_folder}/{self.column}={_NULL_PARTITION if value is None else value}"

    def _row_schema(self) -> str:
        """Return the schema without the partition column, cached from the last write or inferred from the files."""
        if self._schema is None:
            stored_df = self.spark.read.option("recursiveFileLookup", True).parquet(
                *self.partitions().values()
            )
            self._schema = to_schema_ddl(stored_df)
        return self._schema


def _batch_folder(version_folder: str, batch_name: str) -> str:
    if not re.fullmatch(r"[^\W_][\w%.~-]*", batch_name):
        raise ValueError(
            f"{batch_name!r} cannot name a batch: Spark would take it for a partition, a pattern or hidden"
        )
    return f"{version_folder}/{batch_name}"
