"""Warehouse layout: a root directory of tables organized by layer, and their catalog namespaces."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from starmart.clock import DEFAULT_AS_OF, Clock, fixed_clock, utc_now
from starmart.runtime import new_scratch_path
from starmart.sources import catalog, extracts
from starmart.sources.feeds import FEEDS, Feed
from starmart.sources.files import HadoopFileSystem
from starmart.sources.settings import SETTINGS_SCHEMA, FreshnessLimits, Settings
from starmart.sources.tables import PartitionedTable, Table

LAYERS = ("raw", "meta", "quarantine", "staging", "intermediate", "marts", "live")


class Warehouse:
    """Tables stored at ``<location>/<layer>/<table>`` and registered in the catalog as ``<prefix><layer>.<table>``.

    Warehouses that share a catalog need different prefixes. ``clock`` provides load and log timestamps.
    ``facts_by_month`` partitions the fact tables by purchase month, which is worthwhile once they are large.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clock: Clock = utc_now,
        prefix: str = "",
        facts_by_month: bool = False,
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.qualified(location)
        self.clock = clock
        self.prefix = prefix
        self.facts_by_month = facts_by_month

    @classmethod
    def scratch(
        cls, spark: SparkSession, as_of: datetime = DEFAULT_AS_OF
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory, with unique namespaces and a fixed clock."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            fixed_clock(as_of),
            f"scratch_{uuid4().hex[:12]}_",
        )

    def settings(self) -> Settings:
        return Settings.read(self.table("meta", "settings", SETTINGS_SCHEMA))

    def change_settings(
        self,
        calendar_start: date | None = None,
        freshness_limits: Mapping[str, FreshnessLimits] | None = None,
    ) -> Settings:
        """Persist the given settings for later runs, leave the others unchanged, and return the merged settings."""
        previous_settings = self.settings()
        if (
            settings := previous_settings.changed(
                calendar_start, freshness_limits or {}
            )
        ) != previous_settings:
            settings.write(self.table("meta", "settings", SETTINGS_SCHEMA))
        return settings

    def name_of(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def table(self, layer: str, name: str, schema: str | None = None) -> Table:
        return Table(
            self.spark,
            self.name_of(layer, name),
            f"{self.location}/{layer}/{name}",
            schema,
        )

    def partitioned_table(self, layer: str, name: str, column: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.name_of(layer, name),
            f"{self.location}/{layer}/{name}",
            column,
        )

    def stored_table(self, layer: str, name: str) -> Table | PartitionedTable:
        """Return the table with its partitioning inferred from storage. A partitioned table stays partitioned."""
        table = self.table(layer, name)
        partitions = self._files.names(table.folder, "version=*/*=*")
        return (
            self.partitioned_table(layer, name, partitions[0].partition("=")[0])
            if partitions
            else table
        )

    def landing_table(self, feed: Feed) -> Table:
        return self.table("raw", feed.name, feed.landing_schema)

    def attach_extract(self, folder: str, feeds: Iterable[Feed] = FEEDS) -> None:
        """Register an extract's files in the catalog as the landing tables, without copying them."""
        self._create_namespace("raw")
        for feed in feeds:
            path = HadoopFileSystem(self.spark, folder).qualified(
                extracts.table_path(folder, feed.landing_name)
            )
            catalog.register_table(
                self.spark, self.name_of("raw", feed.name), path, feed.landing_schema
            )

    def publish_view(self, layer: str, name: str, query: str) -> None:
        self._create_namespace(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(layer, name)} AS {query}")

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as the tables it writes."""
        return f"{self.location}/checkpoints/{stream_name}"

    def superseded(self) -> list[str]:
        """List directories that no table references. Call only when no writer is active: uncommitted writes are included."""
        tables = (
            (layer, name)
            for layer in LAYERS
            for name in self._files.names(f"{self.location}/{layer}")
        )
        return [
            folder
            for layer, name in tables
            for folder in self.stored_table(layer, name).superseded()
        ]

    def _create_namespace(self, layer: str) -> None:
        catalog.create_namespace(
            self.spark, f"{self.prefix}{layer}", f"{self.location}/{layer}"
        )
