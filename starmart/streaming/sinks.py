"""Streaming sinks that maintain warehouse tables and can be stopped and restarted at any point.

Spark can replay a micro-batch after a restart, so every sink is idempotent. ``every`` is a trigger interval such as
``"1 minute"``; without one, the stream processes the available data and stops.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.tables import to_schema_ddl
from starmart.sources.upserts import UpsertTable
from starmart.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 32


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start handing micro-batches to ``write``, from wherever the stream of this name left off in the warehouse."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write).start()


class Sink(ABC):
    """Base class for sinks that write a stream to the table ``live.<name>``."""

    def __init__(self, stream: DataFrame, warehouse: Warehouse, name: str):
        self._stream = stream
        self._warehouse = warehouse
        self._name = name

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_stream(
            self._stream, self._warehouse, self._name, self.write, every
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the target table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the target table."""

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent when the latest batch is replayed."""


class AppendSink(Sink):
    """Transforms each micro-batch with ``build`` and appends the result to a table with the given ``schema``."""

    def __init__(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        build: Callable[[DataFrame], DataFrame],
        schema: str,
    ):
        super().__init__(stream, warehouse, name)
        self._build = build
        self._table = warehouse.table("live", name, schema)
        self._table.create()

    def read(self) -> DataFrame:
        return self._table.read()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._table.append(self._build(rows), _batch_name(batch_id))


class UpsertSink(Sink):
    """Upserts the latest row per ``key`` of a streaming aggregate, writing only the changed keys."""

    def __init__(
        self, stream: DataFrame, warehouse: Warehouse, name: str, key: Sequence[str]
    ):
        super().__init__(stream, warehouse, name)
        self._table = UpsertTable(
            warehouse,
            "live",
            name,
            f"{to_schema_ddl(stream)}, batch_id bigint",
            key,
            ["batch_id"],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._table.merge(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self._table.compact(BATCHES_PER_COMPACTION)


class TotalsSink(Sink):
    """Maintains running counts per ``key``, for low-cardinality keys such as dates or sellers.

    ``aggregate`` reduces a micro-batch to the key columns and additive counts. It runs on a batch DataFrame, so it can
    group before joining, which a stream cannot. The new totals overwrite the old, tagged with the micro-batch's name.
    """

    def __init__(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(stream, warehouse, name)
        self._key, self._tally = key, aggregate
        self._table = warehouse.table("live", name, to_schema_ddl(aggregate(stream)))
        self._table.create()

    def read(self) -> DataFrame:
        return self._table.read()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        batch_name = _batch_name(batch_id)
        if self._table.batches(batch_name):
            # The batch was already applied, but a stateful stream commits its state only when its rows are consumed.
            rows.write.format("noop").mode("overwrite").save()
            return
        counts = self._tally(rows).unionByName(self.read())
        sum_exprs = (
            F.sum(column).alias(column)
            for column in counts.columns
            if column not in self._key
        )
        self._table.replace(counts.groupBy(*self._key).agg(*sum_exprs), batch_name)


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"
