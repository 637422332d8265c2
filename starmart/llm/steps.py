"""Intermediate tables for multi-step operators, materialized in shared storage to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import new_scratch_path

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writers and readers each hold a row group in memory.
_ROW_GROUP_BYTES = 32 << 20

# Per-session stack of previous shuffle cleanup settings, with one entry per in-progress write.
_previous_conf_values: dict[SparkSession, list[str]] = {}
_lock = Lock()


def written(
    frame: DataFrame, folder: str | None = None, dictionaries: bool = True
) -> DataFrame:
    """Write ``frame`` to shared storage as Parquet, clean up its shuffle files, and read it back.

    ``dictionaries`` enables Parquet dictionary encoding. Hash columns don't benefit and are written faster without it.
    """
    spark = frame.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": dictionaries,
    }
    with _shuffle_cleanup_enabled(spark):
        frame.write.options(**options).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def working_tables(spark: SparkSession, dictionaries: bool = True) -> Iterator[Store]:
    """Yield a function that materializes DataFrames via ``written`` in a temporary folder, deleted on exit."""
    folder = new_scratch_path(spark, "steps")
    table_ids = count()
    try:
        yield lambda frame: written(frame, f"{folder}/{next(table_ids)}", dictionaries)
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which Spark otherwise keeps until garbage collection.

    With concurrent writes, the last one to finish restores the original setting.
    """
    with _lock:
        _previous_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_conf_values[spark].pop())
            if not _previous_conf_values[spark]:
                del _previous_conf_values[spark]
