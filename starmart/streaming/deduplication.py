"""Skew-tolerant stream deduplication that handles millions of duplicates of a single row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas partial aggregation combines them before
    the shuffle. ``current_timestamp`` is fixed per micro-batch and preserved on replay, so a row is new if its first
    and last batch timestamps are equal.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
        .filter("_first_batch = _last_batch")
        .select(*df.columns)
    )
