"""Row numbers and running totals over a whole table, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import create_small_dataframe
from starmart.runtime import checkpoint_dataframe


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_column: str
) -> DataFrame:
    """Add a 1-based ``position``, and the ``running_total`` and ``grand_total`` of the non-null ``amount_column``.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition is ranked independently and
    then offset by the preceding partitions, so only one row per partition is collected and broadcast. The checkpoint
    fixes the sampled range boundaries, which would otherwise change on recomputation.
    """
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        F.count("*"), F.sum(amount_column).alias("_subtotal")
    )
    total_type = subtotals.schema["_subtotal"].dataType.simpleString()

    offsets, row_offset, total = [], 0, 0
    for partition_id, row_count, subtotal in sorted(subtotals.collect()):
        offsets.append((partition_id, row_offset, str(total)))
        row_offset = row_offset + row_count
        total = total + subtotal
    offsets_df = create_small_dataframe(
        df.sparkSession,
        offsets,
        "_range int, _rows_before bigint, _total_before string",
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col("_total_before").cast(total_type) + F.sum(amount_column).over(
        window
    )
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(window)).alias("position"),
        running_total.cast(total_type).alias("running_total"),
        F.lit(total).cast(total_type).alias("grand_total"),
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the group limit within each task before the shuffle, so skewed groups are not a bottleneck.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
