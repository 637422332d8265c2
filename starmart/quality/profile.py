"""Sketch-based profiling to catch data issues early. Scans the feeds but shuffles only a few kilobytes per task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.literals import sql_text
from starmart.functions.measures import distinct_sketch
from starmart.operators.frames import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact row and null counts, and its approximate count of distinct non-null values."""
    return union_all(_profile_table(name, table) for name, table in tables.items())


def find_frequent_values(
    table: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return the non-null values that account for at least ``min_share`` of a column's non-null rows.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates, with no false negatives. A second scan counts
    each candidate and groups all other values into a single bucket.
    """
    values = table.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    candidates = values.freqItems(["value"], min_share / 2).select(
        F.explode("value_freqItems").alias("key_value")
    )
    return (
        values.join(F.broadcast(candidates), F.expr("value = key_value"), "left")
        .groupBy(F.lit(column).alias("column_name"), "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {min_share} * total_rows")
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    columns = table.columns
    counts = table.selectExpr(
        "count(*) AS row_count",
        *(f"count({column}) AS filled_{column}" for column in columns),
        *(
            f"hll_sketch_estimate({distinct_sketch(column)}) AS distinct_{column}"
            for column in columns
        ),
    )
    stack_args = ", ".join(
        f"'{column}', row_count, row_count - filled_{column}, distinct_{column}"
        for column in columns
    )
    return counts.selectExpr(
        f"{sql_text(name)} AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, row_count, null_count, approx_distinct)",
    )
