"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starmart import plain_sql
from starmart.operators.frames import create_small_dataframe
from starmart.sources.extracts import SCHEMAS, table_path
from starmart.sources.feeds import Feed


def create_feed_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Create a DataFrame with the feed's schema. Columns omitted from a row default to null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in feed.columns] for row in rows],
        feed.schema,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def create_duckdb_connection(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(table_path(extract_dir, table_name))
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(extract_dir: str, query_name: str) -> list[tuple]:
    """Run the named reference SQL query against the extract in DuckDB and return its rows."""
    return (
        create_duckdb_connection(extract_dir)
        .execute(plain_sql.build_standalone_query(query_name))
        .fetchall()
    )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write, disk spill and output bytes of its Spark jobs."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (
            (False, 0)
            if value is None
            else (True, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
