from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.operators.frames import create_small_dataframe
from starmart.sources.upserts import UpsertTable
from starmart.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, collect_sorted_values


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )


def make_monthly_df(spark, *rows):
    return create_small_dataframe(spark, rows, "name string, month int")


def test_replace_updates_catalog_table_and_preserves_existing_snapshot(
    spark, warehouse
):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    assert collect_sorted_values(spark.table(table.name), "id") == [0, 1]

    table.replace(snapshot_df.selectExpr("id + 10 AS id"))

    assert (
        collect_sorted_values(table.read(), "id")
        == collect_sorted_values(spark.table(table.name), "id")
        == [10, 11]
    )
    assert collect_sorted_values(snapshot_df, "id") == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))

    for write in (table.replace, table.append):
        with pytest.raises(SparkRuntimeException, match="stopped"):
            write(make_failing_df(spark))

    assert (
        collect_sorted_values(table.read(), "id")
        == collect_sorted_values(spark.table(table.name), "id")
        == [0, 1]
    )


def test_append_is_idempotent_per_batch_name(spark, warehouse):
    table = warehouse.table("raw", "numbers", "id bigint")
    table.create()
    for batch_name in ("monday", "monday", "tuesday"):
        table.append(spark.range(1), batch_name)

    assert collect_sorted_values(spark.table(table.name), "id") == [0, 0]


def test_rejects_writes_that_would_hide_stored_rows(spark, warehouse):
    table = warehouse.table("marts", "sales")
    df = make_monthly_df(spark, ("kept", 1))
    table.replace(df)

    for batch_name in ("month=2", "_hidden"):
        with pytest.raises(ValueError, match="cannot name a batch"):
            table.append(df, batch_name)
    with pytest.raises(ValueError, match="replace it whole first"):
        warehouse.partitioned_table("marts", "sales", "month").replace_partitions(df)


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.table("marts", "numbers").replace(spark.range(1))
    warehouse.table("marts", "numbers").replace(
        spark.range(1).selectExpr("id", "'new' AS label")
    )

    assert collect_sorted_rows(spark.table(warehouse.name_of("marts", "numbers"))) == [
        (0, "new")
    ]


def test_create_registers_existing_data_in_new_catalog(spark, warehouse):
    warehouse.table("marts", "numbers").replace(spark.range(2))
    table = Warehouse(
        spark, warehouse.location, prefix=f"{warehouse.prefix}again_"
    ).table("marts", "numbers")
    table.create()

    assert collect_sorted_values(spark.table(table.name), "id") == [0, 1]


def test_replace_rejects_name_collision_with_non_warehouse_table(spark, warehouse):
    warehouse.table("marts", "other").replace(spark.range(1))
    table = warehouse.table("marts", "numbers")
    spark.range(3).write.saveAsTable(table.name)

    with pytest.raises(ValueError, match="not a warehouse table"):
        table.replace(spark.range(1))


def test_superseded_directories_contain_no_active_files(spark, warehouse):
    numbers = warehouse.table("raw", "numbers")
    sales = warehouse.partitioned_table("marts", "sales", "month")
    for row_count in (1, 2):
        numbers.replace(spark.range(row_count))
    numbers.stage(spark.range(3))
    sales.replace(make_monthly_df(spark, ("kept", 1), ("replaced", 2)))
    sales.replace_partitions(make_monthly_df(spark, ("new", 2)))

    superseded_dirs = [
        Path(urlparse(directory).path) for directory in warehouse.superseded()
    ]
    active_files = [
        Path(urlparse(file).path)
        for table in (numbers, sales)
        for file in table.read().inputFiles()
    ]
    assert len(superseded_dirs) == 3
    assert not any(
        file.is_relative_to(directory)
        for file in active_files
        for directory in superseded_dirs
    )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.partitioned_table("marts", "sales", "month")
    table.replace(
        make_monthly_df(
            spark, ("kept", 1), ("replaced", 2), ("emptied", 3), ("undated", None)
        )
    )
    original_paths = table.partitions()

    table.replace_partitions(make_monthly_df(spark, ("new", 2), ("added", 4)), [3])

    expected = [("added", 4), ("kept", 1), ("new", 2), ("undated", None)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == expected
    )
    assert {
        month
        for month, path in table.partitions().items()
        if path == original_paths.get(month)
    } == {1, None}


def test_replace_clears_partitions_missing_from_new_data(spark, warehouse):
    table = warehouse.partitioned_table("marts", "sales", "month")
    table.replace(make_monthly_df(spark, ("old", 1), ("undated", None)))

    for rows in ([("new", 2)], []):
        table.replace(make_monthly_df(spark, *rows))
        assert (
            collect_sorted_rows(
                warehouse.stored_table("marts", "sales").read(), "name", "month"
            )
            == rows
        )


def test_merge_is_commutative_and_idempotent_across_compaction(spark, warehouse):
    schema = "id string, day int, status string"
    table = UpsertTable(warehouse, "live", "current", schema, ["id"], ["day", "status"])
    newer_df = create_small_dataframe(spark, [("a", 2, None), (None, 2, "new")], schema)
    older_df = create_small_dataframe(
        spark, [("a", 1, "old"), ("b", None, "only"), (None, 1, "old")], schema
    )
    expected = [(None, 2, "new"), ("a", 2, None), ("b", None, "only")]

    for df in (newer_df, older_df, newer_df):
        table.merge(df)
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    table.merge(older_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(warehouse.name_of("live", "current")))
        == expected
    )
