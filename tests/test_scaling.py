"""Test the physical plan properties that determine how jobs behave on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.models.marts import fact_payments
from starmart.models.star import FACTS, MODELS, Star
from starmart.operators import joins
from starmart.operators.joins import min_per_key, lookup_join, salted_join
from starmart.quality.assertions import run_assertions
from starmart.quality.checks import feed_checks, run_checks
from starmart.quality.suite import STAGING_ASSERTIONS
from starmart.reports import jobs as reports
from starmart.runtime import get_checkpoint_dir, materialize_to_parquet
from starmart.sources.feeds import ORDERS
from tests.support import assert_same_rows, final_plan, settings

# Adaptive query execution (AQE) thresholds, scaled down so that a few megabytes count as large.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def star(spark, sample_extract):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Star.open(spark, sample_extract)


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame of 300,000 rows, a third of which have key 0."""
    df = spark.range(0, 300_000, numPartitions=16)
    with settings(spark, SMALL_CLUSTER_CONF):
        yield df.selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
        )


def max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_lookup_join_avoids_partition_skew_of_plain_join(spark, skewed):
    lookup_df = min_per_key(
        spark.range(5000).selectExpr("id % 5000 AS key", "id"), "key", least="id"
    )

    assert max_rows_per_task(skewed.join(lookup_df, "key", "left")) >= 100_000
    assert max_rows_per_task(lookup_join(skewed, lookup_df, "key")) <= 20_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_handles_left_side_skew_without_aqe(spark, skewed, how):
    right_df = spark.range(4000).selectExpr("nullif(id % 3000, 7) AS key", "id")

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plain = skewed.join(right_df, "key", how)
        salted = salted_join(skewed, right_df, "key", how, spread_by=["payload"])
        assert max_rows_per_task(plain) >= 200_000
        assert max_rows_per_task(salted) <= 40_000
        assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_salted_left_join_handles_right_side_skew(spark, skewed):
    left_df = spark.range(6000).selectExpr("nullif(id, 7) AS key")
    plain = left_df.join(skewed, "key", "left")
    salted = salted_join(left_df, skewed, "key", spread_by=["key"])

    assert max_rows_per_task(plain) >= 100_000
    assert max_rows_per_task(salted) <= 20_000
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_fact_payments_handles_skewed_order_with_equal_amounts_and_many_orphans(
    spark, skewed
):
    payments = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -id ELSE id % 5000 END) AS order_id",
        "int(id) AS payment_sequential",
        "'voucher' AS payment_type",
        "1 AS payment_installments",
        "10.00 AS payment_value",
    )
    order_customers = spark.range(5000).selectExpr(
        "string(id) AS order_id", "string(id) AS customer_id"
    )
    orders = order_customers.selectExpr(
        "*", "localtimestamp() AS order_purchase_ts", "'created' AS order_status"
    )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fact = fact_payments(
            payments,
            orders,
            order_customers.withColumnRenamed("order_id", "customer_key"),
        )
        assert fact.count() == 300_000 and max_rows_per_task(fact) <= 20_000


def test_each_join_key_is_sampled_once_across_fact_tables(
    spark, clean_extract, monkeypatch
):
    dataframe_cls, samples = type(spark.range(0)), []
    monkeypatch.setattr(dataframe_cls, "take", lambda df, _: samples.append(df) or [])
    joins._get_sample_cache_entry.cache_clear()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for fact in FACTS:
            Star.open(spark, clean_extract)[fact]

    assert (
        len(samples)
        == len({(sample.columns[0], *sample.inputFiles()) for sample in samples})
        == 10
    )


def test_model_plans_avoid_python_udfs_cross_joins_forced_broadcasts_and_single_partitions(
    spark, star
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name in MODELS:
            assert not re.search(
                "Python|Cartesian|Broadcast|SinglePartition", final_plan(star[name])
            ), name


def test_scan_uses_predicate_pushdown_and_column_pruning(star):
    plan = final_plan(star["stg_order_items"].select("order_id", "price"))

    assert "GreaterThanOrEqual(price" in plan
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,price:decimal(38,18)>"
        in plan
    )


def test_report_scans_only_required_source_tables(spark, sample_extract, star):
    plan = final_plan(reports.daily_sales_calendar(spark, sample_extract))

    assert set(re.findall(r"(raw_\w+)\.parquet", plan)) == {
        "raw_orders",
        "raw_order_items",
        "raw_customers",
    }


def test_feed_checks_and_staging_assertions_scan_each_table_once(star):
    assert (
        final_plan(run_checks(star["raw_orders"], feed_checks(ORDERS))).count(
            "FileScan"
        )
        == 1
    )
    assert final_plan(run_assertions(star, STAGING_ASSERTIONS)).count("FileScan") == 8


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample_extract):
    plan = final_plan(reports.top_products_per_category(spark, sample_extract))

    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job", [reports.product_revenue_concentration, reports.zip_centres]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, rough_extract, job
):
    result = job(spark, rough_extract)
    expected = result.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert_same_rows(result.collect(), expected)


def test_materialize_to_parquet_writes_to_checkpoint_dir(spark):
    files = materialize_to_parquet(spark.range(10)).inputFiles()

    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
