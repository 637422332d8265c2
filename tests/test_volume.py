"""Tests that large jobs stay within their I/O budgets and that I/O optimizations do not change results."""

import random
import re
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.packing import pack, unpack
from starmart.ingest.loader import Loader
from starmart.ingest.quarantine import filter_valid_rows
from starmart.learning.jobs import recommend_products
from starmart.operators import joins
from starmart.operators.frames import create_small_dataframe
from starmart.plans.nightly import run_nightly, succeeded
from starmart.sources.feeds import ORDER_PAYMENTS
from tests import marketplace
from tests.support import (
    create_feed_df,
    measure_io_bytes,
    collect_sorted_rows,
    settings,
)

ORDER_COUNT = 20_000
DIGEST = "0123456789abcdef" * 2


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Lower the broadcast threshold so test tables are treated as too large to broadcast."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    """Generate clean marketplace tables with many products and MD5 digests as IDs."""
    tables = marketplace.generate_clean_tables(orders=ORDER_COUNT)
    rng = random.Random(1)
    tables["raw_products"] = [
        tables["raw_products"][0] | {"product_id": f"p{n}"}
        for n in range(ORDER_COUNT // 5)
    ]
    for order_item in tables["raw_order_items"]:
        order_item["product_id"] = rng.choice(tables["raw_products"])["product_id"]
    id_columns = {
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "review_id",
    }
    return {
        name: [
            row
            | {
                key: md5(row[key].encode()).hexdigest()
                for key in id_columns & row.keys()
            }
            for row in rows
        ]
        for name, rows in tables.items()
    }


def test_packing_round_trips_strings_without_collisions(spark):
    near_misses = [
        DIGEST.upper(),
        DIGEST[:16],
        DIGEST[:31],
        f"{DIGEST}0",
        f"{DIGEST}\n",
        f"{DIGEST[:31]}\n",
    ]
    values = [
        DIGEST,
        "61" * 16,
        "a" * 16,
        "0" * 32,
        "\0" * 16,
        "\0" * 17,
        "😀" * 4,
        "",
        None,
        *near_misses,
    ]
    df = create_small_dataframe(spark, [(value,) for value in values], "id string")

    assert collect_sorted_rows(
        unpack(pack(df, "id").distinct(), "id")
    ) == collect_sorted_rows(df)
    assert len(pack(df.filter(F.col("id") == DIGEST), "id").first().id) == 16


@pytest.mark.parametrize("most_exceptions", [100, 1])
def test_join_with_derived_default_matches_plain_join(
    spark, monkeypatch, most_exceptions
):
    monkeypatch.setattr(joins, "_MOST_EXCEPTIONS", most_exceptions)
    monkeypatch.setattr(joins, "_is_small", lambda _: False)
    ids = [
        DIGEST,
        DIGEST,
        DIGEST.upper(),
        "plain",
        "twice",
        "other",
        "mixed",
        "empty",
        None,
    ]
    left_df = create_small_dataframe(
        spark, list(zip(ids, range(len(ids)))), "id string, number int"
    )
    default_ids_df = create_small_dataframe(
        spark,
        [(key,) for key in (DIGEST, "plain", "twice", "twice", "mixed", None)],
        "id string",
    )
    exceptions_df = create_small_dataframe(
        spark,
        [("other", "x"), ("mixed", "y"), ("empty", None)],
        "id string, key string",
    )
    right_df = default_ids_df.withColumn("key", surrogate_key("id")).union(
        exceptions_df
    )

    joined_df = joins.join_with_derived_default(
        left_df,
        right_df,
        "id",
        surrogate_key("id"),
        spread_by=["number"],
        keys_from=left_df,
    )

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "id", "left")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(("own_copies", "other_copies"), [(2, 2), (60, 2), (2, 60)])
def test_salted_join_with_prepartitioned_table_matches_plain_join(
    spark, monkeypatch, how, own_copies, other_copies
):
    monkeypatch.setattr(joins, "_is_small", lambda _: False)
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    left_keys, right_keys = (
        [DIGEST] * copies + ["plain", "", None] for copies in (own_copies, other_copies)
    )
    left_df = create_small_dataframe(
        spark,
        [(key, n) for n, key in enumerate([*left_keys, DIGEST.upper()])],
        "id string, number int",
    )
    right_df = create_small_dataframe(
        spark, list(zip(right_keys, reversed(right_keys))), "id string, key string"
    )

    with joins.partitioned_once(
        right_df, "id", sampled={"id": right_df}, ids=["id", "key"]
    ) as prepartitioned:
        joined_df = joins.salted_join(
            left_df, prepartitioned, "id", how, spread_by=["number"], ids=["id", "key"]
        )

        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "id", how)
        )


def test_hash_collisions_are_not_treated_as_duplicate_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        F, "xxhash64", lambda first_column, *_: F.length(first_column).cast("long")
    )
    monkeypatch.setattr(joins, "_is_small", lambda _: False)
    keys = [
        ("a", "1"),
        ("b", "1"),
        ("c", "1"),
        ("c", "1"),
        ("dd", None),
        ("dd", None),
        ("dd", None),
        ("eee", "1"),
    ]
    payments_df = create_feed_df(
        spark, ORDER_PAYMENTS, *(dict(zip(ORDER_PAYMENTS.key, key)) for key in keys)
    )

    assert Loader(warehouse).load(ORDER_PAYMENTS, payments_df).rows_rejected == 3
    assert collect_sorted_rows(
        filter_valid_rows(payments_df, ORDER_PAYMENTS), "order_id"
    ) == [("a",), ("b",), ("eee",)]


def test_nightly_run_stays_within_io_budget(spark, warehouse, tables, tmp_path):
    delivery = marketplace.write_delivery(tables, tmp_path)
    stages = []

    io_bytes = measure_io_bytes(
        spark, lambda: stages.extend(run_nightly(warehouse, delivery))
    )

    assert succeeded(stages) and io_bytes / ORDER_COUNT < 1700


@pytest.fixture(scope="module")
def digest_extract(tables, tmp_path_factory) -> str:
    return marketplace.write_extract(tables, tmp_path_factory.mktemp("digests"))


def test_bloom_filtered_join_matches_plain_join(spark):
    left_df = spark.range(5000).selectExpr(
        "md5(string(nullif(id % 4000, 7))) AS key", "id"
    )
    right_df = spark.range(0, 9000, 10).selectExpr(
        "md5(string(nullif(id % 6000, 20))) AS key", "id AS label"
    )

    assert collect_sorted_rows(
        joins.bloom_filtered_join(left_df, right_df, "key", ids=["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))


def test_recommend_products_stays_within_io_budget(spark, digest_extract):
    assert (
        measure_io_bytes(
            spark, lambda: recommend_products(spark, digest_extract).toArrow()
        )
        / ORDER_COUNT
        < 850
    )
