"""Load a dirty delivery into a warehouse that passes its assertions, by quarantining whole orders.

Values are never repaired. An order that would fail an assertion is quarantined together with its line items,
payments and reviews, so the fact tables never contain part of a rejected order.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.packing import pack, unpack
from starmart.ingest.control import LoadOutcome
from starmart.ingest.loader import Loader
from starmart.ingest.quarantine import validate_rows, load_validated_rows
from starmart.models.rules import IS_UNBALANCED
from starmart.models.star import Star
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join, bloom_filtered_join
from starmart.plans.build import build_gated
from starmart.plans.nightly import log_run_summary
from starmart.runtime import run_concurrently, materialize_to_parquet
from starmart.sources import feeds
from starmart.sources.feeds import FEEDS, PAYMENT_TYPES, Feed
from starmart.sources.warehouse import Warehouse

CERTIFIED = "certified"

# Rows that pass feed validation but would fail a model assertion.
_INCOMPLETE_ROW_CONDITIONS = {
    feeds.CUSTOMERS.name: "customer_unique_id IS NULL OR customer_state IS NULL",
    feeds.ORDER_REVIEWS.name: "review_id IS NULL",
}
_ORDER_CHILD_FEEDS = (feeds.ORDER_ITEMS, feeds.ORDER_PAYMENTS, feeds.ORDER_REVIEWS)
_ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id", "review_id")
_FACT_COUNT_COLUMNS = {
    "fact_orders": "order_rows",
    "fact_order_items": "line_rows",
    "fact_payments": "payment_rows",
    "fact_reviews": "review_rows",
}


class CertificationResult(NamedTuple):
    """Per-order ``outcomes``, per-feed load results, and the models that failed an assertion or were skipped."""

    outcomes: DataFrame
    loads: dict[str, LoadOutcome]
    unsound_models: list[str]


def publish_certified(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame | None]
) -> CertificationResult:
    """Overwrite the landing tables with a full delivery's valid rows, and build the models with quality gates.

    ``deliveries`` maps all nine feed names to their rows. Each feed gets one audit row, and rejected rows go to the
    feed's quarantine with a rejection reason. The run summary is logged only if all assertions pass.
    """
    if missing_feeds := [
        feed.name for feed in FEEDS if deliveries.get(feed.name) is None
    ]:
        raise ValueError(
            f"Orders are certified against a whole delivery, and this one lacks {missing_feeds}"
        )
    spark = warehouse.spark
    loader = Loader(warehouse)
    started_at = warehouse.clock()

    def validate_feed(feed: Feed) -> DataFrame:
        is_incomplete = F.expr(_INCOMPLETE_ROW_CONDITIONS.get(feed.name, "false"))
        return _with_rejection_reason(
            validate_rows(deliveries[feed.name], feed, started_at),
            F.when(is_incomplete, "missing_required"),
        )

    validated = {
        feed.landing_name: df
        for feed, df in zip(FEEDS, run_concurrently(spark, validate_feed, FEEDS))
    }
    accepted = {name: df.filter("reason IS NULL") for name, df in validated.items()}
    outcomes = materialize_to_parquet(
        classify_orders(Star(spark, started_at.date(), accepted.get))
    )
    uncertified = materialize_to_parquet(
        _find_uncertified_orders(
            outcomes, [accepted[feed.landing_name] for feed in _ORDER_CHILD_FEEDS]
        )
    )

    def load_feed(feed: Feed) -> LoadOutcome:
        df = _with_order_rejection_reason(
            validated[feed.landing_name], feed, uncertified
        )
        return load_validated_rows(
            loader, feed, df, started_at, deliveries[feed.name].columns
        )

    loads = {
        feed.name: load
        for feed, load in zip(FEEDS, run_concurrently(spark, load_feed, FEEDS))
    }
    failed_or_skipped = [
        model.model_name
        for model in build_gated(warehouse).collect()
        if model.status != "passed"
    ]
    if not failed_or_skipped:
        log_run_summary(warehouse)
    return CertificationResult(outcomes, loads, failed_or_skipped)


def classify_orders(star: Star) -> DataFrame:
    """Return each order's value and ``outcome``: its first failed check, or ``certified``. Ids must be unique."""
    order_items = star["stg_order_items"]
    payments = star["stg_order_payments"]

    def find_duplicates(df: DataFrame, sequence_column: str) -> DataFrame:
        return unpack(
            pack(df, "order_id")
            .groupBy("order_id", sequence_column)
            .count()
            .filter("count > 1"),
            "order_id",
        )

    # Materialize the unknown products so Spark knows their size. If there are few, the order items are not shuffled.
    unknown_products = materialize_to_parquet(
        _find_orphan_keys(order_items, star["dim_products"], "product_id")
    )
    violations_by_check = {
        "unknown_product": lookup_join(
            order_items, unknown_products, "product_id", "left_semi"
        ),
        "repeated_number": find_duplicates(order_items, "order_item_id").union(
            find_duplicates(payments, "payment_sequential")
        ),
        "bad_payment_type": payments.filter(
            ~F.col("payment_type").isin(*PAYMENT_TYPES)
        ),
    }
    violations = union_all(
        df.select("order_id", F.lit(check).alias("fault"))
        for check, df in violations_by_check.items()
    )
    violations_by_order = (
        pack(violations, "order_id")
        .groupBy("order_id")
        .agg(F.collect_set("fault").alias("faults"))
    )
    outcome = F.coalesce(
        F.when(F.col("customer_key").isNull(), "no_customer"),
        *(
            F.when(F.array_contains("faults", check), check)
            for check in violations_by_check
        ),
        F.when(F.col("order_value") < 0, "negative_value"),
        F.when(F.expr(IS_UNBALANCED), "unbalanced"),
        F.lit(CERTIFIED),
    )
    orders = lookup_join(
        star["fact_orders"],
        materialize_to_parquet(violations_by_order),
        "order_id",
        ids=["order_id", "customer_key"],
    )
    return orders.select("order_id", outcome.alias("outcome"), "order_value")


def with_fact_row_counts(outcomes: DataFrame, star: Star) -> DataFrame:
    """Add each order's row count in each of the four fact tables."""
    fact_rows = union_all(
        star[fact].select("order_id", F.lit(fact).alias("fact"))
        for fact in _FACT_COUNT_COLUMNS
    )
    count_exprs = (
        F.count_if(F.col("fact") == fact).alias(name)
        for fact, name in _FACT_COUNT_COLUMNS.items()
    )
    counts_by_order = pack(fact_rows, "order_id").groupBy("order_id").agg(*count_exprs)
    joined = pack(outcomes, "order_id").join(counts_by_order, "order_id", "left")
    return unpack(joined, "order_id").fillna(0, [*_FACT_COUNT_COLUMNS.values()])


def _find_uncertified_orders(
    outcomes: DataFrame, child_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return each uncertified ``order_id`` with its ``outcome``, which is null for ids found only in ``child_dfs``."""
    rejected = outcomes.filter(F.col("outcome") != CERTIFIED).select(
        "order_id", "outcome"
    )
    orphaned = _find_orphan_keys(
        union_all(df.select("order_id") for df in child_dfs), outcomes, "order_id"
    )
    return rejected.unionByName(orphaned, allowMissingColumns=True)


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return distinct values of a string ``key`` in ``child_df`` but not ``parent_df``. Each side is shuffled once."""
    all_keys = parent_df.selectExpr(key, "true AS known").union(
        child_df.selectExpr(key, "false AS known")
    )
    distinct_keys = (
        pack(all_keys, key).groupBy(key).agg(F.bool_or("known").alias("known"))
    )
    return unpack(distinct_keys.filter("NOT known").select(key), key)


def _with_order_rejection_reason(
    df: DataFrame, feed: Feed, uncertified: DataFrame
) -> DataFrame:
    """Set the rejection reason for failed orders, and for items, payments and reviews with no certified order."""
    if feed is not feeds.ORDERS and feed not in _ORDER_CHILD_FEEDS:
        return df
    reason = F.col("outcome") if feed is feeds.ORDERS else F.lit("no_certified_order")
    with_outcome = bloom_filtered_join(
        df, uncertified.withColumn("held", F.lit(True)), "order_id", ids=_ID_COLUMNS
    )
    return _with_rejection_reason(with_outcome, F.when(F.col("held"), reason)).drop(
        "outcome", "held"
    )


def _with_rejection_reason(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", reason))
