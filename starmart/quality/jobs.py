"""Data-quality jobs over an extract or a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.clock import DEFAULT_AS_OF
from starmart.functions.cleaning import parse_integer
from starmart.functions.measures import MONEY_TOTAL_TYPE
from starmart.models.star import Star
from starmart.operators.frames import union_all
from starmart.quality import checks, losses, profile, suite
from starmart.quality.assertions import (
    AcceptedRange,
    AcceptedValues,
    Assertion,
    Models,
    NotNull,
    Relationship,
    Unique,
    require_passed,
    run_assertions,
)
from starmart.quality.freshness import FreshnessLimits, arrival_delays, check_freshness
from starmart.runtime import checkpoint_dataframe
from starmart.sources.feeds import FEEDS, LOADED_AT, NUMBER

# Default assertions for the assert_* jobs.
NOT_NULL = (
    NotNull("stg_customers", "customer_unique_id"),
    NotNull("stg_customers", "customer_state"),
    NotNull("stg_order_reviews", "review_id"),
    NotNull("fact_orders", "customer_key"),
)
UNIQUE = (
    Unique("stg_customers", "customer_id"),
    Unique("stg_sellers", "seller_id"),
    Unique("stg_products", "product_id"),
    Unique("stg_orders", "order_id"),
    Unique("fact_order_items", "order_item_key"),
    Unique("fact_payments", "payment_key"),
    Unique("fact_reviews", "review_key"),
)
RELATIONSHIPS = tuple(
    assertion
    for assertion in suite.STAGING_ASSERTIONS
    if isinstance(assertion, Relationship)
)
ACCEPTED_VALUES = tuple(
    assertion
    for assertion in suite.STAGING_ASSERTIONS
    if isinstance(assertion, AcceptedValues)
)
ACCEPTED_RANGES = (
    AcceptedRange("raw_order_items", "price", minimum=0),
    AcceptedRange("raw_order_payments", "payment_value", minimum=0),
    AcceptedRange(
        "raw_order_reviews",
        "review_score",
        minimum=1,
        maximum=5,
        read_as=parse_integer("review_score"),
    ),
    AcceptedRange("fact_orders", "order_value", minimum=0),
)


def source_freshness(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Mapping[str, FreshnessLimits] | None = None,
) -> DataFrame:
    """Report the time since each landing table was last loaded, and whether stale data should block the build."""
    star = Star.open(spark, folder, as_of)
    return check_freshness(
        {feed.name: star[feed.landing_name] for feed in FEEDS}, as_of, limits
    )


def order_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their purchase orders reach the warehouse."""
    return arrival_delays(Star.open(spark, folder)["raw_orders"])


def staging_assertion_results(
    spark: SparkSession, folder: str, raise_on_failure: bool = False
) -> DataFrame:
    """Return the failure count for each assertion on the staging models."""
    return _results(
        Star.open(spark, folder), suite.STAGING_ASSERTIONS, raise_on_failure
    )


def mart_assertion_results(
    spark: SparkSession, folder: str, raise_on_failure: bool = False
) -> DataFrame:
    """Return the failure count for each assertion on the star schema, including payment reconciliation."""
    return _results(Star.open(spark, folder), suite.MART_ASSERTIONS, raise_on_failure)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose item and payment totals differ by more than 1.00, with the absolute difference."""
    return suite.MATCHES_PAYMENTS.violations(Star.open(spark, folder)).selectExpr(
        "order_id",
        "order_value",
        "payment_value",
        f"CAST(abs(order_value - payment_value) AS {MONEY_TOTAL_TYPE}) AS diff",
    )


def assert_not_null(
    spark: SparkSession, folder: str, assertions: Sequence[NotNull] = NOT_NULL
) -> DataFrame:
    """Return rows missing a required value, identified by ``order_id`` or, if the model has none, its first column."""
    star = Star.open(spark, folder)

    def id_column(model: str) -> str:
        return (
            "order_id" if "order_id" in star[model].columns else star[model].columns[0]
        )

    return union_all(
        _select_violations(star, rule, f"string({id_column(rule.model)}) AS row_ref")
        for rule in assertions
    )


def assert_unique(
    spark: SparkSession, folder: str, assertions: Sequence[Unique] = UNIQUE
) -> DataFrame:
    """Return duplicate keys with their row counts."""
    star = Star.open(spark, folder)
    return union_all(
        _select_violations(
            star, rule, f"string({rule.column}) AS key_value", "row_count"
        )
        for rule in assertions
    )


def assert_relationships(
    spark: SparkSession, folder: str, assertions: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Return orphan rows that reference a missing order, customer or product."""
    star = Star.open(spark, folder)
    return union_all(
        _select_violations(
            star,
            rule,
            f"'{rule.parent}' AS parent_model",
            f"string({rule.column}) AS missing_value",
            "order_id",
        )
        for rule in assertions
    )


def assert_accepted_values(
    spark: SparkSession,
    folder: str,
    assertions: Sequence[AcceptedValues] = ACCEPTED_VALUES,
) -> DataFrame:
    """Return order statuses and payment types that are still invalid after cleaning, with their row counts."""
    star = Star.open(spark, folder)
    return union_all(
        _select_violations(
            star, rule, f"string({rule.column}) AS bad_value", "row_count"
        )
        for rule in assertions
    )


def assert_accepted_range(
    spark: SparkSession,
    folder: str,
    assertions: Sequence[AcceptedRange] = ACCEPTED_RANGES,
) -> DataFrame:
    """Return out-of-range amounts and scores, flagged as below or above the accepted range."""
    star = Star.open(spark, folder)
    return union_all(
        _select_violations(
            star,
            rule,
            "order_id",
            f"CAST({rule.value} AS {NUMBER}) AS bad_value",
            f"if({rule.below}, 'below', 'above') AS side",
        )
        for rule in assertions
    )


def assert_order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return approvals, shipments and deliveries timestamped earlier than the preceding step."""
    return suite.ORDER_TIMELINE.violations(Star.open(spark, folder))


def custom_preload_checks(
    spark: SparkSession, folder: str, gate: Sequence[checks.Check] | None = None
) -> DataFrame:
    """Run the ``gate`` checks on the raw order items. The defaults validate amounts, seller IDs and the row count."""
    gate = gate or [
        checks.row_rule("non_negative", "price", F.expr("price >= 0")),
        checks.row_rule("non_negative", "freight_value", F.expr("freight_value >= 0")),
        checks.row_rule("whole_cents", "price", F.expr("price % 0.01 = 0")),
        checks.not_null("seller_id"),
        checks.row_count_min(10_000),
    ]
    results = checks.run_checks(Star.open(spark, folder)["raw_order_items"], gate)
    return results.select(
        "position",
        "check_name",
        "passed",
        "failed_rows",
        "gate_passed",
        "rows_rejected",
    )


def staging_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows kept and dropped in staging, by table and reason."""
    return losses.count_staging_outcomes(Star.open(spark, folder))


def line_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile order item fact totals with staging, showing dropped orphans and fan-out from duplicate keys."""
    return losses.reconcile_line_fact(Star.open(spark, folder))


def unresolved_fact_keys(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the fact rows that an inner join to each dimension would drop."""
    return losses.summarise_key_resolution(Star.open(spark, folder, as_of))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of every feed."""
    star = Star.open(spark, folder)
    return profile.profile_columns(
        {feed.name: star[feed.landing_name].drop(LOADED_AT) for feed in FEEDS}
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Return the sellers, products and unique customers that account for at least ``min_share`` of their feed."""
    star = Star.open(spark, folder)
    keys = {
        "seller_id": "raw_order_items",
        "product_id": "raw_order_items",
        "customer_unique_id": "raw_customers",
    }
    return union_all(
        profile.find_frequent_values(star[table], column, min_share)
        for column, table in keys.items()
    )


def _results(
    models: Models, assertions: Sequence[Assertion], raise_on_failure: bool
) -> DataFrame:
    results = run_assertions(models, assertions)
    if raise_on_failure:
        results = checkpoint_dataframe(results)
        require_passed(results)
    return results


def _select_violations(
    models: Models, assertion: Assertion, *columns: str
) -> DataFrame:
    labels = (
        f"'{assertion.model}' AS model_name",
        f"'{assertion.column}' AS column_name",
    )
    return assertion.violations(models).selectExpr(*labels, *columns)
