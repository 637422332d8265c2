"""Test report edge cases against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from starmart.ingest.status_history import build_status_history
from starmart.models.marts import dim_date
from starmart.operators.frames import create_small_dataframe
from starmart.quality.freshness import arrival_delays
from starmart.quality.losses import reconcile_line_fact
from starmart.reports import baskets, customers, delivery, geography, operations, sales
from starmart.sources.extracts import AUDIT_LOG_SCHEMA
from starmart.sources.feeds import CUSTOMERS, GEOLOCATION, SELLERS
from tests.support import create_feed_df, collect_sorted_rows, collect_sorted_values

MONEY, TIME = "decimal(22,2)", "timestamp_ntz"
HOUR = timedelta(hours=1)


def make_delivered_facts(spark, schema: str, *rows):
    """Create a fact DataFrame with `order_status` set to 'delivered'."""
    return create_small_dataframe(spark, rows, schema).selectExpr(
        "*", "'delivered' AS order_status"
    )


def january_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 1, day, hour)


def make_geolocation_df(spark, *points):
    rows = [(prefix, Decimal(lat), Decimal(lng)) for prefix, lat, lng in points]
    return create_feed_df(
        spark, GEOLOCATION, *(dict(zip(GEOLOCATION.columns, row)) for row in rows)
    )


def audit_log(spark, *runs):
    rows = [
        (run_id, "raw.orders", *timestamps, 1, 1, 0, status, None)
        for run_id, (*timestamps, status) in enumerate(runs)
    ]
    return create_small_dataframe(spark, rows, AUDIT_LOG_SCHEMA)


def test_rolling_week_spans_year_boundary_and_year_to_date_resets(spark):
    rows = [
        (20231229, Decimal(100)),
        (20231231, Decimal(5)),
        (20240102, Decimal(2)),
        (None, Decimal(100)),
    ]
    orders = make_delivered_facts(
        spark, f"order_purchase_date_key int, order_value {MONEY}", *rows
    )

    report = collect_sorted_rows(
        sales.daily_sales(
            orders, dim_date(spark, date(2023, 1, 10), start=date(2023, 12, 30))
        )
    )

    assert [row[-2] for row in report] == [0, 5, 5, 7, 7, 7, 7, 7, 2, 2, 0]
    assert [row[-1] for row in report] == [0, 5, 0, 2, 2, 2, 2, 2, 2, 2, 2]


def test_growth_is_null_without_revenue_in_previous_calendar_month(spark):
    price_by_date = {20231201: 10, 20240101: 15, 20240301: 0, 20240401: 5}
    schema = f"order_id string, product_key string, order_purchase_date_key int, price {MONEY}"
    items = make_delivered_facts(
        spark,
        schema,
        *(("o1", None, day, Decimal(price)) for day, price in price_by_date.items()),
    )
    empty_products = create_small_dataframe(
        spark, [], "product_key string, product_category_name_english string"
    )

    report = sales.monthly_category_revenue(items, empty_products)

    assert collect_sorted_rows(
        report, "purchase_month", "category", "revenue_share", "growth"
    ) == [
        (202312, "unknown", 1.0, None),
        (202401, "unknown", 1.0, 0.5),
        (202403, "unknown", None, None),
        (202404, "unknown", 1.0, None),
    ]


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(spark):
    revenues = {"a": 79, "b": 1, "c": 15, "d": 4, "e": 1}
    items = make_delivered_facts(
        spark,
        f"product_key string, price {MONEY}",
        *((key, Decimal(n)) for key, n in revenues.items()),
    )

    report = sales.revenue_concentration(items, a_percent=94, b_percent=99)

    assert collect_sorted_rows(
        report, "position", "product_key", "cumulative_revenue", "abc_class"
    ) == [
        (1, "a", 79, "A"),
        (2, "c", 94, "A"),
        (3, "d", 98, "B"),
        (4, "b", 99, "B"),
        (5, "e", 100, "C"),
    ]


def test_customer_reports_group_orders_by_customer_unique_id(spark):
    schema = f"order_id string, customer_key string, order_purchase_ts {TIME}, order_value {MONEY}"
    order_rows = [
        ("o1", "c1", january_datetime(1, 23)),
        ("o1", "c1", january_datetime(2, 1)),
        ("o2", "c2", datetime(2024, 3, 2)),
    ]
    orders = make_delivered_facts(
        spark,
        schema,
        *(
            (*order, Decimal(10))
            for order in [*order_rows, ("o3", "nameless", january_datetime(1))]
        ),
    )
    customer_rows = [("c1", "ann"), ("c2", "zoe"), ("c2", "ann"), ("nameless", None)]
    customers_df = create_small_dataframe(
        spark, customer_rows, "customer_key string, customer_unique_id string"
    )

    assert collect_sorted_rows(
        customers.lifetime_value(orders, customers_df, date(2024, 3, 1))
    ) == [("ann", 2, 30, january_datetime(1, 23), datetime(2024, 3, 2), -1, 60)]
    assert collect_sorted_rows(customers.cohort_retention(orders, customers_df)) == [
        (202401, 0, 1, 1, 1.0),
        (202401, 2, 1, 1, 1.0),
    ]


def test_order_is_open_until_delivery_date_and_overdue_after_estimated_date(spark):
    timestamp_columns = (
        "order_purchase_ts",
        "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
    )
    orders = make_delivered_facts(
        spark,
        f"order_value {MONEY}, "
        + ", ".join(f"{column} {TIME}" for column in timestamp_columns),
        (Decimal(1), datetime(2020, 1, 1), None, None),
        (Decimal(10), january_datetime(2), january_datetime(5), january_datetime(3)),
        (
            Decimal(100),
            january_datetime(3, 1),
            january_datetime(3, 23),
            january_datetime(1),
        ),
    )
    today = date(2024, 1, 6)

    backlog = delivery.open_order_backlog(
        orders, dim_date(spark, today, start=date(2024, 1, 1)), today
    )

    assert [row[1:] for row in collect_sorted_rows(backlog)] == [
        (1, 1, 0),
        (2, 11, 0),
        (2, 11, 0),
        (2, 11, 1),
        (1, 1, 0),
    ]


def test_zip_centroids_ignore_duplicate_and_out_of_range_coordinates(spark):
    duplicates = [("01", 1, 40)] * 5
    out_of_range = [("01", 91, 0), ("1", 0, 181)]
    geolocation = make_geolocation_df(
        spark,
        *duplicates,
        *out_of_range,
        (" 01 ", 2, 10),
        ("01", 4, 20),
        ("01", 90, 30),
    )

    assert collect_sorted_rows(geography.zip_centroids(geolocation)) == [
        ("01", 8, 4, 3.0, 25.0)
    ]


def test_computes_great_circle_distance_between_known_zip_prefixes(spark):
    prefixes = ("antipode", "equator", "nowhere", "pole")
    items = create_small_dataframe(
        spark,
        [("s1", prefix) for prefix in prefixes],
        "seller_id string, customer_id string",
    )
    sellers = create_feed_df(
        spark, SELLERS, {"seller_id": "s1", "seller_zip_code_prefix": "equator"}
    )
    customers_df = create_feed_df(
        spark,
        CUSTOMERS,
        *(
            {"customer_id": prefix, "customer_zip_code_prefix": prefix}
            for prefix in prefixes
        ),
    )
    geolocation = make_geolocation_df(
        spark, ("equator", 0, 0), ("pole", 90, 45), ("antipode", 0, 180)
    )

    distances = collect_sorted_rows(
        geography.with_distance(items, sellers, customers_df, geolocation),
        "customer_id",
        "distance_km",
    )

    assert [km for _, km in distances] == [
        pytest.approx(20015.087),
        0.0,
        None,
        pytest.approx(10007.543),
    ]


def test_category_set_exactly_at_min_support_is_frequent(spark):
    orders = {"o1": "aab", "o2": "abc", "o3": "a?", "o4": "c", "o5": "?x"}
    item_rows = [
        (order, product) for order, products in orders.items() for product in products
    ]
    categories = [("a", "art"), ("b", "Books"), ("c", "cars"), ("?", "unknown")]

    category_sets = baskets.frequent_category_sets(
        create_small_dataframe(spark, item_rows, "order_id string, product_id string"),
        create_small_dataframe(
            spark, categories, "product_id string, product_category_name_english string"
        ),
        min_support=Fraction(1, 2),
        min_baskets=1,
    )

    assert collect_sorted_rows(category_sets) == [
        ("Books", 1, 2, 0.5),
        ("Books|art", 2, 2, 0.5),
        ("art", 1, 3, 0.75),
        ("cars", 1, 2, 0.5),
    ]


def test_recent_loads_lists_unfinished_first_with_exclusive_one_hour_cutoff(spark):
    now = january_datetime(9)
    log = audit_log(
        spark,
        (now - HOUR, now, "early"),
        (now, now, "first"),
        (now, now, "tied"),
        (now, None, "running"),
    )

    assert [
        row.status for row in sorted(operations.recent_loads(log, now).collect())
    ] == ["running", "first", "tied"]


def test_gap_over_26_hours_between_successful_loads_counts_as_stale(spark):
    runs = {
        0: "success",
        26: "success",
        40: "failed",
        53: "success",
        54: "success",
        200: "success",
    }
    log = audit_log(
        spark,
        *(
            (january_datetime(28) + hours * HOUR, None, status)
            for hours, status in runs.items()
        ),
    )

    assert collect_sorted_values(operations.load_reliability(log), "stale_spells") == [
        1,
        1,
    ]


def test_seller_scorecard_counts_each_order_once_per_seller(spark):
    item_rows = [
        ("o1", "k1", "p1", 10),
        ("o1", "k1", "p1", 10),
        ("o2", "k1", None, 5),
        ("o2", "k2", "p2", 1),
    ]
    order_rows = [
        ("o1", "delivered", True, 1.0),
        ("o1", "canceled", False, 1.0),
        ("o2", "shipped", None, 4.0),
    ]

    report = sales.seller_scorecard(
        create_small_dataframe(
            spark,
            item_rows,
            "order_id string, seller_key string, product_key string, price int",
        ),
        create_small_dataframe(
            spark,
            order_rows,
            "order_id string, order_status string, was_late boolean, avg_review_score double",
        ),
        create_small_dataframe(
            spark,
            [("k1", "s1"), ("k1", "s1"), ("k2", "s2")],
            "seller_key string, seller_id string",
        ),
    )

    assert collect_sorted_rows(report) == [
        ("s1", 3, 25, 1, 2, 1, 1, 1.0, 2.5),
        ("s2", 1, 1, 1, 1, 0, 0, None, 4.0),
    ]


def test_order_with_two_payment_types_counts_as_mixed_for_both(spark):
    rows = [
        ("o1", "voucher", 10, None),
        ("o1", "voucher", 10, 1),
        ("o1", "boleto", 20, 1),
        ("o2", "boleto", 40, 4),
    ]
    schema = "order_id string, payment_type string, payment_value int, payment_installments int"
    payments = create_small_dataframe(spark, rows, schema).selectExpr(
        "*", "20240131 AS order_purchase_date_key"
    )

    assert collect_sorted_rows(sales.payment_mix(payments)) == [
        (202401, "boleto", 2, 2, 60, 0.75, 2.5, 1),
        (202401, "voucher", 2, 1, 20, 0.25, 1.0, 1),
    ]


def test_city_sales_roll_up_to_state_and_total_including_unknown_locations(spark):
    orders = make_delivered_facts(
        spark, "customer_key string, order_value int", ("k1", 10), ("k2", 30), (None, 5)
    )
    customer_rows = [("k1", "AA", "Port"), ("k1", "BB", "Hill"), ("k2", "AA", None)]
    customers_df = create_small_dataframe(
        spark,
        customer_rows,
        "customer_key string, customer_state string, customer_city string",
    )

    assert collect_sorted_rows(sales.sales_by_geography(orders, customers_df)) == [
        ("all", None, None, 3, 45, 15.0),
        ("city", "AA", "Port", 1, 10, 10.0),
        ("city", "AA", "unknown", 1, 30, 30.0),
        ("city", "unknown", "unknown", 1, 5, 5.0),
        ("state", "AA", None, 2, 40, 20.0),
        ("state", "unknown", None, 1, 5, 5.0),
    ]


def test_delivery_by_route_counts_each_delivered_shipment_once(spark):
    rows = [
        (f"o{days}", "c1", days or None, days > 8 if days > 2 else None)
        for days in range(11)
    ]
    orders = create_small_dataframe(
        spark,
        rows,
        "order_id string, customer_id string, delivery_days bigint, was_late boolean",
    )
    items = orders.union(orders).selectExpr("order_id", "'s1' AS seller_id")
    sellers = create_small_dataframe(
        spark, [("s1", "AA")], "seller_id string, seller_state string"
    )
    customers_df = create_small_dataframe(
        spark, [("c1", "BB")], "customer_id string, customer_state string"
    )

    assert collect_sorted_rows(
        delivery.delivery_by_route(items, orders, sellers, customers_df)
    ) == [("AA", "BB", 10, 5.5, 9, 0.25)]


def test_item_misses_shipping_limit_only_when_due_and_strictly_late(spark):
    limits = [
        ("o1", january_datetime(2)),
        ("o1", january_datetime(2, 9)),
        ("o2", january_datetime(2)),
        ("o2", january_datetime(5)),
    ]
    items = create_small_dataframe(
        spark, limits, f"order_id string, shipping_limit_ts {TIME}"
    ).selectExpr("*", "'s1' seller_id")
    orders = make_delivered_facts(
        spark,
        f"order_id string, order_delivered_carrier_ts {TIME}",
        ("o1", january_datetime(2)),
        ("o2", None),
    )

    assert collect_sorted_rows(
        delivery.missed_shipping_limits(items, orders, now=january_datetime(5))
    ) == [("s1", 3, 1, 1, 2 / 3, 3.0)]


def test_review_is_classified_as_late_if_any_matching_order_row_is_late(spark):
    rows = [
        *[("o1", 1, False, 2.0)] * 2,
        ("o1", 1, True, 9.0),
        ("o1", 5, True, None),
        ("o3", 5, False, 1.0),
    ]
    schema = "order_id string, review_score int, has_comment boolean, response_time_hours double"
    reviews = create_small_dataframe(spark, rows, schema)
    orders = create_small_dataframe(
        spark, [("o1", False), ("o1", True)], "order_id string, was_late boolean"
    )

    assert collect_sorted_rows(delivery.review_scores_by_lateness(reviews, orders)) == [
        ("late", 1, 3, 0.75, 1 / 3, 2.0),
        ("late", 5, 1, 0.25, 1.0, None),
        ("unknown", 5, 1, 1.0, 0.0, 1.0),
    ]


def test_status_history_closes_validity_interval_on_status_change(spark):
    days = [date(2024, 1, day) for day in range(1, 5)]
    rows = [
        ("o1", day, status)
        for day, status in zip(days, ("created", " CREATED", "shipped", "created"))
    ]

    history = build_status_history(
        create_small_dataframe(
            spark, rows, "order_id string, extract_date date, order_status string"
        )
    )

    assert collect_sorted_rows(history, "valid_from", "valid_to", "order_status") == [
        (days[0], days[2], "created"),
        (days[2], days[3], "shipped"),
        (days[3], None, "created"),
    ]


def test_arrival_delay_uses_earliest_load_time_per_order(spark):
    load_times = [
        ("o1", 1, 23),
        ("o1", 9, 0),
        ("o2", 2, 0),
        ("o3", 2, 23),
        ("o4", 8, 0),
    ]
    rows = [
        (order_id, january_datetime(1), january_datetime(day, hour))
        for order_id, day, hour in load_times
    ]
    orders = create_small_dataframe(
        spark,
        rows,
        f"order_id string, order_purchase_timestamp {TIME}, _loaded_at {TIME}",
    )

    assert collect_sorted_rows(arrival_delays(orders)) == [
        (0, 1, 0.25),
        (1, 2, 0.75),
        (7, 1, 1.0),
    ]


def test_reconciliation_reports_dropped_orphans_and_join_fan_out(spark):
    item_rows = [
        ("o1", "p1", "s1", 10),
        ("o2", "p2", "s1", 3),
        ("lost", "p1", "s1", 100),
    ]
    models = {
        "stg_order_items": create_small_dataframe(
            spark,
            item_rows,
            "order_id string, product_id string, seller_id string, price int",
        ),
        "stg_orders": create_small_dataframe(
            spark,
            [("o1", "c1")] * 2 + [("o2", "c2")],
            "order_id string, customer_id string",
        ),
        "dim_customers": create_small_dataframe(
            spark, [("c2",)] * 2, "customer_id string"
        ),
        "dim_products": create_small_dataframe(
            spark, [("p1",)] * 3, "product_id string"
        ),
        "dim_sellers": create_small_dataframe(spark, [], "seller_id string"),
    }

    assert [row[2:] for row in collect_sorted_rows(reconcile_line_fact(models))] == [
        (3, 113, 3, 113),
        (2, 13, -1, -100),
        (3, 23, 1, 10),
        (4, 26, 1, 3),
        (8, 66, 4, 40),
        (8, 66, 0, 0),
    ]
