"""Schemas and data quality rules for the nine marketplace feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LOADED_AT = "_loaded_at"

TEXT = "string"
TIME = "timestamp_ntz"
NUMBER = "decimal(38,18)"
INTEGER = "int"
DATE = "date"

# The order statuses and payment types that the marketplace uses.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


@dataclass(frozen=True)
class Feed:
    """Schema, validation rules and load strategy for one source entity.

    A feed with a ``watermark_column`` is appended incrementally from its high-water mark. Any other feed is a full
    snapshot that overwrites its table. ``required``, ``key``, ``accepted`` and ``min_rows`` define its quality gate.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    min_rows: int = 1
    watermark_column: str | None = None

    @property
    def source_table(self) -> str:
        """The feed's name in the audit log and the watermarks."""
        return f"raw.{self.name}"

    @property
    def landing_name(self) -> str:
        """The landing table name used by models and extracts."""
        return f"raw_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def landing_schema(self) -> str:
        return f"{self.schema}, {LOADED_AT} {TIME}"


ORDERS = Feed(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    required=("order_id", "customer_id", "order_purchase_timestamp"),
    key=("order_id",),
    accepted={"order_status": ORDER_STATUSES},
    min_rows=0,
    watermark_column="order_purchase_timestamp",
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    required=("customer_id",),
    key=("customer_id",),
)
SELLERS = Feed(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    required=("seller_id",),
    key=("seller_id",),
)
# The "lenght" misspelling matches the source data.
PRODUCTS = Feed(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": TEXT,
        "product_description_lenght": TEXT,
        "product_photos_qty": TEXT,
        "product_weight_g": NUMBER,
        "product_length_cm": NUMBER,
        "product_height_cm": NUMBER,
        "product_width_cm": NUMBER,
    },
    required=("product_id",),
    key=("product_id",),
)
CATEGORY_TRANSLATIONS = Feed(
    "product_category_name_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    key=("product_category_name",),
)
GEOLOCATION = Feed(
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": NUMBER,
        "geolocation_lng": NUMBER,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": TEXT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": NUMBER,
        "freight_value": NUMBER,
    },
    required=("order_id", "product_id"),
    key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = Feed(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": TEXT,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": NUMBER,
    },
    required=("order_id",),
    key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = Feed(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": TEXT,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    required=("order_id",),
    key=("review_id",),
)

FEEDS = (
    ORDERS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_TRANSLATIONS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)

# Orders delivered as a series of dated files. Each row is loaded with the extract date of its source file.
DATED_ORDERS = replace(ORDERS, columns={"extract_date": DATE, **ORDERS.columns})
