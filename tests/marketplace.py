"""Generators for a small marketplace test dataset. All names, addresses and reviews are synthetic.

The clean tables pass all data quality gates and assertions. The dirty tables add nulls, duplicates, orphaned
records and boundary values.
"""

import csv
import io
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.clock import DEFAULT_AS_OF
from starmart.sources import feeds
from starmart.sources.extracts import SCHEMAS, table_path
from starmart.sources.feeds import FEEDS, LOADED_AT, Feed

Tables = dict[str, list[dict]]

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
FILE_DATES = (date(2024, 4, 22), date(2024, 5, 20), date(2024, 7, 1))
PLACES = (
    ("01234", "vila-nova", "AA"),
    ("20000", "porto d'alba", "BB"),
    ("30000", "são brás", "BB"),
)
CATEGORIES = {"livros": "books", "jogos": "games", "moveis": "furniture"}

EDGE_CASE_INTEGER_STRINGS = (None, "02", " 2 ", "0", "10", "-1")
EDGE_CASE_VALUES = {
    feeds.INTEGER: (None, 0, -1),
    feeds.NUMBER: (
        None,
        *map(Decimal, ("0", "-0.004", "0.004", "1.005", "-90", "180", "-500")),
    ),
    feeds.TIME: (
        None,
        datetime(1969, 12, 31),
        datetime(2022, 12, 31, 23, 59, 59),
        datetime(2024, 3, 1),
        datetime(2024, 3, 10, 2, 30, 0, 500),
        DEFAULT_AS_OF,
        datetime(2026, 1, 1),
    ),
}


def generate_clean_tables(orders: int = 80, seed: int = 1) -> Tables:
    rng = random.Random(seed)
    tables = defaultdict(list)
    for category_name, english_name in CATEGORIES.items():
        _add_landing_row(
            tables, feeds.CATEGORY_TRANSLATIONS, category_name, english_name
        )
    for i, (zip_prefix, city, state) in enumerate(PLACES * 4):
        _add_landing_row(
            tables,
            feeds.GEOLOCATION,
            zip_prefix,
            Decimal(-5 * i),
            Decimal(rng.randint(-60, -40)),
            city,
            state,
        )
    for i in range(4):
        _add_landing_row(tables, feeds.SELLERS, f"s{i}", *rng.choice(PLACES))
    for i in range(16):
        measurements = (Decimal(rng.randint(1, 900)) for _ in range(4))
        _add_landing_row(
            tables,
            feeds.PRODUCTS,
            f"p{i}",
            rng.choice(list(CATEGORIES)),
            "20",
            "300",
            "1",
            *measurements,
        )
    for i in range(orders):
        _add_order(
            tables,
            rng,
            i,
            datetime(2023, 11, 1) + (i * 240 // orders) * DAY + i % 24 * HOUR,
        )
    _add_deliveries(tables, rng)
    return tables


def generate_dirty_tables(orders: int = 80, seed: int = 1) -> Tables:
    rng = random.Random(seed)
    tables = generate_clean_tables(orders, seed)
    for feed in FEEDS:
        rows = tables[feed.landing_name]
        rows += _generate_dirty_rows(rng, rows, feed)
        del rows[1::9]
    second_extract_rows = [
        row for row in tables["order_extracts"] if row["extract_date"] == FILE_DATES[1]
    ]
    tables["order_extracts"] += _generate_dirty_rows(
        rng, second_extract_rows, feeds.ORDERS
    )
    for feed in (feeds.ORDERS, feeds.ORDER_REVIEWS, feeds.SELLERS):
        columns = list(feed.columns)
        rows = tables[feed.landing_name]
        _add_records(tables, feed, "reversed", columns[::-1], rows)
        _add_records(tables, feed, "narrow", columns[1:], rows[:3])
        _add_records(tables, feed, "wide", [*columns, "channel"], rows[:3])
    return tables


def write_extract(tables: Tables, extract_dir: Path) -> str:
    """Append a Parquet file to each table in ``extract_dir``. Tables missing from ``tables`` get a zero-row file."""
    for table_name in SCHEMAS:
        add_file(extract_dir, table_name, tables.get(table_name, []))
    return str(extract_dir)


def add_file(extract_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = Path(table_path(str(extract_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    # Spark ignores underscore-prefixed files, so writing then renaming keeps a running stream from reading a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid4().hex}.parquet")


def write_delivery(tables: Tables, output_dir: Path) -> str:
    """Write each feed present in ``tables`` as a CSV file with a header row."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        if feed.landing_name in tables:
            write_csv(
                output_dir / f"{feed.name}.csv",
                list(feed.columns),
                tables[feed.landing_name],
            )
    return str(output_dir)


def write_csv(
    path: Path, columns: list[str], rows: list[dict], line_end: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [columns, *(map(row.get, columns) for row in rows)]
    path.write_bytes(
        "".join(csv_record(values) + line_end for values in records).encode()
    )


def csv_record(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _add_landing_row(
    tables: Tables, feed: Feed, *values, at: datetime = DEFAULT_AS_OF - HOUR
) -> None:
    tables[feed.landing_name].append(
        dict(zip(feed.columns, values, strict=True)) | {LOADED_AT: at}
    )


def _add_order(
    tables: Tables, rng: random.Random, order_number: int, purchased_at: datetime
) -> None:
    order_id = f"o{order_number}"
    customer_id = f"c{order_number}"
    status = rng.choice(["delivered"] * 4 + ["shipped", "canceled"])
    delivered_at = (
        purchased_at + rng.randint(72, 400) * HOUR if status == "delivered" else None
    )
    timestamps = (
        purchased_at,
        purchased_at + HOUR,
        purchased_at + rng.randint(1, 3) * DAY,
        delivered_at,
        purchased_at.replace(hour=0) + 12 * DAY,
    )
    _add_landing_row(
        tables,
        feeds.CUSTOMERS,
        customer_id,
        f"u{rng.randrange(25)}",
        *rng.choice(PLACES),
    )
    _add_landing_row(
        tables,
        feeds.ORDERS,
        order_id,
        customer_id,
        status,
        *timestamps,
        at=purchased_at + rng.choice([0, 2, 3, 60]) * DAY,
    )

    order_total = Decimal(0)
    for order_item_id in range(1, rng.randint(2, 5)):
        price = Decimal(rng.randint(100, 9000)) / 100
        freight = Decimal(rng.randint(0, 20))
        product_id = f"p{rng.randrange(16)}"
        seller_id = f"s{rng.randrange(4)}"
        _add_landing_row(
            tables,
            feeds.ORDER_ITEMS,
            order_id,
            str(order_item_id),
            product_id,
            seller_id,
            purchased_at + 2 * DAY,
            price,
            freight,
        )
        order_total += price + freight
    _add_landing_row(
        tables,
        feeds.ORDER_PAYMENTS,
        order_id,
        "1",
        rng.choice(feeds.PAYMENT_TYPES),
        rng.randint(1, 9),
        order_total,
    )
    if delivered_at:
        score = rng.randint(1, 5)
        message = rng.choice(
            [None, 'broken, "never" again\nsad' if score <= 2 else "lovely 😀"]
        )
        _add_landing_row(
            tables,
            feeds.ORDER_REVIEWS,
            f"r{order_number}",
            order_id,
            str(score),
            None,
            message,
            delivered_at,
            delivered_at + DAY,
        )


def _add_deliveries(tables: Tables, rng: random.Random) -> None:
    """Add the dated order extracts, the next product and seller snapshots, and the load audit log."""
    for extract_date in FILE_DATES:
        prior_orders = [
            row
            for row in tables["raw_orders"]
            if row["order_purchase_timestamp"].date() < extract_date
        ]
        tables["order_extracts"] += [
            row | {"extract_date": extract_date}
            for row in prior_orders[-30:]
            if rng.random() < 0.9
        ]
    first_product, _, *unchanged_products = tables["raw_products"]
    product_snapshot = [
        first_product | {"product_category_name": None},
        first_product | {"product_id": "new"},
        *unchanged_products,
    ]
    _add_records(
        tables, feeds.PRODUCTS, "next", list(feeds.PRODUCTS.columns), product_snapshot
    )
    _add_records(
        tables,
        feeds.SELLERS,
        "next",
        list(feeds.SELLERS.columns),
        tables["raw_sellers"],
    )

    started_at = DEFAULT_AS_OF
    for run_id in range(60):
        audit_row = {
            "id": run_id,
            "source_table": rng.choice(["raw.orders", "raw.sellers"]),
            "run_started_at": started_at,
        }
        if run_id % 7:
            status = rng.choice(["success", "success", "failed"])
            audit_row |= {
                "run_finished_at": started_at + HOUR / 8,
                "rows_loaded": run_id,
                "rows_rejected": 1,
                "status": status,
            }
        tables["load_audit_log"].append(audit_row)
        started_at -= HOUR / 4 if run_id < 5 else rng.choice([0, 13, 26, 27]) * HOUR


def _add_records(
    tables: Tables, feed: Feed, file_stem: str, columns: list[str], rows: list[dict]
) -> None:
    file_metadata = {
        "feed_name": feed.name,
        "file_name": f"{file_stem}.csv",
        "csv_header": ",".join(columns),
    }
    for row in rows:
        record = {
            "record_id": len(tables["csv_records"]),
            "csv_text": csv_record(map(row.get, columns)),
        }
        tables["csv_records"].append(file_metadata | record)


def _generate_dirty_rows(
    rng: random.Random, rows: list[dict], feed: Feed
) -> list[dict]:
    """Generate exact duplicates, a row with all feed columns null, and copies with one edge-case value each."""
    dirty_rows = [*rng.choices(rows, k=3), rows[0] | dict.fromkeys(feed.columns)]
    for column, data_type in feed.columns.items():
        for row in rng.choices(rows, k=1 + len(rows) // 20):
            if column in ("order_item_id", "payment_sequential", "review_score"):
                edge_cases = EDGE_CASE_INTEGER_STRINGS
            else:
                text = str(row[column])
                edge_cases = EDGE_CASE_VALUES.get(
                    data_type,
                    (None, None, "", "NA", f" {text.upper()} ", f"{text}\t", "😀\\"),
                )
            dirty_rows.append(row | {column: rng.choice(edge_cases)})
    return dirty_rows
