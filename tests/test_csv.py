"""Tests for CSV parsing. The malformed records and edge-case review comments are synthetic."""

import csv
import gzip
import random
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starmart.operators.frames import create_small_dataframe
from starmart.sources import csv_lines, files
from starmart.sources.csv_files import (
    find_feed_files,
    read_delivery,
    read_feed,
    write_feed,
)
from starmart.sources.csv_records import MISSING_VALUE_TOKENS, read_records
from starmart.sources.feeds import ORDER_ITEMS, ORDER_REVIEWS, ORDERS, PRODUCTS, SELLERS
from tests.marketplace import csv_record, write_csv
from tests.support import (
    create_feed_df,
    final_plan,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)


@pytest.fixture(params=["records", "small file", "split file"])
def read(request, spark, tmp_path):
    """Return a CSV reader for each input mode: DataFrame records, a small file or a split file. Results must match."""

    def read_table(feed, header, *raw_records):
        records = [
            (record_id, feed.name, header, text)
            for record_id, text in enumerate(raw_records)
        ]
        schema = (
            "record_id bigint, feed_name string, csv_header string, csv_text string"
        )
        return read_records(create_small_dataframe(spark, records, schema), feed)

    def read_file(feed, header, *raw_records):
        (tmp_path / f"{feed.name}.csv").write_bytes(
            "\n".join([header, *raw_records, ""]).encode()
        )
        size = (tmp_path / f"{feed.name}.csv").stat().st_size
        with max_partition_bytes(
            spark, size // 7 if request.param == "split file" else size
        ):
            return read_feed(spark, find_feed_files(spark, str(tmp_path), feed), feed)

    return read_table if request.param == "records" else read_file


def max_partition_bytes(spark, size: int):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(size)})


def generate_edge_case_comments(count: int) -> list[str]:
    rng = random.Random(7)
    tokens = [
        "word",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\\",
        '\\"',
        "😀",
        "#",
        "\t",
    ]
    return [
        "x" * (index % 2) + "".join(rng.choices(tokens, k=rng.randint(1, 12)))
        for index in range(count)
    ]


def test_preserves_text_exactly(read):
    comments = [*generate_edge_case_comments(200), "long\n" * 400]
    records = [
        csv_record([f"{index:03}", comment, " 04 "])
        for index, comment in enumerate(comments)
    ]
    reviews_df = read(
        ORDER_REVIEWS, "review_id,review_comment_message,review_score", *records
    )

    assert collect_sorted_rows(
        reviews_df, "review_id", "review_comment_message", "review_score", "problem"
    ) == [
        (f"{index:03}", comment, " 04 ", None) for index, comment in enumerate(comments)
    ]


def test_missing_value_tokens_are_null_whether_quoted_or_not(read):
    records = [f's1,{token},"{token}"' for token in MISSING_VALUE_TOKENS] + [
        "s2,na, NA"
    ]
    sellers_df = read(SELLERS, "seller_id,seller_city,seller_state", *records)

    distinct_rows = set(
        collect_sorted_rows(sellers_df, "seller_id", "seller_city", "seller_state")
    )
    assert distinct_rows == {("s1", None, None), ("s2", "na", " NA")}


def test_malformed_records_are_flagged_instead_of_dropped(read):
    orders_df = read(
        ORDERS,
        "order_purchase_timestamp,order_id",
        "2024-03-10 02:30:00,timed",
        "2024-03-10,midnight",
        "2024-03-10",
        "2024-02-30,impossible",
        "0000-01-01,before the calendar",
        "10/03/2024,foreign",
        "2024-03-10 02:30,short",
        "never,two,many",
    )

    assert collect_sorted_rows(
        orders_df, "problem", "order_id", "order_purchase_timestamp"
    ) == [
        (None, None, datetime(2024, 3, 10)),
        (None, "midnight", datetime(2024, 3, 10)),
        (None, "timed", datetime(2024, 3, 10, 2, 30)),
        *[("bad_value", None, None)] * 4,
        ("extra_fields", None, None),
    ]


def test_extra_fields_beyond_full_header_are_flagged_even_when_empty(read):
    sellers_df = read(
        SELLERS,
        ",".join(SELLERS.columns),
        "s1,1,a,b",
        "s2,1,a,b,",
        's3,1,"a\n,",b,c',
        's4,1,"a,b,c"',
    )

    assert collect_sorted_rows(sellers_df, "problem", "seller_id") == [
        (None, "s1"),
        (None, "s4"),
        *[("extra_fields", None)] * 2,
    ]


def test_unknown_column_takes_precedence_over_other_errors(read):
    assert collect_sorted_values(
        read(ORDERS, "order_approved_at,Order_Id", "never,o1,extra"), "problem"
    ) == ["unknown_column"]


def test_measures_must_be_plain_decimals_within_precision(read):
    products_df = read(
        PRODUCTS, "product_weight_g", "-1.50", "1e3", " 1", "1.", "9" * 21
    )

    assert collect_sorted_rows(products_df, "problem", "product_weight_g") == [
        (None, Decimal("-1.5")),
        *[("bad_value", None)] * 4,
    ]


def test_record_with_malformed_quoting_yields_one_row(read):
    assert (
        read(
            SELLERS, "seller_id,seller_city", 'a"b,"c"d', '"e"f"g,h', 's1,"open'
        ).count()
        == 3
    )
    assert read(SELLERS, "seller_id,seller_id", 'a"b,"c"d').count() == 1


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    seller = {"seller_zip_code_prefix": "01234", "seller_city": "two\r\nlines"}
    columns = ["seller_id", "seller_zip_code_prefix", "seller_city"]
    write_csv(
        tmp_path / "sellers_1.csv",
        columns,
        [seller | {"seller_id": "s1"}],
        line_end="\r\n",
    )
    write_csv(
        tmp_path / "sellers" / "odd [name].csv",
        columns[::-1],
        [seller | {"seller_id": "s2"}],
    )
    (tmp_path / "shop_sellers_dataset.csv.gz").write_bytes(
        gzip.compress("seller_id\ns3\n".encode("utf-8-sig"))
    )
    (tmp_path / "resellers.csv").write_text("seller_id\nanother feed\n")

    sellers_df = read_delivery(spark, str(tmp_path), SELLERS)

    assert "seller_state" not in sellers_df.columns
    assert collect_sorted_rows(sellers_df, *columns) == [
        ("s1", *seller.values()),
        ("s2", *seller.values()),
        ("s3", None, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize(("block_bytes", "lines"), [(1000, 2), (7, 2), (7, 1)])
def test_supports_lf_crlf_and_cr_line_endings(
    spark, tmp_path, line_end, block_bytes, lines
):
    sellers = [
        {"seller_id": seller_id, "seller_city": line_end.join(["line"] * lines)}
        for seller_id in ("s1", "s2")
    ]
    write_csv(tmp_path / "sellers.csv", ["seller_id", "seller_city"], sellers, line_end)

    with max_partition_bytes(spark, block_bytes):
        sellers_df = read_delivery(spark, str(tmp_path), SELLERS)

    assert collect_sorted_rows(sellers_df.drop("problem", "origin")) == [
        tuple(seller.values()) for seller in sellers
    ]


@pytest.mark.parametrize("strays", [[10], [10, 60]])
def test_quote_inside_unquoted_field_is_literal(read, strays):
    cities = ['pier 5" north' if index in strays else "port" for index in range(100)]
    records = [f"{index:03},{city}" for index, city in enumerate(cities)]

    sellers_df = read(SELLERS, "seller_id,seller_city", *records, '100,"two\nlines"')

    assert [
        city for _, city in collect_sorted_rows(sellers_df, "seller_id", "seller_city")
    ] == [*cities, "two\nlines"]


@pytest.mark.parametrize("block_bytes", [10_000, 900])
def test_long_header_is_not_truncated(spark, tmp_path, block_bytes):
    (tmp_path / "orders.csv").write_bytes(
        f"order_id,{'x' * 5000}\ro1,1\ro2,2\r".encode()
    )

    with max_partition_bytes(spark, block_bytes):
        assert (
            collect_sorted_values(
                read_delivery(spark, str(tmp_path), ORDERS), "problem"
            )
            == ["unknown_column"] * 2
        )


@pytest.mark.parametrize("block_bytes", [1000, 3])
def test_skips_blank_lines_and_reads_repeated_header_as_data(
    spark, tmp_path, block_bytes
):
    (tmp_path / "sellers.csv").write_bytes(
        b"\n  \r\n\n\nseller_id\ns1\r\n\nseller_id\n\n"
    )

    with max_partition_bytes(spark, block_bytes):
        sellers_df = read_delivery(spark, str(tmp_path), SELLERS)

    assert collect_sorted_rows(sellers_df, "problem", "seller_id") == [
        (None, "s1"),
        (None, "seller_id"),
    ]


@pytest.mark.parametrize("block_bytes", [100_000, 150])
def test_record_boundaries_match_stdlib_csv_with_malformed_quoting(
    spark, tmp_path, block_bytes
):
    rng, expected = random.Random(3), []
    for file_index in range(6):
        lines = [
            "".join(rng.choices('ab,,"', k=rng.randint(1, 6))) + "\n"
            for _ in range(150)
        ]
        (tmp_path / f"sellers_{file_index}.csv").write_text(
            "".join(["seller_id\n", *lines])
        )
        reader = csv.reader(lines)
        boundaries = [0, *(reader.line_num for _ in reader)]
        expected += [
            (f"sellers_{file_index}.csv", "".join(lines[start:end])[:-1])
            for start, end in pairwise(boundaries)
        ]

    with max_partition_bytes(spark, block_bytes), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        sellers_df = read_delivery(spark, str(tmp_path), SELLERS)
        assert collect_sorted_rows(
            sellers_df, "origin.file_name", "origin.csv_text"
        ) == sorted(expected)


def test_reads_large_file_in_parallel_and_shuffles_only_records_spanning_blocks(
    spark, tmp_path
):
    for city, expected_shuffles in (('"a, b"', 0), ('"' + "line\n" * 300 + '"', 1)):
        (tmp_path / "sellers.csv").write_text(
            "\n".join(["seller_id,seller_city", f"s,{city}", *["s,port"] * 1000])
        )
        with max_partition_bytes(spark, 1000):
            sellers_df = read_delivery(spark, str(tmp_path), SELLERS).withColumn(
                "task", F.spark_partition_id()
            )

        exchange_subplans = final_plan(sellers_df).split("Exchange")[1:]
        assert (
            len(set(collect_sorted_values(sellers_df, "task"))) >= 7
            and sellers_df.count() == 1001
        )
        assert len(exchange_subplans) == expected_shuffles and all(
            "Filter isnotnull(record" in subplan for subplan in exchange_subplans
        )


def test_unterminated_quote_or_header_over_length_limit_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "LONGEST_RECORD", 2000)
    monkeypatch.setattr(files, "LONGEST_FIRST_LINE", 2000)
    (tmp_path / "sellers.csv").write_text('seller_id\n"open\n' + "more\n" * 1000)
    (tmp_path / "orders.csv").write_text("order_id," * 1000)

    with max_partition_bytes(spark, 1000), pytest.raises(
        ValueError, match="still open"
    ):
        read_delivery(spark, str(tmp_path), SELLERS)
    with pytest.raises(ValueError, match="no line end"):
        read_delivery(spark, str(tmp_path), ORDERS)


def test_missing_feed_returns_none_and_empty_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "sellers.csv").touch()

    assert read_delivery(spark, str(tmp_path), ORDERS) is None
    assert read_delivery(spark, str(tmp_path), SELLERS).isEmpty()


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    high_precision_values = {
        "shipping_limit_date": datetime(2024, 3, 10, 2, 30, 0, 1),
        "price": Decimal("1e-18"),
    }
    order_items_df = create_feed_df(
        spark,
        ORDER_ITEMS,
        {},
        *(
            high_precision_values | {"seller_id": text}
            for text in generate_edge_case_comments(200)
        ),
    )
    write_feed(order_items_df, str(tmp_path / "order_items"))

    assert collect_sorted_rows(
        read_delivery(spark, str(tmp_path), ORDER_ITEMS), *order_items_df.columns
    ) == collect_sorted_rows(order_items_df)
