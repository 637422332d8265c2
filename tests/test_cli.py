from uuid import uuid4

import pytest

from starmart.cli import main
from starmart.clock import DEFAULT_AS_OF
from starmart.sources.feeds import ORDERS
from tests import marketplace


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for one warehouse directory. Each call uses empty namespaces to simulate a new application."""

    def run_command(command: str, *arguments: str) -> int:
        options = [
            "--prefix",
            f"cli_{uuid4().hex}_",
            "--as-of",
            DEFAULT_AS_OF.isoformat(),
        ]
        return main(
            [command, str(tmp_path / "the warehouse"), *arguments, *options], spark
        )

    return run_command


def test_supports_custom_sql_assertions_and_calendar_start(
    run, clean_extract, tmp_path, capsys
):
    assertion_file = tmp_path / "within_calendar.sql"
    assertion_file.write_text(
        "SELECT * FROM {fact_orders} ANTI JOIN {dim_date} ON date_key = order_purchase_date_key"
    )
    assert run("setup", "--restore", clean_extract) == 0
    assert [run("settings", "--calendar-start", "2023-12-01"), run("build")] == [0, 0]

    assert run("test", "--assertions", str(assertion_file)) == 1
    assert (
        "|fact_orders|*|within_calendar|10|false|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_rejected_feed_fails_command_unless_quarantined(run, tmp_path, capsys):
    delivery_dir = marketplace.write_delivery(
        {"raw_sellers": [{"seller_id": seller_id} for seller_id in "aab"]},
        tmp_path / "feeds",
    )

    assert run("load", delivery_dir) == 1
    assert "1 duplicate rows on ['seller_id']" in capsys.readouterr().out
    assert run("nightly", delivery_dir) == 1
    assert run("load", delivery_dir, "--quarantine") == 0
    (tmp_path / "feeds" / "sellers.csv").write_text("seller_id,colour\nc,red\n")
    assert run("load", delivery_dir, "--quarantine") == 1


def test_freshness_limits_persist_until_updated(run, clean_extract):
    assert [
        run("setup", "--restore", clean_extract),
        run("settings", "--freshness", "sellers", "0.1", "0.5"),
    ] == [0, 0]
    assert [
        run("settings", "--freshness", "orders", "9000", "9000"),
        run("freshness"),
    ] == [0, 1]
    assert [
        run("settings", "--freshness", "sellers", "0.1", "2"),
        run("freshness"),
    ] == [0, 0]


def test_retry_loads_quarantined_record_with_corrected_time_pattern(
    run, tmp_path, capsys
):
    (tmp_path / "order_reviews.csv").write_text(
        "review_id,order_id,review_creation_date\nr1,o1,10.03.2024\n"
    )

    assert run("load", str(tmp_path), "--quarantine") == 0
    assert [run("retry-quarantine", "--time-patterns", "dd.MM.yyyy"), run("setup")] == [
        0,
        0,
    ]

    assert "|raw|order_reviews|1|" in capsys.readouterr().out.replace(" ", "")


def test_streamed_and_batch_orders_share_one_table_and_watermark(run, tmp_path, capsys):
    orders = marketplace.generate_clean_tables()["raw_orders"]
    input_dir = tmp_path / "inbox"
    marketplace.write_csv(
        input_dir / "extract_date=2024-01-01" / "orders.csv",
        list(ORDERS.columns),
        orders[:30],
    )

    assert run("stream-orders", str(input_dir)) == 0
    assert (
        run(
            "load",
            marketplace.write_delivery({"raw_orders": orders}, tmp_path / "feeds"),
        )
        == 0
    )
    assert run("setup") == 0

    output = capsys.readouterr().out.replace(" ", "")
    assert "|orders|50|50|0|success|" in output and "|raw|orders|80|" in output
