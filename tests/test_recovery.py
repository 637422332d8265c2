"""Test reprocessing of quarantined CSV records. The malformed records here are synthetic."""

from datetime import datetime

import pytest

from starmart.ingest.recovery import (
    land_readable_records,
    get_record_outcomes,
    retry_quarantine,
)
from starmart.sources.feeds import ORDERS
from starmart.sources.tables import Table
from tests.support import collect_sorted_rows, collect_sorted_values

LENIENT_OPTIONS = {
    "ignore_unknown_columns": True,
    "time_patterns": ["dd/MM/yyyy HH:mm"],
}


@pytest.fixture
def paths(tmp_path) -> list[str]:
    files = {
        "a b.csv": 'order_id,order_approved_at\no1,2024-03-10\no2,10/03/2024 02:30\n"o\n3",31/02/2024 10:00\n',
        "wide.csv": "order_id,channel\no4,web\no4,web\no5,web,extra\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in files]


def test_recovers_quarantined_records_without_source_files(warehouse, paths, tmp_path):
    land_readable_records(warehouse, ORDERS, paths)
    for file in tmp_path.iterdir():
        file.write_text("")

    retry_quarantine(warehouse, ORDERS, **LENIENT_OPTIONS)

    columns = (
        "outcome",
        "file_name",
        "reason",
        "order_id",
        "order_approved_at",
        "csv_text",
    )
    assert collect_sorted_rows(get_record_outcomes(warehouse, ORDERS), *columns) == [
        ("landed", "a b.csv", None, "o1", datetime(2024, 3, 10), None),
        ("quarantined", "a b.csv", "bad_value", None, None, '"o\n3",31/02/2024 10:00'),
        ("quarantined", "wide.csv", "unknown_column", None, None, "o5,web,extra"),
        (
            "recovered",
            "a b.csv",
            "bad_value",
            "o2",
            datetime(2024, 3, 10, 2, 30),
            "o2,10/03/2024 02:30",
        ),
        *[("recovered", "wide.csv", "unknown_column", "o4", None, "o4,web")] * 2,
    ]


def test_retries_after_crash_do_not_lose_or_duplicate_records(
    warehouse, paths, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    land_readable_records(warehouse, ORDERS, paths)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "append", simulate_crash)
        retry_quarantine(warehouse, ORDERS, **LENIENT_OPTIONS)
    for _ in range(2):
        retry_quarantine(warehouse, ORDERS, **LENIENT_OPTIONS)
        land_readable_records(warehouse, ORDERS, paths)

    assert collect_sorted_values(
        warehouse.landing_table(ORDERS).read(), "order_id"
    ) == ["o1", "o2", "o4", "o4"]
    assert get_record_outcomes(warehouse, ORDERS).count() == 6
