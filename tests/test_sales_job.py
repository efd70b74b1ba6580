"""End-to-end tests for the sales job. All orders and customers are synthetic."""

import json
from pathlib import Path

import pytest

from tallymill import errors
from tallymill.sales.settings import SalesSettings

HEADER = (
    "date;city;channel;orders_count;unique_customers;items_sold;"
    "gross_revenue_eur;refunds_eur;net_revenue_eur"
)


def make_order(order_id, customer_id, created_at, *items, status="paid"):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "channel": "web",
        "created_at": created_at,
        "payment_status": status,
        "items": [
            {"sku": "s", "qty": qty, "unit_price": price} for qty, price in items
        ],
    }


INPUT_FILES = {
    "customers.csv": "city,customer_id,is_active\nS\xe8te,007,true\nBrest,8,no\n,9,1\n",
    "refunds.csv": "order_id,amount,created_at\nA,-1.25,2025-04-02\nC,pending,2025-03-09\n",
    "orders_2025-03-01.json": json.dumps(
        [
            make_order(
                "A", "007", "2025-03-01 08:00:00", (1, -4.005), (3, 7.5), (1, 100)
            ),
            make_order("A", "007", "2025-03-01 08:00:00", (9, 9)),
            make_order("B", "8", "never", (1, 5)),
        ],
        indent=2,
    ),
    "orders_2025-03-04.json": json.dumps(
        [
            make_order("A", "007", "2025-03-01 08:00:00", (8, 8)),
            make_order("C", "9", "2025-3-4", ("2", "6.0")),
            make_order("D", "007", "2025-03-04 09:00:00", (1, "free")),
            make_order("E", "007", "2025-03-04T09:00:00", (1, 2)),
            make_order("F", "007", "2025-03-04", (1, -2), status="open"),
        ]
    ),
}


@pytest.fixture
def settings_for(tmp_path):
    def write_inputs(file_overrides=None, **settings):
        input_dir = tmp_path / "input"
        input_dir.mkdir()
        for name, content in {**INPUT_FILES, **(file_overrides or {})}.items():
            if content is not None:
                (input_dir / name).write_text(content, encoding="utf-8")
        return SalesSettings(
            input_dir=str(input_dir), output_dir=str(tmp_path / "out"), **settings
        )

    return write_inputs


def test_example_settings_file_matches_defaults():
    example_path = Path(__file__).parents[1] / "settings.example.yaml"
    assert SalesSettings.load(example_path, strict=True) == SalesSettings(strict=True)


@pytest.mark.parametrize(
    "name", ["csv_separator", "csv_float_format", "keep", "time_formats"]
)
def test_invalid_settings_are_rejected(tmp_path, name):
    (tmp_path / "settings.yaml").write_text(f"{name}: anything")
    with pytest.raises(errors.SettingsError, match=name):
        SalesSettings.load(tmp_path / "settings.yaml")
