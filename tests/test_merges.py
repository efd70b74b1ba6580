"""Tests that incremental merges match a full rebuild despite interrupted or replayed batches."""

from pathlib import Path

from tallymill import schemas
from tallymill.sales.live_report import LiveReport
from tallymill.sales.live_tables import LiveCustomers, LiveOrders
from tests.support import assert_rows, make_order_record

ITEM = ("s", "1", "10")


def simulate_interrupted_write(directory: Path):
    """Delete the latest batch's _SUCCESS marker so that its write appears incomplete."""
    max(directory.rglob("_SUCCESS")).unlink()


def test_late_duplicates_replace_and_delete_orders(spark, records, customers, tmp_path):
    customers_df = customers(
        ("C1", "Arles", "1"), ("C2", "Brest", "1"), ("C2", "Dax", "1")
    )
    orders = LiveOrders(spark, str(tmp_path))
    first_batch = records(
        make_order_record(1, "replaced", ITEM, customer="C2", day=9),
        make_order_record(2, "removed", ITEM, day=9),
        make_order_record(3, "no sale", ITEM, customer="unknown"),
    )
    second_batch = records(
        make_order_record(4, "replaced", ITEM, day=2),
        make_order_record(5, "removed", ITEM, customer=None, day=2),
        make_order_record(6, "no sale", ITEM, day=2),
        make_order_record(7, None, ITEM, day=2),
    )
    orders.merge(first_batch, customers_df)
    orders.merge(second_batch, customers_df)
    simulate_interrupted_write(tmp_path)
    assert orders.read().count() == 3

    orders.merge(second_batch, customers_df)
    orders.merge(first_batch.union(second_batch), customers_df)
    assert_rows(
        orders.read().select("order_id", "city"),
        [("replaced", "Arles"), (None, "Arles")],
    )
    assert orders.table.changes(2).isEmpty()


def test_customer_upserts_handle_replayed_and_late_files(
    spark, table, customers, tmp_path
):
    header = "customer_id,city,is_active\n"
    older_file = ("customers_1.csv", header + "A,Old,1\nD,Dax,1\n")
    newer_files = [
        ("customers_2.csv", header + "A,Gap,1\nA,,no\n,Nowhere,1\nC,Pau,y\n"),
        ("customers_3.csv", "customer_id,is_active\nB,0\n"),
    ]
    live_table = LiveCustomers(spark, str(tmp_path))
    live_table.load(
        customers(*[("A", "Arles", "1"), ("B", "Brest", "1")] * 2, (None, "Sens", "0"))
    )
    live_table.merge(table(schemas.UPLOAD, *newer_files))
    live_table.merge(table(schemas.UPLOAD, older_file, *newer_files))
    live_table.merge(table(schemas.UPLOAD, older_file))
    assert_rows(
        live_table.read(),
        [
            ("A", None, False, "updated"),
            *[("B", "Brest", True, "kept")] * 2,
            ("C", "Pau", True, "inserted"),
            ("D", "Dax", True, "inserted"),
            (None, "Sens", False, "kept"),
        ],
    )
    assert_rows(
        live_table.read_set_aside(),
        [
            ("missing_id", "customers_2.csv", 3),
            ("missing_column", "customers_3.csv", None),
        ],
    )


def test_next_merge_recovers_interrupted_batch(
    spark, records, customers, refunds, tmp_path
):
    report = LiveReport(spark, str(tmp_path))
    report.fix_customers(customers(("C1", "Arles", "1")))
    report.merge(0, records(make_order_record(1, "A", ITEM)), refunds())
    simulate_interrupted_write(tmp_path / "daily_city_sales")
    report.merge(1, records(), refunds(("A", "-3", None)))
    assert_rows(report.read().select("orders_count", "net_revenue_eur"), [(1, 7.0)])


def test_restatement_is_idempotent_after_interruption(
    spark, records, customers, refunds, tmp_path
):
    report = LiveReport(spark, str(tmp_path))
    report.fix_customers(customers(("C1", "Arles", "1")))
    published = [
        make_order_record(n, name, ITEM, channel=name, day=9)
        for n, name in enumerate("abc")
    ]
    report.merge(0, records(*published), refunds(("d", "-4", None)))
    late_batch = records(
        make_order_record(8, "a", ITEM, channel="d"),
        make_order_record(9, "d", ITEM, channel="d"),
    )

    report.merge(1, late_batch, refunds(("b", "-1", None)))
    simulate_interrupted_write(tmp_path / "daily_city_sales")
    for _ in range(2):
        report.merge(1, late_batch, refunds(("b", "-1", None)))

    assert_rows(
        report.restatement(1).drop("date", "city"),
        [
            ("a", "deleted", 10.0, None),
            ("b", "updated", 10.0, 9.0),
            ("d", "inserted", None, 16.0),
        ],
    )
    assert_rows(
        report.read().select(
            "channel", "orders_count", "unique_customers", "net_revenue_eur"
        ),
        [("b", 1, 1, 9.0), ("c", 1, 1, 10.0), ("d", 2, 1, 16.0)],
    )
