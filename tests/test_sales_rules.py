"""Tests for the sales rules, using small inputs with hand-computed results."""

import pytest
from pyspark.sql.functions import lit, transform

from tallymill.audits.duplicates import find_resubmitted_orders
from tallymill.errors import MissingFieldError
from tallymill.sales.lines import build_paid_line_table, require_item_fields
from tallymill.sales.orders import Keep, deduplicate_order_lines
from tallymill.sales.report import build_daily_report
from tests.support import assert_rows, make_order_record


def make_item(sku, price="1"):
    return (sku, "1", price)


@pytest.fixture
def competing(records):
    return records(
        make_order_record(1, "time", make_item("later"), time="2025-03-02"),
        make_order_record(
            2,
            "time",
            make_item("earlier time"),
            make_item("second line"),
            time="2025-03-01",
            day=9,
        ),
        make_order_record(3, "file", make_item("later"), day=2),
        make_order_record(4, "file", make_item("earlier file")),
        make_order_record(5, "file", make_item("later in the file")),
        make_order_record(6, "text", make_item("unpadded"), time="2025-3-1"),
        make_order_record(7, "text", make_item("lesser as text"), time="2025-03-09"),
        make_order_record(8, "undated", make_item("no time"), time=None),
        make_order_record(9, "undated", make_item("dated")),
        make_order_record(10, "price", make_item("negative", "-1")),
        make_order_record(
            11, "price", make_item("negative", "-1"), make_item("unreadable", "-1,5")
        ),
        make_order_record(12, "status", make_item("padded"), status=" paid"),
        make_order_record(13, "status"),
        make_order_record(14, "status", make_item("upper case"), status="PAID"),
        make_order_record(15, None, make_item("first without id")),
        make_order_record(16, None, make_item("second without id")),
    )


DEDUP_RETAINED_LABELS = (
    *(
        "earlier time",
        "earlier file",
        "lesser as text",
        "dated",
        "unreadable",
        "upper case",
    ),
    "first without id",
)


def test_dedup_keeps_first_valid_line_of_earliest_record(competing):
    assert_rows(
        deduplicate_order_lines(competing).select("item_sku"),
        zip(DEDUP_RETAINED_LABELS),
    )


def test_whole_order_policy_keeps_all_valid_lines_of_earliest_record(competing):
    deduped_df = deduplicate_order_lines(competing, Keep.WHOLE_ORDER)
    assert_rows(
        deduped_df.select("item_sku"), zip([*DEDUP_RETAINED_LABELS, "second line"])
    )


@pytest.mark.parametrize(
    ("keep", "lines"), [(Keep.FIRST_LINE, 1), (Keep.WHOLE_ORDER, 5000)]
)
def test_dedup_handles_large_order_with_rejected_first_line(records, keep, lines):
    large_order_df = records(
        make_order_record(1, "A", make_item("negative", "-1"), *[make_item("s")] * 5000)
    )
    assert deduplicate_order_lines(large_order_df, keep).count() == lines


def test_duplicate_customer_row_doubles_sums_but_not_distinct_counts(
    records, customers, refunds
):
    report_df = build_daily_report(
        records(
            make_order_record(1, "A", ("s", "2", "10")),
            make_order_record(2, None, ("s", "1", "1")),
        ),
        customers(
            *[("C1", "Arles", "y")] * 2, ("C1", None, "1"), ("C1", "Brest", "no")
        ),
        refunds(
            ("A", "-1", "2025-04-09"),
            ("A", "-1", None),
            (None, "-50", None),
            ("Z", "-9", ""),
        ),
    )
    assert_rows(
        report_df,
        [
            ("2025-03-01", "Arles", "web", 1, 1, 6, 42, -4, 38),
            ("2025-03-01", None, "web", 1, 1, 3, 21, -2, 19),
        ],
    )


def test_no_fallback_to_duplicate_when_retained_line_is_filtered_out(
    records, customers, refunds
):
    orders_df = records(
        make_order_record(1, "A", make_item("s"), time="01/03/2025"),
        make_order_record(2, "A", make_item("s")),
        make_order_record(3, "B", make_item("s"), customer="unknown"),
        make_order_record(4, "B", make_item("s")),
    )
    assert_rows(
        build_daily_report(orders_df, customers(("C1", "Arles", "1")), refunds()), []
    )


def test_all_item_struct_fields_are_flattened(records):
    items_with_vat = transform("items", lambda item: item.withField("vat", lit("20")))
    lines_df = build_paid_line_table(
        records(make_order_record(1, "A", make_item("s"))).withColumn(
            "items", items_with_vat
        )
    )
    assert_rows(lines_df.select("item_sku", "item_vat"), [("s", "20")])


def test_missing_or_all_null_unit_price_raises(records):
    orders_df = records(make_order_record(1, "A", make_item("s", None)))
    items_without_price = transform("items", lambda item: item.dropFields("unit_price"))
    for invalid_df in (orders_df, orders_df.withColumn("items", items_without_price)):
        with pytest.raises(MissingFieldError, match="unit_price"):
            require_item_fields(invalid_df)


def test_resubmission_chain_spans_partitions_and_resets_after_max_gap(
    records, as_if_large
):
    times = ["10:00:00"] * 40 + ["10:10:00", "10:20:01", "10:20:02"]
    order_rows = [
        make_order_record(n, f"O{n:02}", make_item("s"), time=f"2025-03-01 {t}")
        for n, t in enumerate(times)
    ]
    assert_rows(
        find_resubmitted_orders(records(*order_rows)).drop("customer_id"),
        [
            *[(f"O{n:02}", f"O{n - 1:02}", "O00", 0) for n in range(1, 40)],
            ("O40", "O39", "O00", 600),
            ("O42", "O41", "O41", 1),
        ],
    )
