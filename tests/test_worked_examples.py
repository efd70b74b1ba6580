"""Tests on small synthetic inputs with hand-computed results."""

import json
from datetime import date

import pytest

from tallymill import schemas
from tallymill.analytics.counter import revenue_by_city
from tallymill.analytics.words import preview_uppercase
from tallymill.audits.files import detect_type_drift
from tallymill.audits.json_schema import infer_order_schema
from tallymill.audits.orders import (
    classify_order_outcomes,
    reconcile_revenue,
    count_rows_by_stage,
)
from tallymill.errors import SettingsError
from tallymill.plans.sales import late_data_restatement, report_equivalence_check
from tallymill.sales.allocation import net_by_article
from tallymill.sales.customer_history import build_customer_history
from tallymill.sales.settings import SalesSettings
from tallymill.schemas import ITEM, ORDER
from tallymill.sources.records import from_records
from tests.awkward_data import write_tables
from tests.support import (
    assert_rows,
    read_exported_text,
    make_order_record,
    collect_rows,
)

# Three customers, two refunds and four orders over two days.
CUSTOMERS = "customer_id,city,is_active\nCUST1,Paris,true\nCUST2,Lyon,false\nCUST3,Marseille,1\n"
REFUNDS = "order_id,amount,created_at\nO1,-2.50,2025-03-03\nO3,error,2025-03-05\n"
ORDERS = [
    ("O1", "CUST1", "online", "2025-03-01 10:00:00", "paid"),
    ("O2", "CUST2", "store", "2025-03-01 12:00:00", "pending"),
    ("O3", "CUST3", "online", "2025-03-02 09:30:00", "paid"),
    ("O4", "CUST1", "store", "2025-03-02 11:00:00", "paid"),
]
ITEMS = {
    "O1": [("SKU1", 2, 10.0), ("SKU_NEG", 1, -5.0)],
    "O2": [("SKU3", 1, 15.0)],
    "O3": [("SKU4", 3, "20.0"), ("SKU5", 1, "error")],
    "O4": [("SKU6", 1, 30.0)],
}


def as_object(header):
    items = [dict(zip(ITEM.names, item)) for item in ITEMS[header[0]]]
    return dict(zip(ORDER.names, [*header, items]))


def write_input_files(input_dir):
    input_dir.mkdir(parents=True, exist_ok=True)
    (input_dir / "customers.csv").write_text(CUSTOMERS)
    (input_dir / "refunds.csv").write_text(REFUNDS)
    for day in ("2025-03-01", "2025-03-02"):
        orders = [as_object(order) for order in ORDERS if order[3].startswith(day)]
        (input_dir / f"orders_{day}.json").write_text(json.dumps(orders, indent=2))


def write_input_tables(input_dir, customers=CUSTOMERS):
    def parse_csv_rows(text):
        header, *lines = (line.split(",") for line in text.splitlines())
        return [
            {name: value or None for name, value in zip(header, line)} for line in lines
        ]

    orders = json.loads(
        json.dumps(list(map(as_object, ORDERS))), parse_int=str, parse_float=str
    )
    records = [
        {"record_id": n, "file_date": date(2025, 3, 2), **o}
        for n, o in enumerate(orders)
    ]
    tables = {
        "customer_records": parse_csv_rows(customers),
        "refund_records": parse_csv_rows(REFUNDS),
    }
    return write_tables(input_dir, {"order_records": records, **tables})


@pytest.fixture
def feed(records, customers):
    """Return order and customer DataFrames covering every reported or excluded outcome."""
    return records(
        make_order_record(
            1, "whole", ("a", "1", "-1"), ("a", "2", "10"), ("b", "1", "4")
        ),
        make_order_record(2, "whole", ("a", "1", "100"), day=2),
        make_order_record(3, "twice listed", ("a", "1", "7"), customer="C2"),
        make_order_record(4, "open", ("a", "1", "50"), status="open"),
        make_order_record(5, "bare"),
        make_order_record(6, "negative", ("a", "3", "-2")),
        make_order_record(7, "stranger", ("a", "1", "8"), customer="C9"),
        make_order_record(8, "dormant", ("a", "1", "9"), customer="C3"),
        make_order_record(9, "timeless", ("a", "1", "3"), time="soon"),
    ), customers(
        ("C1", "Arles", "1"), ("C2", "Dax", "1"), ("C2", "Gap", "y"), ("C3", "Pau", "0")
    )


def test_revenue_by_city(spark):
    sales = [("Paris", 10, 100.0), ("Lyon", 5, 100.0), ("Paris", 8, 80.0)]
    totals_df = revenue_by_city(
        from_records(spark, sales, ["city", "quantity", "unit_price"])
    )
    assert collect_rows(totals_df) == [("Paris", 1640.0), ("Lyon", 500.0)]


def test_legacy_settings_file_uses_legacy_defaults():
    settings = SalesSettings.parse("csv_sep: ','")
    paths = (settings.input_dir, settings.output_dir, settings.table_target)
    assert paths == ("./data/march-input", "./data/out", "./data/sales_db.db")


@pytest.mark.parametrize(
    ("flag", "issues"),
    [("1", {}), ("", {"only_old": 1, "row_count": 1})],
    ids=["agree", "differ"],
)
def test_equivalence_check_passes_only_when_reports_match(
    spark, tmp_path, flag, issues
):
    input_dir = write_input_tables(
        tmp_path, CUSTOMERS.replace("Marseille,1", f"Marseille,{flag}")
    )
    report_equivalence_check(spark, input_dir, f"{tmp_path}/out")
    verdict = json.loads(read_exported_text(tmp_path / "out" / "verdict"))
    assert (verdict["passed"], verdict["issues"]) == (not issues, issues)


def test_restatement_rejects_output_dir_with_existing_report(spark, tmp_path):
    input_dir = write_input_tables(tmp_path)
    output_dir = f"{tmp_path}/out"
    changes_df = late_data_restatement(spark, input_dir, date(2025, 3, 2), output_dir)
    assert_rows(changes_df, [("2025-03-01", "Paris", "online", "updated", 20.0, 17.5)])
    with pytest.raises(SettingsError, match="already holds a report"):
        late_data_restatement(spark, input_dir, date(2025, 3, 2), output_dir)


def test_stage_counts(feed):
    assert [
        count for *_, count in sorted(collect_rows(count_rows_by_stage(*feed)))
    ] == [9, 8, 9, 2, 7, 5, 4, 3]


def test_order_outcomes(feed):
    assert_rows(
        classify_order_outcomes(*feed),
        [
            ("whole", "reported", 1),
            ("twice listed", "reported", 3),
            ("open", "not_paid", None),
            ("bare", "no_lines", None),
            ("negative", "all_rejected", None),
            ("stranger", "unknown_customer", 7),
            ("dormant", "inactive_customer", 8),
            ("timeless", "bad_time", 9),
        ],
    )


def test_revenue_reconciliation(feed):
    assert_rows(
        reconcile_revenue(*feed),
        [
            ("not_paid", 1, 50.0),
            ("rejected", 2, -7.0),
            ("other_copy", 1, 100.0),
            ("other_line", 1, 4.0),
            ("no_active_customer", 2, 17.0),
            ("bad_time", 1, 3.0),
            ("reported", 2, 27.0),
            ("repeated_customer", 1, 7.0),
        ],
    )


def test_type_drift(table):
    bodies = ["id,n\n1,2.5\n2,3", "id,n\n3,.5", "n,id\n,K4\n,5", "id\nTRUE"]
    uploads_df = table(schemas.UPLOAD, *zip("abcd", bodies))
    assert_rows(
        detect_type_drift(uploads_df).select(
            "file_name", "column_name", "filled", "inferred_type", "drifts"
        ),
        [
            ("a", "id", 2, "integer", False),
            ("a", "n", 2, "decimal", False),
            ("b", "id", 1, "integer", False),
            ("b", "n", 1, "decimal", False),
            ("c", "n", 0, "empty", False),
            ("c", "id", 2, "string", True),
            ("d", "id", 1, "boolean", True),
        ],
    )


def test_sorted_preview_reports_total_line_count(spark):
    lines_df = spark.range(1_000, numPartitions=4).selectExpr(
        "id AS line_id", "'ß' AS value"
    )
    assert_rows(
        preview_uppercase(lines_df, first=2), [(0, "SS", 1_000), (1, "SS", 1_000)]
    )


def test_inferred_order_schema(table):
    uploads_df = table(
        schemas.UPLOAD,
        (
            "a",
            '[{"id": "x\\":", "id": 1e999, "items": [{"qty": "1", "on": {"deep": 1}}, null]}]',
        ),
        (
            "b",
            '[{"\\u0069d": null, "items": [{"qty": 2}], "items": [{"qty": -3, "v 20": [""]}]}]',
        ),
        ("c", '[{"id": 7, "Id": false, "items": null}]'),
        ("cut", '[{"lost": 1}'),
    )
    assert_rows(
        infer_order_schema(uploads_df),
        [
            ("order", "id", "number", 2, 2, "a", "number"),
            ("order", "id", "null", 1, 1, "b", "number"),
            ("order", "Id", "boolean", 1, 1, "c", "boolean"),
            ("order", "items", "array", 2, 2, "a", "array"),
            ("order", "items", "null", 1, 1, "c", "array"),
            ("item", "qty", "string", 1, 1, "a", "string"),
            ("item", "qty", "number", 1, 1, "b", "string"),
            ("item", "on", "object", 1, 1, "a", "object"),
            ("item", "v 20", "array", 1, 1, "b", "array"),
        ],
    )


def test_customer_history(table, as_if_large):
    bodies = ["A,Dax,0\nA,Pau,1\nB,,no", "A,Pau,YES\n,Gap,1", "B,,0", "A,,1", "A,Pau,1"]
    files = [
        (str(n), f"customer_id,city,is_active\n{body}") for n, body in enumerate(bodies)
    ]
    assert_rows(
        build_customer_history(
            table(schemas.UPLOAD, *files, ("9", "customer_id,city\nA,Sens"))
        ),
        [
            ("A", 1, "Pau", True, "0", "3", 2),
            ("A", 2, None, True, "3", "4", 1),
            ("A", 3, "Pau", True, "4", None, 1),
            ("B", 1, None, False, "0", None, 2),
        ],
    )


def test_refunds_are_allocated_pro_rata_by_line_value(records, refunds):
    orders_df = records(
        make_order_record(
            1,
            "thirds",
            ("a", "1", "1"),
            ("b", "1", "2"),
            ("a", "-1", "5"),
            ("c", "1", "-9"),
        ),
        make_order_record(
            2, "free", ("d", "1", "-1"), (None, "1", "0"), ("d", "-2", "1")
        ),
        make_order_record(3, "halves", ("e", "1", "1"), ("f", "1", "1")),
        make_order_record(
            4, "vast", ("g", "999999999999", "999999999999"), ("h", "1", "0")
        ),
    )
    refund_amounts = {
        "thirds": "-1",
        "free": "-4",
        "halves": "-0.000001",
        "vast": "-1e11",
        "other": "-8",
    }
    assert_rows(
        net_by_article(
            orders_df, refunds(*[(*refund, None) for refund in refund_amounts.items()])
        ),
        [
            ("a", -4.0, -0.333333, -4.333333),
            ("b", 2.0, -0.666667, 1.333333),
            (None, 0.0, -4.0, -4.0),
            ("d", -2.0, 0.0, -2.0),
            ("e", 1.0, -0.000001, 0.999999),
            ("f", 1.0, -0.000001, 0.999999),
            ("g", 1e24, -1e11, 1e24),
            ("h", 0.0, 0.0, 0.0),
        ],
    )
