"""Small, seeded test tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately malformed files and values.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.sources.tables import DECLARED_SCHEMAS

NAN = float("nan")

CITIES = (
    *("Arles", "Brest", "arles", " Arles\xa0", "S\xe8te", "S\u00e8te", "", " ", None),
    *(
        "Dax; north",
        'Gap "upper"',
        "Pau, centre",
        "back\\slash",
        "\U0001f3f0",
        "\ufffd",
        "x" * 300,
    ),
)
FLAGS = (
    "true",
    "1",
    "Y",
    " TRUE ",
    "t ",
    "yes\t",
    "no",
    "2",
    "1.0",
    "",
    "\x1ftrue",
    None,
)
CHANNELS = ("web", "web", "web", "shop", "shop", "WEB", "web ", "", None)
STATUSES = ("paid",) * 12 + (
    "PAID",
    "Paid",
    " paid",
    "paid\n",
    "OK",
    "p",
    "open",
    "",
    None,
)
EDGE_CASE_NUMBERS = (
    *("0", "-0.00", "+4", "5.", ".5", "-.5", "1.2e+01", "1E-2", " 7 ", "\xa08 ", "2.5"),
    *(
        "-0.0000004",
        "-0.0000005",
        "0.125",
        "900",
        "1e12",
        "1,5",
        "NaN",
        "inf",
        "\u0663",
        "- 1",
    ),
    *("n/a", "", " ", None),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        "2025-3-2",
        "2025-3-2 7:5:9",
        "2025-02-28 23:59:59",
        "2025-04-01",
        "2024-12-31 08:00:00",
    ),
    *(
        "2025-02-30",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00",
        " 2025-03-01",
        "2025-03-01\n",
    ),
    *("2025-03-01 25:00:00", "", None),
)
LINES = (
    *(
        "L'\xe9t\xe9, l'\xc9T\xc9!",
        "",
        "  two  spaces ",
        "tab\tand\xa0no-break",
        "Stra\xdfe",
    ),
    *(
        "unit\x1fseparator",
        "snake_case 42 Kelvin",
        "\U0001f600" * 7,
        "one\ntwo\r\nthree",
    ),
    *("\u00e9t\u00e9 \u0130stanbul", "\u039f\u0394\u039f\u03a3", "the The THE the."),
)
MALFORMED_BODIES = (
    *(
        "",
        " \n",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
    ),
    *(
        '[{"items": {}}]',
        '[{"items": [1]}]',
        '[{"items": ""}]',
        "[{'order_id': 'A'}]",
        "<html>",
    ),
)

COUNTER_SCHEMAS = {
    "counter_sales": {
        "id": pa.int64(),
        "city": pa.string(),
        "product": pa.string(),
        "quantity": pa.int64(),
        "unit_price": pa.float64(),
    },
    "counter_sales_copy": {
        "id": pa.int64(),
        "product": pa.string(),
        "city": pa.string(),
        "quantity": pa.float64(),
        "unit_price": pa.float64(),
        "load_batch": pa.string(),
    },
}
SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()},
    **{name: pa.schema(fields) for name, fields in COUNTER_SCHEMAS.items()},
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in `SCHEMAS` as Parquet, leaving it empty if no rows are provided."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    dice = random.Random(seed)
    orders = _orders(dice, 900)
    sales = [_random_counter_sale(dice, index) for index in range(200)]
    return {
        "order_records": [
            {"record_id": index * 7, "file_date": _random_file_date(dice), **order}
            for index, order in enumerate(orders)
        ],
        "customer_records": [_random_customer(dice) for _ in range(70)],
        "refund_records": dice.choices(
            [_random_refund(dice) for _ in range(250)], k=400
        ),
        "order_files": _random_order_files(dice),
        "csv_files": [_random_csv_file(dice, index) for index in range(60)],
        "counter_sales": sales,
        "counter_sales_copy": [
            _perturb_sale(dice, sale) for sale in dice.choices(sales, k=200)
        ],
        "text_lines": [
            {"line_id": -1 - n, "value": dice.choice(LINES)} for n in range(80)
        ],
        "documents": [
            {"doc_id": -1 - n, "text": text} for n, text in enumerate([*LINES, None])
        ],
    }


def _maybe_edge_case(
    dice: random.Random, default, edge_cases, probability: float = 0.25
):
    return dice.choice(edge_cases) if dice.random() < probability else default


def _random_file_date(dice: random.Random) -> date:
    return _maybe_edge_case(
        dice, date(2025, 3, dice.randrange(1, 32, 2)), [date(2025, 4, 2)], 0.02
    )


def _random_timestamp(dice: random.Random) -> str | None:
    day = dice.choice((1, 2, 9, 17, 21, 22, 28))
    minute = dice.randrange(0, 60, 5)
    return _maybe_edge_case(
        dice,
        f"2025-03-{day:02d} 10:{minute:02d}:0{dice.randrange(2)}",
        EDGE_CASE_TIMESTAMPS,
    )


def _random_order_id(dice: random.Random) -> str | None:
    return _maybe_edge_case(
        dice, f"O{dice.randrange(500)}", ["RETRY"] * 6 + ["", None], 0.2
    )


def _random_customer_id(dice: random.Random) -> str | None:
    return _maybe_edge_case(
        dice, f"0{dice.randrange(40)}", ["WALK-IN"] * 4 + [" 01", "", None]
    )


def _random_item(dice: random.Random) -> dict | None:
    item = {
        "sku": _maybe_edge_case(
            dice, f"S{int(dice.expovariate(0.3))}", ["", None], 0.05
        ),
        "qty": _maybe_edge_case(dice, str(dice.randint(-1, 6)), EDGE_CASE_NUMBERS),
        "unit_price": _maybe_edge_case(
            dice, f"{dice.uniform(-8, 40):.2f}", EDGE_CASE_NUMBERS
        ),
    }
    return _maybe_edge_case(dice, item, [None], 0.04)


def _orders(dice: random.Random, count: int) -> list[dict]:
    common_items = [{"sku": "S1", "qty": "1", "unit_price": "3.00"}]
    base_orders = [
        {
            "order_id": _random_order_id(dice),
            "customer_id": _random_customer_id(dice),
            "channel": dice.choice(CHANNELS),
            "created_at": _random_timestamp(dice),
            "payment_status": dice.choice(STATUSES),
            "items": _maybe_edge_case(
                dice,
                [_random_item(dice) for _ in range(dice.randrange(7))],
                [common_items] * 8 + [None],
                0.4,
            ),
        }
        for _ in range(count)
    ]
    return base_orders + dice.sample(base_orders, count // 5)


def _random_customer(dice: random.Random) -> dict:
    return {
        "customer_id": _random_customer_id(dice),
        "city": dice.choice(CITIES),
        "is_active": dice.choice(FLAGS),
    }


def _random_refund(dice: random.Random) -> dict:
    return {
        "order_id": _random_order_id(dice),
        "amount": _maybe_edge_case(
            dice, f"{dice.uniform(-60, 5):.2f}", [*EDGE_CASE_NUMBERS, "-3", "-3"]
        ),
        "created_at": _random_timestamp(dice),
    }


def _random_order_files(dice: random.Random) -> list[dict]:
    well_formed = [
        json.dumps(_orders(dice, n % 9), indent=dice.choice((None, 2)))
        for n in range(40)
    ]
    sparse = [
        '[{"payment_status": "paid", "order_id": 7, "items": [{"qty": 2, "unit_price": 1.5e1}]}]',
        '[{"note": {"a": [1]}, "items": [{"Qty": 1, "unit_price": true}, null]}, {}]',
        '[{"items": [{"qty": "many", "unit_price": null}]}]',
    ]
    truncated = [body[:-2] for body in well_formed[1:4]]
    bodies = [*well_formed, *sparse, *truncated, *MALFORMED_BODIES]
    return [
        {"file_name": f"orders_{n:03d}.json", "body": body}
        for n, body in enumerate(bodies)
    ]


def _random_csv_file(dice: random.Random, index: int) -> dict:
    dataset, make_row = dice.choice(
        (("customers", _random_customer), ("refunds", _random_refund))
    )
    header = list(make_row(dice))
    dice.shuffle(header)
    header = _maybe_edge_case(
        dice, header, [header[:2], [*header, "branch"], [*header, header[0]]]
    )
    rows = [[make_row(dice).get(column) for column in header] for _ in range(index % 5)]
    ragged_rows = [
        _maybe_edge_case(dice, row, [row[:-1], [*row, "surplus"], []]) for row in rows
    ]
    lines = [
        ",".join(_format_csv_field(dice, value) for value in row)
        for row in [header, *ragged_rows]
    ]
    suffix = dice.choice(("", "\n", '\n"never, closed\n'))
    body = _maybe_edge_case(
        dice, dice.choice(("\n", "\r\n")).join(lines) + suffix, ["", "\n\n"], 0.05
    )
    return {"file_name": f"{dataset}_{index:03d}.csv", "body": body}


def _format_csv_field(dice: random.Random, value: str | None) -> str:
    text = (value or "").replace("\n", "")
    needs_quotes = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or dice.random() < 0.2
        else text
    )


def _random_counter_sale(dice: random.Random, index: int) -> dict:
    return {
        "id": -1 - index,
        "city": dice.choice(CITIES),
        "product": dice.choice(("A", "B ", "two\nlines", "#1", None)),
        "quantity": _maybe_edge_case(dice, dice.randint(-2, 9), [None], 0.1),
        "unit_price": _maybe_edge_case(
            dice, dice.randint(-4, 9) / 4, [None, -0.0, NAN], 0.05
        ),
    }


def _perturb_sale(dice: random.Random, sale: dict) -> dict:
    price = sale["unit_price"] or 0.0
    overrides = [
        {"id": None},
        {"id": sale["id"] - 1000},
        {"city": dice.choice(CITIES), "quantity": None},
        {"unit_price": price * (1 + 1e-8)},
        {"unit_price": price + 0.5},
        {"unit_price": NAN},
    ]
    return {**sale, "load_batch": "b1", **_maybe_edge_case(dice, {}, overrides, 0.4)}
