"""Tests for the source readers. The malformed files are synthetic."""

import pytest

from tallymill import schemas
from tallymill.audits.files import validate_order_files
from tallymill.errors import MalformedFileError, MissingFieldError, MissingInputError
from tallymill.plans.files import customer_csv_load, order_json_load
from tallymill.sources.csv_files import parse_csv_uploads, read_csv, read_csv_inferred
from tallymill.sources.order_files import (
    get_malformed_files,
    load_order_records,
    unpack_order_files,
)
from tallymill.sources.records import from_records
from tallymill.sources.text_files import read_lines
from tests.awkward_data import MALFORMED_BODIES
from tests.support import assert_rows, read_exported_text


@pytest.fixture
def uploads(table):
    return lambda **bodies: table(schemas.UPLOAD, *bodies.items())


def test_from_records_accepts_mappings_tuples_and_scalars(spark):
    df = from_records(spark, [{"id": 1, "name": "a"}, {"name": "b", "age": 2.5}])
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("age", "double")]
    assert_rows(df, [(1, "a", None), (None, "b", 2.5)])
    assert_rows(
        from_records(spark, [(1, "a")], ["id", "name"]).select("name"), [("a",)]
    )
    assert_rows(from_records(spark, range(2)).select("value"), [(0,), (1,)])
    with pytest.raises(ValueError, match="need column names"):
        from_records(spark, [(1, "a")])


def test_order_file_must_be_a_single_json_array_of_orders(table):
    invalid_json = [
        "[{},]",
        '[{"qty": NaN}]',
        '[{"a": 01}]',
        "[{}]]}",
        '[{"order_id": "A"}, {"ord',
    ]
    bodies = [*MALFORMED_BODIES, *invalid_json]
    uploads_df = table(
        schemas.UPLOAD, *[(body, body) for body in [*bodies, "[]", " [{}]\n"]]
    )
    assert_rows(
        get_malformed_files(unpack_order_files(uploads_df)),
        [(body,) for body in bodies],
    )


def test_lenient_load_quarantines_malformed_files(uploads, tmp_path):
    uploads_df = uploads(
        a='[{"order_id": "A"}, {"order_id": 7, "more": 1}]', b='[{"order_id": "B"},'
    )
    orders_df = load_order_records(uploads_df, broken_dir=str(tmp_path / "broken"))
    positions_df = orders_df.select("file_name", "record_no", "order_id")
    assert_rows(positions_df, [("a", 1, "A"), ("a", 2, "7")])
    assert read_exported_text(tmp_path / "broken") == "b\n"


def test_strict_load_error_names_malformed_file(uploads):
    with pytest.raises(MalformedFileError, match="second"):
        load_order_records(uploads(first="[]", second="["))


@pytest.mark.parametrize("load", [order_json_load, customer_csv_load])
def test_load_raises_without_input_files(spark, empty_dir, load):
    with pytest.raises(MissingInputError):
        load(spark, empty_dir)


def test_strict_validation_error_names_file_and_missing_field(uploads):
    uploads_df = uploads(empty="[]", priceless='[{"items": [{"qty": 1, "price": 2}]}]')
    with pytest.raises(MissingFieldError, match="priceless has no unit_price"):
        validate_order_files(uploads_df, strict=True)


def test_csv_uploads_are_parsed_with_per_file_headers(uploads):
    uploads_df = uploads(
        one='b,a,a\r\n\r\n"x,""y""", 1 ,2\r\n""\r\n"open, end\n1,2,3,4',
        two='"a"\n007\n',
        none="",
    )
    assert_rows(
        parse_csv_uploads(uploads_df, ["a", "b"]),
        [
            ("one", 1, " 1 ", 'x,"y"', True),
            ("one", 2, None, None, True),
            ("one", 3, None, "open, end", True),
            ("one", 4, "2", "1", True),
            ("two", 1, "007", None, False),
        ],
    )


def test_csv_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        'is_active,branch,customer_id,city\n1,x,007,"Gap ""upper"", 2"\n,,8, a \n'
    )
    assert_rows(
        read_csv(spark, str(path), schemas.CUSTOMER),
        [("007", 'Gap "upper", 2', "1"), ("8", " a ", None)],
    )
    with pytest.raises(MissingFieldError, match="order_id, amount"):
        read_csv(spark, str(path), schemas.REFUND)


def test_csv_types_are_inferred_from_all_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,price,code\n1,2,3\n")
    (tmp_path / "2.csv").write_text("id,price,code\n2,2.5,x\n")
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("price", "double"), ("code", "string")]


@pytest.mark.parametrize("read", [read_csv_inferred, read_lines])
def test_missing_file_raises(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="absent"):
        read(spark, str(tmp_path / "absent"))
