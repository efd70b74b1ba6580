"""Tests that order files load identically from disk and uploads. All test files are synthetic."""

import gzip
import json
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, substring_index

from tallymill import schemas
from tallymill.session import changed_settings
from tallymill.sources import json_arrays, order_files
from tallymill.sources.order_files import load_order_files, load_order_records
from tests.awkward_data import MALFORMED_BODIES
from tests.support import assert_rows, read_exported_text

ORDER_JSON = '{"order_id":"Y","items":[{"qty":1,"unit_price":1}]}'


@pytest.fixture(params=["uploads", "whole files", "files in parts"])
def load(request, spark, table, tmp_path, monkeypatch):
    """Provide a loader that returns the parsed records and the indices of malformed bodies."""
    if request.param == "files in parts":
        monkeypatch.setattr(json_arrays, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(json_arrays, "PART_BYTES", 3)

    def load_bodies(*bodies):
        malformed_dir = tmp_path / "broken"
        if request.param == "uploads":
            uploads = table(
                schemas.UPLOAD, *[(str(n), body) for n, body in enumerate(bodies)]
            )
            records = load_order_records(uploads, broken_dir=str(malformed_dir))
        else:
            for file_index, body in enumerate(bodies):
                (tmp_path / str(file_index)).write_bytes(body.encode())
            records = load_order_files(
                spark, f"{tmp_path}/[0-9]*", broken_dir=str(malformed_dir)
            )
        file_index = substring_index("file_name", "/", -1).cast("int")
        rejected = {
            int(name.split("/")[-1])
            for name in read_exported_text(malformed_dir).split()
        }
        return records.withColumn("file_name", file_index), rejected

    return load_bodies


def test_parses_very_large_and_deeply_nested_values(load):
    text = '"' + "x" * 21_000_000 + '"'
    number = "9" * 1_100
    nested = "[" * 1_100 + "]" * 1_100
    fields = [
        f'"channel": {text}',
        f'"channel": {number}',
        f'"unknown": {nested}, "channel": 1',
    ]
    records, rejected = load(*(f"[{{{field}}}]" for field in fields))
    assert rejected == set()
    assert_rows(records.select(F.length("channel")), [(21_000_000,), (1_100,), (1,)])


def test_numeric_literals_preserve_source_text(load):
    records, _ = load(
        '[{"order_id": 1.10, "channel": "\\"qty\\": 1.0"}, {"order_id":1.1, "channel":-0},\n'
        ' {"order\\u005fid" : 2E0, "items": [{"sku": 1e3, "unit_price": 999999999999.999999}]}]'
    )
    assert_rows(
        records.select("record_no", "order_id", "channel", "items"),
        [
            (1, "1.10", '"qty": 1.0', None),
            (2, "1.1", "-0", None),
            (3, "2E0", None, [("1e3", None, "999999999999.999999")]),
        ],
    )


def test_file_must_contain_exactly_one_well_formed_array(load):
    suffixes = ['],"x":[1', '],"closed":true} junk', ",[{}]]}"]
    suffixes += ["]", "}", " }", "\n]", "]\n", " []", '"', "\x00"]
    invalid_numbers = ["01", "1.", "1.5.2", "1e", "+1", "NaN"]
    malformed = [
        *MALFORMED_BODIES,
        *(f"[{ORDER_JSON}]{suffix}" for suffix in suffixes),
        *(f'[{{"order_id": {number}}}]' for number in invalid_numbers),
        *(
            "[",
            "[ \n",
            "]",
            "[]]",
            "[] x",
            ORDER_JSON,
            f"[{ORDER_JSON}",
            f"[{ORDER_JSON},",
            f"[{ORDER_JSON}, 1]",
        ),
        f'[{ORDER_JSON}, {{"items": 5}}, {ORDER_JSON}]',
        *(
            f"[{ORDER_JSON}{rest}]"
            for rest in (
                ", null",
                ",",
                f" {ORDER_JSON}",
                f"[{ORDER_JSON}",
                f",,{ORDER_JSON}",
            )
        ),
    ]
    records, rejected = load(*malformed, "[]", " [\n]\r\n", f"\t[{ORDER_JSON}] ")
    assert rejected == set(range(len(malformed)))
    assert records.count() == 1


def test_brackets_and_quotes_inside_strings_are_not_delimiters(spark, load):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices('[]"\\{} \xe9', k=rng.randrange(9))) for _ in range(600)
    ]
    orders = [{"order_id": text, "items": [{"sku": text}]} for text in texts]
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records, rejected = load(
            json.dumps(orders), json.dumps(orders, indent=1, ensure_ascii=False)
        )
    assert rejected == set()
    assert_rows(
        records.select("record_no", "order_id"), [*enumerate(texts, start=1)] * 2
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_handles_byte_order_marks_and_compression(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(json_arrays, "WHOLE_FILE_BYTES", whole_file_bytes)
    body = '[{"order_id": 1.50}]'
    for file_index, suffix in enumerate(["", "\n"]):
        (tmp_path / f"{file_index}.json").write_text(
            body + suffix, encoding="utf-8-sig"
        )
    (tmp_path / "2.json.gz").write_bytes(gzip.compress(body.encode()))
    assert_rows(
        load_order_files(spark, f"{tmp_path}/*").select("order_id"), [("1.50",)] * 3
    )


@pytest.fixture
def small_splits(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(json_arrays, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(json_arrays, "PART_BYTES", 500)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        yield


def test_record_can_span_multiple_splits(spark, tmp_path, small_splits):
    orders = [
        {"order_id": '}"{' * size, "items": [{"qty": 1}] * size}
        for size in (1, 3_000, 2)
    ]
    (tmp_path / "orders.json").write_text(json.dumps(orders))
    records = load_order_files(spark, f"{tmp_path}/*")
    sizes = records.select("record_no", F.length("order_id"), F.size("items"))
    assert_rows(sizes, [(1, 3, 1), (2, 9_000, 3_000), (3, 6, 2)])


def test_part_size_is_bounded_for_large_files_without_split_points(
    spark, tmp_path, small_splits
):
    orders = ",".join([ORDER_JSON] * 400)
    bodies = [
        f'["{orders}]',
        f"[{{{orders}]",
        f'{{"orders": [{orders}]}}\n',
        f"[{orders}]",
    ]
    for file_index, body in enumerate(bodies):
        (tmp_path / str(file_index)).write_text(body)
    with json_arrays.read_array_parts(spark, [str(tmp_path)]) as parts:
        max_lengths = parts.groupBy("file_name").agg(F.max(F.length("body"))).collect()
    assert [length < 600 for _, length in max_lengths] == [True] * len(bodies)


def test_large_file_is_split_without_materializing_its_contents(
    spark, tmp_path, small_splits
):
    rng = random.Random(7)
    body = json.dumps([{"order_id": rng.randbytes(20).hex()} for _ in range(20_000)])
    (tmp_path / "orders.json").write_text(body)
    scratch = tmp_path / "scratch"
    with (
        changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}),
        mock.patch("tallymill.storage.shared_folder", return_value=str(scratch)),
        json_arrays.read_array_parts(spark, [f"{tmp_path}/*.json"]) as parts,
    ):
        assert (
            parts.agg(F.sum(regexp_count("body", lit("order_id")))).first()[0] == 20_000
        )
        assert (
            0
            < sum(part.stat().st_size for part in scratch.rglob("part-*"))
            < len(body) / 10
        )


def test_record_can_span_multiple_arrow_batches_within_a_split(
    spark, tmp_path, small_splits
):
    orders = [
        {"order_id": f'{n}\\"}}', "items": [{"qty": 1}] * (n % 9)} for n in range(200)
    ]
    (tmp_path / "orders.json").write_text(json.dumps(orders))
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        records = load_order_files(spark, f"{tmp_path}/*")
    assert_rows(
        records.select("record_no", "order_id", F.size("items")),
        [(n + 1, order["order_id"], n % 9) for n, order in enumerate(orders)],
    )


def test_compressed_file_is_split_by_uncompressed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "WHOLE_FILE_BYTES", 10_000)
    monkeypatch.setattr(json_arrays, "PART_BYTES", 500)
    ids = [f"\xe9{{{i}" for i in range(2_000)]
    body = json.dumps(
        [{"order_id": order_id} for order_id in ids], ensure_ascii=False
    ).encode()
    assert (
        (tmp_path / "a b%.json.gz").write_bytes(gzip.compress(body))
        < 10_000
        < len(body)
    )
    (tmp_path / "small.json.gz").write_bytes(gzip.compress(f"[{ORDER_JSON}]".encode()))
    (tmp_path / "plain.json").write_bytes(body)
    with json_arrays.read_array_parts(spark, [str(tmp_path)]) as parts:
        assert parts.agg(F.max(F.length("body"))).first()[0] < 600
    records = load_order_files(spark, f"{tmp_path}/*").select("record_no", "order_id")
    assert_rows(records, [*enumerate(ids, start=1)] * 2 + [(1, "Y")])


def test_large_compressed_file_must_end_with_closing_bracket(
    spark, tmp_path, small_splits
):
    suffixes = ["]", "]\n", "]}", "]\n}", "]{", ""]
    for file_index, suffix in enumerate(suffixes):
        body = f"[{ORDER_JSON},{ORDER_JSON}{suffix}".encode("utf-8-sig")
        (tmp_path / f"{file_index}.gz").write_bytes(gzip.compress(body))
    records = load_order_files(
        spark, f"{tmp_path}/*.gz", broken_dir=str(tmp_path / "broken")
    )
    rejected = {
        name.split("/")[-1] for name in read_exported_text(tmp_path / "broken").split()
    }
    assert rejected == {"2.gz", "3.gz", "4.gz", "5.gz"}
    assert_rows(records.select("record_no"), [(1,), (2,)] * 2)


@pytest.mark.parametrize(
    "names, short",
    [
        ([], []),
        (["in/a"], [""]),
        (["\xe9/a/2", "\xe9/b/1", "\xe9/a"], ["a/2", "b/1", "a"]),
    ],
)
def test_stripping_common_prefix_keeps_file_names_distinct(table, names, short):
    records = table("file_name string", *zip(names))
    assert_rows(order_files.strip_common_file_prefix(records), list(zip(short)))
