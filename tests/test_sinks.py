"""Tests for file exports, batch logs and keyed tables."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from tallymill.sinks.batches import BatchLog
from tallymill.sinks.csv_export import (
    CsvFormat,
    export_csv,
    read_export,
    read_export_lines,
)
from tallymill.sinks.keyed_tables import KeyedTable
from tallymill.sinks.text_export import export_lines
from tallymill.sources.text_files import read_lines
from tests.support import assert_rows, read_exported_text


def test_csv_is_sorted_and_quoted_only_where_needed(table, tmp_path):
    rows = [("b;c", 1, 2.5), (" a, ", 2, None), ('say "x"', 3, -0.001), (None, 4, 1e7)]
    export_csv(
        table("name string, n int, eur double", *rows), str(tmp_path), order=["name"]
    )
    assert read_exported_text(tmp_path) == (
        'name;n;eur\r\n;4;10000000.00\r\n a, ;2;\r\n"b;c";1;2.50\r\n"say ""x""";3;0.00\r\n'
    )


def test_csv_format_is_configurable(spark, table, tmp_path):
    latin1_format = CsvFormat(separator="|", encoding="iso-8859-1", money_places=1)
    export_csv(
        table("city string, eur double", ("S\xe8te; 2", 1.25)),
        str(tmp_path),
        latin1_format,
    )
    assert read_exported_text(tmp_path, "latin-1") == "city|eur\r\nS\xe8te; 2|1.3\r\n"
    assert (
        read_export_lines(spark, [str(tmp_path)], latin1_format).first().line
        == "S\xe8te; 2|1.3"
    )


def test_csv_round_trip_preserves_embedded_line_breaks(spark, table, tmp_path):
    values = ["a\nb", "c\r\nd", "e\rf"]
    export_csv(table("text string", *values), str(tmp_path))
    assert_rows(read_export(spark, str(tmp_path), ["text"]).select("text"), zip(values))
    lines_df = read_export_lines(spark, [str(tmp_path)]).select("line")
    assert_rows(lines_df, [(f'"{value}"',) for value in values])


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "cp1252"])
def test_csv_round_trips_through_stdlib_and_export_readers(
    spark, table, tmp_path, encoding
):
    values = ["a\nb", "c\r\nd", "e\rf", "\n", "end\r", '"', "\\", "\x00", " ", "", "€;"]
    csv_format = CsvFormat(encoding=encoding)
    rows = [[f"{n:02}", v, v] for n, v in enumerate(values)]
    export_csv(
        table("n string, a string, b string", *rows), str(tmp_path), csv_format, ["n"]
    )
    csv_buffer = io.StringIO(read_exported_text(tmp_path, encoding), newline="")
    assert list(csv.reader(csv_buffer, delimiter=";")) == [["n", "a", "b"], *rows]
    assert_rows(
        read_export(spark, str(tmp_path), "nab", csv_format).drop("file").fillna(""),
        rows,
    )


def test_text_round_trip_preserves_leading_bom_character(spark, table, tmp_path):
    lines_df = table("value string", *["\ufeffword"] * 5).coalesce(2)
    export_lines(lines_df, str(tmp_path / "lines"))
    assert_rows(read_lines(spark, str(tmp_path / "lines")), lines_df.collect())


def test_export_line_numbers_are_contiguous_across_part_files(
    spark, tmp_path, as_if_large
):
    export_csv(spark.range(1, 101), str(tmp_path / "numbers"), order=["id"])
    assert len(list(tmp_path.glob("numbers/part-*"))) > 1
    lines_df = read_export_lines(spark, [str(tmp_path)])
    assert_rows(lines_df, [("numbers", n, str(n)) for n in range(1, 101)])


def test_text_export_writes_success_marker_and_never_overwrites(spark, table, tmp_path):
    output_dir = tmp_path / "lines"
    export_lines(table("value string", " a\t", "", "b\r\nc"), str(output_dir))
    assert (output_dir / "_SUCCESS").exists()
    with pytest.raises(AnalysisException, match="already exists"):
        export_lines(table("value string", "other"), str(output_dir))
    assert_rows(read_lines(spark, str(output_dir)), [(" a\t",), ("",), ("b",), ("c",)])


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(
    spark, table, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "n int")
    for value, batch_id in [(1, 0), (99, 0), (2, 1)]:
        log.append(table("n int", value), batch_id)
    Path(log.folder(1), "_SUCCESS").unlink()
    assert_rows(log.read(), [(1,)])
    log.append(table("n int", 3), 1)
    assert_rows(log.read(), [(1,), (3,)])


def test_keyed_table_replaces_all_rows_of_a_key_before_and_after_compaction(
    spark, table, tmp_path
):
    schema = "key string, n int"
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], compact_every=3, buckets=1
    )
    batches = [
        [("a", 1), ("a", 1), (None, 2), ("b", 3)],
        [("a", 4)],
        [(None, 5), (None, 6)],
    ]
    expected = []
    for batch_id, rows in enumerate([*batches, [("c", 7), ("a", 8)]]):
        keyed_table.merge(table(schema, *rows), batch_id)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(keyed_table.read(), expected)
    assert_rows(
        keyed_table.lookup(table("key string", None, "a", "z")),
        [(None, 5), (None, 6), ("a", 8)],
    )
    assert [
        Path(folder).parent.name[-1] for folder in keyed_table.superseded_folders()
    ] == ["0", "1"]


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, table, tmp_path):
    schema = "key bigint, n bigint"
    initial_table = KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=12)
    initial_table.merge(spark.range(500).selectExpr("id AS key", "1 AS n"), 0)
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    for batch_id in (1, 2, 3):
        keyed_table.add(
            table("key int, n bigint", (7, 10)), batch_id, while_counted="n"
        )

    (snapshot_dir,) = tmp_path.glob("snapshots/*/key_bucket=*")
    matched_df = keyed_table.lookup(table("key int", 7))
    assert len(list(tmp_path.glob("changes/*0/key_bucket=*"))) == 12
    assert [Path(file).parent.name for file in matched_df.inputFiles()] == [
        snapshot_dir.name
    ] * 2
    assert_rows(matched_df, [(7, 31)])
    assert_rows(
        keyed_table.read(), [(key, 31 if key == 7 else 1) for key in range(500)]
    )


def test_composite_keys_with_nulls_or_commas_do_not_collide(
    spark, table, tmp_path, as_if_large
):
    schema = "a string, b string, n int"
    keys = [(None, "x"), ("x", None), ("", "x"), (",", "x")]
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["a", "b"], buckets=1)
    keyed_table.merge(table(schema, *[(*key, 0) for key in keys]), 0)
    keyed_table.merge(table(schema, (None, "x", 1)), 1)
    assert_rows(keyed_table.read(), [(*key, int(key == keys[0])) for key in keys])


def test_keyed_table_rejects_out_of_order_batch(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "key string", ["key"])
    keyed_table.merge(table("key string", "a"), 5)
    with pytest.raises(ValueError, match="too late"):
        keyed_table.merge(table("key string", "b"), 4)


def test_keyed_table_add_logs_only_changed_rows(spark, table, tmp_path):
    schema = "key string, n bigint, total bigint"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    keyed_table.add(
        table(schema, ("gone", 1, 5), (None, 1, 2), ("still", 1, 1)),
        0,
        while_counted="n",
    )
    deltas = [
        ("gone", -1, -5),
        (None, 1, 3),
        ("new", 1, 7),
        ("still", 1, 4),
        ("still", -1, -4),
    ]
    for _ in range(2):
        keyed_table.add(table(schema, *deltas), 1, while_counted="n")
    assert_rows(keyed_table.read(), [(None, 2, 5), ("new", 1, 7), ("still", 1, 1)])
    assert_rows(
        keyed_table.changes(1),
        [("gone", 1, 5, -1), (None, 1, 2, -1), (None, 2, 5, 1), ("new", 1, 7, 1)],
    )
