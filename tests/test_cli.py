"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tallymill.cli import EXIT_BAD_INPUT, EXIT_TABLES_DIFFER, main
from tallymill.streaming.totals import WordCountStream
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def text_dir(tmp_path):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    (input_dir / "lines.txt").write_text("b a, A\n")
    return str(input_dir)


def test_lists_plans_with_descriptions(capsys):
    assert main(["plans"]) == 0
    assert (
        "revenue_by_city                 Total counter revenue"
        in capsys.readouterr().out
    )


def test_plan_takes_typed_arguments_and_saves_its_result(spark, empty_dir, tmp_path):
    date_args = ["--set", "first_day=2025-01-30", "--set", "last_day=2025-02-01"]
    output_dir = str(tmp_path / "days")
    assert (
        main(
            ["plan", "missing_order_days", empty_dir, *date_args, "--save", output_dir]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).filter("missing").count() == 3


def test_plan_reports_missing_table_and_unknown_argument(empty_dir, tmp_path, capsys):
    assert main(["plan", "revenue_by_city", str(tmp_path)]) == EXIT_BAD_INPUT
    assert "counter_sales.parquet" in capsys.readouterr().err
    assert (
        main(["plan", "large_counter_sales", empty_dir, "--set", "abov=3"])
        == EXIT_BAD_INPUT
    )
    assert "abov" in capsys.readouterr().err


def test_sales_job_reports_bad_input(tmp_path, capsys):
    settings = [f"input_dir={tmp_path}", "csv_sep=|", "csv_float_format=%.3f"]
    assert (
        main(["sales", *(f"--set={setting}" for setting in settings)]) == EXIT_BAD_INPUT
    )
    assert "customers.csv" in capsys.readouterr().err


def test_compare_exit_code_indicates_whether_tables_differ(mixed_dir):
    sales_path = f"{mixed_dir}/counter_sales.parquet"
    copy_path = f"{mixed_dir}/counter_sales_copy.parquet"
    assert main(["compare", sales_path, sales_path, "--key", "id"]) == 0
    assert main(["compare", sales_path, copy_path, "--key", "id"]) == EXIT_TABLES_DIFFER


@pytest.mark.parametrize(
    ("kind", "commonest"), [("ascii", "|a   |2"), ("raw", "|A   |1")]
)
def test_words_prints_most_frequent_word(text_dir, capsys, kind, commonest):
    assert main(["words", text_dir, "--kind", kind, "--top", "1"]) == 0
    assert commonest in capsys.readouterr().out


def test_stream_processes_available_input_and_stops(spark, text_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    assert main(["stream", "word-counts", job_dir]) == EXIT_BAD_INPUT
    assert main(["stream", "word-counts", job_dir, "--lines", text_dir]) == 0
    assert_rows(WordCountStream(spark, job_dir).read(), [("a", 2), ("b", 1)])
