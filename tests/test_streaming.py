"""Check that each streaming job processes two batches exactly once across a simulated crash.

The orders and the malformed file are synthetic.
"""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tallymill.errors import CheckpointMismatchError
from tallymill.plans.sales_sql import DAILY_CITY_SALES, REJECTED_LINES
from tallymill.sales.inputs import SalesInputs
from tallymill.streaming.ingest import OrderIngest
from tallymill.streaming.report import DailyReportStream
from tallymill.streaming.returns import RefundMatchStream
from tallymill.streaming.runner import (
    StreamOptions,
    read_text_stream,
    read_parquet_stream,
    read_upload_stream,
)
from tallymill.streaming.totals import (
    EarliestRecordStream,
    HourlySalesStream,
    RefundTotalsStream,
    WordCountStream,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    make_order_record,
)

OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def crash(tmp_path):
    """Delete the last checkpoint commit to simulate a crash just after that batch's writes."""

    def delete_last_commit():
        commits_dir = tmp_path / "job" / "checkpoint" / "commits"
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in commits_dir.glob(f"*{last_batch_id}*"):
            entry.unlink()

    return delete_last_commit


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one DataFrame per source, then run a new job instance on all available input."""

    def append_and_run(job_class, *input_dfs, static_dfs=()):
        streams = []
        for index, df in enumerate(input_dfs):
            landing_dir = str(tmp_path / f"landing-{index}")
            df.write.mode("append").parquet(landing_dir)
            streams.append(read_parquet_stream(spark, landing_dir, df.schema))
        job = job_class(spark, str(tmp_path / "job"))
        job.start(*streams, *static_dfs, OPTIONS).awaitTermination()
        return job

    return append_and_run


def test_dedup_keeps_earliest_record_when_it_arrives_late(deliver, crash, records):
    deliver(
        EarliestRecordStream,
        records(
            make_order_record(1, "A", time=None),
            make_order_record(2, "B"),
            make_order_record(3, None, day=5),
        ),
    )
    crash()
    job = deliver(
        EarliestRecordStream,
        records(
            make_order_record(4, "A"),
            make_order_record(5, "B"),
            make_order_record(6, None),
        ),
    )
    deduped_df = job.read().select("order_id", "record_id", "copies")
    assert_rows(deduped_df, [("A", 4, 2), ("B", 2, 2), (None, 6, 2)])


def test_refund_totals_include_duplicate_rows(deliver, crash, refunds):
    deliver(
        RefundTotalsStream,
        refunds(("A", "-0.1", None), ("B", "2", None), (None, None, None)),
    )
    crash()
    job = deliver(RefundTotalsStream, refunds(("A", "-0.1", None), ("A", "soon", None)))
    assert_rows(job.read(), [("A", 3, 1, -0.2), ("B", 1, 0, 2.0), (None, 1, 1, 0.0)])
    assert job.table.changes(1).count() == 1


def test_hourly_sales_deduplicate_resent_records(deliver, crash, records):
    items = [("s", "2", "1.5"), ("t", "1", "-1"), None]
    first_batch = [
        make_order_record(1, "A", *items),
        make_order_record(2, "A", *items),
        make_order_record(3, "B", time="2025-03-01"),
    ]
    deliver(HourlySalesStream, records(*first_batch))
    crash()
    second_batch = [
        make_order_record(4, "A", *items, day=7),
        make_order_record(5, "A", items[0]),
        make_order_record(6, "C", time="?"),
    ]
    job = deliver(
        HourlySalesStream,
        records(*second_batch, make_order_record(7, "D", *items, status="open")),
    )
    day = date(2025, 3, 1)
    assert_rows(job.read(), [(day, 10, "web", 2, 1, 6.0), (day, 0, "web", 1, 0, 0.0)])


def test_refunds_match_purchases_regardless_of_arrival_order(
    deliver, crash, records, refunds
):
    deliver(
        RefundMatchStream,
        records(make_order_record(1, "A")),
        refunds(*[("B", "-2", "2025-03-01")] * 2),
    )
    crash()
    refund_times = ["2025-02-28", "2025-03-31 23:00:00", "2025-04-01", "unknown"]
    job = deliver(
        RefundMatchStream,
        records(
            make_order_record(2, "A"),
            make_order_record(3, "B"),
            make_order_record(4, "B", time="2025-3-1"),
            make_order_record(5, None),
        ),
        refunds(
            *[("A", "-1", refund_time) for refund_time in refund_times],
            (None, "-1", "2025-03-02"),
        ),
    )
    matched_df = job.read().select("order_id", "delay_days", "amount_eur")
    assert_rows(matched_df, [("A", 30, -1.0), ("B", 0, -2.0), ("B", 0, -2.0)])


def test_outlier_date_does_not_scan_history_outside_join_window(
    deliver, records, refunds, tmp_path
):
    deliver(
        RefundMatchStream,
        records(
            make_order_record(1, "A"), make_order_record(2, "B", time="2020-06-01")
        ),
        refunds(),
    )
    # Deliberately corrupt this file so the batch fails if it is scanned.
    min(tmp_path.glob("job/purchases/*/*/part-*")).write_text("unreadable")
    late_refunds_df = refunds(("A", "-1", "2025-03-20"), ("B", "-1", "1999-01-01"))
    job = deliver(RefundMatchStream, records(), late_refunds_df)
    assert_rows(job.read().select("order_id", "delay_days"), [("A", 19)])


def test_stream_fails_to_start_with_mismatched_or_missing_checkpoint(
    deliver, refunds, tmp_path
):
    deliver(RefundTotalsStream, refunds(("A", "-1", None)))
    checkpoint_dir = tmp_path / "job" / "checkpoint"
    (checkpoint_dir / ".metadata.crc").unlink()
    (checkpoint_dir / "metadata").write_text('{"id": "of another stream"}')
    with pytest.raises(CheckpointMismatchError):
        deliver(RefundTotalsStream, refunds(("A", "-2", None)))
    checkpoint_dir.rename(tmp_path / "lost")
    with pytest.raises(CheckpointMismatchError):
        deliver(RefundTotalsStream, refunds())


def test_streaming_report_matches_full_recompute(spark, deliver, crash, mixed_dir):
    orders_df, customers_df, refunds_df = SalesInputs.from_tables(spark, mixed_dir)
    for is_first_half in (True, False):
        batch_dfs = [
            df.filter((F.hash(*df.columns) < 0) == is_first_half)
            for df in (orders_df, refunds_df)
        ]
        job = deliver(DailyReportStream, *batch_dfs, static_dfs=[customers_df])
        crash()
    assert_matches_sql(job.read(), mixed_dir, DAILY_CITY_SALES)
    assert_matches_sql(job.rejects.read(), mixed_dir, REJECTED_LINES)


def test_report_stream_prunes_unused_batch_columns(
    deliver, records, customers, refunds, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "tallymill.sales.live_report.LiveReport.merge",
        lambda self, batch, records, refunds: plans.append(get_physical_plan(refunds)),
    )
    batch_dfs = records(make_order_record(1, "A", ("s", "1", "2"))), refunds(
        ("A", "-1", None)
    )
    deliver(DailyReportStream, *batch_dfs, static_dfs=[customers()])
    (plan,) = plans
    assert "InMemoryRelation" not in plan
    assert "Scan parquet" in plan and "items" not in plan


def test_order_files_are_routed_on_arrival(spark, crash, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    items = [{"qty": 2, "unit_price": "3"}, {"unit_price": -1}]
    body = json.dumps(
        [{"items": items}, {"payment_status": "PAID", "items": items}], indent=1
    )
    job = OrderIngest(spark, str(tmp_path / "job"))
    for files in ({"a.json": body, "cut.json": body[:-9]}, {"b [1].json": body}):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        job.start(
            read_upload_stream(spark, str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        crash()

    name = substring_index("file_name", "/", -1)
    expected_lines = [(2, 1, 2, "accepted"), (2, 2, 0, "rejected")]
    assert_rows(
        job.read().select(name, "record_no", "line_no", "item_qty", "output"),
        [
            (file, *line)
            for file in ("a.json", "b%20%5B1%5D.json")
            for line in expected_lines
        ],
    )
    assert_rows(job.broken.read().select(name), [("cut.json",)])


def test_running_stream_updates_table_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = WordCountStream(spark, str(tmp_path / "job"))
    assert_rows(job.read(), [])
    options = StreamOptions(interval="100 milliseconds", state_partitions=2)
    query = job.start(read_text_stream(spark, str(landing_dir)), options)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for count in (1, 2):
            staged_file = tmp_path / f"{count}.txt"
            staged_file.write_text("To be, to\n\n")
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
            assert_rows(job.read(), [("to", 2 * count), ("be", count)])
    finally:
        query.stop()
