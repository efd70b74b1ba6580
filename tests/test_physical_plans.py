"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col

from tallymill.plans import analytics, audits, counter, files
from tallymill.sales.inputs import SalesInputs
from tallymill.sales.orders import Keep
from tallymill.sales.report import build_daily_report
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=list(Keep))
def report_plan(request, spark, sample_dir):
    return get_physical_plan(
        build_daily_report(*SalesInputs.from_tables(spark, sample_dir), request.param)
    )


def test_orders_are_partially_deduplicated_before_shuffle(report_plan):
    assert "row_number(), 1, Partial" in report_plan


def test_orders_and_refunds_are_each_shuffled_once_by_order_id(report_plan):
    assert report_plan.count("hashpartitioning(order_id") == 2


def test_report_prunes_unused_columns(report_plan):
    read_schemas = re.findall("ReadSchema: (.*)", report_plan)
    assert len(read_schemas) == 3
    assert "struct<order_id:string,amount:string>" in read_schemas
    assert not any("sku" in schema for schema in read_schemas)


def test_report_avoids_python_udfs_broadcast_single_partition_and_expand(report_plan):
    assert not re.search(
        "Python|Broadcast|SinglePartition|Cartesian|Expand", report_plan
    )


def test_quantity_filter_is_pushed_down_to_scan(spark, sample_dir):
    large_sales = counter.large_counter_sales(spark, sample_dir)
    assert "GreaterThan(quantity,6)" in get_physical_plan(large_sales)


def test_order_files_are_parsed_once(spark, sample_dir):
    failed = files.order_file_validation(spark, sample_dir).filter(
        col("status") != "ok"
    )
    assert get_physical_plan(failed).count("from_json") == 1


@pytest.mark.parametrize(
    "plan",
    [
        counter.counter_sales_sorted,
        analytics.top_skus_by_city,
        analytics.monthly_sales_subtotals,
        audits.suspect_prices,
    ],
    ids=lambda plan: plan.__name__,
)
def test_rankings_and_rollups_avoid_single_partition_bottlenecks(
    spark, sample_dir, plan
):
    physical_plan = get_physical_plan(plan(spark, sample_dir))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|collect_list|Python", physical_plan
    )
