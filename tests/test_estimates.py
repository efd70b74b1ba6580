"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallymill.plans import analytics, text
from tallymill.plans.analytics_sql import EXACT_UNIQUE_CUSTOMERS
from tallymill.plans.terms_sql import SALES_CTES
from tallymill.plans.text_sql import ASCII_WORD_COUNTS
from tests.support import fetch_sql_rows


@pytest.fixture(params=["sample_dir", "mixed_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows(data_dir, EXACT_UNIQUE_CUSTOMERS)
    }
    estimates = {
        r[:2]: r[2:]
        for r in analytics.approx_unique_customers(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05, abs=1)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    query = (
        f"{SALES_CTES} SELECT channel, value::DOUBLE FROM whole_orders ORDER BY value"
    )
    for channel, value in fetch_sql_rows(data_dir, query):
        values[channel].append(value)
    estimates = analytics.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (c, p) for c in values for p in (50, 90, 99)
    }
    for channel, percentile, count, gross in estimates:
        min_rank = bisect_left(values[channel], gross) + 1
        max_rank = bisect_right(values[channel], gross)
        tolerance = 0.001 * count + 1
        assert count == len(values[channel])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_all_frequent_words_with_counts_within_error_bound(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, ASCII_WORD_COUNTS))
    total = sum(exact.values())
    estimates = text.approx_frequent_words(spark, data_dir).collect()
    assert {row.word for row in estimates} >= {
        w for w, n in exact.items() if n * 1000 >= total
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact[word] >= 0.00075 * total
        assert abs(estimate - exact[word]) <= 0.00025 * total
