"""Tests that models outperform simple baselines on holdout data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tallymill.models.forecast import forecast_city_orders
from tallymill.models.recommend import recommend
from tallymill.models.refund_risk import (
    RefundRiskModel,
    extract_order_features,
    score_recent_orders,
)
from tallymill.models.segments import segment_buyers
from tallymill.plans import models
from tallymill.plans.terms_sql import SALES_CTES
from tallymill.storage import materialize
from tests.support import assert_rows, make_order_record, run_sql, fetch_sql_rows

LABELLED_ORDERS_SQL = f"""{SALES_CTES}
SELECT order_id, coalesce(channel, '?') AS channel, file_date >= DATE '2025-03-22' AS recent,
       EXISTS (FROM refunds r WHERE r.order_id = o.order_id AND r.value < 0) AS refunded
FROM whole_orders o
"""
BUYER_PROFILES_SQL = f"""{SALES_CTES}
SELECT customer_id, count(*), avg(value), avg(line_count) FROM whole_orders
WHERE customer_id IS NOT NULL GROUP BY ALL
"""
CITY_ORDERS_SQL = (
    f"{SALES_CTES} SELECT city, day, count(DISTINCT order_id) FROM sales GROUP BY ALL"
)
PURCHASES_SQL = f"""{SALES_CTES}
SELECT DISTINCT customer_id, sku, file_date >= DATE '2025-03-25' FROM lines
WHERE paid AND customer_id IS NOT NULL AND sku IS NOT NULL
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def make_basket_items(*skus):
    return [(sku, "1", "5") for sku in skus]


def test_risk_model_auc_beats_channel_baseline(spark, sample_dir):
    orders = run_sql(sample_dir, LABELLED_ORDERS_SQL).to_pandas()
    holdout = orders[orders.recent]
    scored = models.refund_risk_model(spark, sample_dir).collect()
    assert {row[:2] for row in scored} == set(zip(holdout.order_id, holdout.refunded))

    risk = holdout.order_id.map({row.order_id: row.risk for row in scored})
    channel_rates = holdout.channel.map(
        orders[~orders.recent].groupby("channel").refunded.mean()
    )
    assert risk.between(0, 1).all()
    baseline_auc = area_under_roc(
        channel_rates.fillna(channel_rates.mean()), holdout.refunded
    )
    assert area_under_roc(risk, holdout.refunded) > baseline_auc + 0.02


def test_risk_model_ignores_holdout_refunds_and_is_saved(
    spark, records, refunds, tmp_path
):
    orders_df = records(
        *[
            make_order_record(n, f"O{n}", *make_basket_items(f"s{n % 3}"), day=1 + n)
            for n in range(28)
        ],
        make_order_record(
            99, "bare", None, customer=None, channel=None, time=None, day=30
        ),
    )
    train_refunds = [(f"O{n}", "-1", None) for n in range(0, 18, 3)]
    holdout_refunds = [("O25", "-1", None), ("bare", "-1", None)]
    cutoff = date(2025, 3, 22)
    score_recent_orders(orders_df, refunds(*train_refunds), cutoff, f"{tmp_path}/a")
    scored = score_recent_orders(
        orders_df, refunds(*train_refunds, *holdout_refunds), cutoff, f"{tmp_path}/b"
    )

    saved_model = RefundRiskModel.load(spark, f"{tmp_path}/a")
    rescored = saved_model.score(
        extract_order_features(orders_df.where("file_date >= '2025-03-22'"))
    )
    assert dict(rescored.collect()) == pytest.approx(
        dict(scored.drop("refunded").collect())
    )


def test_risk_is_constant_without_training_data(records, refunds, tmp_path):
    orders_df = records(make_order_record(1, "A", *make_basket_items("s"), day=30))
    scored = score_recent_orders(orders_df, refunds(), date(2025, 3, 22), str(tmp_path))
    assert_rows(scored, [("A", False, 0.5)])


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    segmented = models.customer_segments(spark, sample_dir)
    assert_rows(
        segmented.drop("segment"), fetch_sql_rows(sample_dir, BUYER_PROFILES_SQL)
    )

    orders, gross, lines, segments = np.array(segmented.drop("customer_id").collect()).T
    points = np.column_stack([np.log(orders), np.log(lines), np.log1p(gross.clip(0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments.astype(int)]) ** 2).sum() <= (
        points**2
    ).sum() / 2


def test_identical_buyers_share_a_segment(records):
    orders_df = records(
        *[
            make_order_record(n, f"O{n}", ("s", "-1", "5"), customer=f"C{n}")
            for n in range(7)
        ]
    )
    assert_rows(
        segment_buyers(orders_df).drop("customer_id").distinct(), [(1, -5.0, 1.0, 0)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        {(city, day): n for city, day, n in fetch_sql_rows(sample_dir, CITY_ORDERS_SQL)}
    )
    week = [date(2025, 3, day) for day in range(25, 32)]
    cities = {city for city, day in counts if day < week[0]}
    rows = models.city_orders_forecast(spark, sample_dir).collect()
    assert {row[:3] for row in rows} == {
        (c, day, counts[c, day]) for c in cities for day in week
    }
    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert error < sum(
        abs(counts[c, day - timedelta(7)] - actual) for c, day, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_without_leakage(table):
    history = [
        (f"2025-03-{day:02}", None, 70 if day % 7 == 1 else 7) for day in range(4, 25)
    ]
    holdout = [("2025-03-29", None, 9000), ("2025-03-29", "new city", 5)]
    report = table("date string, city string, orders_count bigint", *history, *holdout)
    forecast = forecast_city_orders(report, date(2025, 3, 25)).orderBy("day").collect()
    assert [row.forecast for row in forecast] == [7, 7, 7, 7, 70, 7, 7]


def test_forecast_extrapolates_growth_trend(table):
    history = [
        (f"2025-03-{4 + n:02}", "Arles", 100_000 * 2 ** (n // 7)) for n in range(21)
    ]
    report = table("date string, city string, orders_count bigint", *history)
    forecast = forecast_city_orders(report, date(2025, 3, 25), days=1).first().forecast
    assert forecast == pytest.approx(800_000, rel=0.01)


def test_forecast_includes_cities_without_recent_sales(table):
    days = [date(2025, 3, 25) - timedelta(lag) for lag in range(1, 71)]
    history = [(str(day), "Arles", 1_000) for day in days] + [
        (str(d), "Dax", 900) for d in days[22:]
    ]
    report = table(
        "date string, city string, orders_count bigint",
        *history,
        ("1900-01-01", "Gap", 1),
    )
    rows = forecast_city_orders(report, date(2025, 3, 25), days=1).collect()
    forecasts = {row.city: row.forecast for row in rows}
    assert 0 == forecasts["Gap"] < forecasts["Dax"] < forecasts["Arles"]


def test_blockwise_recommendations_match_full_candidate_scan(records):
    rng = random.Random(5)
    skus = [f"s{i:02}" for i in range(70)]
    orders = [(f"C{rng.randrange(25)}", ["hub", sku]) for sku in skus * 2]
    orders += [(f"C{rng.randrange(25)}", rng.sample(skus[:12], 3)) for _ in range(60)]
    orders += [("walk-in", ["hub", *skus[:67]]), ("hub only", ["hub"])]
    order_rows = [
        make_order_record(n, str(n), *make_basket_items(*basket), customer=c)
        for n, (c, basket) in enumerate(orders)
    ]

    purchases = {(customer, sku) for customer, basket in orders for sku in basket}
    buyer_counts = Counter(sku for _, sku in purchases)
    basket_counts = Counter(sku for _, basket in orders for sku in basket)
    cooccurrences = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )

    def select_top_candidates(weights, purchased):
        candidates = [
            (sku, weight)
            for sku, weight in weights.items()
            if weight > 0 and sku not in purchased
        ]
        return dict(sorted(candidates, key=lambda entry: (-entry[1], entry[0]))[:2])

    def recommend_for_customer(customer):
        purchased = {sku for buyer, sku in purchases if buyer == customer}
        neighbor_weights = [
            {
                sku: (cooccurrences[source_sku, sku] - 1) / basket_counts[source_sku]
                for sku in buyer_counts
            }
            for source_sku in purchased
        ]
        scores = Counter()
        for weights in [
            *neighbor_weights,
            {sku: n / len(purchases) for sku, n in buyer_counts.items()},
        ]:
            scores.update(
                {
                    s: round(Decimal(str(w)), 15)
                    for s, w in select_top_candidates(weights, purchased).items()
                }
            )
        return select_top_candidates(scores, purchased)

    expected = [
        (c, n, sku)
        for c in dict(orders)
        for n, sku in enumerate(recommend_for_customer(c), start=1)
    ]
    assert_rows(recommend(records(*order_rows), k=2), expected)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    purchased, holdout = defaultdict(set), set()
    for customer, sku, is_holdout in fetch_sql_rows(sample_dir, PURCHASES_SQL):
        if is_holdout:
            holdout.add((customer, sku))
        else:
            purchased[customer].add(sku)
    rows = models.sku_recommendations(spark, sample_dir).collect()
    recommended = {(row.customer_id, row.sku) for row in rows}
    assert {row[:2] for row in rows} == {
        (c, rank) for c in purchased for rank in range(1, 6)
    }
    assert len(recommended) == len(rows)
    assert not any(sku in purchased[customer] for customer, sku in recommended)

    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (c, s)
        for c in purchased
        for s in [sku for sku in ranked_skus if sku not in purchased[c]][:5]
    }
    assert len(recommended & holdout) > len(baseline & holdout)


def test_returns_fewer_than_k_recommendations_only_when_catalog_is_exhausted(records):
    orders_df = records(
        make_order_record(
            1, "1", *make_basket_items("tea", "cup", "pot", "jam"), customer="has all"
        ),
        make_order_record(2, "2", *make_basket_items("tea", "pot"), customer=None),
        make_order_record(3, "3", *make_basket_items("jam"), customer="jam only"),
        make_order_record(
            4, None, *make_basket_items("tea", None), customer="tea only"
        ),
    )
    recommendations = recommend(orders_df).orderBy("customer_id", "place").collect()
    assert [row.sku for row in recommendations] == [
        "tea",
        "cup",
        "pot",
        "pot",
        "jam",
        "cup",
    ]


def test_top_neighbor_scores_are_not_materialized_and_match_row_wise_scoring(
    records, monkeypatch
):
    rng = random.Random(8)
    skus = [f"s{i}" for i in range(12)]
    materialized_counts = []
    baskets = [make_basket_items(*rng.sample(skus, 3 + i % 2)) for i in range(100)]
    orders_df = records(
        *[
            make_order_record(n, str(n), *basket, customer=f"C{n}")
            for n, basket in enumerate(baskets)
        ]
    )

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    with monkeypatch.context() as patch:
        patch.setattr("tallymill.models.recommend.materialize", materialize_and_count)
        recommendations = recommend(orders_df).collect()
    assert max(materialized_counts) <= len(recommendations) == 500

    monkeypatch.setattr("tallymill.models.recommend.OWNED_PER_ROW", 3)
    monkeypatch.setattr("tallymill.models.recommend.BROADCAST_ENTRIES", 0)
    assert_rows(recommend(orders_df), recommendations)
