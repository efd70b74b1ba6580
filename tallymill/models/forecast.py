"""Forecast daily order counts per city.

Most cities have too few orders to show a day-of-week pattern, so weekly seasonality and trend are
estimated across all cities, and the total forecast is allocated by each city's share of orders.

The full history is used, with exponentially decaying weights. The half-life, and whether to
extrapolate the trend, are selected by backtesting with the last week of history as a holdout.
"""

import math
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tallymill.functions.columns import zero_if_null, sum_columns
from tallymill.storage import materialize

_HALF_LIVES_IN_DAYS = (28, 14, 7)


class _Model(NamedTuple):
    half_life: int
    carries_growth: bool


def forecast_city_orders(
    report_df: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Forecast `days` days from `start_date` for every city with sales before that date.

    `report_df` is the daily report. The `forecast` uses only data before `start_date`. The actual
    `orders_count` is returned alongside it, or 0 if missing from the report.
    """
    counts_df = materialize(
        report_df.groupBy("city", col("date").cast("date").alias("day")).agg(
            *sum_columns("orders_count")
        )
    )
    # One total per historical day, keyed by the number of days before `start_date`.
    totals_df = (
        counts_df.groupBy(_age_in_days(start_date).alias("age"))
        .sum("orders_count")
        .filter("age > 0")
    )
    totals = {age: total for age, total in totals_df.collect() if total}

    model = _select_best_model(counts_df, totals, start_date)
    return (
        counts_df.groupBy("city")
        .agg(
            bool_or(_age_in_days(start_date) > 0).alias("has_history"),
            _build_forecast(model, totals, start_date, days).alias("outlook"),
        )
        .filter("has_history")
        .select("city", inline("outlook"))
    )


def _select_best_model(
    counts_df: DataFrame, totals: dict[int, int], start_date: date
) -> _Model:
    models = [_Model(*params) for params in product(_HALF_LIVES_IN_DAYS, (False, True))]
    train_totals = {age - 7: total for age, total in totals.items() if age > 7}
    forecasts = [
        _build_forecast(model, train_totals, start_date - timedelta(weeks=1), 7)
        for model in models
    ]
    errors = dict(
        counts_df.groupBy("city")
        .agg(array(*forecasts).alias("outlooks"))
        .select(posexplode("outlooks").alias("model", "outlook"))
        .select("model", inline("outlook"))
        .groupBy("model")
        .agg(F.sum(F.abs(col("forecast") - col("orders_count"))))
        .collect()
    )
    return models[min(sorted(errors), key=errors.get, default=0)]


def _build_forecast(
    model: _Model, totals: dict[int, int], start_date: date, days: int
) -> Column:
    """Aggregate a city's counts into an array of (`day`, `orders_count`, `forecast`) structs."""
    age = _age_in_days(start_date)
    min_age = min(totals, default=1)
    weighted_totals = {
        age_days: total * 0.5 ** ((age_days - min_age) / model.half_life)
        for age_days, total in totals.items()
    }
    weight = when(age >= min_age, F.pow(0.5, (age - min_age) / model.half_life))
    city_share = zero_if_null(F.sum(weight * col("orders_count"))) / max(
        sum(weighted_totals.values()), 1
    )
    growth = (
        _estimate_weekly_growth(totals, weighted_totals) if model.carries_growth else 0
    )

    def forecast_day(days_ahead: int) -> Column:
        expected_orders = city_share * _forecast_daily_total(
            totals, weighted_totals, growth, days_ahead
        )
        return struct(
            lit(start_date + timedelta(days=days_ahead)).alias("day"),
            zero_if_null(F.sum(when(age == -days_ahead, col("orders_count")))).alias(
                "orders_count"
            ),
            _poisson_median(expected_orders).alias("forecast"),
        )

    return array(*map(forecast_day, range(days)))


def _age_in_days(start_date: date) -> Column:
    return datediff(lit(start_date), "day")


def _forecast_daily_total(
    totals: dict[int, int],
    weighted_totals: dict[int, float],
    growth: float,
    days_ahead: int,
) -> float:
    """Return the weighted median of same-weekday totals, each extrapolated by the weekly growth.

    With less than a week of history, fall back to all past days if that weekday is missing.
    """
    matching_ages = [age for age in totals if (age + days_ahead) % 7 == 0]
    matching_ages = matching_ages or (
        list(totals) if max(totals, default=0) < 7 else []
    )
    log_totals = [
        (math.log(totals[age]) + growth * (age + days_ahead) / 7, weighted_totals[age])
        for age in matching_ages
    ]
    # Cap the forecast at the sum of all history so a stale trend cannot grow without bound.
    return (
        math.exp(min(_weighted_median(log_totals), math.log(sum(totals.values()))))
        if log_totals
        else 0.0
    )


def _estimate_weekly_growth(
    totals: dict[int, int], weighted_totals: dict[int, float]
) -> float:
    """Return the weighted median of the week-over-week log ratios of daily totals."""
    return _weighted_median(
        (
            math.log(totals[age] / totals[age + 7]),
            min(weighted_totals[age], weighted_totals[age + 7]),
        )
        for age in totals
        if age + 7 in totals
    )


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    """Return the weighted median of (value, weight) pairs.

    Unlike a mean, it is robust to missing files and to low-volume days before a feed started.
    """
    sorted_pairs = sorted(weighted_values)
    cum_weights = list(accumulate(weight for _, weight in sorted_pairs))
    return next(
        (
            value
            for (value, _), cum_weight in zip(sorted_pairs, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        0.0,
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median for `mean`. The median minimizes absolute error."""
    return floor(mean + 1 / 3).cast("double")
