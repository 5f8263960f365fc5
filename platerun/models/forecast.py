"""Daily order forecasts per district.

District-level daily counts are too noisy to model directly, so the forecast is a product of three
pooled estimates: total volume with a damped trend, each weekday's share of weekly orders, and each
district's share of all orders. All three are exponentially weighted towards recent weeks. Volume
changes faster than the shares do, so it uses a shorter half-life.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    to_date,
)

from platerun.functions.addresses import with_district
from platerun.workspace import materialize

VOLUME_HALF_LIFE_WEEKS = 6
SHARE_HALF_LIFE_WEEKS = 16
TREND_DAMPING = 0.5

# Weights are scaled to integers so that their sums don't depend on summation order.
_WEIGHT_SCALE = 2**16


def forecast_demand(orders: DataFrame, first_date: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days starting at ``first_date``, training only on earlier orders.

    The result includes ``predicted_orders``, ``actual_orders`` (zero if none were observed) and
    ``baseline_orders``, a seasonal naive forecast that repeats the last training week.
    """
    daily_orders = materialize(
        with_district(orders.filter("delivery_date IS NOT NULL"))
        .groupBy("district", to_date("delivery_date").alias("date"))
        .agg(count("*").alias("orders")),
        "daily-orders",
    )
    training = (
        daily_orders.withColumn("days_ago", datediff(lit(first_date), "date"))
        .filter("days_ago > 0")
        .selectExpr(
            "*", "(days_ago - 1) div 7 AS weeks_ago", "weekday(date) AS weekday"
        )
    )
    rates = lit(_forecast_orders_per_weight(training, first_date, days))
    actuals = daily_orders.selectExpr(
        "district", "date AS forecast_date", "orders AS actual_orders"
    )
    last_week = training.filter("weeks_ago = 0")
    baseline = last_week.selectExpr("district", "weekday", "orders AS baseline_orders")
    return (
        training.groupBy("district")
        .agg(F.sum(_weighted_orders(SHARE_HALF_LIFE_WEEKS)).alias("share_weight"))
        .select("*", posexplode(rates).alias("days_ahead", "rate"))
        .withColumn("forecast_date", date_add(lit(first_date), "days_ahead"))
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(actuals, ["district", "forecast_date"], "left")
        .join(baseline, ["district", "weekday"], "left")
        .selectExpr(
            "district",
            "forecast_date",
            "share_weight * rate AS predicted_orders",
            "zeroifnull(actual_orders) AS actual_orders",
            "zeroifnull(baseline_orders) AS baseline_orders",
        )
    )


def _weighted_orders(half_life_weeks: int) -> Column:
    weight_sql = f"round({_WEIGHT_SCALE} * pow(0.5D, weeks_ago / {half_life_weeks}))"
    return expr(f"orders * bigint({weight_sql})")


def _forecast_orders_per_weight(
    training: DataFrame, first_date: date, days: int
) -> list[float]:
    """Return the expected orders per unit of district weight for each forecast date."""
    share_weight = F.sum(_weighted_orders(SHARE_HALF_LIFE_WEEKS))
    weight_by_weekday = dict(training.groupBy("weekday").agg(share_weight).collect())
    total_weight = sum(weight_by_weekday.values())
    if total_weight == 0:
        return [0.0] * days
    weekdays = [(first_date + timedelta(n)).weekday() for n in range(days)]
    volumes = _forecast_daily_volumes(training, weeks_ahead=1 + np.arange(days) // 7)
    return [
        7 * volume * weight_by_weekday.get(weekday, 0) / total_weight**2
        for weekday, volume in zip(weekdays, volumes, strict=True)
    ]


def _forecast_daily_volumes(
    training: DataFrame, weeks_ahead: np.ndarray
) -> list[float]:
    """Forecast each week's overall mean daily orders with a damped weighted least-squares trend."""
    weighted_orders = _weighted_orders(VOLUME_HALF_LIFE_WEEKS)
    history_days, weighted_total, first_moment = training.agg(
        F.max("days_ago"),
        F.sum(weighted_orders),
        F.sum(weighted_orders * col("weeks_ago")),
    ).first()
    weeks_ago = np.arange(history_days) // 7
    weights = np.round(_WEIGHT_SCALE * 0.5 ** (weeks_ago / VOLUME_HALF_LIFE_WEEKS))
    mean_weeks_ago = np.average(weeks_ago, weights=weights)
    sum_squares = weights @ (weeks_ago - mean_weeks_ago) ** 2
    weekly_growth = (
        (mean_weeks_ago * weighted_total - first_moment) / sum_squares
        if sum_squares
        else 0.0
    )
    volumes = weighted_total / weights.sum() + TREND_DAMPING * weekly_growth * (
        mean_weeks_ago + weeks_ahead
    )
    return volumes.clip(min=0).tolist()
