"""Estimation of the effective delivery tariff per district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from platerun.functions.addresses import with_district
from platerun.functions.pricing import DISTANCE_RANGE_KM


def fit_tariffs(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a least-squares regression of charge on distance per district in a single pass.

    Orders with a missing or non-positive charge, or a distance outside the delivery range, are
    excluded.
    """
    charge = col("delivery_charge")
    distance = col("delivery_distance")
    slope = regr_slope(charge, distance)
    residual_sum_squares = regr_syy(charge, distance) - slope * regr_sxy(
        charge, distance
    )
    return (
        with_district(
            orders.filter((charge > 0) & distance.between(*DISTANCE_RANGE_KM))
        )
        .groupBy("district")
        .agg(
            count("*").alias("order_count"),
            regr_intercept(charge, distance).alias("base_fee"),
            slope.alias("rate_per_km"),
            sqrt(greatest(residual_sum_squares, lit(0.0)) / count("*")).alias("rmse"),
            (F.min(distance) < F.max(distance)).alias("has_slope"),
        )
        .filter(col("has_slope") & (col("order_count") >= min_orders))
        .drop("has_slope")
    )
