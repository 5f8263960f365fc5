"""Exact quantiles for groups of any size.

Spark's built-in exact percentile buffers a group's values in one task's memory. This module counts
each distinct value first, then uses the cumulative counts to locate the requested ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from platerun.operators.ordered_groups import GroupSum, OrderedGroups, RunningSum
from platerun.workspace import materialize


def cumulative_counts(
    df: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, to be aggregated with ``percentile``.

    ``value_rows`` counts the rows with that value, ``rows_up_to`` those with at most that value,
    and ``group_rows`` all rows in the group.
    """
    counts_df = df.groupBy(*key, value_column).agg(count("*").alias("value_rows"))
    counts_df = materialize(counts_df, "value-counts")
    frequency = col("value_rows")
    return OrderedGroups(counts_df, key, [value_column]).with_columns(
        counts_df, rows_up_to=RunningSum(frequency), group_rows=GroupSum(frequency)
    )


def percentile(value_expr: str, percent: int) -> Column:
    """Return an aggregate for the value at rank ceil(percent * n / 100), without interpolation."""
    return expr(
        f"min({value_expr}) FILTER (WHERE 100 * rows_up_to >= {percent} * group_rows)"
    )


def median_centres(points_df: DataFrame, key: str) -> DataFrame:
    """Return each group's median latitude and longitude as ``centre_lat`` and ``centre_lon``."""
    coordinates_df = points_df.selectExpr(
        key,
        "stack(2, true, destination_lat, false, destination_lon) AS (is_lat, degrees)",
    )
    return (
        cumulative_counts(coordinates_df, [key, "is_lat"], "degrees")
        .groupBy(key)
        .agg(
            percentile("if(is_lat, degrees, NULL)", 50).alias("centre_lat"),
            percentile("if(is_lat, NULL, degrees)", 50).alias("centre_lon"),
        )
    )
