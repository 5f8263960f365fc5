"""Customer reports: account profiles, cohorts, active customers and linked accounts.

The shared guest account makes ``user_id`` heavily skewed, so these reports avoid shuffling all of
an account's orders into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    months_between,
    to_date,
    trunc,
    unix_date,
    xxhash64,
)

from platerun.functions import addresses
from platerun.functions.money import money, sum_money
from platerun.operators.components import connected_components
from platerun.operators.quantiles import cumulative_counts, percentile
from platerun.operators.skew import salted_join
from platerun.schemas import GUEST_ACCOUNT
from platerun.workspace import materialize

_TRAILING_DAYS = 28
# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
_SKETCH_BITS = 13


def build_account_profiles(orders: DataFrame) -> DataFrame:
    """Compute each account's recency, frequency, spend, median price and favourite category."""
    orders = orders.dropna(subset=["user_id", "delivery_date"])
    activity = orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        count_distinct(to_date("delivery_date")).alias("active_days"),
        F.min("delivery_date").alias("first_order_time"),
        F.max("delivery_date").alias("last_order_time"),
        money(sum_money(col("food_price")) + F.sum("delivery_charge")).alias(
            "total_paid"
        ),
    )
    median_prices = (
        cumulative_counts(orders, ["user_id"], "food_price")
        .groupBy("user_id")
        .agg(percentile("food_price", 50).alias("median_food_price"))
    )
    favourite_categories = (
        orders.filter("food_category IS NOT NULL")
        .groupBy("user_id", "food_category")
        .count()
        .groupBy("user_id")
        .agg(
            expr(
                "min_by(food_category, struct(-count, food_category)) AS favourite_category"
            )
        )
    )
    return activity.join(median_prices, "user_id").join(
        favourite_categories, "user_id", "left"
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for account cohorts defined by first order month."""
    active_months = (
        orders.dropna(subset=["user_id", "delivery_date"])
        .select("user_id", trunc("delivery_date", "month").alias("month"))
        .distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
    )
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate daily and trailing 28-day distinct accounts per district.

    One HyperLogLog sketch is built per district and date; the trailing count merges those sketches.
    """
    # Hash the ID first, because the sketch would ignore an empty-string user_id.
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    daily_sketches = (
        addresses.with_district(orders.dropna(subset=["user_id", "delivery_date"]))
        .groupBy("district", to_date("delivery_date").alias("delivery_date"))
        .agg(count("*").alias("order_count"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("district")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - _TRAILING_DAYS, 0)
    )
    return daily_sketches.withColumns(
        {
            "day_users": hll_sketch_estimate("sketch"),
            "users_28d": hll_sketch_estimate(
                hll_union_agg("sketch").over(trailing_window)
            ),
        }
    ).drop("sketch")


def group_linked_accounts(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Group accounts into connected components by the buildings they regularly order to.

    Each account is linked only to the building's anchor (its minimum ``user_id``), so the edge
    count for a large office is linear rather than quadratic in its number of accounts.
    """
    is_personal_account = ~col("user_id").isin("", GUEST_ACCOUNT)
    is_building_address = addresses.has_min_words(
        col("delivery_destination"), addresses.BUILDING_WORDS
    )
    account_addresses = materialize(
        orders.filter(is_personal_account & is_building_address)
        .groupBy("user_id", "delivery_destination")
        .count()
        .filter(col("count") >= min_orders),
        "ties",
    )
    anchors = account_addresses.groupBy("delivery_destination").agg(
        F.min("user_id").alias("anchor")
    )
    edges = salted_join(account_addresses, anchors, ["delivery_destination"]).select(
        "user_id", "anchor"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    # Attribute each address to its anchor account so that it is counted once per group.
    accounts = (
        account_addresses.selectExpr("user_id", "0 AS anchored")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("user_id")
        .agg(F.sum("anchored").alias("anchored"))
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    group_sizes = accounts.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("anchored").alias("group_addresses")
    )
    accounts_with_sizes = salted_join(
        accounts, group_sizes, ["group_id"], skewed_like=components
    )
    return accounts_with_sizes.select("user_id", *group_sizes.columns)
