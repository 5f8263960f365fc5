"""Dashboard reports of orders and revenue by time, location, category and distance.

Every report aggregates first, so window functions run over a small time series or ranking per key,
never over individual orders.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    expr,
    grouping_id,
    ifnull,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    to_date,
    trunc,
    try_divide,
    zeroifnull,
)

from platerun.functions import addresses, clock
from platerun.functions.money import money_or_zero, sum_money
from platerun.operators.quantiles import cumulative_counts, percentile
from platerun.operators.skew import salted_join
from platerun.operators.totals import AMOUNT_COLUMNS
from platerun.workspace import materialize

_BANDS_PER_KM, _LAST_BAND = 2, 6
_CHARGE_PERCENTILES = (50, 90, 99)
# A frequent-items sketch tracking n items has a count error of at most _SKETCH_ERROR * rows / n.
_SKETCH_ERROR = 2.625
_SKETCH_MERGE_GROUPS = 64


def _revenue_aggregates() -> list[Column]:
    return [
        sum_money(zeroifnull("food_price")).alias("total_food_price"),
        sum_money(zeroifnull("delivery_charge")).alias("total_delivery_charge"),
    ]


def _merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial order counts and ``_revenue_aggregates`` totals."""
    return [
        zeroifnull(F.sum("order_count")).alias("order_count"),
        sum_money(zeroifnull("total_food_price")).alias("total_food_price"),
        sum_money(zeroifnull("total_delivery_charge")).alias("total_delivery_charge"),
    ]


def _get_dated_orders_with_district(orders: DataFrame) -> DataFrame:
    return addresses.with_district(orders.filter("delivery_date IS NOT NULL"))


def build_hourly_histogram(orders: DataFrame) -> DataFrame:
    """Return hourly order counts and revenue from the first order to the last, zero-filling gaps."""
    hour = clock.start_of_hour(col("delivery_date")).alias("hour_start")
    hourly_totals = materialize(
        orders.groupBy(hour).agg(
            count("*").alias("order_count"), *_revenue_aggregates()
        ),
        "hours",
    ).dropna(subset="hour_start")
    # Generate hours in yearly chunks, so an outlier date centuries away can't create a huge array.
    hour_spine = (
        hourly_totals.selectExpr("min(hour_start) AS first", "max(hour_start) AS last")
        .selectExpr(
            "last", "explode(sequence(first, last, INTERVAL 8760 HOURS)) AS start"
        )
        .repartition("start")
        .selectExpr("last", "start", "explode(sequence(0, 8759)) AS hour_no")
        .selectExpr("last", "timestampadd(HOUR, hour_no, start) AS hour_start")
        .filter("hour_start <= last")
    )
    gap_filled = hourly_totals.unionByName(hour_spine, allowMissingColumns=True)
    return gap_filled.groupBy("hour_start").agg(*_merge_aggregates())


def build_category_payment_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by category and payment method, with all subtotals.

    Orders are pre-aggregated per account, because a cube replicates each row for every grouping set.
    """
    dimensions = ("food_category", "payment_method")
    grouping_level = lit(["both", "category", "payment", "total"])[grouping_id()]
    return (
        orders.groupBy(*dimensions, "user_id")
        .agg(count("*").alias("order_count"), *_revenue_aggregates())
        .cube(*dimensions)
        .agg(
            grouping_level.alias("grouped_by"),
            count_distinct("user_id").alias("user_count"),
            *_merge_aggregates(),
        )
        .select("grouped_by", *dimensions, "order_count", "user_count", *AMOUNT_COLUMNS)
    )


def build_area_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders and revenue by road, district, city and grand total.

    Each area also gets its share of its parent area's orders.
    """
    address = ifnull("delivery_destination", lit(""))
    area_totals = materialize(
        orders.groupBy(
            addresses.first_words(address, addresses.ROAD_WORDS).alias("smallest")
        )
        .agg(count("*").alias("order_count"), *_revenue_aggregates())
        .selectExpr(
            "*", "explode(sequence(0, regexp_count(smallest, '[^ ]+'))) AS depth"
        )
        .groupBy(
            "depth",
            expr("substring_index(smallest, ' ', depth) AS area"),
            expr(
                "if(depth > 0, substring_index(smallest, ' ', depth - 1), NULL) AS parent"
            ),
        )
        .agg(*_merge_aggregates()),
        "areas",
    )
    parent_totals = area_totals.selectExpr(
        "area AS parent", "order_count AS parent_orders"
    )
    return salted_join(area_totals, parent_totals, ["parent"], "left").selectExpr(
        "* EXCEPT (parent, parent_orders)",
        "order_count / parent_orders AS share_of_parent",
    )


def get_top_categories(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` categories by food revenue for each month and district."""
    month_start = trunc("delivery_date", "month").alias("month_start")
    sales = (
        _get_dated_orders_with_district(orders.filter("food_category IS NOT NULL"))
        .groupBy(month_start, "district", "food_category")
        .agg(
            count("*").alias("order_count"),
            sum_money(col("food_price")).alias("total_food_price"),
        )
    )
    rank_window = Window.partitionBy("month_start", "district").orderBy(
        desc("total_food_price"), "food_category"
    )
    return sales.select(
        "month_start",
        "district",
        row_number().over(rank_window).alias("sales_rank"),
        "food_category",
        "order_count",
        "total_food_price",
    ).filter(col("sales_rank") <= top_n)


def build_weekly_heatmap(orders: DataFrame) -> DataFrame:
    """Return order count, order share and mean delivery charge by district, weekday and hour."""
    day = clock.weekday_name(col("delivery_date")).alias("day")
    cells = (
        _get_dated_orders_with_district(orders)
        .groupBy("district", day, F.hour("delivery_date").alias("hour_of_day"))
        .agg(count("*").alias("order_count"), F.sum("delivery_charge").alias("charges"))
    )
    return cells.selectExpr(
        "* EXCEPT (charges)",
        "order_count / sum(order_count) OVER (PARTITION BY district) AS district_share",
        "charges / order_count AS mean_delivery_charge",
    )


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per district, with a rolling week-over-week comparison."""
    date_window = Window.partitionBy("district").orderBy("delivery_date")
    next_date = lead("order_date").over(
        Window.partitionBy("district").orderBy("order_date")
    )
    fill_end_date = coalesce(date_sub("next_date", 1), "order_date")
    daily_totals = (
        _get_dated_orders_with_district(orders)
        .groupBy("district", to_date("delivery_date").alias("order_date"))
        .agg(count("*").alias("orders"), sum_money(col("food_price")).alias("revenue"))
        .withColumn("next_date", next_date)
        .withColumn("delivery_date", explode(sequence("order_date", fill_end_date)))
        .selectExpr(
            "district",
            "delivery_date",
            "if(delivery_date = order_date, orders, 0) AS order_count",
            "if(delivery_date = order_date, revenue, 0) AS total_food_price",
        )
    )
    week_frames = {"week_food_price": (-6, 0), "prior_week_food_price": (-13, -7)}
    return daily_totals.withColumns(
        {
            name: money_or_zero(
                F.sum("total_food_price").over(date_window.rowsBetween(*bounds))
            )
            for name, bounds in week_frames.items()
        }
    ).withColumn(
        "week_ratio", try_divide(*[col(name).cast("double") for name in week_frames])
    )


def compute_charge_distribution(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of delivery charges per 0.5 km distance band."""
    band = expr(
        f"CAST(least(delivery_distance * {_BANDS_PER_KM}, {_LAST_BAND}) AS INT)"
    )
    valid_orders = orders.filter("delivery_distance > 0 AND delivery_charge > 0")
    banded_orders = valid_orders.withColumn("distance_band", band)
    return (
        cumulative_counts(banded_orders, ["distance_band"], "delivery_charge")
        .groupBy("distance_band")
        .agg(
            F.sum("value_rows").alias("order_count"),
            expr(
                "sum(double(delivery_charge) * value_rows) / sum(value_rows) AS mean_charge"
            ),
            *[
                percentile("delivery_charge", p).alias(f"p{p}_charge")
                for p in _CHARGE_PERCENTILES
            ],
        )
    )


def estimate_top_destinations(
    orders: DataFrame, min_share: float = 0.0002
) -> DataFrame:
    """Return every address with at least ``min_share`` of orders, and none below half that share.

    The count error is at most ``min_share / 4`` of all orders. Each task shuffles one fixed-size
    frequent-items sketch instead of its addresses, and the sketches are merged in two stages.
    """
    max_error = min_share / 4
    max_items_tracked = math.ceil(_SKETCH_ERROR / max_error)
    top_k = math.ceil(2 / min_share)
    sketches = (
        orders.filter("delivery_destination IS NOT NULL")
        .select(
            "delivery_destination",
            (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(
                f"approx_top_k_accumulate(delivery_destination, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("orders"),
        )
    )
    # Group by a constant to handle empty input, because merging zero sketches raises an error.
    return (
        sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("orders").alias("total_orders"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_orders")
        .toDF("delivery_destination", "estimated_orders", "total_orders")
        .filter(
            col("estimated_orders") >= (min_share - max_error) * col("total_orders")
        )
    )
