"""Food category recommendations based on account order history and global popularity.

An account's preferences are estimated as a Dirichlet-multinomial posterior: its own order counts
plus pseudo-counts proportional to global popularity. New accounts therefore get the popular
categories, while frequent customers get the ones they order most.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    inline,
    row_number,
    to_date,
    zeroifnull,
)

from platerun.operators.skew import salted_join
from platerun.workspace import materialize

PRIOR_ORDERS = 3


def recommend(orders: DataFrame, test_from: date, choices: int = 3) -> DataFrame:
    """Return each account's top ``choices`` categories, based on orders before ``test_from``.

    ``hit_count`` is the number of the account's test-period orders in the category.
    """
    is_training = to_date("delivery_date") < test_from
    order_counts = materialize(
        orders.dropna(subset=["user_id", "food_category", "delivery_date"])
        .groupBy("user_id", "food_category")
        .agg(
            count_if(is_training).alias("trained"),
            count_if(~is_training).alias("tested"),
        ),
        "tastes",
    )
    priors = _compute_category_priors(order_counts.filter("trained > 0"))
    accounts = (
        order_counts.groupBy("user_id")
        .agg(
            F.sum("trained").alias("train_orders"), F.sum("tested").alias("test_orders")
        )
        .filter("train_orders > 0")
    )
    # Only categories the account has ordered and the most popular ones can rank in its top N.
    history_candidates = salted_join(order_counts, priors, ["food_category"])
    top_categories = priors.orderBy(desc("prior"), "food_category").limit(choices)
    popular_candidates = accounts.withColumn(
        "leaders", top_categories.selectExpr("collect_list(struct(*))").scalar()
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("taste"), "food_category")
    return (
        history_candidates.unionByName(
            popular_candidates.select("user_id", inline("leaders")),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "food_category")
        .agg(
            (zeroifnull(F.max("trained")) + F.max("prior")).alias("taste"),
            zeroifnull(F.max("tested")).alias("hit_count"),
        )
        .withColumn("choice_no", row_number().over(rank_window))
        .filter(col("choice_no") <= choices)
        .join(accounts, "user_id")
        .select(
            "user_id",
            "choice_no",
            "food_category",
            "train_orders",
            "test_orders",
            "hit_count",
        )
    )


def _compute_category_priors(training_counts: DataFrame) -> DataFrame:
    """Return each category's pseudo-count: its share of training orders times ``PRIOR_ORDERS``."""
    total_orders = training_counts.select(F.sum("trained")).scalar()
    return (
        training_counts.groupBy("food_category")
        .agg(F.sum("trained").alias("orders"))
        .select(
            "food_category",
            (PRIOR_ORDERS * col("orders") / total_orders).alias("prior"),
        )
    )
