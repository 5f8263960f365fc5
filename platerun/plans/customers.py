"""Customer analytics plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platerun.models.anomalies import score_orders
from platerun.models.recommend import recommend
from platerun.models.retention import predict_return
from platerun.operators.versions import get_latest_orders
from platerun.reports import customers
from platerun.sources.tables import stored_deliveries, read_topic_orders

# Default train/test split: models are trained on orders before this date.
HOLDOUT_START_DATE = date(2024, 9, 1)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recency, frequency, spend and favourite food."""
    return customers.build_account_profiles(stored_deliveries(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention across stored history and the topic."""
    stored_df = stored_deliveries(spark, data_dir)
    streamed_df = read_topic_orders(spark, data_dir)
    orders_df = get_latest_orders(stored_df, streamed_df, ["user_id", "delivery_date"])
    return customers.compute_cohort_retention(orders_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's distinct accounts per date and over the trailing 28 days."""
    return customers.estimate_active_customers(stored_deliveries(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share frequently used addresses, such as households and workplaces."""
    return customers.group_linked_accounts(stored_deliveries(spark, data_dir))


def recommend_categories(
    spark: SparkSession, data_dir: str, test_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend the top three categories per account and evaluate them on holdout orders."""
    return recommend(stored_deliveries(spark, data_dir), test_from)


def predict_customer_return(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each account's probability of ordering in the next month, with the actual outcome."""
    return predict_return(stored_deliveries(spark, data_dir), as_of)


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored orders by how far they deviate from their account's typical behaviour."""
    return score_orders(stored_deliveries(spark, data_dir))
