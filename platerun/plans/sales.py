"""Revenue and demand reports and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platerun.models.forecast import forecast_demand
from platerun.models.tariff import fit_tariffs
from platerun.operators.documents import parse_documents
from platerun.reports import sales
from platerun.sources.tables import stored_deliveries, stored_documents


def order_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and revenue for indexed orders; empty hours indicate outages."""
    return sales.build_hourly_histogram(
        parse_documents(stored_documents(spark, data_dir))
    )


def category_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by category and payment method, with subtotals."""
    return sales.build_category_payment_cube(stored_deliveries(spark, data_dir))


def destination_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from road to district to city, for drill-down."""
    return sales.build_area_rollup(stored_deliveries(spark, data_dir))


def district_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue for each month and district."""
    return sales.get_top_categories(stored_deliveries(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and mean charge by district, weekday and hour, for planning courier shifts."""
    return sales.build_weekly_heatmap(stored_deliveries(spark, data_dir))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per district, comparing rolling seven-day totals week over week."""
    return sales.compute_daily_trend(stored_deliveries(spark, data_dir))


def charge_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact percentiles of delivery charges per 0.5 km distance band."""
    return sales.compute_charge_distribution(stored_deliveries(spark, data_dir))


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses with at least 0.02% of all orders, with estimated counts."""
    return sales.estimate_top_destinations(stored_deliveries(spark, data_dir))


def fit_charge_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each district's effective base fee and per-kilometre rate, to compare with the tariff."""
    return fit_tariffs(stored_deliveries(spark, data_dir))


def forecast_district_demand(
    spark: SparkSession, data_dir: str, first_date: date = date(2024, 9, 3)
) -> DataFrame:
    """Forecast four weeks of daily orders per district from the history before ``first_date``."""
    return forecast_demand(stored_deliveries(spark, data_dir), first_date)
