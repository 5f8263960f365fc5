"""Geospatial demand analysis plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun.models.hubs import place_hubs
from platerun.operators.documents import parse_documents
from platerun.reports import audits, maps, trips
from platerun.sources import tables


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate indexed orders per web map tile at five zoom levels."""
    return maps.build_tile_pyramid(
        parse_documents(tables.stored_documents(spark, data_dir))
    )


def map_radius_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders within 500 m, 1 km and 3 km of each served road to compare kitchen sites."""
    orders_df = tables.stored_deliveries(spark, data_dir)
    return maps.count_orders_near_roads(
        orders_df, tables.service_addresses(spark, data_dir)
    )


def map_misplaced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely geocoding errors: orders more than 5 km from their district's centre."""
    return maps.find_misplaced_orders(tables.stored_deliveries(spark, data_dir))


def service_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile served roads with orders to find roads without demand and out-of-area orders."""
    orders_df = tables.stored_deliveries(spark, data_dir)
    return audits.road_coverage(orders_df, tables.service_addresses(spark, data_dir))


def demand_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each high-demand grid cell with its connected hotspot region."""
    return maps.find_hotspot_regions(tables.stored_deliveries(spark, data_dir))


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose locations for 25 courier hubs and summarise the orders nearest to each."""
    return place_hubs(tables.stored_deliveries(spark, data_dir))


def shared_trip_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, find others within ten minutes and 500 m that could share a courier."""
    return trips.find_trip_partners(tables.stored_deliveries(spark, data_dir))
