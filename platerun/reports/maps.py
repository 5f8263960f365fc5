"""Geospatial reports: map tiles, demand around sites, hotspots and location outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    zeroifnull,
)

from platerun.functions import addresses, geo
from platerun.functions.money import sum_money
from platerun.operators.components import connected_components
from platerun.operators.quantiles import median_centres
from platerun.operators.radius import count_points_within_radii
from platerun.operators.skew import salted_join
from platerun.reports.audits import served_roads
from platerun.workspace import materialize

ZOOM_LEVELS = (8, 10, 12, 14, 16)
DELIVERY_RADII_KM = {"within_500m": 0.5, "within_1km": 1.0, "within_3km": 3.0}

_HOTSPOT_CELLS_PER_DEGREE = 200
# Cell IDs are cell_y * _GRID_ROW_STRIDE + cell_x, so they sort in row-major order.
_GRID_ROW_STRIDE = 1_000_000
# Offsets to the four neighbours with higher IDs; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = [1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1]


def build_tile_pyramid(
    orders: DataFrame, zooms: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate geocoded orders per web map tile and zoom, rolling up from the highest zoom."""
    max_zoom = max(zooms)
    lat = col("destination_lat")
    lon = col("destination_lon")
    tiles = (
        orders.filter(geo.is_located())
        .groupBy(
            geo.tile_x(lon, max_zoom).alias("x"), geo.tile_y(lat, max_zoom).alias("y")
        )
        .agg(
            count("*").alias("orders"),
            sum_money(zeroifnull("food_price")).alias("food_price"),
            F.sum(lat).alias("lat_sum"),
            F.sum(lon).alias("lon_sum"),
        )
    )
    return (
        tiles.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            F.sum("orders").alias("order_count"),
            sum_money(col("food_price")).alias("total_food_price"),
            expr("sum(lat_sum) / sum(orders) AS mean_lat"),
            expr("sum(lon_sum) / sum(orders) AS mean_lon"),
        )
    )


def count_orders_near_roads(
    orders: DataFrame, service_addresses: DataFrame
) -> DataFrame:
    """Return each served road's median point and the order count within each delivery radius."""
    geocoded = orders.filter(geo.is_located())
    centres = median_centres(addresses.with_road(geocoded), "road")
    sites = materialize(
        centres.join(served_roads(service_addresses), "road", "left_semi"), "sites"
    )
    points = geocoded.selectExpr("destination_lat AS lat", "destination_lon AS lon")
    return count_points_within_radii(sites, points, DELIVERY_RADII_KM)


def find_misplaced_orders(orders: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Return orders more than ``max_km`` from the median point of the district in their address."""
    geocoded = addresses.with_district(orders.filter(geo.is_located())).select(
        "delivery_id", "district", "destination_lat", "destination_lon"
    )
    distance = geo.great_circle_km(
        "centre_lat", "centre_lon", "destination_lat", "destination_lon"
    )
    centres = materialize(median_centres(geocoded, "district"), "centres")
    return (
        salted_join(geocoded, centres, ["district"])
        .select("delivery_id", "district", distance.alias("distance_km"))
        .filter(col("distance_km") > max_km)
    )


def find_hotspot_regions(orders: DataFrame) -> DataFrame:
    """Group grid cells with at least the mean order count into contiguous regions."""
    busy_cells = _find_busy_cells(orders)
    neighbours = busy_cells.select(
        "cell", explode(lit(_NEIGHBOUR_OFFSETS)).alias("step")
    )
    edges = neighbours.selectExpr("cell", "cell + step AS neighbour").join(
        busy_cells.selectExpr("cell AS neighbour"), "neighbour", "left_semi"
    )
    regions = connected_components(edges).toDF("cell", "region")
    cells = busy_cells.join(regions, "cell", "left").withColumn(
        "region", coalesce("region", "cell")
    )
    region_stats = cells.groupBy("region").agg(
        min_by("cell_y", "cell").alias("region_y"),
        min_by("cell_x", "cell").alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("order_count").alias("region_orders"),
    )
    return salted_join(cells, region_stats, ["region"], skewed_like=regions).drop(
        "region", "cell"
    )


def _find_busy_cells(orders: DataFrame) -> DataFrame:
    cell_y, cell_x = (
        floor(col(name) * _HOTSPOT_CELLS_PER_DEGREE).cast("int")
        for name in ("destination_lat", "destination_lon")
    )
    cell_counts = materialize(
        orders.filter(geo.is_located())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count("*").alias("order_count")),
        "cells",
    )
    mean_rounded_up = cell_counts.selectExpr(
        "(sum(order_count) + count(*) - 1) div nullif(count(*), 0)"
    )
    busy_cells = cell_counts.filter(col("order_count") >= mean_rounded_up.scalar())
    return busy_cells.selectExpr("*", f"cell_y * {_GRID_ROW_STRIDE}L + cell_x AS cell")
