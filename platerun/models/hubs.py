"""Courier hub placement by clustering delivery locations.

Runs weighted k-means over the distinct order positions, initialized with the centroids of the
busiest districts. No iteration can increase the cost, so the result is never worse than one hub in
each of those districts. MLlib's k-means doesn't accept custom initial centroids. Each iteration is
one aggregation that collects only one row per hub to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr

from platerun.functions.addresses import with_district
from platerun.functions.geo import is_located
from platerun.workspace import materialize

# Planar (equirectangular) approximation of the service area.
KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON = 111.0, 90.0

_INFINITY = "double('inf')"

Point = tuple[float, float]


def place_hubs(
    orders: DataFrame, hub_count: int = 25, tolerance_km: float = 0.045
) -> DataFrame:
    """Return one row per hub with its position, order count and sum of squared distances.

    Iterates until every hub has orders and is within ``tolerance_km`` of their centroid. Returns
    fewer than ``hub_count`` hubs only if there are fewer distinct positions.
    """
    located_orders = orders.filter(is_located()).selectExpr(
        "delivery_destination",
        "double(destination_lat) AS lat",
        "double(destination_lon) AS lon",
    )
    positions = materialize(
        located_orders.groupBy("lat", "lon").agg(count("*").alias("orders")), "hubs"
    )
    hubs = _district_centroids(located_orders, hub_count)
    while True:
        hubs = sorted(_add_missing_hubs(hubs, positions, hub_count))
        hub_stats = _aggregate_by_hub(positions, hubs)
        clusters = hub_stats.collect()
        centroids = [(cluster.mean_lat, cluster.mean_lon) for cluster in clusters]
        shifts_km = [
            _distance_km(centroid, hubs[c.hub_no - 1])
            for centroid, c in zip(centroids, clusters, strict=True)
        ]
        if len(clusters) == len(hubs) and max(shifts_km, default=0) <= tolerance_km:
            return hub_stats.drop("mean_lat", "mean_lon")
        hubs = centroids


def _distance_km(a: Point, b: Point) -> float:
    return math.hypot(
        (a[0] - b[0]) * KM_PER_DEGREE_LAT, (a[1] - b[1]) * KM_PER_DEGREE_LON
    )


def _district_centroids(located_orders: DataFrame, hub_count: int) -> list[Point]:
    districts = (
        with_district(located_orders)
        .groupBy("district")
        .agg(
            count("*").alias("orders"),
            _weighted_mean("lat", "1"),
            _weighted_mean("lon", "1"),
        )
        .orderBy(desc("orders"), "district")
    )
    return [
        (district.mean_lat, district.mean_lon) for district in districts.take(hub_count)
    ]


def _weighted_mean(axis: str, weight: str) -> Column:
    """Compute a weighted mean, avoiding floating-point error when all values are equal."""
    mean_sql = f"sum({axis} * {weight}) / sum({weight})"
    return expr(
        f"if(min({axis}) = max({axis}), min({axis}), round({mean_sql}, 9)) AS mean_{axis}"
    )


def _add_missing_hubs(
    hubs: list[Point], positions: DataFrame, hub_count: int
) -> list[Point]:
    """Pad ``hubs`` to ``hub_count`` using the positions with the largest weighted squared distance."""
    if len(hubs) >= hub_count:
        return hubs
    candidates = _with_nearest_hub(positions, hubs).filter("squared_km > 0")
    ranked = candidates.orderBy(desc(col("orders") * col("squared_km")), "lat", "lon")
    return hubs + [
        (position.lat, position.lon) for position in ranked.take(hub_count - len(hubs))
    ]


def _with_nearest_hub(positions: DataFrame, hubs: list[Point]) -> DataFrame:
    """Add ``hub_no`` and ``squared_km`` for the nearest hub, breaking ties by lowest ``hub_no``."""
    distance_exprs = [
        f"pow((lat - {lat!r}D) * {KM_PER_DEGREE_LAT}D, 2) + "
        f"pow((lon - {lon!r}D) * {KM_PER_DEGREE_LON}D, 2)"
        for lat, lon in hubs
    ]
    distances_sql = f"array({', '.join(distance_exprs) or _INFINITY}) AS to_each"
    # Eliminating null checks keeps the generated code small enough for the JVM to JIT-compile.
    non_null_positions = positions.fillna(0)
    return non_null_positions.selectExpr("*", distances_sql).selectExpr(
        "* EXCEPT (to_each)",
        "array_min(to_each) AS squared_km",
        "int(array_position(to_each, array_min(to_each))) AS hub_no",
    )


def _aggregate_by_hub(positions: DataFrame, hubs: list[Point]) -> DataFrame:
    """Return the position, order count, cost and centroid for each hub with assigned orders."""
    lats, lons = (", ".join(f"{hub[axis]!r}D" for hub in hubs) for axis in (0, 1))
    return (
        _with_nearest_hub(positions, hubs)
        .groupBy("hub_no")
        .agg(
            expr(f"double(get(array({lats}), hub_no - 1)) AS hub_lat"),
            expr(f"double(get(array({lons}), hub_no - 1)) AS hub_lon"),
            expr("sum(orders) AS order_count"),
            expr("sum(orders * squared_km) AS squared_km"),
            _weighted_mean("lat", "orders"),
            _weighted_mean("lon", "orders"),
        )
    )
