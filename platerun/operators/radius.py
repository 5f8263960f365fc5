"""Count the points within given radii of many sites without a cross join.

Points are aggregated per grid cell, and each site is joined only to nearby cells. Cells entirely
inside or outside a circle are resolved from their aggregates. Distances to individual positions
are computed only for cells that intersect a circle's boundary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod

from platerun.functions.geo import KM_PER_DEGREE, great_circle_km
from platerun.operators.skew import salted_join
from platerun.workspace import materialize

_CELLS_PER_DEGREE = 250
_NUM_LONGITUDE_CELLS = 360 * _CELLS_PER_DEGREE
_CELL_COLUMNS = ["cell_y", "cell_x"]
# Prevents floating-point error from misclassifying a cell with points exactly on a boundary.
_MARGIN_KM = 1e-6


def count_points_within_radii(
    sites_df: DataFrame, points_df: DataFrame, radii_km: Mapping[str, float]
) -> DataFrame:
    """Add one column per radius, counting the points within that distance of each site (inclusive).

    Args:
        sites_df: distinct rows with ``centre_lat`` and ``centre_lon``.
        points_df: rows with ``lat`` and ``lon``.
        radii_km: output column names mapped to great-circle radii. No circle may reach a pole.
    """
    positions_df = materialize(_aggregate_positions(points_df), "positions")
    distance = great_circle_km("site_lat", "site_lon", "lat", "lon").alias("km")
    is_on_boundary = " OR ".join(
        f"abs(km - {radius}D) <= spread_km" for radius in radii_km.values()
    )
    candidates_df = (
        _explode_candidate_cells(sites_df, max(radii_km.values()))
        .join(_summarize_cells(positions_df), _CELL_COLUMNS)
        .select("*", distance)
    )
    cell_distances_df = candidates_df.filter(f"NOT ({is_on_boundary})").select(
        *sites_df.columns, "weight", "km"
    )
    boundary_df = candidates_df.filter(is_on_boundary).drop(
        "lat", "lon", "weight", "km"
    )
    point_distances_df = salted_join(positions_df, boundary_df, _CELL_COLUMNS).select(
        *sites_df.columns, "weight", distance
    )
    count_exprs = [
        expr(f"sum(if(km <= {radius}D, weight, 0)) AS {name}")
        for name, radius in radii_km.items()
    ]
    combined_df = cell_distances_df.union(point_distances_df).unionByName(
        sites_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*sites_df.columns).agg(*count_exprs)


def _aggregate_positions(points_df: DataFrame) -> DataFrame:
    """Return each distinct position with its grid cell and point count (``weight``)."""
    return (
        points_df.groupBy("lat", "lon")
        .agg(count("*").alias("weight"))
        .selectExpr(
            "CAST(lat AS DOUBLE) AS lat", "CAST(lon AS DOUBLE) AS lon", "weight"
        )
        .selectExpr(
            "*",
            f"floor(lat * {_CELLS_PER_DEGREE}) AS cell_y",
            f"pmod(floor(lon * {_CELLS_PER_DEGREE}), {_NUM_LONGITUDE_CELLS}) AS cell_x",
        )
    )


def _summarize_cells(positions_df: DataFrame) -> DataFrame:
    """Return each cell's total weight and the centre and radius of a circle bounding its points."""
    diagonal = "hypot(max(lat) - min(lat), max(lon) - min(lon))"
    return positions_df.groupBy(*_CELL_COLUMNS).agg(
        expr("sum(weight) AS weight"),
        expr("(min(lat) + max(lat)) / 2 AS lat"),
        expr("(min(lon) + max(lon)) / 2 AS lon"),
        expr(f"{diagonal} / 2 * {KM_PER_DEGREE}D + {_MARGIN_KM}D AS spread_km"),
    )


def _explode_candidate_cells(sites_df: DataFrame, radius_km: float) -> DataFrame:
    """Return a row per site and cell in its circle's bounding box, wrapping at the antimeridian."""
    lat_delta = f"{(radius_km + _MARGIN_KM) / KM_PER_DEGREE}D"
    lon_delta = f"{lat_delta} / cos(radians(abs(site_lat) + {lat_delta}))"

    def explode_cell_range(centre: str, delta: str) -> str:
        first, last = (
            f"floor(({centre} {sign} {delta}) * {_CELLS_PER_DEGREE})" for sign in "-+"
        )
        return f"explode(sequence({first}, {last}))"

    return (
        sites_df.selectExpr(
            "*",
            "CAST(centre_lat AS DOUBLE) AS site_lat",
            "CAST(centre_lon AS DOUBLE) AS site_lon",
        )
        .selectExpr("*", f"{explode_cell_range('site_lat', lat_delta)} AS cell_y")
        .selectExpr("*", f"{explode_cell_range('site_lon', lon_delta)} AS cell_x")
        .withColumn("cell_x", pmod("cell_x", lit(_NUM_LONGITUDE_CELLS)))
    )
