"""Spatiotemporal self-join that finds orders close enough to share a courier trip.

Order pairs are never shuffled, and high-volume addresses don't incur quadratic cost. Orders with
the same coordinates and timestamp are grouped into *units*, and each location's units are bucketed
into one-second *slices*. Units are joined to nearby slices on grid cell and time slot. Most slices
are resolved from their aggregates; only those that span the unit's timestamp or a boundary of its
time window are expanded into units.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
)

from platerun.functions import geo
from platerun.operators.skew import salted_join
from platerun.workspace import materialize

_SLICE_MICROS = 10**6
_INSTANT_COLUMNS = ["lat", "lon", "time"]
_SLICE_COLUMNS = ["other_lat", "other_lon", "slice"]
_CELL_COLUMNS = ["slot", "cell_y", "cell_x"]
# Pads the search margin so floating-point error can't exclude a partner on a cell boundary.
_MARGIN_FACTOR = 1.0001


def find_trip_partners(
    orders: DataFrame, max_minutes: float = 10, max_km: float = 0.5
) -> DataFrame:
    """Count the other orders within ``max_minutes`` and ``max_km`` of each, and find the nearest.

    Orders without a date or coordinates are excluded. The nearest partner is the closest in time,
    with ties broken by smallest ID. ``partner_id``, ``gap_ms`` and ``distance_km`` describe it,
    and are null if there is no partner.
    """
    window_us = round(max_minutes * 60 * 10**6)
    order_units = _assign_units(orders)
    units = order_units.groupBy("unit", *_INSTANT_COLUMNS).agg(
        count("*").alias("weight")
    )
    units = materialize(units, "units")
    candidate_units = units.selectExpr(
        "lat AS other_lat",
        "lon AS other_lon",
        f"floor(time / {_SLICE_MICROS}) AS slice",
        "weight",
        "struct(time, unit) AS first",
        "struct(time, unit) AS last",
    )
    slices = candidate_units.groupBy(*_SLICE_COLUMNS).agg(
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
        expr("min_by(last, struct(-last.time, last.unit)) AS last"),
    )
    unit_cells = _explode_grid_cells(
        units.drop("weight"), "lat", "lon", "time", "time", window_us, max_km, 0
    )
    slice_cells = _explode_grid_cells(
        slices, *_SLICE_COLUMNS[:2], "first.time", "last.time", window_us, max_km, 1
    )
    distance_km = geo.great_circle_km("lat", "lon", "other_lat", "other_lon")
    nearby = (
        salted_join(unit_cells, slice_cells, _CELL_COLUMNS)
        .filter(f"last.time >= time - {window_us} AND first.time <= time + {window_us}")
        .withColumn("km", distance_km)
        .filter(col("km") <= max_km)
    )
    needs_expansion = expr(f"""weight > 1 AND (time BETWEEN first.time AND last.time
        OR first.time < time - {window_us} OR last.time > time + {window_us})""")
    slices_to_expand = collect_list(
        when(needs_expansion, struct(*_SLICE_COLUMNS, "km"))
    ).alias("cut")
    slice_stats = materialize(
        nearby.groupBy("unit", "time").agg(
            *_slice_aggregates(~needs_expansion), slices_to_expand
        ),
        "partners",
    )
    expanded_stats = (
        salted_join(
            slice_stats.select("unit", "time", inline("cut")),
            candidate_units,
            _SLICE_COLUMNS,
        )
        .groupBy("unit")
        .agg(*_slice_aggregates(expr(f"abs(first.time - time) <= {window_us}")))
    )
    partner_stats = (
        slice_stats.select(*expanded_stats.columns)
        .union(expanded_stats)
        .groupBy("unit")
        .agg(
            expr("sum(orders) - 1 AS partner_count"), F.min("nearest").alias("nearest")
        )
    )
    return salted_join(
        order_units.select("delivery_id", "unit"), partner_stats, ["unit"]
    ).selectExpr(
        "delivery_id",
        "partner_count",
        "nearest.unit AS partner_id",
        "nearest.gap DIV 1000 AS gap_ms",
        "nearest.km AS distance_km",
    )


def _assign_units(orders: DataFrame) -> DataFrame:
    """Assign each order to a ``unit``, identified by the unit's smallest delivery ID.

    Orders with the same coordinates and timestamp form at most two units: the smallest ID, and
    all the rest. Each is the other's nearest partner, so all orders in a unit share one result.
    """
    valid_orders = orders.filter(
        geo.is_located() & isnotnull("delivery_date")
    ).selectExpr(
        "delivery_id",
        "double(destination_lat) AS lat",
        "double(destination_lon) AS lon",
        "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', delivery_date) AS time",
    )
    min_ids = valid_orders.groupBy(*_INSTANT_COLUMNS).agg(
        F.min("delivery_id").alias("smallest"), count("*").alias("n")
    )
    duplicate_keys = materialize(min_ids.filter("n > 1").drop("n"), "instants")
    remaining = salted_join(valid_orders, duplicate_keys, _INSTANT_COLUMNS).filter(
        "delivery_id != smallest"
    )
    second_ids = materialize(
        remaining.groupBy(*_INSTANT_COLUMNS).agg(F.min("delivery_id").alias("second")),
        "rest",
    )
    unit = least("delivery_id", "second").alias("unit")
    return salted_join(valid_orders, second_ids, _INSTANT_COLUMNS, "left").select(
        "delivery_id", *_INSTANT_COLUMNS, unit
    )


def _explode_grid_cells(
    df: DataFrame,
    lat: str,
    lon: str,
    start: str,
    end: str,
    window_us: int,
    max_km: float,
    margin_scale: int,
) -> DataFrame:
    """Emit one row per grid cell within ``margin_scale`` times the time and distance limits.

    Cells are twice as wide as the limits.
    """
    cell_height = 2 * max_km / geo.KM_PER_DEGREE
    num_lon_cells = math.floor(360 / cell_height)
    lat_margin = f"{margin_scale * _MARGIN_FACTOR * cell_height / 2}D"
    lon_margin = f"{lat_margin} / cos(radians(abs({lat}) + {lat_margin}))"

    def build_explode_expr(low: str, high: str, margin: str, size: float) -> str:
        bounds = (
            f"floor(({low} - {margin}) / {size}D), floor(({high} + {margin}) / {size}D)"
        )
        return f"explode(sequence({bounds}))"

    return (
        df.selectExpr(
            "*",
            f"{build_explode_expr(start, end, f'{margin_scale * window_us}L', 2 * window_us + 1)} AS slot",
        )
        .selectExpr(
            "*", f"{build_explode_expr(lat, lat, lat_margin, cell_height)} AS cell_y"
        )
        .selectExpr(
            "*",
            f"{build_explode_expr(lon, lon, lon_margin, 360 / num_lon_cells)} AS cell_x",
        )
        .withColumn("cell_x", pmod("cell_x", lit(num_lon_cells)))
    )


def _slice_aggregates(condition: Column) -> list[Column]:
    """Return order count and nearest partner aggregates over the slices matching ``condition``.

    Matching slices must not straddle the unit's timestamp.
    """
    closest = expr("if(last.time < time, last, first)")
    gap = F.abs(closest["time"] - col("time"))
    candidate = struct(gap.alias("gap"), closest["unit"].alias("unit"), "km")
    return [
        F.sum(when(condition, col("weight"))).alias("orders"),
        F.min(when(condition & (closest["unit"] != col("unit")), candidate)).alias(
            "nearest"
        ),
    ]
