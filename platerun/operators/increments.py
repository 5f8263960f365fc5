"""Incremental updates to stored totals, without rescanning the source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platerun.schemas import TableSpec


def apply_increments(
    increments: DataFrame, stored_totals: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return updated totals for the keys in ``increments``. Both inputs need ``spec``'s columns."""
    previous = stored_totals.selectExpr(*spec.key, "struct(*) AS previous")
    total_exprs = [
        f"{name} + coalesce(previous.{name}, 0) AS {name}" for name in spec.values
    ]
    return increments.join(previous, list(spec.key), "left").selectExpr(
        *spec.key, *total_exprs
    )
