"""Pricing rules for new orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround

from platerun.functions.logic import finite_or_null

# Pricing constants and the inclusive input ranges of a typical order.
PRICE_STEP = 10
CHARGE_PER_KM = 500
UNIT_PRICE_RANGE = (5000, 12000)
QUANTITY_RANGE = (1, 4)
DISTANCE_RANGE_KM = (0.2, 3.0)
BASE_CHARGE_RANGE = (1000, 5000)


def _round_to_price_step(amount: Column) -> Column:
    """Round to the nearest multiple of ten using half-even (banker's) rounding."""
    return bround(amount, -1)


def food_price(unit_price: Column, quantity: Column) -> Column:
    """Return the rounded product of unit price and quantity, as ``bigint`` to avoid overflow."""
    return _round_to_price_step(unit_price.cast("bigint") * quantity)


def delivery_charge(base_charge: Column, distance_km: Column) -> Column:
    """Return the rounded sum of the base and distance charges, or null if it isn't finite."""
    return finite_or_null(
        _round_to_price_step(base_charge + CHARGE_PER_KM * distance_km)
    )
