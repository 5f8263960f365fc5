"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Evaluation short-circuits."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def projection_barrier(**columns: Column) -> Column:
    """Compute ``columns`` in a single-row generator that acts as an optimisation barrier.

    A plain projection is slower for expensive expressions for two reasons. Predicate pushdown
    copies the expression into each downstream filter, and whole-stage codegen compiles consecutive
    projections into one method, which the JVM won't JIT-compile if it grows too large.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
