"""Exact money arithmetic: amounts are rounded once, so sums don't depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from platerun.schemas import MONEY

_MONEY_SQL_TYPE = MONEY.simpleString()


def money(amount: Column) -> Column:
    """Cast to ``MONEY``, rounding the shortest decimal representation half up to four places."""
    return amount.cast(_MONEY_SQL_TYPE)


def money_or_zero(amount: Column) -> Column:
    return money(coalesce(amount, lit(0)))


def sum_money(amount: Column) -> Column:
    """Aggregate the rounded amounts into an exact sum; null if there are no non-null amounts."""
    return money(F.sum(money(amount)))
