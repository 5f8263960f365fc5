"""Keep daily category totals in sync with the order table by restating only the affected dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date, zeroifnull

from platerun.functions.money import money, sum_money
from platerun.jobs.intake import take_in
from platerun.jobs.merge import compare_with_order_table
from platerun.jobs.order_dates import get_stored_dates
from platerun.operators.versions import to_signed_changes
from platerun.outputs import Outputs
from platerun.schemas import (
    DATE,
    DELIVERY_INFORMATION,
    LONG,
    MONEY,
    TEXT,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import DELETED_COLUMN, collect_distinct_days
from platerun.workspace import materialize

DAILY_CATEGORY_TOTALS = TableSpec(
    "daily_category_totals",
    build_schema(
        delivery_date=DATE, food_category=TEXT, order_count=LONG, total_food_price=MONEY
    ),
    key=("delivery_date", "food_category"),
    dated_by="delivery_date",
)
_KEY_COLUMNS = list(DAILY_CATEGORY_TOTALS.key)


def compute_all_daily_totals(outputs: Outputs) -> None:
    """Recompute the totals for all dates from the order table and overwrite the totals table."""
    orders = outputs.parquet_table(DELIVERY_INFORMATION).read(
        columns=[*_KEY_COLUMNS, "food_price"]
    )
    totals = _aggregate_deltas(orders.withColumn("sign", lit(1)))
    outputs.parquet_table(DAILY_CATEGORY_TOTALS).replace(totals)


def apply_increment(
    outputs: Outputs, messages: DataFrame, name: str = "increment"
) -> DataFrame:
    """Upsert an incremental batch of messages into the order table and restate the affected dates.

    The affected dates are the previous and current dates of the orders in the batch. New totals
    are derived from the old totals and the changed rows; both tables are read only for those dates.

    Args:
        name: Batch name, such as its date. A partially failed run can be retried with the same
            name and messages, and rerunning a completed batch is a no-op. Different messages are
            treated as a new batch regardless of the name.

    Returns:
        The old and new totals for every category on the affected dates.
    """
    orders, quarantine_writes, digest = take_in(outputs, messages)
    tag = f"{name}.{digest}"
    order_table, totals_table = map(
        outputs.parquet_table, (DELIVERY_INFORMATION, DAILY_CATEGORY_TOTALS)
    )
    days = {
        *get_stored_dates(outputs, orders),
        *collect_distinct_days(orders, "delivery_date"),
    }
    comparison_df = materialize(
        compare_with_order_table(outputs, orders, tag, days), "increment"
    )
    restated_df = materialize(
        _restate_totals(comparison_df, totals_table.read(before=tag, days=days)),
        "restated",
    )
    outputs.write(
        [
            partial(order_table.upsert, comparison_df.filter("wins"), tag),
            partial(
                totals_table.upsert,
                restated_df.withColumn(DELETED_COLUMN, expr("order_count = 0")),
                tag,
            ),
            *quarantine_writes,
        ]
    )
    return restated_df


def _restate_totals(comparison_df: DataFrame, old_totals: DataFrame) -> DataFrame:
    dates_expr = (
        "array(to_date(held.delivery_date), if(wins, to_date(delivery_date), NULL))"
    )
    affected_dates = comparison_df.selectExpr(
        f"explode({dates_expr}) AS delivery_date"
    ).distinct()
    affected_totals = old_totals.join(affected_dates, "delivery_date", "left_semi")
    old_df = affected_totals.selectExpr(*_KEY_COLUMNS, "struct(*) AS old")
    deltas = _aggregate_deltas(
        to_signed_changes(comparison_df, [*_KEY_COLUMNS, "food_price"])
    )
    old_count = zeroifnull("old.order_count")
    old_price = zeroifnull("old.total_food_price")
    return old_df.join(deltas, _KEY_COLUMNS, "full").select(
        *_KEY_COLUMNS,
        old_count.alias("old_order_count"),
        money(old_price).alias("old_food_price"),
        (old_count + zeroifnull("order_count")).alias("order_count"),
        money(old_price + zeroifnull("total_food_price")).alias("total_food_price"),
    )


def _aggregate_deltas(orders: DataFrame) -> DataFrame:
    return (
        orders.dropna(subset=_KEY_COLUMNS)
        .groupBy(to_date("delivery_date").alias("delivery_date"), "food_category")
        .agg(
            F.sum("sign").alias("order_count"),
            sum_money(expr("sign * food_price")).alias("total_food_price"),
        )
    )
