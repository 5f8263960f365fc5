"""Totals by date and district that count each order once, consistent with the order table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from platerun.functions.addresses import district
from platerun.functions.money import sum_money
from platerun.operators.decode import filter_accepted
from platerun.operators.increments import apply_increments
from platerun.operators.versions import (
    compare_with_existing,
    last_per_key,
    to_signed_changes,
)
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    TEXT,
    DedupPolicy,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import DELETED_COLUMN, collect_distinct_days
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer
from platerun.streaming.first_messages import get_dates_for_seen_keys
from platerun.workspace import cached

COUNTED_ORDERS = TableSpec(
    "counted_orders",
    build_schema(
        ARRIVAL_SCHEMA,
        delivery_id=TEXT,
        delivery_date=DATE,
        district=TEXT,
        food_price=DOUBLE,
        delivery_charge=INT,
    ),
    key=("delivery_id",),
    keep=DedupPolicy.LAST_ARRIVAL,
    dated_by="delivery_date",
)
CORRECTED_TOTALS = TableSpec(
    "corrected_totals",
    build_schema(
        delivery_date=DATE,
        district=TEXT,
        order_count=LONG,
        total_food_price=MONEY,
        total_delivery_charge=MONEY,
    ),
    key=("delivery_date", "district"),
    dated_by="delivery_date",
)


class CorrectedTotals(TopicConsumer):
    """Maintains the totals, retracting an order's previous contribution when it is re-sent.

    Streaming aggregations don't support retractions, so the job stores each ID's contribution in
    the ``counted_orders`` table and converts every batch to signed increments. The state store
    tracks the dates seen for each ID, so a batch reads only the dates of its re-sent orders.
    """

    name = "corrected_totals"
    tables = (COUNTED_ORDERS, CORRECTED_TOTALS)
    columns = (
        "delivery_id",
        "delivery_date",
        "delivery_destination",
        "food_price",
        "delivery_charge",
    )

    def aggregate(self, decoded: DataFrame) -> DataFrame:
        seeds = self.seeds_from(COUNTED_ORDERS, ["delivery_id", "delivery_date"])
        orders = filter_accepted(decoded).withColumn(
            "delivery_date", to_date("delivery_date")
        )
        return get_dates_for_seen_keys(orders, ["delivery_id"], "delivery_date", seeds)

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        yield partial(self._correct, batch)

    def _correct(self, batch: MicroBatch) -> None:
        orders_table, totals_table = map(self.outputs.parquet_table, self.tables)
        order_versions = batch.orders.withColumns(
            {
                "delivery_date": to_date("delivery_date"),
                "district": district(col("delivery_destination")),
            }
        ).selectExpr(*COUNTED_ORDERS.columns)
        days = collect_distinct_days(batch.changed, "explode(dates)")
        existing_orders = orders_table.read_keys(
            order_versions.select("delivery_id"), before=batch.tag, days=days
        )
        latest_orders = last_per_key(order_versions, COUNTED_ORDERS.key)
        with cached(
            compare_with_existing(
                latest_orders, existing_orders, COUNTED_ORDERS
            ).filter("wins")
        ) as upserts:
            orders_table.upsert(upserts.hint("rebalance"), batch.tag)
            increments = (
                to_signed_changes(
                    upserts, [*CORRECTED_TOTALS.key, "food_price", "delivery_charge"]
                )
                .groupBy(*CORRECTED_TOTALS.key)
                .agg(
                    F.sum("sign").alias("order_count"),
                    sum_money(expr("sign * food_price")).alias("total_food_price"),
                    sum_money(expr("sign * delivery_charge")).alias(
                        "total_delivery_charge"
                    ),
                )
            )
            old_totals = totals_table.read(
                before=batch.tag,
                days={*days, *collect_distinct_days(upserts, "delivery_date")},
            )
            new_totals = apply_increments(increments, old_totals, CORRECTED_TOTALS)
            totals_table.upsert(
                new_totals.withColumn(DELETED_COLUMN, expr("order_count = 0")),
                batch.tag,
            )
