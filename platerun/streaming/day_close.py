"""Daily category totals with a cutoff after midnight. Late arrivals are recorded as adjustments."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, timestamp_add, to_date, when

from platerun.functions import clock
from platerun.functions.money import money, sum_money
from platerun.operators.decode import filter_accepted
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    DATE,
    LONG,
    MONEY,
    POSITION_COLUMNS,
    TEXT,
    TableSpec,
    build_schema,
)
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer

GRACE_HOURS = 2

DAY_CLOSE_TOTALS = TableSpec(
    "day_close_totals",
    build_schema(
        delivery_date=DATE,
        food_category=TEXT,
        on_time_count=LONG,
        on_time_food_price=MONEY,
        late_count=LONG,
        late_food_price=MONEY,
    ),
    key=("delivery_date", "food_category"),
)
ADJUSTMENTS = TableSpec(
    "adjustments",
    build_schema(
        ARRIVAL_SCHEMA,
        delivery_id=TEXT,
        delivery_date=DATE,
        food_category=TEXT,
        food_price=MONEY,
    ),
    key=POSITION_COLUMNS,
)


class DayClose(TopicConsumer):
    """Splits each date's totals into on-time and late arrivals, based on that date's cutoff.

    Lateness is determined by the broker's append time rather than a watermark, so a replay produces
    the same daily results as the live run.
    """

    name = "day_close"
    tables = (DAY_CLOSE_TOTALS, ADJUSTMENTS)
    columns = ("delivery_id", "delivery_date", "food_category", "food_price")

    def aggregate(self, decoded: DataFrame) -> DataFrame:
        is_late = col("is_late")
        price = col("food_price")
        return (
            self._booked(filter_accepted(decoded))
            .groupBy(*DAY_CLOSE_TOTALS.key)
            .agg(
                count_if(~is_late).alias("on_time_count"),
                sum_money(when(is_late, 0).otherwise(price)).alias(
                    "on_time_food_price"
                ),
                count_if(is_late).alias("late_count"),
                sum_money(when(is_late, price).otherwise(0)).alias("late_food_price"),
            )
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        adjustments = self._booked(batch.orders).filter("is_late")
        yield partial(
            self.outputs.upsert_few, DAY_CLOSE_TOTALS, batch.changed, batch.tag
        )
        yield partial(self.outputs.upsert_few, ADJUSTMENTS, adjustments, batch.tag)

    def _booked(self, orders: DataFrame) -> DataFrame:
        date = to_date("delivery_date")
        cutoff = timestamp_add(
            "HOUR", lit(24 + GRACE_HOURS), date.cast("timestamp_ntz")
        )
        return orders.withColumns(
            {
                "delivery_date": date,
                "food_price": money(col("food_price")),
                "is_late": clock.to_local(col("msg_time"), self.config.zone) >= cutoff,
            }
        )
