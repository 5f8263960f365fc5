"""Demand per district over a one-hour sliding window, for the live dashboard."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, window

from platerun.functions.addresses import district
from platerun.functions.money import money, sum_money
from platerun.operators.decode import filter_accepted
from platerun.schemas import LONG, MONEY, TEXT, TIMESTAMP_NTZ, TableSpec, build_schema
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"

DISTRICT_DEMAND = TableSpec(
    "sliding_district_demand",
    build_schema(
        window_start=TIMESTAMP_NTZ,
        district=TEXT,
        message_count=LONG,
        total_food_price=MONEY,
    ),
    key=("window_start", "district"),
)


class SlidingDemand(TopicConsumer):
    """Counts messages per district in event-time windows. Late messages update old windows."""

    name = "sliding_demand"
    tables = (DISTRICT_DEMAND,)
    columns = ("delivery_date", "delivery_destination", "food_price")
    needs_orders = False
    has_large_state = True

    def aggregate(self, decoded_df: DataFrame) -> DataFrame:
        return (
            filter_accepted(decoded_df)
            .withColumn("district", district(col("delivery_destination")))
            .withColumn("food_price", money(col("food_price")))
            .groupBy(window("delivery_date", WINDOW_LENGTH, WINDOW_STEP), "district")
            .agg(
                count("*").alias("message_count"),
                sum_money(col("food_price")).alias("total_food_price"),
            )
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        demand_df = batch.changed.withColumn("window_start", col("window.start"))
        yield partial(self.outputs.upsert_few, DISTRICT_DEMAND, demand_df, batch.tag)
