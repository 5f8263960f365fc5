"""Lookup of the dates stored for given order IDs, without a full scan of the order table.

IDs are random, so no table layout allows pruning by ID. Spark's state store supports point
lookups, which a batch job can use by running a streaming query once per lookup request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platerun.outputs import Outputs
from platerun.schemas import DELIVERY_INFORMATION
from platerun.session import changed_settings
from platerun.sinks.parquet_table import Days, collect_distinct_days
from platerun.sources.topic import READ_ALL_FILES_OPTIONS
from platerun.streaming.first_messages import get_dates_for_seen_keys
from platerun.streaming.job import get_state_store_settings
from platerun.streaming.state_seeds import StateSeeds

_ORDER_DATE_COLUMNS = ("delivery_id", "delivery_date")


def get_stored_dates(outputs: Outputs, orders: DataFrame) -> Days:
    """Return a superset of the dates ever stored in the order table for the IDs in ``orders``.

    The first call scans two columns of the whole table; later calls read only newly written data.
    """
    spark = outputs.spark
    checkpoint_dir = f"{outputs.config.checkpoint_dir}/order_dates"
    table = outputs.parquet_table(DELIVERY_INFORMATION)
    seeds = StateSeeds(table, _ORDER_DATE_COLUMNS, checkpoint_dir).stream()
    orders.select(*_ORDER_DATE_COLUMNS).write.parquet(
        f"{checkpoint_dir}/questions", mode="append"
    )
    reader = spark.readStream.schema(seeds.schema).options(**READ_ALL_FILES_OPTIONS)
    lookup_requests = reader.parquet(f"{checkpoint_dir}/questions")
    days: set[int | None] = {None}
    writer = (
        get_dates_for_seen_keys(
            lookup_requests, ["delivery_id"], "delivery_date", seeds
        )
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, _: days.update(
                collect_distinct_days(batch_df, "explode(dates)")
            )
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with changed_settings(spark, get_state_store_settings(spark, is_large=True)):
        query = writer.start()
    query.awaitTermination()
    return days
