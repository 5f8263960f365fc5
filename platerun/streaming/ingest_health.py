"""Hourly ingestion metrics for the topic: accepted messages and rejected messages by reason."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from platerun.functions.clock import start_of_hour
from platerun.operators.decode import REJECT_REASONS
from platerun.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, TableSpec, build_schema
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer

OUTCOMES = ("accepted", *REJECT_REASONS)

INGEST_HEALTH = TableSpec(
    "ingest_health",
    build_schema(
        arrival_hour=TIMESTAMP_NTZ,
        outcome=TEXT,
        message_count=LONG,
        value_bytes=LONG,
        hour_share=DOUBLE,
    ),
    key=("arrival_hour", "outcome"),
)


class IngestHealth(TopicConsumer):
    """Aggregates message and byte counts by UTC arrival hour and outcome.

    The state has one row per hour with counters for every outcome, because a single new message
    changes the share of every outcome in that hour.
    """

    name = "ingest_health"
    tables = (INGEST_HEALTH,)
    columns = ("zeroifnull(octet_length(msg_value)) AS value_bytes",)
    needs_orders = False

    def aggregate(self, decoded_df: DataFrame) -> DataFrame:
        counter_exprs = [
            expr(f"sum(if(outcome = '{outcome}', {increment}, 0)) AS {outcome}_{unit}")
            for outcome in OUTCOMES
            for unit, increment in (("messages", "1"), ("bytes", "value_bytes"))
        ]
        return (
            decoded_df.withColumn("outcome", coalesce("reject_reason", lit("accepted")))
            .groupBy(start_of_hour(col("msg_time")).alias("arrival_hour"))
            .agg(count("*").alias("hour_messages"), *counter_exprs)
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        stack_args = ", ".join(
            f"'{name}', {name}_messages, {name}_bytes" for name in OUTCOMES
        )
        unpivot_expr = f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, message_count, value_bytes)"
        metrics_df = (
            batch.changed.selectExpr("arrival_hour", "hour_messages", unpivot_expr)
            .filter("message_count > 0")
            .selectExpr("*", "message_count / hour_messages AS hour_share")
        )
        yield partial(self.outputs.upsert_few, INGEST_HEALTH, metrics_df, batch.tag)
