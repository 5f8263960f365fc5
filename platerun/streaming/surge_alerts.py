"""Alerts for hours when a district's order count far exceeds its baseline from the prior week."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, to_date, unix_date, zeroifnull

from platerun.functions.addresses import district
from platerun.functions.clock import start_of_hour
from platerun.operators.decode import filter_accepted
from platerun.operators.increments import apply_increments
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import DELETED_COLUMN, collect_distinct_days
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer
from platerun.streaming.first_messages import get_first_messages

# An alert requires at least MIN_ORDERS and over SURGE_FACTOR times the hour's PRIOR_DAYS mean.
MIN_ORDERS = 5
SURGE_FACTOR = 3
PRIOR_DAYS = 7

_SLOT_SCHEMA = build_schema(district=TEXT, hour_start=TIMESTAMP_NTZ)
_SLOT_COLUMNS = _SLOT_SCHEMA.fieldNames()

HOURLY_ORDERS = TableSpec(
    "hourly_orders",
    build_schema(_SLOT_SCHEMA, order_count=LONG),
    tuple(_SLOT_COLUMNS),
    dated_by="hour_start",
)
SURGE_ALERTS = TableSpec(
    "surge_alerts",
    build_schema(_SLOT_SCHEMA, order_count=LONG, prior_count=LONG),
    tuple(_SLOT_COLUMNS),
    dated_by="hour_start",
)


class SurgeAlerts(TopicConsumer):
    """Counts distinct orders per district and hour, and keeps the alerts in sync with the counts.

    A late order raises the baseline for the same hour on the following days, so those hours are
    also re-evaluated, and alerts that no longer apply are retracted.
    """

    name = "surge_alerts"
    tables = (HOURLY_ORDERS, SURGE_ALERTS)
    columns = ("delivery_id", "delivery_date", "delivery_destination")
    needs_orders = False
    adds_to_tables = True
    has_large_state = True

    def aggregate(self, decoded_df: DataFrame) -> DataFrame:
        orders_df = filter_accepted(decoded_df).select(
            district(col("delivery_destination")).alias("district"),
            start_of_hour(col("delivery_date")).alias("hour_start"),
            "delivery_id",
            *ARRIVAL_COLUMNS,
        )
        return (
            get_first_messages(orders_df, [*_SLOT_COLUMNS, "delivery_id"])
            .filter("NOT overtakes")
            .select(*_SLOT_COLUMNS)
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        yield partial(self._update, batch)

    def _update(self, batch: MicroBatch) -> None:
        counts_table, alerts_table = map(self.outputs.parquet_table, self.tables)
        increments_df = batch.changed.groupBy(*_SLOT_COLUMNS).agg(
            count("*").alias("order_count")
        )
        days = collect_distinct_days(batch.changed, "hour_start")
        stored_df = counts_table.read_keys(
            increments_df.select(*_SLOT_COLUMNS), before=batch.tag, days=days
        )
        changed_df = counts_table.upsert(
            apply_increments(increments_df, stored_df, HOURLY_ORDERS), batch.tag
        )

        days = {
            day + offset
            for day in days
            for offset in range(-PRIOR_DAYS, PRIOR_DAYS + 1)
        }
        counts_df = counts_table.read_keys(
            _shift_slots_by_days(changed_df, -PRIOR_DAYS, PRIOR_DAYS), days=days
        )
        evaluated_df = _flag_surges(counts_df).join(
            _shift_slots_by_days(changed_df, 0, PRIOR_DAYS), _SLOT_COLUMNS, "left_semi"
        )
        active_alerts_df = alerts_table.read(before=batch.tag, days=days).selectExpr(
            *_SLOT_COLUMNS, "true AS was_surge"
        )
        updates_df = evaluated_df.join(active_alerts_df, _SLOT_COLUMNS, "left").filter(
            "is_surge OR was_surge"
        )
        alerts_table.upsert(
            updates_df.withColumn(DELETED_COLUMN, expr("NOT is_surge")), batch.tag
        )


def _shift_slots_by_days(
    slots_df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return each slot shifted by every day offset in the given inclusive range."""
    offsets_df = slots_df.selectExpr(
        *_SLOT_COLUMNS, f"explode(sequence({min_offset}, {max_offset})) AS days"
    )
    return offsets_df.selectExpr(
        "district", "timestampadd(DAY, days, hour_start) AS hour_start"
    )


def _flag_surges(counts_df: DataFrame) -> DataFrame:
    """Add ``prior_count`` and ``is_surge``. Each window partition has at most one row per date."""
    prior_week_window = (
        Window.partitionBy("district", hour("hour_start"))
        .orderBy(unix_date(to_date("hour_start")))
        .rangeBetween(-PRIOR_DAYS, -1)
    )
    is_surge = f"order_count >= {MIN_ORDERS} AND {PRIOR_DAYS} * order_count > {SURGE_FACTOR} * prior_count"
    prior_count = zeroifnull(F.sum("order_count").over(prior_week_window))
    return counts_df.withColumn("prior_count", prior_count).withColumn(
        "is_surge", expr(is_surge)
    )
