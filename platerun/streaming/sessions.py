"""Sessionize orders by user to identify add-on orders that could share a delivery."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, window

from platerun.functions.money import sum_money
from platerun.schemas import LONG, MONEY, TEXT, TIMESTAMP_NTZ, TableSpec, build_schema
from platerun.sinks.parquet_table import DELETED_COLUMN, collect_distinct_days
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer

MAX_GAP = "30 minutes"

CUSTOMER_SESSIONS = TableSpec(
    "customer_sessions",
    build_schema(
        user_id=TEXT,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        message_count=LONG,
        total_food_price=MONEY,
    ),
    key=("user_id", "session_start"),
    # The few sessions longer than a day go in the null date partition, which every batch reads.
    dated_by="if(session_end <= session_start + INTERVAL 1 DAY, session_start, NULL)",
)


class CustomerSessions(TopicConsumer):
    """Merges each micro-batch into the stored sessions of the affected users.

    Spark's session windows can't be updated without a watermark, and here a message may arrive
    months late and merge two old sessions. The session table therefore serves as the state, and
    each batch reads only the partitions around its order dates.
    """

    name = "customer_sessions"
    tables = (CUSTOMER_SESSIONS,)
    columns = ("user_id", "delivery_date", "food_price")
    adds_to_tables = True

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        yield partial(self._update, batch)

    def _update(self, batch: MicroBatch) -> None:
        sessions_table = self.outputs.parquet_table(CUSTOMER_SESSIONS)
        orders_df = batch.orders.filter("user_id IS NOT NULL")
        min_date_expr = f"to_date(delivery_date - INTERVAL {MAX_GAP}) - 1"
        max_date_expr = f"to_date(delivery_date + INTERVAL {MAX_GAP})"
        days = {
            None,
            *collect_distinct_days(
                orders_df, f"explode(sequence({min_date_expr}, {max_date_expr}))"
            ),
        }
        stored_df = sessions_table.read_keys(
            orders_df.select("user_id"), before=batch.tag, days=days
        )
        sessions_table.upsert(compute_session_changes(stored_df, orders_df), batch.tag)


def compute_session_changes(stored_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return new and extended sessions, plus tombstones for sessions merged into others."""
    intervals_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        _preaggregate_sessions(orders_df)
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = expr(
        f"if(session_start <= reach + INTERVAL {MAX_GAP}, NULL, session_start)"
    )
    merged_df = intervals_df.withColumn("reach", max_prior_end).withColumn(
        "start", F.max(new_start).over(user_window)
    )
    # A stored session that now starts earlier also emits a tombstone for its old key.
    keys_expr = (
        "if(is_new OR start = session_start, array(start), array(start, session_start))"
    )
    return (
        merged_df.selectExpr("*", f"explode({keys_expr}) AS key_start")
        .groupBy("user_id", col("key_start").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("message_count").alias("message_count"),
            sum_money(col("total_food_price")).alias("total_food_price"),
            expr("bool_or(key_start != start)").alias(DELETED_COLUMN),
            bool_or("is_new").alias("has_grown"),
        )
        .filter(f"has_grown OR {DELETED_COLUMN}")
    )


def _preaggregate_sessions(orders_df: DataFrame) -> DataFrame:
    """Pre-aggregate orders in tumbling windows of ``MAX_GAP``, which can't span two sessions.

    This happens before the shuffle and yields at most 48 rows per user per day, which limits skew
    from the shared guest account in the window function that follows.
    """
    return (
        orders_df.groupBy("user_id", window("delivery_date", MAX_GAP))
        .agg(
            F.min("delivery_date").alias("session_start"),
            F.max("delivery_date").alias("session_end"),
            count("*").alias("message_count"),
            sum_money(col("food_price")).alias("total_food_price"),
            lit(True).alias("is_new"),
        )
        .drop("window")
    )
