"""Message-level history plans: changelogs, versions, conflicts and redelivery overcounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from platerun import schemas
from platerun.config import JobConfig
from platerun.jobs.backfill import ORDER_HISTORY, rebuild_history
from platerun.operators.changelog import find_duplicate_messages, build_totals_changelog
from platerun.operators.decode import decode_accepted_orders
from platerun.operators.totals import to_common_schema
from platerun.operators.versions import get_latest_orders
from platerun.outputs import Outputs
from platerun.reports.topic_quality import overcount_by_date
from platerun.sources.tables import order_messages, stored_deliveries, read_topic_orders
from platerun.sources.topic import arrived_before
from platerun.streaming.changelog import TotalsChangelog, changelog_of


def pay_per_destination_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals by date and district as each accepted message arrives."""
    return build_totals_changelog(
        schemas.PAY_PER_DESTINATION, read_topic_orders(spark, data_dir)
    )


def charge_per_day_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running charge total by month and weekday as each accepted message arrives."""
    return build_totals_changelog(
        schemas.CHARGE_PER_DAY, read_topic_orders(spark, data_dir)
    )


def pay_per_category_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running food total by date and category as each accepted message arrives."""
    return build_totals_changelog(
        schemas.PAY_PER_CATEGORY, read_topic_orders(spark, data_dir)
    )


def stream_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three changelogs and union them, with one row per accepted message and table."""
    outputs = TotalsChangelog(spark, JobConfig.trial_on(spark, data_dir)).drain()
    changelogs = [
        to_common_schema(
            table, outputs.read(changelog_of(table)), *schemas.POSITION_COLUMNS
        )
        for table in schemas.TOTALS_TABLES
    ]
    return reduce(DataFrame.union, changelogs)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of every order with its validity interval (SCD Type 2)."""
    outputs = Outputs.in_new_workspace(spark, "history")
    rebuild_history(outputs, read_topic_orders(spark, data_dir))
    return outputs.read(ORDER_HISTORY)


def order_table_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """Build an order table snapshot from stored orders and the messages before a UTC timestamp.

    Later messages are filtered out in the scan, before decoding.
    """
    messages_df = order_messages(spark, data_dir).filter(arrived_before(moment))
    stored_df = stored_deliveries(spark, data_dir)
    return get_latest_orders(
        stored_df, decode_accepted_orders(messages_df), schemas.ORDER_DETAIL_COLUMNS
    )


def index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicates an initially empty index would reject, and whether their data changed."""
    return find_duplicate_messages(read_topic_orders(spark, data_dir))


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the running totals exceed the deduplicated order table, per order date."""
    return overcount_by_date(read_topic_orders(spark, data_dir))
