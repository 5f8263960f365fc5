"""Failure and recovery drills for the streaming job, plus topic archiving and replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platerun.config import JobConfig
from platerun.operators.decode import decode_messages
from platerun.reports.topic_quality import blocked_partitions
from platerun.schemas import INDEX_CONFLICTS, ORDER_OUTPUTS, REJECTS
from platerun.sources import tables
from platerun.sources.topic import FileTopic, arrived_before
from platerun.streaming import drills
from platerun.streaming.archive import TopicArchiver, build_archive_manifest
from platerun.streaming.order_stream import OrderStream

# Default message arrival time (UTC) at which the drills interrupt the job.
INTERRUPTION_TIME = "2024-12-01 00:00:00"
# UTC dates on which each subsequent input batch of the freshness drill starts.
RELEASE_DATES = ("2025-01-27", "2025-01-28", "2025-01-29", "2025-01-30", "2025-01-31")


def stream_restart_from_checkpoint(
    spark: SparkSession, data_dir: str, stop_at: str = INTERRUPTION_TIME
) -> DataFrame:
    """Stop the job and resume it from its checkpoint; return an output summary for each run."""
    return drills.run_restart_drill(
        tables.order_messages(spark, data_dir), arrived_before(stop_at)
    )


def stream_cold_start_replay(
    spark: SparkSession, data_dir: str, stop_at: str = INTERRUPTION_TIME
) -> DataFrame:
    """Replay the topic after checkpoint loss; return a summary of the outputs and ID conflicts."""
    messages = tables.order_messages(spark, data_dir)
    outputs = drills.run_cold_start_drill(messages, arrived_before(stop_at))
    return outputs.summary([*ORDER_OUTPUTS, REJECTS, INDEX_CONFLICTS])


def stream_write_retry(
    spark: SparkSession, data_dir: str, fail_at: str = INTERRUPTION_TIME
) -> DataFrame:
    """Inject a failure after a totals write commits; return the totals, which are unaffected."""
    messages = tables.order_messages(spark, data_dir)
    return drills.run_failed_write_drill(
        messages, arrived_before(fail_at)
    ).totals_listing()


def stream_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in strict mode, and report where a poison message blocks each partition."""
    failure = drills.run_strict_mode_drill(spark, tables.get_order_topic(data_dir))
    blocked = blocked_partitions(
        decode_messages(tables.order_messages(spark, data_dir))
    )
    return blocked.withColumn("run_failed", lit(failure is not None))


def apply_recovered_orders(
    spark: SparkSession, data_dir: str, stop_at: str = INTERRUPTION_TIME
) -> DataFrame:
    """Stream, apply the orders recovered from quarantine, then repeat; return all output rows."""
    messages = tables.order_messages(spark, data_dir)
    return drills.run_recovery_drill(messages, arrived_before(stop_at)).listing()


def stream_sink_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into an index that rejects and throttles documents; return each message's outcome."""
    return drills.run_rejection_drill(spark, tables.get_order_topic(data_dir))


def stream_output_freshness(
    spark: SparkSession, data_dir: str, release_dates: Sequence[str] = RELEASE_DATES
) -> DataFrame:
    """Stream daily batches on top of the stored history; report output visibility and latency."""
    batch_index = sum(
        (~arrived_before(f"{date} 00:00:00")).cast("int") for date in release_dates
    )
    batch_filters = [batch_index == i for i in range(len(release_dates) + 1)]
    return drills.run_freshness_drill(
        tables.order_messages(spark, data_dir), batch_filters, data_dir
    )


def consumer_group_lag(
    spark: SparkSession,
    data_dir: str,
    group: str = "order-stream",
    stop_at: str = "2025-01-31 00:00:00",
) -> DataFrame:
    """Run the job as a consumer group up to ``stop_at`` (UTC); return its lag per partition."""
    return drills.run_lag_drill(
        tables.order_messages(spark, data_dir), ~arrived_before(stop_at), group
    )


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by date as JSON Lines; return a manifest per date and partition."""
    return build_archive_manifest(_archive_topic(spark, data_dir).read(spark))


def replay_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, then run the streaming job from the archive; return an output summary."""
    config = JobConfig.in_new_workspace(
        spark, "replay", _archive_topic(spark, data_dir)
    )
    return OrderStream(spark, config).drain().summary()


def _archive_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    archiver = TopicArchiver(spark, JobConfig.trial_on(spark, data_dir))
    archiver.drain()
    return archiver.archive
