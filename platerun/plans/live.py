"""Streaming plans for dashboards and alerts. Each drains the topic and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun.config import JobConfig
from platerun.outputs import Outputs
from platerun.streaming.consumer import TopicConsumer
from platerun.streaming.corrected_totals import CORRECTED_TOTALS, CorrectedTotals
from platerun.streaming.day_close import DAY_CLOSE_TOTALS, DayClose
from platerun.streaming.ingest_health import INGEST_HEALTH, IngestHealth
from platerun.streaming.live_map import LIVE_MAP, LiveMap
from platerun.streaming.sessions import CUSTOMER_SESSIONS, CustomerSessions
from platerun.streaming.sliding_demand import DISTRICT_DEMAND, SlidingDemand
from platerun.streaming.surge_alerts import SURGE_ALERTS, SurgeAlerts


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per date and district, with redelivered orders replacing earlier versions."""
    return _run_to_completion(CorrectedTotals, spark, data_dir).read(CORRECTED_TOTALS)


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order count and the latest order for each map tile."""
    return _run_to_completion(LiveMap, spark, data_dir).read(LIVE_MAP)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages, and rejected messages by reason, per arrival hour."""
    return _run_to_completion(IngestHealth, spark, data_dir).read(INGEST_HEALTH)


def stream_day_close_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category totals, split into on-time and late messages at the daily cutoff."""
    return _run_to_completion(DayClose, spark, data_dir).read(DAY_CLOSE_TOTALS)


def stream_sliding_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count and revenue per district in one-hour windows sliding by 15 minutes."""
    return _run_to_completion(SlidingDemand, spark, data_dir).read(DISTRICT_DEMAND)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a district's demand exceeded three times its mean over the preceding week."""
    return _run_to_completion(SurgeAlerts, spark, data_dir).read(SURGE_ALERTS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's orders into sessions with a maximum inactivity gap of 30 minutes."""
    return _run_to_completion(CustomerSessions, spark, data_dir).read(CUSTOMER_SESSIONS)


def _run_to_completion(
    job: type[TopicConsumer], spark: SparkSession, data_dir: str
) -> Outputs:
    return job(spark, JobConfig.trial_on(spark, data_dir)).drain()
