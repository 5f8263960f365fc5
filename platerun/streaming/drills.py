"""Recovery drills that simulate production failures using real messages.

Each drill runs the real streaming job in an isolated workspace, so that a team can verify on its
own cluster and storage that the outputs are correct after a restart, a lost checkpoint or a
failed write.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from platerun.config import JobConfig
from platerun.jobs.commands import load_stored_tables
from platerun.jobs.recovery import apply_recovered
from platerun.operators.documents import document_text
from platerun.operators.skew import salted_join
from platerun.outputs import Outputs, PoisonMessageError
from platerun.schemas import (
    DELIVERY_INDEX,
    INDEX_CONFLICTS,
    PAY_PER_DESTINATION,
    POSITION_COLUMNS,
    REJECTS,
    TableSpec,
    build_quarantine_spec,
)
from platerun.sinks.bulk import BulkEndpoint, send_documents
from platerun.sinks.writes import Write
from platerun.sources.topic import Topic
from platerun.streaming.consumer import MicroBatch
from platerun.streaming.consumer_group import compute_group_lag
from platerun.streaming.order_stream import OrderStream
from platerun.streaming.refusing_index import MapPointGate
from platerun.streaming.watched_outputs import IncrementalSummaryOutputs
from platerun.workspace import materialize, new_workspace


class DrillFailure(RuntimeError):
    """Raised when a drill does not exercise its intended failure scenario."""


def run_restart_drill(messages: DataFrame, is_early: Column) -> DataFrame:
    """Stop the job after the early messages, then resume from its checkpoint with the rest.

    Returns the output summary after each of the two runs, identified by ``run_no``.
    """
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(spark, "restart-drill")
    summaries = []
    for run_no, predicate in enumerate((is_early, ~is_early), start=1):
        _append_to_topic(messages.filter(predicate), config)
        summary = OrderStream(spark, config).drain().summary()
        summaries.append(summary.select(lit(run_no).alias("run_no"), "*"))
    return DataFrame.union(*summaries)


def run_cold_start_drill(messages: DataFrame, is_early: Column) -> Outputs:
    """Simulate checkpoint loss after the early messages, then replay the topic over the existing outputs."""
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(spark, "cold-start-drill")
    _append_to_topic(messages.filter(is_early), config)
    OrderStream(spark, config).drain()
    _append_to_topic(messages.filter(~is_early), config)
    cold_start_config = replace(
        config, checkpoint_dir=new_workspace(spark, "cold-start")
    )
    return OrderStream(spark, cold_start_config).drain()


def run_failed_write_drill(messages: DataFrame, is_early: Column) -> Outputs:
    """Process two batches, simulating a lost acknowledgement for a totals write in the second."""
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(spark, "failed-write-drill")
    _append_to_topic(messages.filter(is_early), config)
    OrderStream(spark, config).drain()
    _append_to_topic(messages.filter(~is_early), config)
    job = _LostAckStream(spark, config)
    outputs = job.drain()
    if job.attempts < 2:
        raise DrillFailure("The unacknowledged write was not repeated.")
    return outputs


def run_strict_mode_drill(
    spark: SparkSession, topic: Topic
) -> PoisonMessageError | None:
    """Run the job in strict mode and return the poison message error that stops it, if any."""
    config = JobConfig.in_new_workspace(spark, "strict-drill", topic, strict=True)
    try:
        OrderStream(spark, config).drain()
    except PoisonMessageError as error:
        return error
    return None


def run_recovery_drill(messages: DataFrame, is_early: Column) -> Outputs:
    """Stream the early messages, apply the orders recovered from quarantine, then repeat for the rest."""
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(spark, "recovery-drill")
    for predicate in (is_early, ~is_early):
        _append_to_topic(messages.filter(predicate), config)
        OrderStream(spark, config).drain()
        apply_recovered(spark, config)
    return Outputs(spark, config)


def run_rejection_drill(spark: SparkSession, topic: Topic) -> DataFrame:
    """Index the topic through a stub that rejects and throttles requests; return each message's outcome."""
    config = JobConfig.in_new_workspace(spark, "refusal-drill", topic)
    job = GatedIndexStream(spark, config, MapPointGate())
    job.drain()
    return job.outcomes()


def run_lag_drill(messages: DataFrame, is_late: Column, group: str) -> DataFrame:
    """Consume each partition up to its first late message and return the consumer group's lag."""
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(spark, "lag-drill", consumer_group=group)
    stop_offsets = (
        messages.filter(is_late)
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("stop"))
    )
    joined = salted_join(
        messages, materialize(stop_offsets, "stops"), ["msg_partition"], "left"
    )
    _append_to_topic(
        joined.filter("stop IS NULL OR msg_offset < stop").drop("stop"), config
    )
    return compute_group_lag(OrderStream(spark, config).drain(), messages)


def run_freshness_drill(
    messages: DataFrame, feed_predicates: Sequence[Column], input_dir: str
) -> DataFrame:
    """Publish each feed of messages in turn to a running job, warm-started from the stored history.

    Returns the output summary after each ``feed_no``, with ``visible_after_ms``: the latency from
    publishing to the end of that output's last write, or zero if the feed caused no write to it.
    """
    spark = messages.sparkSession
    config = JobConfig.in_new_workspace(
        spark, "freshness", input_dir=input_dir, warm_start=True
    )
    load_stored_tables(spark, config)
    _append_to_topic(messages.limit(0), config)
    job = _WriteTrackingStream(spark, config)
    summaries = []
    published_count = 0
    outputs = IncrementalSummaryOutputs(spark, config)
    query = job.start()
    try:
        # The first batch seeds the state with the stored documents and must not count toward any feed.
        query.processAllAvailable()
        for feed_no, is_in_feed in enumerate(feed_predicates):
            published_count += _append_to_topic(messages.filter(is_in_feed), config)
            publish_time = time.monotonic()
            while job.messages_written < published_count:
                query.processAllAvailable()
            latencies = [
                when(
                    col("output_name") == name,
                    max(round(1000 * (end_time - publish_time)), 0),
                )
                for name, end_time in dict(job.written_at).items()
            ]
            latency = (
                coalesce(*latencies, lit(0)).cast("long").alias("visible_after_ms")
            )
            summaries.append(
                outputs.summary().select(lit(feed_no).alias("feed_no"), "*", latency)
            )
    finally:
        query.stop()
    return reduce(DataFrame.union, summaries)


def _append_to_topic(messages: DataFrame, config: JobConfig) -> int:
    """Append messages unchanged to the drill's topic directory and return the number written."""
    observation = Observation()
    messages.observe(observation, count("*").alias("n")).write.parquet(
        config.topic.path, "append"
    )
    return observation.get["n"]


class GatedIndexStream(OrderStream):
    """Maintains the Parquet index, writing only the documents that ``endpoint`` accepts.

    The endpoint is called the same way as a search cluster. A refused message is quarantined and
    does not reserve its document ID.
    """

    def __init__(
        self, spark: SparkSession, config: JobConfig, endpoint: BulkEndpoint
    ) -> None:
        super().__init__(spark, config, [DELIVERY_INDEX])
        self._gate = endpoint

    def decode(self, messages: DataFrame) -> DataFrame:
        document = when(isnull("reject_reason"), document_text())
        decoded = super().decode(messages)
        documents = decoded.withColumns({"doc_id": col("delivery_id"), "doc": document})
        responses = send_documents(documents, self._gate, self.config.retry)
        return responses.drop("doc_id", "doc", "status")

    def aggregate(self, decoded: DataFrame) -> DataFrame | None:
        return super().aggregate(decoded.filter("refusal_reason IS NULL"))

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        accepted_orders = batch.orders.filter("refusal_reason IS NULL")
        refused_orders = batch.orders.filter("refusal_reason IS NOT NULL")
        yield partial(
            self.outputs.upsert_few,
            build_quarantine_spec(DELIVERY_INDEX),
            refused_orders,
            batch.tag,
        )
        yield from super().writes(replace(batch, orders=accepted_orders))

    def outcomes(self) -> DataFrame:
        """Read each accepted message's position, ``delivery_id`` and ``outcome`` from the outputs."""
        outcome_sources = {
            "created": (DELIVERY_INDEX, "doc_id"),
            "conflict": (INDEX_CONFLICTS, "doc_id"),
            "refused": (build_quarantine_spec(DELIVERY_INDEX), "delivery_id"),
        }
        outcome_dfs = [
            self.outputs.read(table).select(
                *POSITION_COLUMNS,
                col(id_column).alias("delivery_id"),
                lit(outcome).alias("outcome"),
            )
            for outcome, (table, id_column) in outcome_sources.items()
        ]
        return reduce(DataFrame.union, outcome_dfs)


class _WriteTrackingStream(OrderStream):
    """An ``OrderStream`` that records when each output was last written."""

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(spark, config)
        self.written_at: dict[str, float] = {}
        self.messages_written = 0

    def writes_to(
        self,
        table: TableSpec,
        batch: MicroBatch,
        get_changed_totals: Callable[[], DataFrame],
    ) -> Iterable[Write]:
        writes = super().writes_to(table, batch, get_changed_totals)
        return [partial(self._noted, table, write) for write in writes]

    def reject_writes(self, batch: MicroBatch) -> Iterable[Write]:
        return [
            partial(self._noted, REJECTS, write)
            for write in super().reject_writes(batch)
        ]

    def after_writes(self, batch: MicroBatch) -> None:
        super().after_writes(batch)
        self.messages_written += batch.messages.count()

    def _noted(self, table: TableSpec, write: Write) -> None:
        write()
        self.written_at[table.name] = time.monotonic()


class _LostAckStream(OrderStream):
    """An ``OrderStream`` whose first write of the destination totals commits and then raises an error."""

    attempts = 0

    def writes_to(
        self,
        table: TableSpec,
        batch: MicroBatch,
        get_changed_totals: Callable[[], DataFrame],
    ) -> Iterable[Write]:
        for write in super().writes_to(table, batch, get_changed_totals):
            should_fail = table == PAY_PER_DESTINATION
            yield partial(self._unacknowledged_once, write) if should_fail else write

    def _unacknowledged_once(self, write: Write) -> None:
        write()
        self.attempts += 1
        if self.attempts == 1:
            raise ConnectionError(
                "Drill: the rows were stored, but the acknowledgement was lost."
            )
