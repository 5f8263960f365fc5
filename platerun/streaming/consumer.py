"""Shared base for all consumers of the order topic.

A consumer decodes every message once, keeps any running aggregates in Spark's state store, and
writes each micro-batch idempotently. There is no watermark, because late messages must never be
dropped.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Iterable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platerun.config import JobConfig
from platerun.operators.decode import (
    filter_accepted,
    decode_messages,
    filter_rejected,
    prune_columns,
)
from platerun.schemas import ORDER_COLUMNS, POSITION_COLUMNS, REJECTS, TableSpec
from platerun.session import changed_settings
from platerun.sinks.writes import Write
from platerun.streaming.job import StreamingJob, get_state_store_settings
from platerun.streaming.state_seeds import StateSeeds
from platerun.workspace import cached

logger = logging.getLogger(__name__)

_AQE_SETTING = "spark.sql.adaptive.enabled"
_NON_POSITION_STRUCT = f"struct(* EXCEPT ({', '.join(POSITION_COLUMNS)}))"


@dataclass(frozen=True)
class MicroBatch:
    """The data for a single trigger. The DataFrames are cached while the batch is being written.

    Attributes:
        tag: batch identifier that is stable across retries.
        number: zero-based batch number within the checkpoint.
        messages: the decoded messages; only the rejected ones unless the consumer needs orders.
        orders: the accepted messages, if the consumer needs them.
        changed: the current values of the running aggregates that the batch updated.
    """

    tag: str
    number: int
    messages: DataFrame
    orders: DataFrame | None
    changed: DataFrame | None


class TopicConsumer(StreamingJob):
    """Base class for jobs that build tables from the topic's orders.

    Attributes:
        tables: the output tables, excluding the quarantine. Missing ones are created on startup.
        columns: SQL expressions to select from each decoded message, besides the arrival columns.
        needs_orders: false for a job that uses only running aggregates.
        quarantines: whether the job stores rejected messages. Only the main job does, so that the
            others can run concurrently against the same output directory.
        adds_to_tables: whether batches add to stored rows instead of overwriting them. Such tables
            are truncated when starting from a new checkpoint, to avoid double counting.
        picks_messages: whether each running aggregate references a message in its batch by
            partition and offset. If so, the two are co-partitioned so they join without a shuffle.
        has_large_state: whether to keep state in RocksDB, unless the session configures a state store.
        group: the job's named consumer group, if any.
    """

    name: str
    tables: Sequence[TableSpec]
    columns: Sequence[str] = ORDER_COLUMNS
    needs_orders: bool = True
    quarantines: bool = False
    adds_to_tables: bool = False
    picks_messages: bool = False
    has_large_state: bool = False
    group: str | None = None

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(spark, config)
        self._failure: Exception | None = None
        self._seeds: StateSeeds | None = None

    def prepare(self) -> None:
        """Hook called on every start, after the output tables are created."""

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode the messages and select the columns the job needs."""
        return prune_columns(decode_messages(messages, self.config.zone), self.columns)

    def aggregate(self, decoded: DataFrame) -> DataFrame | None:
        """Return the job's running aggregation over all decoded messages, if it has one."""
        return None

    @abstractmethod
    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        """Return the batch's writes. They run concurrently and may be retried, so must be idempotent."""

    def reject_writes(self, batch: MicroBatch) -> Iterable[Write]:
        """Return the writes for the batch's rejected messages."""
        return self.outputs.reject_writes(filter_rejected(batch.messages), batch.tag)

    def after_writes(self, batch: MicroBatch) -> None:
        """Hook called after all of a batch's writes have succeeded."""

    def seeds_from(self, table: TableSpec, columns: Sequence[str]) -> DataFrame:
        """Stream an output table's rows that may be missing from the state, to seed ``aggregate``."""
        self._seeds = StateSeeds(
            self.outputs.parquet_table(table), columns, self.checkpoint
        )
        return self._seeds.stream()

    def start(self, *, drain: bool = False) -> StreamingQuery:
        self.outputs.create(
            [*self.tables, REJECTS] if self.quarantines else self.tables
        )
        self.prepare()
        self._failure = None
        query_id: Future[str] = Future()
        writer = (
            self._stream()
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._handle(
                    batch_df, query_id.result(), batch_id
                )
            )
        )
        with changed_settings(
            self.spark, get_state_store_settings(self.spark, self.has_large_state)
        ):
            query = self._launch(writer, drain)
        query_id.set_result(query.id)
        return query

    def run(self, *, drain: bool = False) -> None:
        """Run the job, re-raising a failed write's original exception instead of Spark's wrapper."""
        try:
            super().run(drain=drain)
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None

    @property
    def _needs_rejects(self) -> bool:
        return self.quarantines or self.config.strict

    def _stream(self) -> DataFrame:
        """Build one stream of messages and updated aggregates, with the latter in the ``changed`` struct."""
        decoded = self.decode(self.config.topic.read_stream(self.spark, self.group))
        if not (self.needs_orders or self._needs_rejects):
            return self.aggregate(decoded).selectExpr("struct(*) AS changed")
        shared_stream = _with_reusable_exchange(decoded)
        aggregates = self.aggregate(shared_stream)
        if aggregates is None:
            return decoded
        messages = (
            shared_stream if self.needs_orders else filter_rejected(shared_stream)
        )
        if self.picks_messages:
            updated_aggs = _repartition_by_position(
                aggregates, _NON_POSITION_STRUCT, "changed"
            )
        else:
            updated_aggs = aggregates.selectExpr("struct(*) AS changed")
        return messages.unionByName(updated_aggs, allowMissingColumns=True)

    def _handle(self, batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        # A stateful query disables AQE even for the batch writes, so restore the session's setting.
        aqe_settings = {_AQE_SETTING: self.spark.conf.get(_AQE_SETTING)}
        try:
            if batch_id == 0 and self.adds_to_tables:
                for spec in self.tables:
                    self.outputs.parquet_table(spec).clear()
            with cached(batch_df):
                # The batch must be evaluated to commit its state, even if no writes are left to retry.
                reason_expr = "reject_reason" if self._needs_rejects else "NULL"
                _, reject_count = batch_df.selectExpr(
                    "count(*)", f"count({reason_expr})"
                ).first()
                with changed_settings(batch_df.sparkSession, aqe_settings):
                    self._write(
                        batch_df,
                        f"{query_id}.{batch_id}",
                        batch_id,
                        has_rejects=reject_count > 0,
                    )
        except Exception as error:
            self._failure = error
            raise
        logger.info("Job %s wrote batch %d", self.name, batch_id)

    def _write(
        self, batch_df: DataFrame, tag: str, batch_id: int, has_rejects: bool
    ) -> None:
        orders, updated_aggs = None, None
        if "changed" in batch_df.columns:
            position_columns = POSITION_COLUMNS if self.picks_messages else ()
            updated_aggs = batch_df.filter("changed IS NOT NULL").select(
                *position_columns, "changed.*"
            )
            batch_df = batch_df.filter("changed IS NULL").drop("changed")
        if self.needs_orders:
            orders = filter_accepted(batch_df).drop("reject_reason", "msg_value")
        batch = MicroBatch(tag, batch_id, batch_df, orders, updated_aggs)
        quarantine_writes = self.reject_writes(batch) if has_rejects else []
        self.outputs.write([*self.writes(batch), *quarantine_writes])
        self.after_writes(batch)
        if self._seeds is not None:
            self._seeds.skip_written()


def _with_reusable_exchange(decoded: DataFrame) -> DataFrame:
    """Add an evenly distributed shuffle exchange that several branches of one query can reuse.

    Otherwise each branch would read and decode the topic again. Spark reuses an exchange only if it
    is identical in each branch, so the row is packed into a single value to prevent column pruning.
    """
    packed = _repartition_by_position(decoded, f"array({_NON_POSITION_STRUCT})", "row")
    return packed.selectExpr(*POSITION_COLUMNS, "inline(row)")


def _repartition_by_position(df: DataFrame, value_expr: str, alias: str) -> DataFrame:
    """Select the position columns and ``value_expr``, partitioned so a join on position needs no shuffle.

    The position columns are renamed for the shuffle. A column taken directly from the source would
    be aliased in only one branch of a union, which would prevent exchange reuse.
    """
    packed = df.selectExpr(*POSITION_COLUMNS, value_expr).toDF(
        "partition", "offset", alias
    )
    return packed.repartition("partition", "offset").toDF(*POSITION_COLUMNS, alias)
