"""Main streaming job: writes the order topic to the order table, three totals and the index.

The outputs intentionally handle duplicate IDs differently. The table keeps the last message per
ID, the index keeps the first, and the running totals count every message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platerun.config import JobConfig
from platerun.operators import totals
from platerun.operators.decode import filter_accepted
from platerun.schemas import DELIVERY_INDEX, ORDER_OUTPUTS, TOTALS_TABLES, TableSpec
from platerun.sinks.document_index import CREATE_REQUEST_COLUMNS, to_create_requests
from platerun.sinks.writes import Write, memoize
from platerun.sources.tables import stored_deliveries
from platerun.streaming.consumer import MicroBatch, TopicConsumer
from platerun.streaming.consumer_group import commit_offsets
from platerun.streaming.first_messages import get_first_messages
from platerun.streaming.running_totals import RunningTotals

_OPENING = "opening"


class OrderStream(TopicConsumer):
    """Maintains the order table, the three totals tables and the index, or any subset of them.

    Totals are written as absolute values, so writes are idempotent. Without a checkpoint the job
    starts from the earliest offset with totals of zero, and overwrites stored totals as it catches
    up. The IDs in a Parquet index are tracked in the state store, so batches don't need to scan
    the index.
    """

    quarantines = True
    picks_messages = True
    has_large_state = True

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        tables: Sequence[TableSpec] = ORDER_OUTPUTS,
    ) -> None:
        super().__init__(spark, config)
        self.tables = tuple(tables)
        self.name = (
            "orders"
            if self.tables == ORDER_OUTPUTS
            else "-".join(t.name for t in tables)
        )
        self.group = config.consumer_group
        self.running_totals = RunningTotals(self.outputs, self.checkpoint)
        self._totals_tables = [table for table in tables if table in TOTALS_TABLES]
        self._has_parquet_index = DELIVERY_INDEX in tables and config.search is None
        if len(self._totals_tables) == len(tables):
            self.columns = totals.INPUT_COLUMNS

    @property
    def trigger_ms(self) -> int:
        return min(self.config.flush_ms, super().trigger_ms)

    def prepare(self) -> None:
        """On a warm start, initialize a new checkpoint's running totals from the stored orders."""
        state_table = self.running_totals.counted
        if (
            self.config.warm_start
            and self._totals_tables
            and state_table.is_unwritten(_OPENING)
        ):
            history_df = stored_deliveries(self.spark, self.config.require_input_dir())
            get_initial_totals = memoize(
                partial(self.running_totals.add, self._amounts(history_df), _OPENING)
            )
            self.outputs.write(
                self._totals_write(table, get_initial_totals)
                for table in self._totals_tables
            )

    def aggregate(self, decoded_df: DataFrame) -> DataFrame | None:
        if not self._has_parquet_index:
            return None
        seeds_df = self.seeds_from(DELIVERY_INDEX, CREATE_REQUEST_COLUMNS)
        return get_first_messages(
            to_create_requests(filter_accepted(decoded_df)), ["doc_id"], seeds_df
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        if (
            self._totals_tables
            and batch.number > 0
            and self.running_totals.counted.is_unwritten()
        ):
            raise RuntimeError(
                f"{self.checkpoint} has lost its totals. Start a new checkpoint."
            )
        get_changed_totals = memoize(
            lambda: self.running_totals.add(self._amounts(batch.orders), batch.tag)
        )
        for table in self.tables:
            yield from self.writes_to(table, batch, get_changed_totals)

    def writes_to(
        self,
        table: TableSpec,
        batch: MicroBatch,
        get_changed_totals: Callable[[], DataFrame],
    ) -> Iterable[Write]:
        """Return the writes that apply a micro-batch to one output."""
        if table in TOTALS_TABLES:
            return [self._totals_write(table, get_changed_totals, batch.tag)]
        if table == DELIVERY_INDEX and self._has_parquet_index:
            index = self.outputs.index()
            steps = index.add_firsts, index.add_conflicts
            return [
                partial(step, batch.orders, batch.changed, batch.tag) for step in steps
            ]
        return self.outputs.order_writes([table], batch.orders, None, batch.tag)

    def after_writes(self, batch: MicroBatch) -> None:
        if self.group is not None:
            self.outputs.write([partial(commit_offsets, self.outputs, batch)])

    def _amounts(self, orders_df: DataFrame) -> DataFrame:
        return totals.with_missing_columns(
            totals.to_keyed_amounts(orders_df, self._totals_tables)
        )

    def _totals_write(
        self,
        table: TableSpec,
        get_changed_totals: Callable[[], DataFrame],
        tag: str | None = None,
    ) -> Write:
        return lambda: self.outputs.table(table).upsert(
            totals.select_table_rows(table, get_changed_totals()), tag
        )
