"""A changelog of the running totals, with one row per message rather than per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from platerun.operators import totals
from platerun.operators.changelog import running_totals
from platerun.operators.decode import filter_accepted
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SCHEMA,
    POSITION_COLUMNS,
    TOTALS_TABLES,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import days_from
from platerun.sinks.writes import Write, memoize
from platerun.streaming.consumer import MicroBatch, TopicConsumer
from platerun.workspace import materialize

_AMOUNTS_SPEC = totals.build_amounts_spec("amounts")
# Each message's contribution to each of the three totals.
COUNTED_AMOUNTS = TableSpec(
    "counted_amounts",
    build_schema(ARRIVAL_SCHEMA, _AMOUNTS_SPEC.schema),
    key=(*POSITION_COLUMNS, *totals.KEY_COLUMNS),
    dated_by="msg_time",
)


def changelog_of(table: TableSpec) -> TableSpec:
    """Return the spec for a totals table's changelog, which holds the updated row after each message."""
    return TableSpec(
        f"{table.name}_changelog",
        build_schema(ARRIVAL_SCHEMA, table.schema),
        POSITION_COLUMNS,
    )


class TotalsChangelog(TopicConsumer):
    """Emits the three running totals after every accepted message, in arrival order.

    The state store holds each key's end-of-batch total, and intermediate totals are derived from
    the messages. If a batch contains an out-of-order message, the changelog rows that follow it are
    re-emitted. The changelog is therefore independent of batch boundaries, and a batch reads only
    as far back as its earliest message.
    """

    name = "totals_changelog"
    tables = (COUNTED_AMOUNTS, *map(changelog_of, TOTALS_TABLES))
    columns = totals.INPUT_COLUMNS
    adds_to_tables = True

    def aggregate(self, decoded: DataFrame) -> DataFrame:
        return totals.sum_by_key(totals.to_keyed_amounts(filter_accepted(decoded)))

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        get_changelog = memoize(partial(self._feeds, batch))
        for table in TOTALS_TABLES:
            yield partial(self._emit, table, get_changelog, batch.tag)

    def _feeds(self, batch: MicroBatch) -> DataFrame:
        amounts_table = self.outputs.parquet_table(COUNTED_AMOUNTS)
        amounts = amounts_table.upsert(
            totals.to_keyed_amounts(batch.orders, kept=ARRIVAL_COLUMNS), batch.tag
        )
        if not amounts_table.is_unwritten(before=batch.tag):
            min_exprs = "string(min(msg_time))", "unix_date(to_date(min(msg_time)))"
            min_time, min_day = amounts.selectExpr(*min_exprs).first()
            if min_time is not None:
                existing_amounts = amounts_table.read(
                    before=batch.tag, days=days_from(min_day)
                )
                amounts = amounts.union(
                    existing_amounts.filter(f"msg_time >= timestamp_ntz'{min_time}'")
                )
        return materialize(
            running_totals(_AMOUNTS_SPEC, amounts, batch.changed), "changelog"
        )

    def _emit(
        self, table: TableSpec, get_changelog: Callable[[], DataFrame], tag: str
    ) -> None:
        self.outputs.table(changelog_of(table)).upsert(
            get_changelog().dropna(subset=list(table.key)), tag
        )
