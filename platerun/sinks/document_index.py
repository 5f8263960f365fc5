"""Document index that keeps the first message for each id and records later ones as conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun.operators.documents import to_documents
from platerun.operators.versions import compare_with_existing, first_per_key
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    DELIVERY_INDEX,
    INDEX_CONFLICTS,
    POSITION_COLUMNS,
)
from platerun.sinks.parquet_table import ParquetTable, days_from, collect_distinct_days
from platerun.workspace import cached

CREATE_REQUEST_COLUMNS = ("doc_id", *ARRIVAL_COLUMNS)


def to_create_requests(orders: DataFrame) -> DataFrame:
    """Convert each order to a create request: its arrival columns and document id."""
    return orders.selectExpr(*ARRIVAL_COLUMNS, "delivery_id AS doc_id")


def get_first_documents(orders: DataFrame) -> DataFrame:
    """Return the document and arrival columns of the earliest order for each id."""
    return to_documents(first_per_key(orders, ["delivery_id"]))


def find_conflicting_requests(orders: DataFrame, created_df: DataFrame) -> DataFrame:
    """Return the requests that did not create a document.

    The join key is the unique message position, so a hot id can't skew the join.
    """
    return to_create_requests(orders).join(
        created_df, list(POSITION_COLUMNS), "left_anti"
    )


class ParquetIndex:
    """An index stored as the tables ``delivery_index`` and ``index_conflicts`` under a folder.

    "First" means first to reach the topic. If a batch contains a message that arrived before the
    one already indexed, it replaces that message, which becomes a conflict. The result is therefore
    independent of batch boundaries. Documents that predate the topic are never replaced.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.documents = ParquetTable(spark, folder, DELIVERY_INDEX)
        self.conflicts = ParquetTable(spark, folder, INDEX_CONFLICTS)

    def create(self) -> None:
        self.documents.create()
        self.conflicts.create()

    def add(self, orders: DataFrame, tag: str, may_overtake: bool = True) -> None:
        """Create a document for each new id, and record every other order as a conflict.

        Intended for batch jobs, as it looks up the ids in the whole index. A message never
        conflicts with the document it created. ``orders`` is read several times.

        Args:
            tag: identifies the batch, and must stay the same across retries.
            may_overtake: if false, existing documents are never replaced.
        """
        incoming_df = get_first_documents(orders)
        if self.documents.is_unwritten(before=tag):
            self._record(
                find_conflicting_requests(
                    orders, self.documents.upsert(incoming_df, tag)
                ),
                tag,
            )
            return
        ids_df = to_create_requests(orders).select("doc_id")
        with cached(
            self.documents.read_keys(ids_df, tag, CREATE_REQUEST_COLUMNS)
        ) as existing_df:
            compared_df = compare_with_existing(
                incoming_df, existing_df, DELIVERY_INDEX
            )
            upserts_df = compared_df.filter("wins" if may_overtake else "held IS NULL")
            created_df = self.documents.upsert(upserts_df, tag).select(
                *CREATE_REQUEST_COLUMNS
            )
            if may_overtake:
                indexed_df = existing_df.join(
                    created_df, "doc_id", "left_anti"
                ).unionByName(created_df)
                superseded_df = existing_df.join(created_df, "doc_id", "left_semi")
                conflicts_df = find_conflicting_requests(
                    orders, indexed_df
                ).unionByName(superseded_df)
            else:
                conflicts_df = find_conflicting_requests(
                    orders, existing_df.unionByName(created_df)
                )
            self._record(conflicts_df, tag)

    def add_firsts(self, orders: DataFrame, earliest_df: DataFrame, tag: str) -> None:
        """Upsert documents for the orders that streaming state marks as the earliest for their id."""
        self.documents.upsert(
            to_documents(orders.join(earliest_df, list(POSITION_COLUMNS), "left_semi")),
            tag,
        )

    def add_conflicts(
        self, orders: DataFrame, earliest_df: DataFrame, tag: str
    ) -> None:
        """Record conflicts for orders not in ``earliest_df`` and indexed messages it supersedes.

        The index is read only to find the latter, starting at the earliest superseding message's day.
        """
        conflicts_df = find_conflicting_requests(orders, earliest_df)
        superseding_df = earliest_df.filter("overtakes")
        if days := collect_distinct_days(superseding_df, "msg_time"):
            ids_df = superseding_df.select("doc_id")
            recent_days = days_from(min(days))
            superseded_df = self.documents.read_keys(
                ids_df, tag, CREATE_REQUEST_COLUMNS, recent_days
            )
            conflicts_df = conflicts_df.unionByName(superseded_df)
        self._record(conflicts_df, tag)

    def _record(self, conflicts_df: DataFrame, tag: str) -> None:
        self.conflicts.upsert(conflicts_df.hint("rebalance"), tag)
