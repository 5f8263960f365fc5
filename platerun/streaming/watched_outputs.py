"""Incremental summaries of a stream's outputs that avoid re-aggregating the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platerun.config import JobConfig
from platerun.functions.money import money, sum_money
from platerun.operators import totals
from platerun.operators.documents import parse_documents
from platerun.outputs import Outputs
from platerun.schemas import (
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    ORDER_OUTPUTS,
    REJECTS,
    TableSpec,
)
from platerun.workspace import materialize

_ORDER_AMOUNT_COLUMNS = ("food_price", "delivery_charge")
# Outputs with one row per order, mapped to the columns that hold the order's amounts.
_AMOUNT_COLUMNS_BY_TABLE = {
    DELIVERY_INFORMATION.name: _ORDER_AMOUNT_COLUMNS,
    DELIVERY_INDEX.name: ("doc",),
}


class IncrementalSummaryOutputs(Outputs):
    """Parquet outputs that compute each summary by applying new changes to the previous one.

    Request summaries only between batches, with the stream as the sole writer. Its orders always
    have both amounts and are never deleted, so a non-null sum never reverts to null.
    """

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        super().__init__(spark, config)
        self._last: DataFrame | None = None
        self._write_counts: dict[str, int] = {}

    def summary(
        self, specs: Sequence[TableSpec] = (*ORDER_OUTPUTS, REJECTS)
    ) -> DataFrame:
        """Return a materialized summary. The outputs are read eagerly."""
        self._last = materialize(super().summary(specs), "summary")
        incremental_specs = [
            spec for spec in specs if spec.name in _AMOUNT_COLUMNS_BY_TABLE
        ]
        self._write_counts = {
            spec.name: self.parquet_table(spec).write_count()
            for spec in incremental_specs
        }
        return self._last

    def _summarise(self, spec: TableSpec) -> DataFrame:
        changes_df = self._changes(spec)
        if changes_df is None:
            return super()._summarise(spec)
        orders_df = (
            parse_documents(changes_df) if spec == DELIVERY_INDEX else changes_df
        )
        signed_amounts = [
            money(col("sign") * col(name)) for name in _ORDER_AMOUNT_COLUMNS
        ]
        previous_df = self._last.filter(col("output_name") == spec.name).drop(
            "output_name"
        )
        return previous_df.union(orders_df.select("sign", *signed_amounts)).agg(
            lit(spec.name).alias("output_name"),
            F.sum("row_count").alias("row_count"),
            *[sum_money(col(name)).alias(name) for name in totals.AMOUNT_COLUMNS],
        )

    def _changes(self, spec: TableSpec) -> DataFrame | None:
        last_write_count = self._write_counts.get(spec.name)
        if last_write_count is None:
            return None
        return self.parquet_table(spec).changes_since(
            last_write_count, _AMOUNT_COLUMNS_BY_TABLE[spec.name]
        )
