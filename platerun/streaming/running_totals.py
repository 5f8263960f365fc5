"""State for a stream's three running totals.

The totals are stored in a date-partitioned table alongside the checkpoint. A streaming aggregation
would have to shuffle all decoded messages to share them with the other outputs. Aggregating the
cached batch shuffles only partial sums, and also makes the totals readable by batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from platerun.functions.money import sum_money
from platerun.operators import totals
from platerun.outputs import Outputs
from platerun.sinks.parquet_table import Days, ParquetTable, collect_distinct_days


class RunningTotals:
    """Running totals by key, starting from zero for each new checkpoint."""

    def __init__(self, outputs: Outputs, checkpoint: str) -> None:
        self.counted = ParquetTable(
            outputs.spark, checkpoint, totals.build_amounts_spec("totals")
        )
        self._recovered = outputs.parquet_table(totals.RECOVERED_TOTALS)

    def add(self, amounts_df: DataFrame, tag: str) -> DataFrame:
        """Add the amounts from batch ``tag`` and return the totals to publish for their keys."""
        if self.counted.is_unwritten(before=tag):
            return self.published(
                self.counted.upsert(totals.sum_by_key(amounts_df), tag)
            )
        days = collect_distinct_days(amounts_df, "delivery_date")
        stored_df = self.counted.read(before=tag, days=days).withColumn(
            "is_new", lit(False)
        )
        sum_exprs = [sum_money(col(name)).alias(name) for name in totals.AMOUNT_COLUMNS]
        updated_df = (
            stored_df.unionByName(amounts_df.withColumn("is_new", lit(True)))
            .groupBy(*totals.KEY_COLUMNS)
            .agg(bool_or("is_new").alias("has_changed"), *sum_exprs)
        )
        return self.published(
            self.counted.upsert(updated_df.filter("has_changed"), tag), days
        )

    def published(self, totals_df: DataFrame, days: Days | None = None) -> DataFrame:
        """Return ``totals_df`` plus the amounts of orders recovered from quarantine."""
        if self._recovered.is_unwritten():
            return totals_df
        return totals.add_amounts(totals_df, self._recovered.read(days=days))
