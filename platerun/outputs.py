"""Read, write and summarise a job's outputs in their configured sinks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, to_date

from platerun.config import ConfigError, JobConfig
from platerun.functions.money import money, sum_money
from platerun.operators import totals
from platerun.operators.documents import parse_documents
from platerun.operators.versions import to_order_table_rows
from platerun.schemas import (
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    ORDER_OUTPUTS,
    POSITION_COLUMNS,
    REJECTS,
    RELATIONAL_TABLES,
    TOTALS_TABLES,
    TableSpec,
    build_quarantine_spec,
)
from platerun.sinks.database import DatabaseTable
from platerun.sinks.document_index import ParquetIndex
from platerun.sinks.parquet_table import ParquetTable
from platerun.sinks.search_index import SearchIndex
from platerun.sinks.writes import Write, run_writes


class PoisonMessageError(RuntimeError):
    """Raised when a message fails validation in strict mode."""

    def __init__(self, partition: int, offset: int, reason: str) -> None:
        super().__init__(
            f"Poison message at partition {partition}, offset {offset}: {reason}"
        )
        self.partition = partition
        self.offset = offset
        self.reason = reason


class Outputs:
    """Opens output tables and writes orders to the five main ones.

    The streaming job and the batch backfill both write through this class, which keeps their
    results consistent.
    """

    def __init__(self, spark: SparkSession, config: JobConfig) -> None:
        self.spark = spark
        self.config = config

    @classmethod
    def in_new_workspace(cls, spark: SparkSession, purpose: str) -> Outputs:
        """Return empty Parquet outputs in a new workspace under the shared directory."""
        return cls(spark, JobConfig.in_new_workspace(spark, purpose))

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        """Open a Parquet table, for jobs that need more than upserts.

        Raises ``ConfigError`` if the output is configured to use another sink.
        """
        in_search_cluster = self.config.search is not None and spec == DELIVERY_INDEX
        if in_search_cluster or self._is_in_database(spec):
            raise ConfigError(
                f"This job needs {spec.name} in Parquet, but it is kept elsewhere."
            )
        return ParquetTable(self.spark, self.config.output_dir, spec)

    def table(self, spec: TableSpec) -> ParquetTable | DatabaseTable:
        if self._is_in_database(spec):
            return DatabaseTable(self.spark, self.config.database, spec)
        return self.parquet_table(spec)

    def index(self) -> ParquetIndex | SearchIndex:
        config = self.config
        if config.search is not None:
            return SearchIndex(
                self.spark, config.search, config.output_dir, config.retry
            )
        return ParquetIndex(self.spark, config.output_dir)

    def create(self, specs: Sequence[TableSpec]) -> None:
        """Create the given outputs if they don't exist."""
        for spec in specs:
            (self.index() if spec == DELIVERY_INDEX else self.table(spec)).create()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def write(self, writes: Iterable[Write]) -> None:
        """Run idempotent writes concurrently, retrying each as configured."""
        run_writes(self.spark, writes, self.config.retry)

    def upsert_few(
        self, spec: TableSpec, df: DataFrame, tag: str | None = None
    ) -> None:
        """Upsert rows from many sparse partitions, rebalancing first to avoid small files."""
        self.table(spec).upsert(df.hint("rebalance"), tag)

    def reject_writes(
        self, rejects_df: DataFrame, tag: str | None = None
    ) -> list[Write]:
        """Return the write that quarantines ``rejects_df``, which must not be empty.

        In strict mode, raises ``PoisonMessageError`` for the lowest partition and offset instead.
        """
        if self.config.strict:
            first_reject = (
                rejects_df.selectExpr(*POSITION_COLUMNS, "reject_reason")
                .orderBy(*POSITION_COLUMNS)
                .first()
            )
            raise PoisonMessageError(*first_reject)
        return [partial(self.upsert_few, REJECTS, rejects_df, tag)]

    def order_writes(
        self,
        specs: Sequence[TableSpec],
        orders_df: DataFrame,
        totals_df: DataFrame | None,
        tag: str,
    ) -> Iterator[Write]:
        """Yield the writes that update ``specs`` with the orders and their absolute totals."""
        for spec in specs:
            if spec == DELIVERY_INFORMATION:
                yield partial(self._upsert_orders, orders_df, tag)
            elif spec == DELIVERY_INDEX:
                yield partial(self.index().add, orders_df, tag)
            else:
                yield partial(
                    self.upsert_few,
                    spec,
                    totals.select_table_rows(spec, totals_df),
                    tag,
                )

    def summary(
        self, specs: Sequence[TableSpec] = (*ORDER_OUTPUTS, REJECTS)
    ) -> DataFrame:
        """Return one row per output with its row count and the sums of its prices and charges."""
        return reduce(DataFrame.union, map(self._summarise, specs))

    def totals_listing(self) -> DataFrame:
        """Union the three totals tables, with their period and group keys as strings."""
        listings = [
            totals.to_common_schema(spec, self.read(spec)) for spec in TOTALS_TABLES
        ]
        return reduce(DataFrame.union, listings)

    def listing(self) -> DataFrame:
        """Union all six outputs using the ``totals_listing`` schema.

        Orders and documents are keyed by date and ID. Rejected messages are keyed by
        ``partition:offset`` and rejection reason.
        """
        documents_df = parse_documents(self.read(DELIVERY_INDEX))
        amounts = [money(col(name)) for name in ("food_price", "delivery_charge")]
        date_key = to_date("delivery_date").cast("string")
        position_key = concat_ws(":", *POSITION_COLUMNS)
        listings = [
            self.totals_listing(),
            self.read(DELIVERY_INFORMATION).select(
                lit(DELIVERY_INFORMATION.name), date_key, "delivery_id", *amounts
            ),
            documents_df.select(lit(DELIVERY_INDEX.name), date_key, "doc_id", *amounts),
            self.read(REJECTS).select(
                lit(REJECTS.name), position_key, "reject_reason", lit(None), lit(None)
            ),
        ]
        return reduce(DataFrame.union, listings)

    def _upsert_orders(self, orders_df: DataFrame, tag: str) -> None:
        """Upsert orders, quarantining any the database can't store so they don't block batches."""
        table = self.table(DELIVERY_INFORMATION)
        if isinstance(table, DatabaseTable) and table.refusal_reason is not None:
            checked_df = orders_df.withColumn("refusal_reason", table.refusal_reason)
            orders_df = checked_df.filter("refusal_reason IS NULL")
            rejected_df = checked_df.filter("refusal_reason IS NOT NULL")
            if not rejected_df.isEmpty():
                self.upsert_few(
                    build_quarantine_spec(DELIVERY_INFORMATION), rejected_df, tag
                )
        table.upsert(to_order_table_rows(orders_df), tag)

    def _is_in_database(self, spec: TableSpec) -> bool:
        return self.config.database is not None and spec in RELATIONAL_TABLES

    def _summarise(self, spec: TableSpec) -> DataFrame:
        df = (
            parse_documents(self.read(spec))
            if spec == DELIVERY_INDEX
            else self.read(spec)
        )
        source_columns = {
            f"total_{name.removeprefix('total_')}": name for name in df.columns
        }
        return df.agg(
            lit(spec.name).alias("output_name"),
            expr("count(*) AS row_count"),
            *[
                sum_money(expr(source_columns.get(name, "NULL"))).alias(name)
                for name in totals.AMOUNT_COLUMNS
            ],
        )
