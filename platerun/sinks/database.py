"""Keyed tables in a relational database, accessed over JDBC.

Spark's JDBC writer can only append, so an upsert has two steps. The executors load the rows into
a staging table, in parallel and in batches. Then several connections merge it into the target
inside the database, one chunk of at most ``batch_rows`` per transaction. Merging a chunk is
idempotent, so a partially failed upsert can safely be retried.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platerun.functions.logic import first_matching_label
from platerun.schemas import TEXT, TIMESTAMP_NTZ, TableSpec
from platerun.sinks.dialects import (
    CHUNK_COLUMN,
    KEY_HASH_COLUMN,
    TIMESTAMP_TEXT_TYPE,
    Dialect,
    get_dialect,
)

logger = logging.getLogger(__name__)

_KEY_HASH_BOUND = 2**62
# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including batch size and parallelism."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_rows: int = 1000
    connections: int = 8

    @classmethod
    def in_memory(cls) -> Database:
        """Return a new, empty in-memory database. It is JVM-local, so unsuitable for a cluster."""
        return cls(f"jdbc:derby:memory:platerun_{uuid.uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def credentials(self) -> dict[str, str]:
        options = {"user": self.user, "password": self.password}
        return {name: value for name, value in options.items() if value is not None}

    def jdbc_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {
            "url": self.url,
            "driver": self.dialect.jdbc_class,
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "numPartitions": str(self.connections),
            **self.credentials(),
        }


class DatabaseTable:
    """A keyed database table with the same ``create``, ``upsert`` and ``read`` as ParquetTable."""

    def __init__(
        self, spark: SparkSession, database: Database, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.database = database
        self.spec = spec
        self._times = {f.name for f in spec.schema if f.dataType == TIMESTAMP_NTZ}

    def create(self) -> None:
        """Create the table with its primary key if it does not exist."""
        with self._connection() as connection:
            exists = _table_exists(connection, self.spec.name)
            _transact(
                connection, *self.database.dialect.create_target(self.spec, exists)
            )

    @property
    def refusal_reason(self) -> Column | None:
        """A column with the reason the database would reject each row, or null for valid rows.

        Returns None if the dialect has no forbidden character to check for.
        """
        character = self.database.dialect.forbidden_character
        if character is None:
            return None
        text_cols = [f.name for f in self.spec.schema if f.dataType == TEXT]
        return first_matching_label(
            {
                f"U+{ord(character):04X} in {name}": col(name).contains(character)
                for name in text_cols
            }
        )

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert new keys and update existing ones. ``df`` must have at most one row per key.

        Rows carry absolute values, so replaying a batch is idempotent and ``tag`` is unused.
        Rows with a ``refusal_reason`` are skipped; the caller quarantines their messages.
        """
        staging = f"staging_{self.spec.name}_{uuid.uuid4().hex[:12]}"
        dialect = self.database.dialect
        if self.refusal_reason is not None:
            df = df.filter(self.refusal_reason.isNull())
        with self._connection() as connection:
            _transact(connection, dialect.create_staging(self.spec, staging))
            try:
                writer = self._in_chunks(df).write.format("jdbc").mode("append")
                writer.options(dbtable=staging, **self.database.jdbc_options()).save()
                _transact(connection, dialect.index_staging(staging))
                num_chunks = _query_scalar(
                    connection, f'SELECT MAX("{CHUNK_COLUMN}") + 1 FROM {staging}'
                )
                num_threads = (
                    self.database.connections if dialect.merges_concurrently else 1
                )
                with ThreadPoolExecutor(
                    num_threads, thread_name_prefix="platerun-merge"
                ) as pool:
                    chunk_ranges = [
                        range(i, num_chunks, num_threads)
                        for i in range(min(num_threads, num_chunks))
                    ]
                    list(pool.map(partial(self._merge, staging), chunk_ranges))
            finally:
                _transact(connection, f"DROP TABLE {staging}")

    def _in_chunks(self, df: DataFrame) -> DataFrame:
        """Assign chunk ids in key order within each partition, so task retries are deterministic."""
        num_partitions = self.database.connections
        key_cols = self.spec.key
        hashed_df = df.selectExpr(
            *[
                f"string({c}) AS {c}" if c in self._times else c
                for c in self.spec.columns
            ],
            f"pmod(xxhash64({', '.join(key_cols)}), {_KEY_HASH_BOUND}) AS {KEY_HASH_COLUMN}",
        )
        # Repartition explicitly, or the JDBC writer would coalesce and reduce upstream parallelism.
        partition_id = expr(
            f"int({KEY_HASH_COLUMN} DIV {-(-_KEY_HASH_BOUND // num_partitions)})"
        )
        row_number = f"monotonically_increasing_id() % {_ROWS_PER_TASK}"
        chunk_expr = f"{row_number} DIV {self.database.batch_rows} * {num_partitions} + spark_partition_id()"
        sorted_df = hashed_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(KEY_HASH_COLUMN, *key_cols)
        return sorted_df.withColumn(CHUNK_COLUMN, expr(chunk_expr))

    def _merge(self, staging: str, chunks: range) -> None:
        with self._connection() as connection:
            for chunk in chunks:
                _transact(
                    connection, *self.database.dialect.merge(self.spec, staging, chunk)
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by key hash."""
        select_exprs = [
            (
                f'CAST("{name}" AS {TIMESTAMP_TEXT_TYPE}) AS "{name}"'
                if name in self._times
                else f'"{name}"'
            )
            for name in (*self.spec.columns, KEY_HASH_COLUMN)
        ]
        df = self.spark.read.format("jdbc").load(
            dbtable=f"(SELECT {', '.join(select_exprs)} FROM {self.spec.name}) AS fetched",
            partitionColumn=KEY_HASH_COLUMN,
            lowerBound=0,
            upperBound=_KEY_HASH_BOUND,
            **self.database.jdbc_options(),
        )
        return df.select(*[df[f.name].cast(f.dataType) for f in self.spec.schema])

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a JDBC connection in the driver JVM for statements that Spark can't issue."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.credentials().items():
            properties.setProperty(name, value)
        # Spark's own class loader also sees jars that were added with --jars or --packages.
        loader = self.spark._jsparkSession.sharedState().jarClassLoader()
        jdbc_driver = loader.loadClass(self.database.dialect.jdbc_class).newInstance()
        connection = jdbc_driver.connect(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.close()


def _transact(connection, *statements: str) -> list[int]:
    """Run ``statements`` in one transaction and return the affected row count of each."""
    stmt = connection.createStatement()
    row_counts = []
    try:
        for sql in statements:
            row_counts.append(stmt.executeUpdate(sql))
            logger.debug("%d rows changed by %s", row_counts[-1], sql)
        connection.commit()
        return row_counts
    except Exception:
        connection.rollback()
        raise
    finally:
        stmt.close()


def _query_scalar(connection, sql: str) -> int:
    """Run a query and return its single integer result, or zero if it is null."""
    stmt = connection.createStatement()
    try:
        result_set = stmt.executeQuery(sql)
        result_set.next()
        return result_set.getLong(1)
    finally:
        stmt.close()
        connection.commit()


def _table_exists(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return result_set.next()
    finally:
        result_set.close()
