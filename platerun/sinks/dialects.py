"""Database-specific SQL for creating keyed tables and merging staged rows into them.

Every table has a helper column ``key_hash``, which is used to partition reads. The order table
also stores the arrival columns, so that an older message never overwrites a newer one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql.types import StructField

from platerun.schemas import (
    ARRIVAL_COLUMNS,
    DOUBLE,
    LONG,
    TEXT,
    TEXT_LIMITS,
    TIMESTAMP_NTZ,
    DedupPolicy,
    TableSpec,
    build_schema,
)

KEY_HASH_COLUMN = "key_hash"
# Staging table column that assigns each row to a merge transaction.
CHUNK_COLUMN = "chunk"
# Timestamps are transferred as strings because JDBC would convert them using the JVM's time zone.
TIMESTAMP_TEXT_TYPE = "VARCHAR(32)"

_DEFAULT_TEXT_LIMIT = 255


class Dialect(ABC):
    """Base class for generating database-specific SQL."""

    jdbc_class: str
    time_type: str
    merges_concurrently: bool = True
    forbidden_character: str | None = None

    @abstractmethod
    def create_target(self, spec: TableSpec, exists: bool) -> list[str]:
        """Return the DDL statements that prepare the target table for upserts."""

    @abstractmethod
    def merge(self, spec: TableSpec, staging: str, chunk: int) -> list[str]:
        """Return the statements that upsert a chunk, which may have duplicates from task retries."""

    def create_staging(self, spec: TableSpec, staging: str) -> str:
        columns = [
            f'"{f.name}" {self._staging_type(spec, f)}'
            for f in _get_stored_fields(spec)
        ]
        return f"""CREATE TABLE {staging} ({", ".join(columns)}, "{CHUNK_COLUMN}" BIGINT)"""

    def index_staging(self, staging: str) -> str:
        return f"CREATE INDEX {staging}_keys ON {staging} ({_quote_identifiers([CHUNK_COLUMN, KEY_HASH_COLUMN])})"

    def _column_type(self, column: StructField) -> str:
        if column.dataType == TEXT:
            return self._text_type(TEXT_LIMITS.get(column.name, _DEFAULT_TEXT_LIMIT))
        type_overrides = {DOUBLE: "DOUBLE PRECISION", TIMESTAMP_NTZ: self.time_type}
        return type_overrides.get(
            column.dataType, column.dataType.simpleString().upper()
        )

    def _text_type(self, code_points: int) -> str:
        return f"VARCHAR({code_points})"

    def _staging_type(self, spec: TableSpec, column: StructField) -> str:
        return (
            TIMESTAMP_TEXT_TYPE
            if column.dataType == TIMESTAMP_NTZ
            else self._column_type(column)
        )

    def _table_definition(self, spec: TableSpec, primary_key: tuple[str, ...]) -> str:
        columns = [
            f'"{f.name}" {self._column_type(f)}{" NOT NULL" if f.name in primary_key else ""}'
            for f in _get_stored_fields(spec)
        ]
        constraint = f"CONSTRAINT {spec.name}_pkey PRIMARY KEY ({_quote_identifiers(primary_key)})"
        return f"{spec.name} ({', '.join(columns)}, {constraint})"

    def _new_values(self, spec: TableSpec, source_alias: str) -> dict[str, str]:
        """Map each target column to its value in ``source_alias``, cast to the target type."""
        return {
            f.name: f'CAST({source_alias}."{f.name}" AS {self._column_type(f)})'
            for f in _get_stored_fields(spec)
        }

    def _may_replace(self, spec: TableSpec, source_alias: str) -> str:
        """Build the condition under which the ``source_alias`` row replaces target row ``t``."""
        if spec.keep is DedupPolicy.LAST_WRITE:
            return "1 = 1"
        if spec.keep is not DedupPolicy.LAST_ARRIVAL:
            raise ValueError(f"A database table can't keep the {spec.keep.value}.")
        values = self._new_values(spec, source_alias)
        is_newer = "1 = 0"
        for name in reversed(ARRIVAL_COLUMNS):
            is_newer = f'{values[name]} > t."{name}" OR ({values[name]} = t."{name}" AND ({is_newer}))'
        return f't."{ARRIVAL_COLUMNS[0]}" IS NULL OR {is_newer}'


class PostgreSQL(Dialect):
    """PostgreSQL dialect. Existing tables are migrated by adding the helper columns."""

    jdbc_class = "org.postgresql.Driver"
    time_type = "TIMESTAMP"
    forbidden_character = "\0"

    def create_target(self, spec: TableSpec, exists: bool) -> list[str]:
        if not exists:
            return [
                f"CREATE TABLE IF NOT EXISTS {self._table_definition(spec, spec.key)}"
            ]
        return [
            f'ALTER TABLE {spec.name} ADD COLUMN IF NOT EXISTS "{f.name}" {self._column_type(f)}'
            for f in _get_stored_fields(spec)
            if f.name in (*ARRIVAL_COLUMNS, KEY_HASH_COLUMN)
        ]

    def merge(self, spec: TableSpec, staging: str, chunk: int) -> list[str]:
        values = self._new_values(spec, "s")
        updates = [
            f'"{name}" = EXCLUDED."{name}"' for name in values if name not in spec.key
        ]
        return [
            f"INSERT INTO {spec.name} AS t ({_quote_identifiers(values)}) "
            f"SELECT DISTINCT {', '.join(values.values())} FROM {staging} AS s "
            f'WHERE s."{CHUNK_COLUMN}" = {chunk} '
            f"ON CONFLICT ({_quote_identifiers(spec.key)}) "
            f"DO UPDATE SET {', '.join(updates)} WHERE {self._may_replace(spec, 'EXCLUDED')}"
        ]


class Derby(Dialect):
    """Dialect for Apache Derby, which ships with Spark and can run embedded in the job's JVM."""

    jdbc_class = "org.apache.derby.jdbc.EmbeddedDriver"
    # Derby's TIMESTAMP can't store a time that falls in a DST gap of the JVM's time zone.
    time_type = TIMESTAMP_TEXT_TYPE
    merges_concurrently = False

    def create_target(self, spec: TableSpec, exists: bool) -> list[str]:
        """Return the DDL that creates the table if needed, with the key hash in its primary key.

        Derby ignores trailing spaces in comparisons; the hash keeps such keys distinct.
        """
        definition = self._table_definition(spec, (KEY_HASH_COLUMN, *spec.key))
        return [] if exists else [f"CREATE TABLE {definition}"]

    def merge(self, spec: TableSpec, staging: str, chunk: int) -> list[str]:
        """Return the statements that delete superseded rows and then insert the missing keys.

        Derby's ``MERGE`` fails on large inputs with CLOBs. The hints keep its optimiser from
        scanning one table for every row of the other, and the table lock avoids row-level locks.
        """
        values = self._new_values(spec, "s")
        join_condition = " AND ".join(
            f't."{name}" = s."{name}"' for name in (KEY_HASH_COLUMN, *spec.key)
        )
        source = f"{staging} s --DERBY-PROPERTIES index={staging}_keys, joinStrategy=NESTEDLOOP\n"
        target = f"{spec.name} t --DERBY-PROPERTIES constraint={spec.name}_pkey\n"
        chunk_filter = f's."{CHUNK_COLUMN}" = {chunk}'
        min_hash, max_hash = (
            f'(SELECT {agg}(s."{KEY_HASH_COLUMN}") FROM {staging} s WHERE {chunk_filter})'
            for agg in ("MIN", "MAX")
        )
        return [
            f"LOCK TABLE {spec.name} IN EXCLUSIVE MODE",
            f"DELETE FROM {spec.name} t "
            f'WHERE t."{KEY_HASH_COLUMN}" >= {min_hash} AND t."{KEY_HASH_COLUMN}" <= {max_hash} '
            f"AND EXISTS (SELECT 1 FROM {source} "
            f"WHERE {chunk_filter} AND {join_condition} AND ({self._may_replace(spec, 's')}))",
            f"INSERT INTO {spec.name} ({_quote_identifiers(values)}) "
            f"SELECT DISTINCT {', '.join(values.values())} FROM {source} "
            f"WHERE {chunk_filter} AND NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})",
        ]

    def _text_type(self, code_points: int) -> str:
        """Return a VARCHAR of twice the length: Derby counts UTF-16 units, up to two per code point."""
        return f"VARCHAR({2 * code_points})"

    def _staging_type(self, spec: TableSpec, column: StructField) -> str:
        """Return the staging column type, using CLOB for nullable strings and timestamps.

        Spark binds a null string as a CLOB, which Derby rejects for any other column type.
        """
        if column.dataType in (TEXT, TIMESTAMP_NTZ) and column.name not in (
            *spec.key,
            *ARRIVAL_COLUMNS,
        ):
            return "CLOB"
        return super()._staging_type(spec, column)


def get_dialect(url: str) -> Dialect:
    dialects = {"jdbc:postgresql:": PostgreSQL, "jdbc:derby:": Derby}
    for prefix, dialect in dialects.items():
        if url.startswith(prefix):
            return dialect()
    raise ValueError(f"The database URL must start with one of {', '.join(dialects)}")


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _get_stored_fields(spec: TableSpec) -> list[StructField]:
    return build_schema(spec.schema, **{KEY_HASH_COLUMN: LONG}).fields
