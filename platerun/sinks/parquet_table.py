"""Merge-on-read upserts on plain Parquet.

Parquet files are immutable, so every write adds a *segment*, a folder containing only the written
rows, and reads deduplicate by key across segments. Write cost therefore depends on the batch size,
not the table size. Small segments are compacted periodically. When a large table is read, keys
that were written only once bypass the shuffle.

Files are never overwritten or deleted. A segment is committed once Spark writes its ``_SUCCESS``
marker, so readers never see a partial write, and a DataFrame is a snapshot of the table at the
time it was read. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64
from pyspark.sql.types import BooleanType, StructType

from platerun.filesystem import StoragePath
from platerun.operators.versions import (
    first_per_key,
    last_per_key,
    split_possible_duplicates,
)
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    INT,
    LONG,
    DedupPolicy,
    TableSpec,
    build_schema,
)
from platerun.sinks.segments import Segment, list_live_segments, new_segment

# Tombstone flag: set it to true in an upserted row to delete that key.
DELETED_COLUMN = "_deleted"

# Dates as days since the Unix epoch; None matches rows with a null date.
Days = Collection[int | None]

_WRITE_NO = "_write_no"
_DAY = "_day"
_DAY_FOLDER = "epoch_day"
# Shuffles below the first threshold are cheap. Changes up to the second have their keys broadcast.
_LARGE_BASE_BYTES = 32 * 2**20
_FEW_CHANGES_BYTES = 64 * 2**20
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # A page is the smallest unit that a pushed-down date filter can skip.
    "parquet.page.row.count.limit": "1000",
}


def collect_distinct_days(df: DataFrame, dates: str) -> Days:
    """Collect the distinct epoch days of a SQL date expression; dates have low cardinality."""
    days_df = (
        df.selectExpr(f"{dates} AS date")
        .selectExpr("unix_date(to_date(date))")
        .distinct()
    )
    return {day for (day,) in days_df.collect()}


def days_from(first: int) -> Days:
    return range(first, 2**31)


class ParquetTable:
    """A keyed table stored as Parquet segments in a folder.

    A write can carry a *tag* that identifies its batch. Writing the latest tag again is a no-op,
    and ``before=tag`` reads the table as it was before that batch. Together they let a job replay
    a batch after a crash, even one derived from the table's own rows.

    If the table has a date column, reads can prune by date, so their cost doesn't grow with the
    other dates. New segments are sorted by date, and compacted segments are partitioned by date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, merge_every: int = 16
    ) -> None:
        """Open the table ``spec`` under ``folder``.

        Segments are compacted once ``merge_every`` of them cover the same number of writes.
        """
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        self._merge_every = merge_every
        metadata_cols = {DELETED_COLUMN: BooleanType(), _WRITE_NO: LONG, _DAY: INT}
        self._stored_schema = build_schema(spec.schema, **metadata_cols)

    def create(self) -> None:
        """Create the table if it does not exist."""
        StoragePath(self.spark, self.path).create_folder()

    def write_count(self, before: str | None = None) -> int:
        """Return the number of writes so far, which is also the next write number."""
        return _next_write_number(self._segments(before))

    def is_unwritten(self, before: str | None = None) -> bool:
        return not self.write_count(before)

    def read(
        self,
        before: str | None = None,
        columns: Sequence[str] | None = None,
        days: Days | None = None,
    ) -> DataFrame:
        """Return the current rows. Pass ``columns`` to prune the others from the scan.

        ``days`` filters versions before deduplication, so it must include every date a key has had.
        """
        segments = self._segments(before)
        sizes = self._sizes(segments) if days is None and len(segments) > 1 else []
        if sizes and _is_large_base_with_few_changes(sizes):
            base_df = self._scan(segments[:1], columns)
            changes_df = self._scan(segments[1:], columns)
            keys_df = broadcast(
                changes_df.select(struct(*self.spec.key).alias("changed"))
            )
            is_changed = struct(*self.spec.key) == col("changed")
            candidates_df = self._resolve(
                base_df.join(keys_df, is_changed, "left_semi").union(changes_df)
            )
            return self._visible(
                base_df.join(keys_df, is_changed, "left_anti").union(candidates_df),
                columns,
            )
        df = self._scan(segments, columns, days)
        if sum(sizes) > _LARGE_BASE_BYTES:
            unique_df, candidates_df = split_possible_duplicates(df, self.spec.key)
            return self._visible(unique_df.union(self._resolve(candidates_df)), columns)
        return self._current(segments, df, columns)

    def read_keys(
        self,
        keys: DataFrame,
        before: str | None = None,
        columns: Sequence[str] | None = None,
        days: Days | None = None,
    ) -> DataFrame:
        """Like ``read``, but only for rows matching ``keys``, which has some or all key columns."""
        segments = self._segments(before)
        df = self._scan(segments, columns, days).join(
            keys.distinct(), keys.columns, "left_semi"
        )
        return self._current(segments, df, columns)

    def written_since(self, write_no: int, columns: Sequence[str]) -> DataFrame:
        """Return the row versions from write ``write_no`` on, except those dropped by compaction."""
        segments = [segment for segment in self._segments() if segment.last >= write_no]
        df = self._scan(segments, columns).filter(col(_WRITE_NO) >= write_no)
        return self._visible(df, columns)

    def changes_since(self, write_no: int, columns: Sequence[str]) -> DataFrame | None:
        """Return a changelog from write ``write_no`` on, to update sums incrementally in one scan.

        The result has ``columns`` and ``sign`` for each affected key: -1 for its previous row and
        1 for its current row. Returns None if the changes are too large or have been compacted
        with earlier writes.
        """
        segments = self._segments()
        old_segments = [segment for segment in segments if segment.last < write_no]
        new_segments = segments[len(old_segments) :]
        max_bytes = min(sum(self._sizes(old_segments)) / 2, _FEW_CHANGES_BYTES)
        if (
            _next_write_number(old_segments) != write_no
            or sum(self._sizes(new_segments)) > max_bytes
        ):
            return None
        changes_df = self._scan(new_segments, columns)
        key_hash = xxhash64(*self.spec.key)
        # Hash collisions are harmless: an unchanged key produces two rows that cancel out.
        hashes_df = broadcast(changes_df.select(key_hash.alias("touched")))
        existing_df = self._scan(old_segments, columns).join(
            hashes_df, key_hash == col("touched"), "left_semi"
        )
        sign_expr = (
            f"explode(if({_WRITE_NO} < {write_no}, array(-1L, 1L), array(1L))) AS sign"
        )
        versions_df = existing_df.union(changes_df).selectExpr("*", sign_expr)
        return self._visible(self._resolve(versions_df, "sign"), [*columns, "sign"])

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``df`` (at most one row per key) and return a scan of the written rows.

        Rows that predate the topic may lack the arrival columns. Extra columns are ignored.
        """
        segments = self._segments()
        if segments and segments[-1].tag == tag:
            return self._visible(self._scan(segments[-1:]))
        self._merge_small_segments(segments)
        write_no = _next_write_number(segments)
        segment = self._write(self._as_stored(df, write_no), write_no, write_no, tag)
        return self._visible(self._scan([segment]))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must have at most one row per key."""
        write_no = self.write_count()
        self._write(self._as_stored(df, write_no), 0, write_no)

    def clear(self) -> None:
        """Truncate the table."""
        if not self.is_unwritten():
            self.replace(self._scan([]))

    def compact(self) -> None:
        """Compact the table into one segment, readable without a shuffle and by any Parquet reader."""
        segments = self._segments()
        if len(segments) > 1:
            self._merge(segments)

    def live_folders(self) -> list[str]:
        """Return the paths of the live segments, oldest first."""
        return [segment.path for segment in self._segments()]

    def _segments(self, before: str | None = None) -> list[Segment]:
        segments = list_live_segments(self.spark, self.path)
        return segments[:-1] if segments and segments[-1].tag == before else segments

    def _sizes(self, segments: Sequence[Segment]) -> list[int]:
        return [
            StoragePath(self.spark, segment.path).usage()[1] for segment in segments
        ]

    def _scan(
        self,
        segments: Sequence[Segment],
        columns: Sequence[str] | None = None,
        days: Days | None = None,
    ) -> DataFrame:
        """Scan all row versions, reading ``columns`` plus those needed for deduplication."""
        dedup_cols = (*self.spec.key, *self._precedence(), DELETED_COLUMN, _DAY)
        required_cols = {*(columns or self.spec.columns), *dedup_cols}
        schema = StructType(
            [field for field in self._stored_schema if field.name in required_cols]
        )
        folders = [
            folder for segment in segments for folder in self._folders(segment, days)
        ]
        df = self.spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        if not folders:
            return df.limit(0)
        return df if days is None else df.filter(_build_day_filter(days))

    def _folders(self, segment: Segment, days: Days | None) -> list[str]:
        if days is None:
            return [segment.path]
        names = StoragePath(self.spark, segment.path).child_names() if days else []
        partitions = {
            name: _parse_partition_day(name)
            for name in names
            if name.startswith(_DAY_FOLDER)
        }
        if names and not partitions:
            return [segment.path]
        return [
            f"{segment.path}/{name}"
            for name, day in partitions.items()
            if _includes_day(days, day)
        ]

    def _precedence(self) -> list[str]:
        return (
            [_WRITE_NO]
            if self.spec.keep is DedupPolicy.LAST_WRITE
            else [*ARRIVAL_COLUMNS, _WRITE_NO]
        )

    def _resolve(self, df: DataFrame, *extra_key_cols: str) -> DataFrame:
        deduplicate = (
            first_per_key
            if self.spec.keep is DedupPolicy.FIRST_ARRIVAL
            else last_per_key
        )
        return deduplicate(df, [*self.spec.key, *extra_key_cols], self._precedence())

    def _current(
        self, segments: Sequence[Segment], df: DataFrame, columns: Sequence[str] | None
    ) -> DataFrame:
        return self._visible(self._resolve(df) if len(segments) > 1 else df, columns)

    def _visible(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        return df.filter(f"NOT {DELETED_COLUMN}").selectExpr(
            *(columns or self.spec.columns)
        )

    def _as_stored(self, df: DataFrame, number: int) -> DataFrame:
        defaults = {DELETED_COLUMN: "false", **dict.fromkeys(ARRIVAL_COLUMNS, "NULL")}
        literals = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        literals |= {_WRITE_NO: str(number), _DAY: "NULL"}
        stored_df = df.selectExpr(
            *[
                f"CAST({literals.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._stored_schema
            ]
        )
        if self.spec.dated_by is None:
            return stored_df
        day = expr(f"unix_date(to_date({self.spec.dated_by}))")
        return stored_df.withColumn(_DAY, day).sortWithinPartitions(_DAY)

    def _write(
        self,
        df: DataFrame,
        first: int,
        last: int,
        tag: str | None = None,
        *partition_cols: str,
    ) -> Segment:
        segment = new_segment(self.path, first, last, tag)
        df.write.options(**_WRITE_OPTIONS).parquet(
            segment.path, partitionBy=list(partition_cols)
        )
        return segment

    def _merge(self, segments: Sequence[Segment]) -> Segment:
        first, last = segments[0].first, segments[-1].last
        df = self._resolve(self._scan(segments))
        if first == 0:
            df = df.filter(f"NOT {DELETED_COLUMN}")
        if self.spec.dated_by is None:
            return self._write(df, first, last)
        partitioned_df = df.withColumn(_DAY_FOLDER, col(_DAY)).hint(
            "rebalance", _DAY_FOLDER
        )
        return self._write(partitioned_df, first, last, None, _DAY_FOLDER)

    def _merge_small_segments(self, segments: list[Segment]) -> None:
        """Compact the newest segments while enough of them cover the same number of writes.

        Each row is thus rewritten a logarithmic number of times. Compaction runs at the start of
        the next write, once the previous batch can no longer be replayed.
        """
        merge_factor = self._merge_every
        while (
            len(segments) >= merge_factor
            and len({s.last - s.first for s in segments[-merge_factor:]}) == 1
        ):
            segments = [
                *segments[:-merge_factor],
                self._merge(segments[-merge_factor:]),
            ]


def _is_large_base_with_few_changes(sizes: Sequence[int]) -> bool:
    """Return whether it is worth excluding the oldest segment's rows from the shuffle."""
    base_size, *change_sizes = sizes
    return base_size > _LARGE_BASE_BYTES and sum(change_sizes) <= min(
        base_size / 2, _FEW_CHANGES_BYTES
    )


def _parse_partition_day(name: str) -> int | None:
    value = name.partition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _includes_day(days: Days, day: int | None) -> bool:
    return not (day is None and isinstance(days, range)) and day in days


def _build_day_filter(days: Days) -> Column:
    if isinstance(days, range):
        return col(_DAY).between(days.start, days.stop - 1)
    in_list = ", ".join(str(day) for day in days if day is not None)
    conditions = [f"{_DAY} IN ({in_list})"] * bool(in_list) + [f"{_DAY} IS NULL"] * (
        None in days
    )
    return expr(" OR ".join(conditions))


def _next_write_number(segments: Sequence[Segment]) -> int:
    return segments[-1].last + 1 if segments else 0
