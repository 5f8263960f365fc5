"""Seed a stream's state with rows that other jobs have written to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platerun.filesystem import StoragePath
from platerun.sinks.parquet_table import ParquetTable
from platerun.sources.topic import READ_ALL_FILES_OPTIONS

_MARKERS_PER_FOLDER = 10_000


class StateSeeds:
    """A secondary source for a stream whose per-key state mirrors a table.

    Rows are copied to a directory alongside the checkpoint, which tracks them like any other input.
    The table is fully scanned only on the first start and read incrementally afterwards. A row may
    be delivered twice, so state updates must be idempotent.
    """

    def __init__(
        self, table: ParquetTable, columns: Sequence[str], checkpoint: str
    ) -> None:
        self._table, self._columns = table, columns
        self._rows = f"{checkpoint}/seeds"
        self._marks = f"{checkpoint}/seeded"

    def stream(self) -> DataFrame:
        """Return the seed stream, including rows written to the table since the last call."""
        spark = self._table.spark
        seeded_write_count = self._seeded()
        write_count = self._table.write_count()
        new_rows_df = self._table.written_since(seeded_write_count, self._columns)
        StoragePath(spark, self._rows).create_folder()
        if write_count > seeded_write_count:
            new_rows_df.write.parquet(self._rows, mode="append")
            self.skip_written()
        return (
            spark.readStream.schema(new_rows_df.schema)
            .options(**READ_ALL_FILES_OPTIONS)
            .parquet(self._rows)
        )

    def skip_written(self) -> None:
        """Mark all of the table's writes so far as already seeded."""
        write_count = self._table.write_count()
        marker_path = (
            f"{self._marks}/{write_count // _MARKERS_PER_FOLDER}/{write_count}"
        )
        StoragePath(self._table.spark, marker_path).create_folder()

    def _seeded(self) -> int:
        def get_max_child_number(directory: str) -> int:
            return max(
                map(int, StoragePath(self._table.spark, directory).child_names()),
                default=0,
            )

        return get_max_child_number(
            f"{self._marks}/{get_max_child_number(self._marks)}"
        )
