"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in a single task, which fails on heavily skewed keys. This
module detects large groups by sampling and splits each into contiguous, task-sized chunks
(*pieces*). The window runs per chunk, and one summary row per chunk propagates running sums and
lag/lead values across chunk boundaries. Results are exact; sampling only affects load balancing.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    zeroifnull,
)

from platerun.operators.skew import sample_chunks

_PIECE = "_piece"
_IS_CUT = "_is_cut"
_CUTS = "_cuts"
_CARRIED = "_carried"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class GroupFunction(ABC):
    """A window function that can be evaluated per chunk. ``value`` must never be null."""

    value: Column

    @abstractmethod
    def within(self, chunk_window: WindowSpec) -> Column:
        """Evaluate the function within a single chunk."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate that summarises a chunk whose rows are ordered by ``sort_key``."""

    @abstractmethod
    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a chunk's carry-over value from the chunk summaries of its group."""

    def combine(self, chunk_result: Column, carry: Column) -> Column:
        """Return the result over the whole group. ``carry`` is null for unsplit groups."""
        return coalesce(chunk_result, carry)


class RunningSum(GroupFunction):
    """The cumulative sum of ``value``, including the current row."""

    def within(self, chunk_window: WindowSpec) -> Column:
        return F.sum(self.value).over(chunk_window.rowsBetween(_START, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(_START, -1))

    def combine(self, chunk_result: Column, carry: Column) -> Column:
        return chunk_result + zeroifnull(carry)


class GroupSum(GroupFunction):
    """The sum of ``value`` over the whole group."""

    def within(self, chunk_window: WindowSpec) -> Column:
        return F.sum(self.value).over(chunk_window.rowsBetween(_START, _END))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(_START, _END))

    def combine(self, chunk_result: Column, carry: Column) -> Column:
        return coalesce(carry, chunk_result)


class First(GroupFunction):
    """``value`` in the group's first row."""

    def within(self, chunk_window: WindowSpec) -> Column:
        return first(self.value).over(chunk_window.rowsBetween(_START, 0))

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return first(summary).over(summary_window)

    def combine(self, chunk_result: Column, carry: Column) -> Column:
        return coalesce(carry, chunk_result)


class Lag(GroupFunction):
    """``value`` in the previous row; null for the group's first row."""

    def within(self, chunk_window: WindowSpec) -> Column:
        return lag(self.value).over(chunk_window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)


class Lead(GroupFunction):
    """``value`` in the next row; null for the group's last row."""

    def within(self, chunk_window: WindowSpec) -> Column:
        return lead(self.value).over(chunk_window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)


class OrderedGroups:
    """A window specification with precomputed chunk boundaries for its large groups."""

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> None:
        """Count and sample ``df``, which should therefore be cheap to scan.

        ``order`` lists the ascending sort columns, which together must be unique within a group.
        """
        self._key, self._order = list(key), list(order)
        self._place = struct(*order)
        self._cuts: DataFrame | None = None
        self._most_cuts = 0
        self._find_cuts(df)

    def with_columns(self, df: DataFrame, **functions: GroupFunction) -> DataFrame:
        """Add one column per function to ``df``, the constructor's input or any subset of it."""
        if self._cuts is None:
            window = Window.partitionBy(*self._key).orderBy(*self._order)
            return df.withColumns(
                {name: f.within(window) for name, f in functions.items()}
            )
        chunked_df = df if _PIECE in df.columns else self.in_pieces(df)
        chunk_window = Window.partitionBy(*self._key, _PIECE).orderBy(*self._order)
        partial_df = chunked_df.withColumns(
            {name: f.within(chunk_window) for name, f in functions.items()}
        )
        joined_df = _broadcast_left_join(
            partial_df, self._carried(chunked_df, functions), [*self._key, _PIECE]
        )
        result_columns = {
            name: f.combine(col(name), col(_CARRIED)[name])
            for name, f in functions.items()
        }
        return joined_df.withColumns(result_columns).select(
            *df.columns, *result_columns
        )

    def in_pieces(self, df: DataFrame) -> DataFrame:
        """Assign each row a chunk index by binary search over its group's boundaries.

        Multiple ``with_columns`` calls on the result share one shuffle.
        """
        if self._cuts is None:
            return df
        df = _broadcast_left_join(df, self._cuts, self._key)
        df = df.withColumns({_IS_CUT: isnotnull(_CUTS), _PIECE: lit(0)})
        sort_key = f"struct({', '.join(self._order)})"
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_past_boundary = f"get({_CUTS}, {_PIECE} + {2**bit - 1}) < {sort_key}"
            df = df.withColumn(
                _PIECE, expr(f"{_PIECE} + if({is_past_boundary}, {2**bit}, 0)")
            )
        return df.drop(_CUTS)

    def _find_cuts(self, df: DataFrame) -> None:
        """Use every nth sampled row of a group as a boundary, giving a few per shuffle partition."""
        sample = sample_chunks(df)
        if sample is None:
            return
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(*self._order)
        )
        boundaries_df = (
            sample.rows.withColumn("sample_no", row_number)
            .filter(col("sample_no") % sample.per_piece == 0)
            .groupBy(*self._key)
            .agg(sort_array(collect_list(self._place)).alias(_CUTS))
        )
        # Collect now so that all plan branches and task retries use the same boundaries.
        boundaries_table = boundaries_df.toArrow()
        if boundaries_table.num_rows:
            self._cuts = df.sparkSession.createDataFrame(
                boundaries_table, boundaries_df.schema
            )
            self._most_cuts = max(
                len(boundaries) for boundaries in boundaries_table[_CUTS]
            )

    def _carried(self, df: DataFrame, functions: dict[str, GroupFunction]) -> DataFrame:
        # Avoid filtering on the chunk index: predicate pushdown through the binary search would
        # double the expression size at every step.
        summaries_df = (
            df.filter(_IS_CUT)
            .groupBy(*self._key, _PIECE)
            .agg(*[f.summary(self._place).alias(name) for name, f in functions.items()])
        )
        summary_window = Window.partitionBy(*self._key).orderBy(_PIECE)
        carry_columns = [
            f.carried(col(name), summary_window).alias(name)
            for name, f in functions.items()
        ]
        return summaries_df.select(
            *self._key, _PIECE, struct(*carry_columns).alias(_CARRIED)
        )


def _broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Null-safe left join. ``lookup_df`` has at most one row per chunk, so is safe to broadcast."""
    key_aliases = {name: f"_twin_{name}" for name in key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, expr(join_condition), "left").drop(
        *key_aliases.values()
    )
