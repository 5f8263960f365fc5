"""Deduplicate records by key, keeping the first or last version to arrive.

Deduplication uses an aggregation rather than a window. Each task partially aggregates its rows
before the shuffle, so a retry storm on one ID does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from platerun.schemas import ARRIVAL_COLUMNS, DEGREES, DedupPolicy, TableSpec

# Duplicate keys are tracked in a broadcast Bloom filter with up to 2 ** _SLOT_BITS slots.
_SLOT_BITS = 20


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the last row per key according to ``order``. Nulls sort first."""
    return _deduplicate_by_key(rows, key, order, "max_by")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the first row per key according to ``order``. Nulls sort first."""
    return _deduplicate_by_key(rows, key, order, "min_by")


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    columns = rows.columns
    value_columns = ", ".join(name for name in columns if name not in key)
    agg_expr = expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order)})) AS chosen"
    )
    select_exprs = [name if name in key else f"chosen.{name}" for name in columns]
    return rows.groupBy(*key).agg(agg_expr).selectExpr(*select_exprs)


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with unique keys and possible duplicates, shuffling only key hashes.

    Each duplicated hash sets three bits in its slot, as in a Bloom filter. False positives are
    returned with the possible duplicates, and are rare until millions of keys are duplicated.
    ``rows`` is scanned three times and must be deterministic.
    """

    def build_slot_expr(hash_expr: str) -> str:
        return f"shiftright({hash_expr}, {64 - _SLOT_BITS})"

    def build_mask_expr(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (0, 6, 12)
        )

    key_hash = f"xxhash64({', '.join(key)})"
    duplicate_hashes_df = (
        rows.groupBy(expr(f"{key_hash} AS hashed")).count().filter("count > 1")
    )
    hashes_by_slot = duplicate_hashes_df.groupBy(
        expr(f"{build_slot_expr('hashed')} AS _slot")
    )
    bloom_df = broadcast(
        hashes_by_slot.agg(
            expr(f"coalesce(bit_or({build_mask_expr('hashed')}), 0) AS _bits")
        )
    )
    might_contain = expr(
        f"{build_slot_expr(key_hash)} = _slot AND (_bits | {build_mask_expr(key_hash)}) = _bits"
    )
    return rows.join(bloom_df, might_contain, "left_anti"), rows.join(
        bloom_df, might_contain, "left_semi"
    )


def to_order_table_rows(orders: DataFrame) -> DataFrame:
    """Return the latest decoded order per ID, casting coordinates to the table's decimal type."""
    return _cast_coordinates(last_per_key(orders, ["delivery_id"]))


def get_latest_orders(
    stored_df: DataFrame, orders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each ID's latest version across stored history and decoded messages."""
    versions_df = _cast_coordinates(orders).unionByName(
        stored_df, allowMissingColumns=True
    )
    projected_df = versions_df.select("delivery_id", *columns, *ARRIVAL_COLUMNS)
    return last_per_key(projected_df, ["delivery_id"]).drop(*ARRIVAL_COLUMNS)


def _cast_coordinates(orders: DataFrame) -> DataFrame:
    coordinate_columns = ("destination_lat", "destination_lon")
    return orders.withColumns(
        {name: col(name).cast(DEGREES) for name in coordinate_columns}
    )


def compare_with_existing(
    incoming_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compare incoming rows with a table's existing rows. Both must have at most one row per key.

    Adds ``held``, the existing row as a struct (null for a new key), and ``wins``, which is true
    if the incoming row should be kept under the table's deduplication policy.
    """
    incoming_arrival = f"struct({', '.join(ARRIVAL_COLUMNS)})"
    existing_arrival = (
        f"struct({', '.join(f'held.{name}' for name in ARRIVAL_COLUMNS)})"
    )
    comparison_op = {DedupPolicy.LAST_ARRIVAL: ">", DedupPolicy.FIRST_ARRIVAL: "<"}[
        spec.keep
    ]
    joined_df = incoming_df.join(
        existing_df.selectExpr(*spec.key, "struct(*) AS held"), list(spec.key), "left"
    )
    return joined_df.selectExpr(
        "*",
        f"held IS NULL OR {incoming_arrival} {comparison_op} {existing_arrival} AS wins",
    )


def to_signed_changes(compared_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``compare_with_existing`` output to signed changes for updating sums incrementally.

    Returns ``columns`` and ``sign``: 1 for an upserted row, -1 to retract the row it replaces.
    """
    incoming_columns = ", ".join(columns)
    existing_columns = ", ".join(f"held.{name}" for name in columns)
    changes_expr = (
        f"inline(array(struct({incoming_columns}, 1L AS sign), "
        f"struct({existing_columns}, if(held IS NULL, 0L, -1L) AS sign)))"
    )
    return compared_df.filter("wins").selectExpr(changes_expr).filter("sign != 0")
