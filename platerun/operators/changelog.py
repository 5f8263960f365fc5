"""Message-level change history: running totals, order versions and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from platerun.functions.money import money
from platerun.operators.ordered_groups import (
    First,
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RunningSum,
)
from platerun.operators.totals import with_totals_columns
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    ORDER_DETAIL_COLUMNS,
    POSITION_COLUMNS,
    TableSpec,
)
from platerun.workspace import materialize

_CONTENT_SQL = f"struct({', '.join(ORDER_DETAIL_COLUMNS)}) AS content"


def build_totals_changelog(spec: TableSpec, orders: DataFrame) -> DataFrame:
    """Return the updated totals table row after each message is applied."""
    increments = materialize(
        with_totals_columns(orders).select(*ARRIVAL_COLUMNS, *spec.columns), "changelog"
    )
    return running_totals(spec, increments).drop("msg_time")


def running_totals(
    spec: TableSpec, increments: DataFrame, closing_totals: DataFrame | None = None
) -> DataFrame:
    """Compute running totals per key from per-message increments, in arrival order.

    Totals start from zero by default. If ``closing_totals`` is given, they are offset to end at each
    key's closing total, and keys without one are dropped. ``increments`` is read multiple times.
    """
    groups = OrderedGroups(increments, spec.key, ARRIVAL_COLUMNS)
    running_sums = {f"running_{name}": RunningSum(col(name)) for name in spec.values}
    if closing_totals is None:
        totals = groups.with_columns(increments, **running_sums)
    else:
        # Each key's opening total is a row with null arrival columns, so it sorts before the messages.
        negated_increments = increments.select(
            *spec.key, *[(-col(n)).alias(n) for n in spec.values]
        )
        opening_totals = (
            closing_totals.withColumn("is_open", lit(True))
            .unionByName(negated_increments.withColumn("is_open", lit(False)))
            .groupBy(*spec.key)
            .agg(
                F.max("is_open").alias("is_open"),
                *[F.sum(n).alias(n) for n in spec.values],
            )
        )
        combined = increments.withColumn("is_open", lit(False))
        combined = combined.unionByName(opening_totals, allowMissingColumns=True)
        totals = groups.with_columns(
            combined, is_wanted=First(col("is_open")), **running_sums
        )
        totals = totals.filter("is_wanted AND msg_time IS NOT NULL")
    total_columns = [money(col(f"running_{name}")).alias(name) for name in spec.values]
    return totals.select(*ARRIVAL_COLUMNS, *spec.key, *total_columns)


def build_order_versions(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history, merging consecutive identical messages into one version.

    A version is valid from its first message's arrival until the next version's. The current
    version has a null ``valid_to``. Reverting to earlier content starts a new version.
    """
    messages = materialize(orders, "versions").selectExpr(
        "delivery_id", *ARRIVAL_COLUMNS, _CONTENT_SQL
    )
    order_groups = OrderedGroups(messages, ["delivery_id"], ARRIVAL_COLUMNS)
    numbered = order_groups.with_columns(
        order_groups.in_pieces(messages),
        previous_content=Lag(col("content")),
        message_no=RunningSum(lit(1)),
        order_messages=GroupSum(lit(1)),
    )
    versions = order_groups.with_columns(
        numbered.filter("NOT content <=> previous_content"),
        version_no=RunningSum(lit(1)),
        successor=Lead(struct("msg_time", "message_no")),
    )
    return versions.selectExpr(
        "delivery_id",
        "CAST(version_no AS INT) AS version_no",
        "msg_time AS valid_from",
        "successor.msg_time AS valid_to",
        "coalesce(successor.message_no, order_messages + 1) - message_no AS message_count",
        "content.*",
    )


def find_duplicate_messages(orders: DataFrame) -> DataFrame:
    """Return all messages after the first for each ``delivery_id``.

    Each row includes the first message's partition and offset, and whether the content matches.
    """
    messages = materialize(orders, "conflicts").selectExpr(
        "delivery_id", *ARRIVAL_COLUMNS, _CONTENT_SQL
    )
    return (
        OrderedGroups(messages, ["delivery_id"], ARRIVAL_COLUMNS)
        .with_columns(messages, winner=First(struct(*POSITION_COLUMNS, "content")))
        .filter(
            "msg_partition != winner.msg_partition OR msg_offset != winner.msg_offset"
        )
        .selectExpr(
            *POSITION_COLUMNS,
            "delivery_id",
            "winner.msg_partition AS winner_partition",
            "winner.msg_offset AS winner_offset",
            "content <=> winner.content AS same_content",
        )
    )
