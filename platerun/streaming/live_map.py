"""Real-time order map: running totals and the latest order for each map tile."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, to_date, when

from platerun.functions import geo
from platerun.functions.money import money, sum_money
from platerun.operators.decode import filter_accepted
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    POSITION_COLUMNS,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import (
    DELETED_COLUMN,
    ParquetTable,
    days_from,
    collect_distinct_days,
)
from platerun.sinks.writes import Write
from platerun.streaming.consumer import MicroBatch, TopicConsumer
from platerun.streaming.first_messages import get_first_messages
from platerun.workspace import materialize

ZOOM = 14
_TILE_COLUMNS = ["tile_x", "tile_y"]
_SUM_COLUMNS = ["order_count", "total_food_price"]
_LATEST_ORDER_COLUMNS = ["newest_time", "newest_delivery_id"]
# The last lookback window covers every possible order date.
_LOOK_BACK_DAYS = (7, 120, 4_000_000)

# The order counted for each delivery ID. Orders without a location have a null tile.
MAPPED_ORDERS = TableSpec(
    "mapped_orders",
    build_schema(
        ARRIVAL_SCHEMA,
        delivery_id=TEXT,
        delivery_date=TIMESTAMP_NTZ,
        food_price=DOUBLE,
        tile_x=INT,
        tile_y=INT,
    ),
    key=("delivery_id", *POSITION_COLUMNS),
    dated_by="delivery_date",
)
LIVE_MAP = TableSpec(
    "live_map",
    build_schema(
        tile_x=INT,
        tile_y=INT,
        order_count=LONG,
        total_food_price=MONEY,
        newest_time=TIMESTAMP_NTZ,
        newest_delivery_id=TEXT,
    ),
    key=tuple(_TILE_COLUMNS),
)


class LiveMap(TopicConsumer):
    """Aggregates orders by tile, keeping only the first message per ID like the document index.

    New IDs are added to their tiles. In the rare case that a batch contains a message older than
    the one already counted for its ID, the counted order is retracted from its tile. Only then is
    ``mapped_orders`` read, pruned to the dates that the state store holds for that ID.
    """

    name = "live_map"
    tables = (MAPPED_ORDERS, LIVE_MAP)
    columns = (
        "delivery_id",
        "delivery_date",
        "food_price",
        "destination_lat",
        "destination_lon",
    )
    needs_orders = False
    adds_to_tables = True
    has_large_state = True

    def aggregate(self, decoded_df: DataFrame) -> DataFrame:
        dates = collect_set(to_date("delivery_date"))
        return get_first_messages(
            _with_tile(filter_accepted(decoded_df)), ["delivery_id"], dates=dates
        )

    def writes(self, batch: MicroBatch) -> Iterable[Write]:
        yield partial(self._update, batch)

    def _update(self, batch: MicroBatch) -> None:
        orders_table, tiles_table = map(self.outputs.parquet_table, self.tables)
        out_of_order_df = batch.changed.filter("overtakes")
        days = collect_distinct_days(out_of_order_df, "explode(dates)")
        retracted_df = orders_table.read_keys(
            out_of_order_df.select("delivery_id"), before=batch.tag, days=days
        )
        inserts_df = batch.changed.select(
            *MAPPED_ORDERS.columns, lit(False).alias(DELETED_COLUMN)
        )
        changes_df = inserts_df.unionByName(
            retracted_df.withColumn(DELETED_COLUMN, lit(True))
        )
        increments_df = _aggregate_by_tile(
            orders_table.upsert(changes_df.hint("rebalance"), batch.tag)
        )
        stored_df = tiles_table.read_keys(
            changes_df.select(*_TILE_COLUMNS), before=batch.tag
        )
        tiles_df = _merge_tiles(increments_df.unionByName(stored_df))
        if days:
            tiles_df = _retract_orders(
                tiles_df, _aggregate_by_tile(retracted_df), orders_table, max(days)
            )
        tiles_table.upsert(
            tiles_df.withColumn(DELETED_COLUMN, expr("order_count = 0")), batch.tag
        )


def _retract_orders(
    tiles_df: DataFrame,
    retracted_df: DataFrame,
    orders_table: ParquetTable,
    last_day: int,
) -> DataFrame:
    """Subtract retracted orders from their tiles, recomputing the latest order where needed."""
    is_latest_retracted = "newest_time = left.newest_time AND newest_delivery_id = left.newest_delivery_id"
    tiles_df = tiles_df.join(
        retracted_df.selectExpr(*_TILE_COLUMNS, "struct(*) AS left"),
        _TILE_COLUMNS,
        "left",
    ).selectExpr(
        *_TILE_COLUMNS,
        *[f"{name} - coalesce(left.{name}, 0) AS {name}" for name in _SUM_COLUMNS],
        *[
            f"if({is_latest_retracted}, NULL, {name}) AS {name}"
            for name in _LATEST_ORDER_COLUMNS
        ],
    )
    for lookback_days in _LOOK_BACK_DAYS:
        tiles_df = materialize(tiles_df, "tiles")
        missing_latest_df = tiles_df.filter(
            "order_count > 0 AND newest_time IS NULL"
        ).select(*_TILE_COLUMNS)
        if missing_latest_df.isEmpty():
            break
        recent_df = orders_table.read(days=days_from(last_day - lookback_days)).join(
            missing_latest_df, _TILE_COLUMNS
        )
        latest_df = _aggregate_by_tile(recent_df).withColumns(
            dict.fromkeys(_SUM_COLUMNS, lit(0))
        )
        tiles_df = _merge_tiles(tiles_df.unionByName(latest_df))
    return tiles_df


def _with_tile(orders_df: DataFrame) -> DataFrame:
    has_location = geo.is_located()
    return orders_df.withColumns(
        {
            "tile_x": when(has_location, geo.tile_x(col("destination_lon"), ZOOM)),
            "tile_y": when(has_location, geo.tile_y(col("destination_lat"), ZOOM)),
        }
    ).selectExpr(*MAPPED_ORDERS.columns)


def _aggregate_by_tile(orders_df: DataFrame) -> DataFrame:
    increments_df = orders_df.dropna(subset=_TILE_COLUMNS).withColumns(
        {
            "order_count": lit(1),
            "total_food_price": money(col("food_price")),
            "newest_time": col("delivery_date"),
            "newest_delivery_id": col("delivery_id"),
        }
    )
    return _merge_tiles(increments_df)


def _merge_tiles(tiles_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per tile."""
    return (
        tiles_df.groupBy(*_TILE_COLUMNS)
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_money(col("total_food_price")).alias("total_food_price"),
            F.max(struct("newest_time", "newest_delivery_id")).alias("newest"),
        )
        .select(*_TILE_COLUMNS, "order_count", "total_food_price", "newest.*")
    )
