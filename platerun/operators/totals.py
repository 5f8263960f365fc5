"""Order totals by date and district, by month and weekday, and by date and category.

Any subset of the three tables is computed in one pass by aggregating *keyed amounts*: rows with the
key columns of all three tables, but only one table's key populated, as with grouping sets. Partial
aggregation runs before the shuffle, so key skew is not a concern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, month, to_date

from platerun.functions import addresses, clock
from platerun.functions.money import money, sum_money
from platerun.schemas import TOTALS_TABLES, TableSpec, build_schema

AMOUNT_COLUMNS = ("total_food_price", "total_delivery_charge")
KEY_COLUMNS = tuple(
    dict.fromkeys(name for table in TOTALS_TABLES for name in table.key)
)
INPUT_COLUMNS = (
    "delivery_date",
    "delivery_destination",
    "food_category",
    "food_price",
    "delivery_charge",
)

_COLUMN_TYPES = {
    field.name: field.dataType for table in TOTALS_TABLES for field in table.schema
}


def build_amounts_spec(name: str) -> TableSpec:
    """Build the spec for a table of aggregated keyed amounts."""
    return TableSpec(
        name, build_schema(**_COLUMN_TYPES), KEY_COLUMNS, dated_by="delivery_date"
    )


# Amounts contributed to the totals by orders recovered from quarantine.
RECOVERED_TOTALS = build_amounts_spec("recovered_totals")


def with_totals_columns(orders_df: DataFrame) -> DataFrame:
    """Add the key and amount columns of the three totals tables to each order.

    ``delivery_date`` becomes the date and ``delivery_destination`` the district. The key of
    ``charge_per_day`` excludes the year, so October Fridays from all years share a row.
    """
    delivery_time = col("delivery_date")
    return orders_df.withColumns(
        {
            "delivery_date": to_date(delivery_time),
            "delivery_destination": addresses.district(col("delivery_destination")),
            "month": month(delivery_time),
            "day": clock.weekday_name(delivery_time),
            "total_food_price": money(col("food_price")),
            "total_delivery_charge": money(col("delivery_charge")),
        }
    )


def to_keyed_amounts(
    orders_df: DataFrame,
    tables: Sequence[TableSpec] = TOTALS_TABLES,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return one row per order and table, without deduplication: redelivered orders count again."""
    key_columns = list(dict.fromkeys(name for table in tables for name in table.key))
    amount_columns = [
        name for name in AMOUNT_COLUMNS if any(name in table.values for table in tables)
    ]
    stack_args = [
        name if name in table.key else "NULL"
        for table in tables
        for name in key_columns
    ]
    stack_expr = (
        f"stack({len(tables)}, {', '.join(stack_args)}) AS ({', '.join(key_columns)})"
    )
    return with_totals_columns(orders_df).selectExpr(*kept, stack_expr, *amount_columns)


def with_missing_columns(amounts_df: DataFrame) -> DataFrame:
    """Add any missing key or amount columns as typed nulls."""
    missing_columns = {
        name: dtype
        for name, dtype in _COLUMN_TYPES.items()
        if name not in amounts_df.columns
    }
    return amounts_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )


def sum_by_key(amounts_df: DataFrame) -> DataFrame:
    """Sum amounts by key. The result has the same columns, so it can be re-aggregated."""
    columns = amounts_df.columns
    sum_exprs = [
        sum_money(col(name)).alias(name) for name in columns if name in AMOUNT_COLUMNS
    ]
    return amounts_df.groupBy(
        *[name for name in columns if name not in AMOUNT_COLUMNS]
    ).agg(*sum_exprs)


def add_amounts(totals_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Add ``increments_df`` to ``totals_df`` by key, keeping only the keys in ``totals_df``."""
    combined_df = totals_df.withColumn("is_wanted", lit(True)).unionByName(
        increments_df, allowMissingColumns=True
    )
    sum_exprs = [sum_money(col(name)).alias(name) for name in AMOUNT_COLUMNS]
    updated_df = combined_df.groupBy(*KEY_COLUMNS).agg(
        bool_or("is_wanted").alias("is_wanted"), *sum_exprs
    )
    return updated_df.filter("is_wanted").drop("is_wanted")


def select_table_rows(table: TableSpec, totals_df: DataFrame) -> DataFrame:
    """Select one table's rows from aggregated amounts, dropping rows with a null in its key."""
    return totals_df.dropna(subset=list(table.key)).select(*table.columns)


def compute_totals_table(table: TableSpec, orders_df: DataFrame) -> DataFrame:
    """Compute one totals table from ``orders_df``."""
    return select_table_rows(table, sum_by_key(to_keyed_amounts(orders_df, [table])))


def to_common_schema(table: TableSpec, df: DataFrame, *kept: str) -> DataFrame:
    """Convert a totals table to the schema shared by all three, with two string key columns."""
    period_column, group_column = table.key
    return df.select(
        lit(table.name).alias("output_name"),
        *kept,
        col(period_column).cast("string").alias("period_key"),
        col(group_column).alias("group_key"),
        *[
            name if name in table.values else money(lit(None)).alias(name)
            for name in AMOUNT_COLUMNS
        ],
    )
