"""Parsing for addresses in the format "city district road [number] [note]".

The only word delimiter is the ASCII space (U+0020). Tabs, full-width spaces and line breaks are
treated as part of a word, and neither case nor Unicode form is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, substring_index, trim, when

DISTRICT_WORDS = 2
ROAD_WORDS = 3
BUILDING_WORDS = 4


def normalize_whitespace(address: Column) -> Column:
    """Trim and collapse spaces, running the regex only on the few addresses that need it."""
    collapsed = when(address.contains("  "), regexp_replace(address, " +", " "))
    return trim(collapsed.otherwise(address))


def first_words(address: Column, word_count: int) -> Column:
    """Return up to ``word_count`` leading words, joined by single spaces."""
    return substring_index(normalize_whitespace(address), " ", word_count)


def has_min_words(address: Column, word_count: int) -> Column:
    """Return whether the address has at least ``word_count`` words, or null if it is null."""
    return first_words(address, word_count - 1) != normalize_whitespace(address)


def district(address: Column) -> Column:
    """Return "city district", or null if too short. District names can repeat across cities."""
    return when(
        has_min_words(address, DISTRICT_WORDS), first_words(address, DISTRICT_WORDS)
    )


def road(address: Column) -> Column:
    """Return "city district road", or null if the address is too short."""
    return when(has_min_words(address, ROAD_WORDS), first_words(address, ROAD_WORDS))


def with_district(orders: DataFrame) -> DataFrame:
    """Add a ``district`` column, dropping orders whose destination has no district."""
    return _with_address_prefix(orders, "district", DISTRICT_WORDS)


def with_road(orders: DataFrame) -> DataFrame:
    """Add a ``road`` column, dropping orders whose destination has no road."""
    return _with_address_prefix(orders, "road", ROAD_WORDS)


def _with_address_prefix(
    orders: DataFrame, column_name: str, word_count: int
) -> DataFrame:
    address = col("delivery_destination")
    return orders.filter(has_min_words(address, word_count)).withColumn(
        column_name, first_words(address, word_count)
    )
