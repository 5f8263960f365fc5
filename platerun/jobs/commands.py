"""Entry points for maintenance jobs that operate on the configured outputs.

Parquet tables don't support concurrent writers, so stop the streaming job before running a
maintenance job that writes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from platerun.config import ConfigError, JobConfig
from platerun.jobs import backfill, coordinates, erasure, merge, quarantine
from platerun.jobs.intake import load_history
from platerun.operators.decode import decode_accepted_orders
from platerun.outputs import Outputs
from platerun.schemas import (
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    INDEX_CONFLICTS,
    ORDER_OUTPUTS,
    REJECTS,
    RELATIONAL_TABLES,
)
from platerun.sinks.parquet_table import ParquetTable
from platerun.sinks.segments import find_obsolete_folders
from platerun.sources import tables
from platerun.streaming.consumer_group import compute_group_lag

_MAX_PARTITIONS_SHOWN = 10_000


def load_stored_tables(spark: SparkSession, config: JobConfig) -> None:
    """Seed the order table and index from the stored tables, unless they are already in use."""
    outputs = Outputs(spark, config)
    input_dir = config.require_input_dir()
    load_history(
        outputs, DELIVERY_INFORMATION, tables.stored_deliveries(spark, input_dir)
    )
    load_history(outputs, DELIVERY_INDEX, tables.stored_documents(spark, input_dir))


def merge_topic(spark: SparkSession, config: JobConfig) -> None:
    """Upsert the retained topic into the order table, logging each row's merge action."""
    merge.merge_messages(Outputs(spark, config), config.topic.read(spark))


def rebuild_totals(spark: SparkSession, config: JobConfig) -> None:
    """Rebuild the three totals tables from the order table, counting each order once."""
    outputs = Outputs(spark, config)
    backfill.rebuild_totals(outputs, outputs.read(DELIVERY_INFORMATION))


def rebuild_history(spark: SparkSession, config: JobConfig) -> None:
    """Rebuild the order version history table from the retained topic."""
    orders = decode_accepted_orders(config.topic.read(spark), config.zone)
    backfill.rebuild_history(Outputs(spark, config), orders)


def backfill_index(spark: SparkSession, config: JobConfig) -> None:
    """Backfill missing index documents from the order table."""
    outputs = Outputs(spark, config)
    backfill.backfill_index(outputs, outputs.read(DELIVERY_INFORMATION))


def repair_coordinates(spark: SparkSession, config: JobConfig) -> None:
    """Re-geocode order table rows with missing or invalid coordinates."""
    lookups = tables.geocode_lookups(spark, config.require_input_dir())
    coordinates.repair_coordinates(Outputs(spark, config), lookups)


def replay_quarantine(spark: SparkSession, config: JobConfig) -> None:
    """Recover orders from quarantined messages with benign validation errors."""
    quarantine.replay_quarantined(Outputs(spark, config))


def erase_lapsed(spark: SparkSession, config: JobConfig) -> None:
    """Copy the order table and index to a sibling directory, redacting lapsed accounts."""
    outputs = Outputs(spark, config)
    erased_dir = f"{config.output_dir.rstrip('/')}-erased-{config.erase_before}"
    erasure.write_erased_copies(
        outputs.read(DELIVERY_INFORMATION),
        outputs.read(DELIVERY_INDEX),
        decode_accepted_orders(config.topic.read(spark), config.zone),
        Outputs(spark, replace(config, output_dir=erased_dir)),
    )
    print(f"The erased tables are in {erased_dir}")


def compact(spark: SparkSession, config: JobConfig) -> None:
    """Compact each Parquet output of the main job into one directory of its current rows."""
    for spec in (*ORDER_OUTPUTS, INDEX_CONFLICTS, REJECTS):
        ParquetTable(spark, config.output_dir, spec).compact()


def print_status(spark: SparkSession, config: JobConfig) -> None:
    """Print row counts and sums for the main job's outputs, excluding a search cluster index."""
    index_specs = [DELIVERY_INDEX] if config.search is None else []
    Outputs(spark, config).summary([*RELATIONAL_TABLES, *index_specs, REJECTS]).show(
        truncate=False
    )


def print_lag(spark: SparkSession, config: JobConfig) -> None:
    """Print the configured consumer group's lag for each topic partition."""
    if config.consumer_group is None:
        raise ConfigError("This job needs consumer_group.")
    lag = compute_group_lag(Outputs(spark, config), config.topic.read(spark))
    lag.orderBy("msg_partition").show(_MAX_PARTITIONS_SHOWN, truncate=False)


def print_obsolete_folders(spark: SparkSession, config: JobConfig) -> None:
    """Print the directories no longer needed by any output table, without deleting them."""
    for folder in find_obsolete_folders(spark, config.output_dir):
        print(folder)
