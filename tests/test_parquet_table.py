"""Tests for upserts, reads and compaction of Parquet tables."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, isnull

from platerun.filesystem import StoragePath
from platerun.operators import versions
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    INT,
    TEXT,
    DedupPolicy,
    TableSpec,
    build_schema,
)
from platerun.sinks import parquet_table
from platerun.sinks.parquet_table import DELETED_COLUMN, ParquetTable, days_from
from platerun.sinks.segments import (
    list_live_segments,
    new_segment,
    find_obsolete_folders,
)
from tests.comparing import get_physical_plan
from tests.metering import work_done
from tests.samples import create_dataframe

SPEC = TableSpec("things", build_schema(key=TEXT, value=INT), ("key",))


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), SPEC)


def rows(spark, **values):
    """Build a DataFrame with one row per keyword argument; None marks the key as deleted."""
    df = create_dataframe(spark, SPEC.schema, values.items()).coalesce(1)
    return df.withColumn(DELETED_COLUMN, isnull("value"))


def collect_as_dict(df):
    pairs = df.select("key", "value").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_new_table_is_empty_with_expected_schema(table):
    assert table.read().schema == SPEC.schema
    assert collect_as_dict(table.read()) == {}


def test_upsert_inserts_updates_and_deletes(spark, table):
    table.upsert(rows(spark, a=1, b=2, c=3))
    snapshot_df = table.read()
    table.upsert(rows(spark, b=20, c=None, d=4))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 20, "d": 4}
    assert collect_as_dict(snapshot_df) == {"a": 1, "b": 2, "c": 3}


def test_tagged_upsert_is_idempotent_and_prior_snapshot_is_readable(spark, table):
    table.upsert(rows(spark, a=1), "batch.0")
    table.upsert(rows(spark, a=2), "batch.1")
    assert collect_as_dict(table.upsert(rows(spark, a=99), "batch.1")) == {"a": 2}
    assert collect_as_dict(table.read()) == {"a": 2}
    assert collect_as_dict(table.read(before="batch.1")) == {"a": 1}


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    table.upsert(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id) key", "if(id < 7, 1, raise_error('x')) value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, "batch")
    assert collect_as_dict(table.read()) == {"a": 1}
    assert list(find_obsolete_folders(spark, str(tmp_path))) == []
    table.upsert(rows(spark, b=2), "batch")
    assert collect_as_dict(table.read()) == {"a": 1, "b": 2}
    assert len(list(find_obsolete_folders(spark, str(tmp_path)))) == 1


def test_replace_supersedes_rows_without_deleting_files(spark, table, tmp_path):
    table.upsert(rows(spark, a=1))
    (old_folder,) = table.live_folders()
    table.replace(rows(spark, b=2))
    assert collect_as_dict(table.read()) == {"b": 2}
    assert list(find_obsolete_folders(spark, str(tmp_path))) == [old_folder]
    assert Path(old_folder).exists()


def test_compaction_produces_single_plain_parquet_folder(spark, table):
    table.upsert(rows(spark, a=1, b=2))
    table.upsert(rows(spark, a=10, b=None))
    table.compact()
    (folder,) = table.live_folders()
    assert collect_as_dict(spark.read.parquet(folder)) == {"a": 10}


def test_reads_prune_unrequested_columns(spark, table):
    table.upsert(rows(spark, a=1, b=2))
    table.upsert(rows(spark, b=None))
    keys_df = create_dataframe(spark, "key string", [("a",), ("b",)])
    for result_df in (
        table.read(columns=["key"]),
        table.read_keys(keys_df, columns=["key"]),
    ):
        assert "value#" not in get_physical_plan(result_df)
        assert [row.key for row in result_df.collect()] == ["a"]


def test_merging_preserves_data_and_limits_segment_count(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SPEC, merge_every=2)
    rng, expected = random.Random(4), {}
    for batch_id in range(9):
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample("abcde", 3)
        }
        table.upsert(rows(spark, **changes), f"batch.{batch_id}")
        previous = expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert collect_as_dict(table.read()) == expected
    assert collect_as_dict(table.read(before="batch.8")) == previous
    assert len(table.live_folders()) == 2


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        (DedupPolicy.LAST_ARRIVAL, {"old": 3, "new": 3}),
        (DedupPolicy.FIRST_ARRIVAL, {"old": 0, "new": 1}),
    ],
)
def test_arrival_dedup_policies_ignore_write_order(spark, tmp_path, keep, expected):
    spec = TableSpec(
        "versions", build_schema(SPEC.schema, ARRIVAL_SCHEMA), ("key",), keep
    )
    table = ParquetTable(spark, str(tmp_path), spec)
    table.upsert(rows(spark, old=0))
    for second in (2, 3, 1):
        arrival = (0, 10 - second, datetime(2024, 1, 1, second=second))
        table.upsert(
            create_dataframe(
                spark, spec.schema, [(key, second, *arrival) for key in expected]
            )
        )
    assert collect_as_dict(table.read()) == expected


def test_read_keys_returns_current_rows(spark, table):
    table.upsert(rows(spark, a=1, b=2, c=3))
    table.upsert(rows(spark, a=10, b=None))
    assert collect_as_dict(
        table.read_keys(create_dataframe(spark, "key string", [("a",), ("b",)]))
    ) == {"a": 10}


def test_large_base_segment_is_read_with_anti_join(spark, table, monkeypatch):
    monkeypatch.setattr(parquet_table, "_LARGE_BASE_BYTES", 5000)
    table.upsert(spark.range(3000).selectExpr("concat('k', id) AS key", "id AS value"))
    table.upsert(rows(spark, k1=-1, k2=None, new=0))
    expected = {f"k{n}": n for n in range(3000) if n != 2} | {"k1": -1, "new": 0}
    assert "LeftAnti" in get_physical_plan(table.read())
    assert collect_as_dict(table.read()) == expected


def test_large_segments_are_read_without_shuffling_rows_written_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "_LARGE_BASE_BYTES", 5000)
    table = ParquetTable(
        spark, str(tmp_path), replace(SPEC, schema=build_schema(key=TEXT, value=TEXT))
    )
    value_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS value"
    for start in (0, 4950):
        table.upsert(
            spark.range(start, start + 5000).selectExpr("string(id) AS key", value_expr)
        )
    with work_done(spark) as metrics:
        row_count, value_bytes = (
            table.read().selectExpr("count(*)", "sum(length(value))").first()
        )
    assert (row_count, value_bytes) == (9950, 9950 * 256)
    assert metrics.bytes_shuffled < value_bytes / 8


@pytest.mark.parametrize("keep", DedupPolicy)
def test_large_and_small_segment_read_paths_return_same_rows(
    spark, tmp_path, monkeypatch, keep
):
    spec = TableSpec(
        "versions", build_schema(SPEC.schema, ARRIVAL_SCHEMA), ("key",), keep
    )
    table = ParquetTable(spark, str(tmp_path), spec)
    rng = random.Random(5)
    for second in (2, 3, 1):
        arrival = (0, second, datetime(2024, 1, 1, second=second))
        keys = [None, *[f"twice{second}"] * 2, *map(str, rng.sample(range(600), 100))]
        batch_df = create_dataframe(
            spark, spec.schema, [(key, second, *arrival) for key in keys]
        )
        table.upsert(
            batch_df.withColumn(DELETED_COLUMN, expr(f"right(key, 2) <=> '{second}0'"))
        )
    expected = collect_as_dict(table.read())
    monkeypatch.setattr(parquet_table, "_LARGE_BASE_BYTES", 0)
    assert collect_as_dict(table.read()) == expected
    # With only two hash slots, collisions make many keys written once look like duplicates.
    monkeypatch.setattr(versions, "_SLOT_BITS", 1)
    assert collect_as_dict(table.read()) == expected


def test_upsert_rejects_path_traversal_in_tag(spark, table):
    with pytest.raises(ValueError, match="A tag may hold only"):
        table.upsert(rows(spark, a=1), "../elsewhere")


def test_date_filter_prunes_partitions(spark, tmp_path):
    spec = replace(SPEC, dated_by="date_from_unix_date(nullif(value, 0))")
    table = ParquetTable(spark, str(tmp_path), spec, merge_every=2)
    for values in (dict(a=-1, b=2, undated=0), dict(c=3, d=2), dict(e=2, f=4)):
        table.upsert(rows(spark, **values))
    assert collect_as_dict(table.read(days={2, None})) == dict(b=2, d=2, e=2, undated=0)
    assert collect_as_dict(table.read(days=days_from(3))) == dict(c=3, f=4)
    assert collect_as_dict(table.read(days=set())) == {}
    assert len(table.read(days={-1}).inputFiles()) == 2
    assert len(collect_as_dict(table.read())) == 7


def test_list_live_segments_avoids_listing_superseded_segments(
    spark, tmp_path, monkeypatch
):
    def create_committed_segment(first_seq, last_seq):
        segment = new_segment(str(tmp_path), first_seq, last_seq, None)
        Path(segment.path, "_SUCCESS").mkdir(parents=True)
        return segment

    for seq in range(900):
        create_committed_segment(seq, seq)
    live_segments = [
        create_committed_segment(0, 767),
        create_committed_segment(768, 899),
        create_committed_segment(900, 900),
    ]
    listed_names = []
    original_child_names = StoragePath.child_names

    def record_child_names(path):
        listed_names.extend(names := original_child_names(path))
        return names

    monkeypatch.setattr(StoragePath, "child_names", record_child_names)
    assert list_live_segments(spark, str(tmp_path)) == live_segments
    # A merged segment shares its parent folder with the last write that it covers.
    assert len([name for name in listed_names if not name.isdigit()]) == 5
    assert len(listed_names) < 250


def test_segments_in_table_root_are_discovered(spark, table):
    table.upsert(rows(spark, a=1, b=2))
    (folder,) = map(Path, table.live_folders())
    folder.rename(Path(table.path, folder.name))
    table.upsert(rows(spark, b=20))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 20}
