"""Partition a corpus into bounded-size shards and count keys across all shards.

Each shard pre-aggregates its keys before the shuffle, so even a heavily skewed key costs only one
entry per shard. Entries are packed into one row per shard and key bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from platerun.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lookup_indices,
    release_memory,
    flatten_strings,
    to_numpy,
)
from platerun.llm.staging import (
    estimate_corpus_bytes,
    select_id_and_text,
    estimate_num_partitions,
)

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Packed fields for each key: its low 32 bits, occurrence count and minimum tag.
_FIELDS = ("keys", "counts", "tags")
_PACK_SCHEMA = "shard int, bucket int, keys binary, counts binary, tags binary"
_UINT32_MAX = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide counts and minimum tags for the keys of one shard.

    Keys are truncated to 32 bits within a bucket, so about one in a few thousand collides with
    another and shares its count and tag. Counts are never underestimated, and equal keys always
    get the same result.
    """

    buckets: int
    repeated: np.ndarray
    counts: np.ndarray
    tags: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's occurrence count and, for duplicate keys, the minimum tag."""
        indices = lookup_indices(_to_bucketed_keys(keys, self.buckets), self.repeated)
        return np.append(self.counts, 1)[indices], np.append(self.tags, 0)[indices]


class TextShards:
    """Sharded document ids and texts, compressed and shuffled once and reused across reads."""

    def __init__(
        self, docs: DataFrame, shard_bytes: int, one_per_id: bool = True
    ) -> None:
        """If ``one_per_id`` is set, drop null ids and deduplicate by id, keeping the max text."""
        docs = select_id_and_text(docs)
        docs = docs.filter("doc_id IS NOT NULL") if one_per_id else docs
        corpus_bytes = estimate_corpus_bytes(docs)
        self.count = estimate_num_partitions(
            docs.sparkSession, corpus_bytes, shard_bytes
        )
        shard_id = pmod(
            xxhash64("doc_id" if one_per_id else struct("*")), lit(self.count)
        )
        self._buckets = estimate_num_partitions(
            docs.sparkSession, corpus_bytes, _TEXT_BYTES_PER_BUCKET
        )
        self._one_per_id = one_per_id
        self._packed = docs.withColumn("shard", shard_id.cast("int")).mapInArrow(
            lambda batches: _compress(batches, one_per_id), "shard int, docs binary"
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's ``doc_id``, ``text`` and ``shard``, sorted by id."""
        one_per_id = self._one_per_id
        return self._packed.groupBy("shard").applyInArrow(
            lambda packed: _apply_to_shard(func, packed, one_per_id), schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but also pass ``func`` the ``other_df`` rows cogrouped by ``shard``."""
        one_per_id = self._one_per_id
        cogrouped = self._packed.groupBy("shard").cogroup(other_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda packed, rows: _apply_to_shard(func, packed, one_per_id, rows), schema
        )

    def apply_with_counts(
        self,
        key_func: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        func: Callable[[pa.Table, KeyCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across the corpus, then apply ``func`` to each shard and its key counts.

        Args:
            key_func: returns a shard's keys as 64-bit hashes, and a 32-bit tag for each key.
        """
        num_buckets = self._buckets

        def count_shard_keys(docs: pa.Table) -> pa.Table:
            keys, tags = key_func(docs)
            keys, _, counts, tags = _aggregate_by_key(
                _to_bucketed_keys(keys, num_buckets), None, tags
            )
            return _pack(
                np.full(len(keys), docs["shard"][0].as_py()), keys, counts, tags
            )

        def merge_bucket_counts(packed: pa.Table) -> pa.Table:
            shard_ids, keys, counts, tags = _unpack(packed)
            _, indices, counts, tags = _aggregate_by_key(keys, counts, tags)
            is_duplicate = counts[indices] > 1
            indices = indices[is_duplicate]
            return _pack(
                shard_ids[is_duplicate],
                keys[is_duplicate],
                counts[indices],
                tags[indices],
            )

        def process_shard(docs: pa.Table, packed: pa.Table) -> pa.Table:
            return func(docs, KeyCounts(num_buckets, *_unpack(packed)[1:]))

        counts_df = (
            self.apply(count_shard_keys, _PACK_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(merge_bucket_counts, _PACK_SCHEMA)
        )
        return self.apply_with(counts_df, process_shard, schema)


def _apply_to_shard(
    func: Callable, packed: pa.Table, one_per_id: bool, *other_tables: pa.Table
) -> pa.Table:
    result = func(_decompress(packed, one_per_id), *other_tables)
    release_memory()
    return result


def _sort_by_doc_id(docs: pa.Table, one_per_id: bool) -> pa.Table:
    docs = docs.sort_by(
        [("shard", "ascending"), ("doc_id", "ascending"), ("text", "descending")]
    )
    return docs.filter(run_start_mask(to_numpy(docs["doc_id"]))) if one_per_id else docs


def _compress(
    batches: Iterator[pa.RecordBatch], one_per_id: bool
) -> Iterator[pa.RecordBatch]:
    """Compress each batch by shard with Zstandard, which halves prose vs. Spark's default codec."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        docs = _sort_by_doc_id(pa.table(batch), one_per_id)
        shard_ids = to_numpy(docs["shard"])
        starts = np.flatnonzero(run_start_mask(shard_ids))
        packed = []
        for start, end in pairwise([*starts, len(docs)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
                writer.write(docs[start:end])
            packed.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"shard": shard_ids[starts], "docs": pa.array(packed, pa.binary())}
        )


def _decompress(packed: pa.Table, one_per_id: bool) -> pa.Table:
    tables = [
        pa.ipc.open_stream(blob.as_buffer()).read_all() for blob in packed["docs"]
    ]
    return _sort_by_doc_id(pa.concat_tables(tables), one_per_id).combine_chunks()


def _to_bucketed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (keys >> 32) * np.uint64(num_buckets) >> 32 << 32 | keys & np.uint64(
        _UINT32_MAX
    )


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray | None, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the inverse indices, and the total count and minimum tag per key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    min_tags = np.full(len(unique_keys), _UINT32_MAX, np.uint32)
    np.minimum.at(min_tags, inverse, tags)
    return (
        unique_keys,
        inverse,
        np.minimum(np.bincount(inverse, counts), _UINT32_MAX),
        min_tags,
    )


def _pack(
    shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, tags: np.ndarray
) -> pa.Table:
    bucket_ids = (keys >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(shard_ids) | run_start_mask(bucket_ids))
    offsets = 4 * np.append(starts, len(keys))
    fields = {
        name: to_binary_array(values.astype("<u4"), offsets)
        for name, values in zip(_FIELDS, (keys, counts, tags))
    }
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "bucket": bucket_ids[starts],
            **fields,
        }
    )


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    buffers = [flatten_strings(packed[name]) for name in _FIELDS]
    keys, counts, tags = (data.view("<u4") for data, _ in buffers)
    lengths = np.diff(buffers[0][1]) // 4
    shard_ids, bucket_ids = (
        np.repeat(to_numpy(packed[name]), lengths) for name in ("shard", "bucket")
    )
    return shard_ids, bucket_ids.astype(np.uint64) << 32 | keys, counts, tags
