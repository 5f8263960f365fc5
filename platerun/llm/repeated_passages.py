"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer: the substring of a
third of that length with the smallest hash. Identical windows have the same anchor, and adjacent
windows usually share one, so the corpus can be indexed in partitions without missing a match:

1. Count anchors across the corpus. Windows whose anchor occurs only once are unique.
2. Extract the remaining windows as *segments* and assign each a *route*, an anchor-based partition
   key that co-locates identical windows. Rare anchors are keyed by a text block they occur in,
   which keeps a duplicated passage in one segment. Frequent anchors get their own route, and
   oversized routes are split using progressively more of the surrounding text.
3. Find each window's first occurrence with the partition's suffix array and Burrows-Wheeler
   transform.
4. Remove the extracted windows that are not first occurrences.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from platerun.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_list_array,
    byte_lengths,
    run_start_mask,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_range_ids,
    mix64,
    slice_by_size,
    flatten_strings,
    to_numpy,
)
from platerun.llm.burrows_wheeler import compute_substring_classes
from platerun.llm.shards import KeyCounts, TextShards
from platerun.llm.staging import estimate_num_partitions, stage

_SHARD_BYTES = 8 * 2**20
_PARTITION_BYTES = 2 * 2**20
# The index and scan batch sizes are chosen to fit in the CPU cache.
_INDEX_BYTES = 2**17
_SCAN_WINDOWS = 2**15
_STRETCH_BYTES = 2**11

_RUN_SCHEMA = "shard int, doc_id long, start long, windows long"
_SEGMENT_SCHEMA = (
    "route long, lead int, bytes binary, doc_id long, start long, shard int"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
    "spans array<struct<start: long, end: long>>"
)


class _Anchors(NamedTuple):
    """Runs of windows sharing an anchor. ``lead`` is the anchor's offset in the first window."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Text is processed as UTF-8 bytes, with null treated as empty. Occurrences are ordered by
    document id, then by start offset. Matches may overlap, never cross document boundaries, and are
    evaluated against the original input. Rows with null ids are dropped, and duplicate ids resolve
    to the lexicographically greatest text.

    Attributes:
        rare_anchor: Anchors with more occurrences than this get their own route.
        route_pieces: Routes with more distinct segments than this are split.
            Neither setting affects the result.
    """

    min_length: int = 100
    rare_anchor: int = 32
    route_pieces: int = 512

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError("min_length must be positive.")

    def remove(self, docs: DataFrame, with_bytes: bool = True) -> DataFrame:
        """Remove duplicate substrings and return one row per ``doc_id``.

        Returns:
            ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, the maximal
            removed ``spans`` (end-exclusive) and, if ``with_bytes``, the ``kept`` bytes. A span may
            split a multi-byte character; use ``make_valid_utf8`` to convert the bytes to text.
        """
        shards = TextShards(docs, _SHARD_BYTES)
        segments = stage(
            shards.apply_with_counts(self._keys, self._cut, _SEGMENT_SCHEMA), "pieces"
        )
        routed = self._bounded_routes(segments)
        total_bytes = routed.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
        partition_id = pmod(
            xxhash64("route"),
            lit(
                estimate_num_partitions(
                    docs.sparkSession, total_bytes, _PARTITION_BYTES
                )
            ),
        )
        first_occurrences = routed.groupBy(partition_id).applyInArrow(
            lambda segments: self._first_occurrences(segments), _RUN_SCHEMA
        )
        window_count = (
            (F.length("bytes") - self.min_length + 1).cast("long").alias("windows")
        )
        runs = segments.select(
            "shard", "doc_id", "start", window_count, lit(1).alias("sign")
        )
        runs = runs.unionByName(first_occurrences.withColumn("sign", lit(-1)))
        return shards.apply_with(
            runs,
            lambda docs, runs: self._without_repeats(docs, runs, with_bytes),
            _RESULT_SCHEMA + (", kept binary" if with_bytes else ""),
        )

    def _anchors(self, data: np.ndarray, offsets: np.ndarray) -> _Anchors:
        anchor_length = self._anchor_length()
        num_candidates = self.min_length - anchor_length + 1
        window_count = max(len(data) - self.min_length + 1, 0)
        last_starts = offsets[1:] - self.min_length
        # Also split runs where windows start and stop crossing a document boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.maximum(last_starts + 1, 0)] = True
        batches = [
            (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        position_bits = (_SCAN_WINDOWS + num_candidates).bit_length()
        for base in range(0, window_count, _SCAN_WINDOWS):
            hashes = _rolling_hashes(
                data[base : base + _SCAN_WINDOWS + self.min_length - 1], anchor_length
            )
            packed = hashes >> position_bits << position_bits | np.arange(
                len(hashes), dtype=np.uint64
            )
            minima = _sliding_minimum(packed, num_candidates)
            starts = np.flatnonzero(
                run_start_mask(minima) | is_boundary[base : base + len(minima)]
            )
            positions = (minima[starts] & np.uint64((1 << position_bits) - 1)).astype(
                np.int64
            )
            batches.append((hashes[positions], base + starts, positions - starts))
        hashes, starts, anchor_offsets = map(np.concatenate, zip(*batches))
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        run_lengths = np.diff(starts, append=window_count)
        within_doc = starts <= last_starts[doc_idx]
        runs = (
            mix64(hashes),
            doc_idx,
            starts - offsets[doc_idx],
            run_lengths,
            anchor_offsets,
        )
        return _Anchors(*(values[within_doc] for values in runs))

    def _anchor_length(self) -> int:
        return max(self.min_length // 3, 1)

    def _keys(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hashes, each tagged with a hash of the text block it occurs in."""
        anchors = self._anchors(*flatten_strings(docs["text"]))
        doc_hashes = mix64(to_numpy(docs["doc_id"]).view(np.uint64))
        block_ids = doc_hashes[anchors.doc] + (anchors.start // _STRETCH_BYTES).view(
            np.uint64
        )
        return anchors.hashes, mix64(block_ids).astype(np.uint32)

    def _cut(self, docs: pa.Table, counts: KeyCounts) -> pa.Table:
        """Extract windows with repeated anchors as segments. ``lead`` is null for rare anchors."""
        data, offsets = flatten_strings(docs["text"])
        anchors = self._anchors(data, offsets)
        occurrences, block_hashes = counts.look_up(anchors.hashes)
        is_frequent = occurrences > self.rare_anchor
        routes = np.where(is_frequent, anchors.hashes.view(np.int64), block_hashes)
        is_repeated = occurrences > 1
        is_boundary = (
            run_start_mask(routes)
            | run_start_mask(anchors.doc)
            | run_start_mask(is_repeated)
            | run_start_mask(is_frequent)
        )
        run_starts = np.flatnonzero(is_boundary | is_frequent)
        window_counts = np.diff(
            lengths_to_offsets(anchors.windows)[np.append(run_starts, len(routes))]
        )
        run_starts, lengths = (
            run_starts[is_repeated[run_starts]],
            window_counts[is_repeated[run_starts]] + self.min_length - 1,
        )
        doc_idx = anchors.doc[run_starts]
        start = anchors.start[run_starts]
        chunks = [
            to_binary_array(
                data[
                    expand_ranges(
                        offsets[doc_idx[batch]] + start[batch], lengths[batch]
                    )
                ],
                lengths_to_offsets(lengths[batch]),
            )
            for batch in slice_by_size(lengths, _PARTITION_BYTES)
        ]
        return pa.table(
            {
                "route": routes[run_starts],
                "lead": pa.array(
                    anchors.lead[run_starts], pa.int32(), mask=~is_frequent[run_starts]
                ),
                "bytes": pa.chunked_array(chunks, pa.binary()),
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": start,
                "shard": docs["shard"].take(doc_idx),
            }
        )

    def _bounded_routes(self, segments: DataFrame) -> DataFrame:
        """Keep each segment's earliest copy and split routes that are too large to index."""
        finalized = []
        for stride in (8, 1):
            segments = stage(_deduplicate_segments(segments), "pieces")
            rare = segments.filter("lead IS NULL")
            frequent = segments.filter("lead IS NOT NULL")
            route_counts = frequent.groupBy("route").count()
            oversized = stage(
                route_counts.filter(col("count") > self.route_pieces).select("route"),
                "routes",
            )
            if oversized.isEmpty():
                break
            finalized += [rare, frequent.join(oversized, "route", "left_anti")]
            segments = self._divided(
                frequent.join(oversized, "route", "left_semi"), stride
            )
        else:
            segments = stage(_deduplicate_segments(segments), "pieces")
        return reduce(DataFrame.unionByName, [*finalized, segments])

    def _divided(self, segments: DataFrame, stride: int) -> DataFrame:
        """Split segments into anchor offset bands and re-key each by the bytes its windows share.

        Identical windows have the same anchor offset, so they stay co-located. With a stride of
        one, each segment is a single window and its route contains only copies of that window.
        """
        length = self.min_length
        last_lead = f"(lead - length(bytes) + {length})"
        bands = f"explode(sequence(int({last_lead} DIV {stride}), int(lead DIV {stride}))) AS band"
        max_lead = f"least(lead, band * {stride} + {stride - 1})"
        min_lead = f"band * {stride}"
        shared_bytes = f"substr(bytes, lead - {min_lead} + 1, {length - stride + 1})"
        window_count = f"{max_lead} - greatest({last_lead}, {min_lead}) + 1"
        return segments.selectExpr("*", bands).selectExpr(
            f"xxhash64(route, band, {shared_bytes}) AS route",
            f"{max_lead} AS lead",
            f"substr(bytes, lead - {max_lead} + 1, {window_count} + {length - 1}) AS bytes",
            "doc_id",
            f"start + lead - {max_lead} AS start",
            "shard",
        )

    def _first_occurrences(self, segments: pa.Table) -> pa.Table:
        """Return runs of windows with no earlier occurrence, indexing routes in small batches."""
        segments = segments.sort_by("route")
        route_offsets = np.append(
            np.flatnonzero(run_start_mask(to_numpy(segments["route"]))), len(segments)
        )
        route_bytes = np.diff(
            lengths_to_offsets(byte_lengths(segments["bytes"]))[route_offsets]
        )
        return pa.concat_tables(
            self._index(
                segments[route_offsets[batch.start] : route_offsets[batch.stop]]
            )
            for batch in slice_by_size(route_bytes, _INDEX_BYTES)
        )

    def _index(self, segments: pa.Table) -> pa.Table:
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_strings(segments["bytes"])
        window_counts = np.diff(offsets) - self.min_length + 1
        window_starts = expand_ranges(offsets[:-1], window_counts)
        classes = compute_substring_classes(data, self.min_length)[window_starts]
        earliest = np.full(len(data) + 1, len(data))
        np.minimum.at(earliest, classes, window_starts)
        is_first = earliest[classes] == window_starts
        segment_idx = lengths_to_range_ids(window_counts)
        run_starts = np.flatnonzero(
            run_start_mask(is_first) | run_start_mask(segment_idx)
        )
        run_lengths = np.diff(run_starts, append=len(window_starts))[
            is_first[run_starts]
        ]
        run_starts = run_starts[is_first[run_starts]]
        segment_idx = segment_idx[run_starts]
        return pa.table(
            {
                "shard": segments["shard"].take(segment_idx),
                "doc_id": segments["doc_id"].take(segment_idx),
                "start": to_numpy(segments["start"])[segment_idx]
                + window_starts[run_starts]
                - offsets[segment_idx],
                "windows": run_lengths,
            }
        )

    def _without_repeats(
        self, docs: pa.Table, runs: pa.Table, with_bytes: bool
    ) -> pa.Table:
        data, offsets = flatten_strings(docs["text"])
        doc_ids = to_numpy(docs["doc_id"])
        # Pad each document by one position so spans can't merge across document boundaries.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = padded_offsets[np.searchsorted(doc_ids, to_numpy(runs["doc_id"]))]
        starts = starts + to_numpy(runs["start"])
        starts, ends = self._covered(
            starts, to_numpy(runs["windows"]), to_numpy(runs["sign"])
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_idx = lengths_to_range_ids(np.diff(span_offsets))
        kept_bytes = np.delete(data, expand_ranges(starts - doc_idx, ends - starts))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        kept_offsets = offsets - cumulative_removed
        spans = [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]]
        digests = [
            hashlib.sha256(kept_bytes[a:b]).hexdigest()
            for a, b in pairwise(kept_offsets)
        ]
        result = {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "n_spans": np.diff(span_offsets),
            "kept_sha256": digests,
            "spans": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
            ),
        }
        if with_bytes:
            result["kept"] = to_binary_array(kept_bytes, kept_offsets)
        return pa.table(result)

    def _covered(
        self, starts: np.ndarray, run_lengths: np.ndarray, signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged byte ranges of windows in positive runs but not in negative runs."""
        endpoints, inverse = np.unique(
            np.append(starts, starts + run_lengths), return_inverse=True
        )
        duplicate_idx = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.append(signs, -signs))) > 0
        )
        starts = endpoints[duplicate_idx]
        ends = endpoints[duplicate_idx + 1] + self.min_length - 1
        is_span_start = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
        return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep each segment's earliest copy, since later copies can't contain a first occurrence."""
    earliest = F.min(struct("doc_id", "start", "shard")).alias("earliest")
    return (
        segments.groupBy("route", "lead", "bytes")
        .agg(earliest)
        .select("route", "lead", "bytes", "earliest.*")
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every ``size``-byte substring by repeated doubling."""
    byte_values = data.astype(np.uint64)
    hashes, length = byte_values, 1
    for bit in bin(size)[3:]:
        multiplier = np.uint64(pow(int(HASH_MULTIPLIER), length, 2**64))
        hashes = hashes[:-length] * multiplier + hashes[length:]
        length = 2 * length
        if bit == "1":
            hashes = hashes[:-1] * HASH_MULTIPLIER + byte_values[length:]
            length = length + 1
    return hashes * HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
