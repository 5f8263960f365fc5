"""An exact Jaccard self-join on word shingles, with adaptive prefixes (Wang, Li and Feng, 2012).

Sort each set's shingles by ascending document frequency. Two sets with an overlap of at least ``o``
then share one shingle among the first ``n - o + 1`` of each, and ``k`` among the first
``n - o + k``. Each document chooses its own ``k``: a longer prefix scans more postings, but leaves
fewer candidates to verify. A pair passes the prefix filter if it meets the smaller ``k``.

Shingle frequencies are computed over the whole corpus. A shingle that occurs once can't match, so
it counts towards the set size and is then dropped. This leaves most documents with an empty prefix.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    max_by,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from platerun.llm.arrays import (
    HASH_MULTIPLIER,
    ArrowArray,
    to_list_array,
    run_start_mask,
    expand_ranges,
    hash_strings,
    flatten_lists,
    lengths_to_offsets,
    range_sums,
    mix64,
    to_numpy,
)
from platerun.llm.linking import (
    group_exact_duplicates,
    link_within_groups,
    intersection_sizes,
    with_components,
)
from platerun.llm.shards import KeyCounts, TextShards
from platerun.llm.staging import stage
from platerun.llm.words import Words
from platerun.operators.skew import salted_join

_SHARD_BYTES = 4 * 2**20
_BLOCK_SHINGLES = 2**18
_SET_SCHEMA = "id long, n_shingles long, content binary, shingles array<long>, prefix int, matches int"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words produces one shingle. A null or blank text produces none and is never linked.
    Shingles are compared by 64-bit hashes.

    Attributes:
        max_matches: upper limit on the number of prefix matches that a document can require.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and max_matches must be positive, and threshold in (0, 1]."
            )

    def link(self, docs: DataFrame) -> DataFrame:
        """Find near-duplicate documents and return one row per ``doc_id``.

        Null ids are dropped. For duplicate ids, the maximum text is used.

        Returns:
            ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
            component) and ``n_links`` (the number of other documents that are directly linked).
        """
        shards = TextShards(docs, _SHARD_BYTES)
        shingle_sets = stage(
            shards.apply_with_counts(self._keys, self._sets, _SET_SCHEMA), "shingles"
        )
        duplicate_groups = group_exact_duplicates(shingle_sets)
        with_prefix = (
            shingle_sets.filter("prefix > 0")
            .withColumnRenamed("id", "node")
            .drop("content")
        )
        nodes = with_prefix.join(duplicate_groups.drop("content"), "node")
        links = link_within_groups(
            _memberships(with_prefix, duplicate_groups), nodes, self._compare
        )
        linked = with_components(
            shingle_sets, duplicate_groups, links
        ).withColumnRenamed("id", "doc_id")
        return linked.select("doc_id", "n_shingles", "component_id", "n_links")

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id in each component.

        For duplicate ids, one row with the maximum text is kept. All rows with a null id are kept.
        """
        rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
        canonical_ids = self.link(docs).filter("doc_id = component_id").select("doc_id")
        sort_key = struct("row.text", xxhash64(to_json(col("row").dropFields("text"))))
        rows_by_id = rows.filter("doc_id IS NOT NULL").groupBy("doc_id")
        deduplicated = rows_by_id.agg(max_by("row", sort_key).alias("row")).join(
            canonical_ids, "doc_id", "left_semi"
        )
        return deduplicated.unionByName(rows.filter("doc_id IS NULL")).select("row.*")

    def choose_matches(self, frequencies: np.ndarray, overlap: int) -> int:
        """Return the number of required prefix matches that minimises a set's estimated cost.

        Args:
            frequencies: document frequencies of the set's shared shingles, in ascending order.
            overlap: minimum number of shingles that a matching set must share with it.
        """
        min_prefix_length = len(frequencies) - overlap + 1
        matches = np.arange(1, min(self.max_matches, overlap) + 1)
        postings_read = np.cumsum(frequencies - 1)[min_prefix_length + matches - 2]
        # Each candidate accounts for one posting per match, and also passes every shorter prefix.
        candidate_counts = np.minimum.accumulate(postings_read // matches)
        return int(
            matches[np.argmin(postings_read + candidate_counts * len(frequencies))]
        )

    def _shingles(self, texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
        words = Words.split(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Pad each text so that short texts fill one shingle and no shingle spans two texts.
        starts = lengths_to_offsets(word_counts + self.width - 1)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[expand_ranges(starts[:-1], word_counts)] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = padded
        for shift in range(1, self.width):
            hashes = hashes[:-1] * HASH_MULTIPLIER + padded[shift:]
        sizes = np.maximum(word_counts - self.width + 1, word_counts > 0)
        hashes = mix64(hashes[expand_ranges(starts[:-1], sizes)])
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def _keys(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = self._shingles(docs["text"])
        return hashes, np.zeros(len(hashes), np.uint32)

    def _sets(self, docs: pa.Table, counts: KeyCounts) -> pa.Table:
        """Return each document's set size, plus its shared shingles if it has enough to match."""
        hashes, offsets = self._shingles(docs["text"])
        frequencies, _ = counts.look_up(hashes)
        sizes = np.diff(offsets)
        shared_counts = range_sums(frequencies > 1, offsets)
        ratio = self._ratio()
        min_overlaps = np.array([math.ceil(ratio * size) for size in sizes.tolist()])
        is_candidate = (sizes > 0) & (shared_counts >= min_overlaps)
        digests: list[bytes | None] = [None] * len(docs)
        shingles = [hashes[:0]]
        matches = np.zeros(len(docs), np.int32)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            frequency_order = np.argsort(frequencies[doc_slice], kind="stable")[
                -shared_counts[row] :
            ]
            digests[row] = hashlib.blake2b(hashes[doc_slice], digest_size=16).digest()
            shingles.append(hashes[doc_slice][frequency_order])
            matches[row] = self.choose_matches(
                frequencies[doc_slice][frequency_order], min_overlaps[row]
            )
        shingles = np.concatenate(shingles).view(np.int64)
        return pa.table(
            {
                "id": docs["doc_id"],
                "n_shingles": sizes,
                "content": pa.array(digests, pa.binary()),
                "shingles": to_list_array(
                    shingles, lengths_to_offsets(shared_counts * is_candidate)
                ),
                "prefix": (
                    (shared_counts - min_overlaps + matches) * is_candidate
                ).astype(np.int32),
                "matches": matches,
            }
        )

    def _compare(
        self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Apply the size and prefix filters, then verify the remaining pairs' exact similarity."""
        ratio = self._ratio()
        sizes = to_numpy(left["n_shingles"]), to_numpy(right["n_shingles"])
        min_sizes = np.minimum.outer(*sizes)
        max_sizes = np.maximum.outer(*sizes)
        required_matches = np.minimum.outer(
            to_numpy(left["matches"]), to_numpy(right["matches"])
        )
        candidates = pair_mask & (
            min_sizes * ratio.denominator >= max_sizes * ratio.numerator
        )
        candidates &= (
            intersection_sizes(_extract_prefixes(left), _extract_prefixes(right))
            >= required_matches
        )
        rows = np.flatnonzero(candidates.any(1))
        columns = np.flatnonzero(candidates.any(0))
        overlap = np.zeros_like(min_sizes)
        overlap[np.ix_(rows, columns)] = intersection_sizes(
            flatten_lists(left["shingles"].take(rows)),
            flatten_lists(right["shingles"].take(columns)),
        )
        union = min_sizes + max_sizes - overlap
        return candidates & (overlap * ratio.denominator >= union * ratio.numerator)

    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _extract_prefixes(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = flatten_lists(nodes["shingles"])
    lengths = to_numpy(nodes["prefix"])
    return shingles[expand_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)


def _memberships(shingle_sets: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Group nodes whose minimum-length prefixes share a shingle, which covers all matching pairs.

    A shingle's group id is the smallest node that contains it. The shingles of near-duplicates
    mostly map to the same id, so each set is shuffled to a few groups rather than once per shingle.
    """
    prefixes = shingle_sets.selectExpr(
        "node",
        f"array_size(shingles) / {_BLOCK_SHINGLES} AS load",
        "slice(shingles, 1, prefix - matches + 1) AS shingles",
    )
    prefixes = stage(prefixes.join(duplicate_groups, "node", "left_semi"), "prefixes")
    postings = prefixes.select("node", "load", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("group"), count("*").alias("n")
    )
    groups = stage(shingle_stats.filter("n > 1").drop("n"), "lists")
    return (
        salted_join(postings, groups, ["shingle"])
        .groupBy("node", "load")
        .agg(sort_array(collect_set("group")).alias("groups"))
    )
