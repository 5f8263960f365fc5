"""Find near-duplicate embeddings using learned binary codes and exact cosine similarity reranking.

Candidate generation buckets only ids and short sketches. Similar vectors within a bucket form a
candidate group, and the full vectors are then shuffled only to the few groups they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from platerun.llm.arrays import (
    ArrowArray,
    to_binary_array,
    to_list_array,
    find_component_roots,
    flatten_lists,
    flatten_strings,
    to_numpy,
)
from platerun.llm.binary_codes import HammingIndex
from platerun.llm.linking import (
    group_exact_duplicates,
    link_within_groups,
    with_components,
)
from platerun.llm.staging import estimate_num_partitions, stage
from platerun.operators.skew import salted_join

_ENTRIES_PER_PARTITION = 2**17
_ENCODE_BATCH_SIZE = 2**11


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A vector gets no links if it is null, empty or all
    zeros, contains a null or non-finite value, or doesn't have the most common dimension. Rows with
    null ids are dropped, and duplicate ids are resolved by taking the maximum valid vector.

    Attributes:
        recall: Target recall for pairs exactly at the threshold. Closer pairs have higher recall.
        sample_rows: Maximum number of distinct vectors sampled to learn the codes.
        bucket_rows: Buckets larger than this skip the Hamming filter and are reranked in blocks.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_rows: int = 8192
    bucket_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1).")

    def link(self, embeddings: DataFrame) -> DataFrame:
        """Link near-duplicates in the ``embedding`` column and return one row per ``vec_id``.

        Returns:
            A DataFrame with ``vec_id``, ``n_links`` (number of other directly linked vectors),
            ``component_id`` (smallest id in the connected component) and ``kept`` (true for the
            row with that id).
        """
        vectors = stage(_prepare_embeddings(embeddings), "vectors")
        exact_groups = group_exact_duplicates(vectors)
        nodes = vectors.selectExpr("id AS node", "vector").join(
            exact_groups.drop("content"), "node"
        )
        hash_ordered_nodes = nodes.orderBy(xxhash64(lit(self.seed), "node"), "node")
        sample = (
            hash_ordered_nodes.limit(self.sample_rows)
            .toArrow()
            .sort_by("node")["vector"]
        )
        if len(sample):
            num_nodes = exact_groups.count()
            index = HammingIndex.fit(
                _l2_normalize(sample), num_nodes, self.threshold, self.recall, self.seed
            )
            links = link_within_groups(
                self._memberships(nodes, index, num_nodes), nodes, self._rerank
            )
        else:
            links = exact_groups.selectExpr("node", "node AS root", "0L AS links")
        return with_components(vectors, exact_groups, links).selectExpr(
            "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
        )

    def _memberships(
        self, nodes: DataFrame, index: HammingIndex, num_nodes: int
    ) -> DataFrame:
        """Assign nodes to candidate groups.

        Each group is identified by its smallest node id, which is the same in most hash tables.
        """
        codes = nodes.select("node", "vector").mapInArrow(
            lambda batches: _encode(batches, index),
            "node long, keys array<long>, sketch binary",
        )
        entries = stage(codes, "codes").select(
            "node", "sketch", explode("keys").alias("key")
        )
        buckets = entries.groupBy("key").agg(
            F.min("node").alias("group"), count("*").alias("n")
        )
        oversized_buckets = stage(
            buckets.filter(col("n") > self.bucket_rows).drop("n"), "buckets"
        )
        entries = salted_join(entries, oversized_buckets, ["key"], "left")
        num_partitions = estimate_num_partitions(
            nodes.sparkSession, num_nodes * index.tables, _ENTRIES_PER_PARTITION
        )
        hamming_groups = (
            entries.filter("group IS NULL")
            .select("key", "node", "sketch")
            .groupBy(pmod(xxhash64("key"), lit(num_partitions)))
            .applyInArrow(
                lambda partition: _cluster_by_hamming_distance(partition, index.radius),
                "node long, group long",
            )
        )
        return (
            hamming_groups.unionByName(
                entries.filter("group IS NOT NULL").select("node", "group")
            )
            .groupBy("node")
            .agg(
                sort_array(collect_set("group")).alias("groups"), lit(0.0).alias("load")
            )
        )

    def _rerank(
        self, left: pa.Table, right: pa.Table, is_candidate: np.ndarray
    ) -> np.ndarray:
        left_vectors = _scale_vectors(left["vector"])
        right_vectors = _scale_vectors(right["vector"])
        norms = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        return is_candidate & (left_vectors @ right_vectors.T / norms >= self.threshold)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its ``vector`` and ``content`` hash, both null if invalid."""
    df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    df = df.filter("id IS NOT NULL")
    is_finite_nonzero = expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    ).eqNullSafe(True)
    length_counts = (
        df.filter(is_finite_nonzero)
        .groupBy(array_size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    is_valid = is_finite_nonzero & (
        array_size("vector") == (most_common.length if most_common else 0)
    )
    # Concatenate two salted hashes of the whole vector. 0.0 and -0.0 hash and compare as equal.
    content_hash = concat_ws(
        ":", *[F.hex(xxhash64(lit(salt), "vector")) for salt in range(2)]
    )
    return (
        df.groupBy("id")
        .agg(F.max(when(is_valid, col("vector"))).alias("vector"))
        .withColumn("content", when(isnotnull("vector"), content_hash))
    )


def _scale_vectors(vectors: ArrowArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row to prevent overflow when squared.

    The scale factor is a power of two, so the scaling is exact.
    """
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalize(vectors: ArrowArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], index: HammingIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
            nodes = batch[start : start + _ENCODE_BATCH_SIZE]
            keys, sketches = index.encode(_l2_normalize(nodes["vector"]))
            row_offsets = np.arange(len(nodes) + 1)
            yield pa.record_batch(
                {
                    "node": nodes["node"],
                    "keys": to_list_array(keys.ravel(), row_offsets * keys.shape[1]),
                    "sketch": to_binary_array(
                        sketches.ravel(), row_offsets * sketches.shape[1]
                    ),
                }
            )


def _cluster_by_hamming_distance(entries: pa.Table, radius: int) -> pa.Table:
    """Find connected components per bucket, linking sketches within Hamming distance ``radius``."""
    entries = entries.sort_by([("key", "ascending"), ("node", "ascending")])
    keys = to_numpy(entries["key"])
    nodes = to_numpy(entries["node"])
    sketches = (
        flatten_strings(entries["sketch"])[0]
        .view(np.uint64)
        .reshape(len(keys), -1)
        .T.copy()
    )
    rows = np.arange(len(keys))
    remaining_in_bucket = np.searchsorted(keys, keys, "right") - rows - 1
    roots = np.arange(len(keys))
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        candidates = rows[roots[rows] != roots[rows + offset]]
        distances = sum(
            np.bitwise_count(word[candidates] ^ word[candidates + offset]).astype(
                np.int16
            )
            for word in sketches
        )
        matches = candidates[distances <= radius]
        if len(matches):
            roots = find_component_roots(
                len(keys), roots[matches], roots[matches + offset]
            )[roots]
    in_group = np.bincount(roots)[roots] > 1
    memberships = pa.table({"node": nodes, "group": nodes[roots]}).filter(in_group)
    return memberships.group_by(["node", "group"], use_threads=False).aggregate([])
