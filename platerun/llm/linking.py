"""Compute link counts and connected components from candidate groups without materialising pairs.

Exact duplicates are first collapsed into one *node*. Each node belongs to a few groups, chosen so
that every candidate pair shares at least one. Groups are split into blocks of bounded size, and a
task compares two blocks using matrix operations. It returns one row per node, with the link count
and the smallest connected node within those blocks. A group therefore never has to fit in a single
task, and pairs are never emitted as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from platerun.llm.arrays import (
    find_component_roots,
    flatten_lists,
    lengths_to_range_ids,
    lookup_indices,
    to_numpy,
)
from platerun.llm.staging import stage
from platerun.operators.components import connected_components
from platerun.operators.skew import salted_join

# Takes two blocks of nodes and a mask of candidate pairs; returns a mask of the linked pairs.
CompareFn = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]

BLOCK_NODES = 256
_MAX_MATRIX_CELLS = 2**22


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Group by non-null ``content``: ``node`` is the smallest ``id``, ``copies`` the row count."""
    grouped = items.filter("content IS NOT NULL").groupBy("content")
    return stage(
        grouped.agg(F.min("id").alias("node"), count("*").alias("copies")), "copies"
    )


def link_within_groups(
    memberships: DataFrame, nodes: DataFrame, compare: CompareFn
) -> DataFrame:
    """Compare the nodes within each group, counting each pair only in its first shared group.

    Args:
        memberships: ``node``, its distinct ``groups``, and its ``load`` as a fraction of one
            block's capacity.
        nodes: ``node``, ``copies``, and any columns required by ``compare``.

    Returns:
        Rows of ``node``, its local component's ``root``, and a partial count of its ``links``.
    """
    memberships = stage(memberships, "memberships")
    members = memberships.withColumn("group", explode("groups"))
    block_count = ceil(F.sum(greatest("load", lit(1 / BLOCK_NODES)))).cast("int")
    large_groups = (
        members.groupBy("group").agg(block_count.alias("blocks")).filter("blocks > 1")
    )
    tiles = (
        salted_join(members, stage(large_groups, "groups"), ["group"], "left")
        .fillna({"blocks": 1})
        .withColumn("earlier", expr("filter(groups, other -> other < group)"))
        .drop("groups", "load")
        .join(nodes, "node")
        .withColumn("block", pmod(xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("group", least("block", "other"), greatest("block", "other"))
    )
    links = tiles.applyInArrow(
        lambda key, tile: _link_tile(tile, key[1].as_py(), key[2].as_py(), compare),
        "node long, root long, links long",
    )
    return stage(links, "links")


def with_components(
    items: DataFrame, duplicate_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` (including exact duplicates) and ``component_id`` (smallest reachable id)."""
    components = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    group_stats = (
        duplicate_groups.join(degrees, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component_id",
        )
        .filter("n_links > 0")
    )
    comparable = items.select("id", "content").filter("content IS NOT NULL")
    linked = salted_join(comparable, stage(group_stats, "classes"), ["content"]).drop(
        "content"
    )
    return items.join(linked, "id", "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of two lists of sets in ``flatten_lists`` format."""
    common = np.intersect1d(left[0], right[0])
    sides = [
        (
            len(offsets) - 1,
            lengths_to_range_ids(np.diff(offsets)),
            lookup_indices(values, common),
        )
        for values, offsets in (left, right)
    ]
    counts = np.zeros((sides[0][0], sides[1][0]), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // max(*counts.shape, 1)
    for start in range(0, len(common), chunk_size):
        end = min(start + chunk_size, len(common))
        incidence = []
        for set_count, rows, columns in sides:
            in_chunk = (columns >= start) & (columns < end)
            incidence.append(np.zeros((set_count, end - start), np.float32))
            incidence[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[0] @ incidence[1].T).astype(np.int64)
    return counts


def _link_tile(
    tile: pa.Table, left_block: int, right_block: int, compare: CompareFn
) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        to_numpy(tile[name]) for name in ("node", "copies", "block")
    )
    rows = np.flatnonzero(blocks == left_block)
    columns = np.flatnonzero(blocks == right_block)
    left, right = tile.take(rows), tile.take(columns)
    pair_mask = (
        intersection_sizes(
            flatten_lists(left["earlier"]), flatten_lists(right["earlier"])
        )
        == 0
    )
    if left_block == right_block:
        pair_mask = np.triu(pair_mask, 1)
    left_indices, right_indices = np.nonzero(
        compare(left, right, pair_mask) if pair_mask.any() else pair_mask
    )
    src = rows[left_indices]
    dst = columns[right_indices]
    links = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(tile)
    ).astype(np.int64)
    roots = nodes[find_component_roots(len(tile), src, dst)]
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)
