"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star and small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The number of iterations is polylogarithmic in the number
of nodes, and the edge count never grows. Each step is an aggregation and a salted join, so no task
has to hold all neighbours of a node. Between iterations, each task also contracts the edges in its
partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from platerun.operators.skew import salted_join
from platerun.workspace import materialize


def connected_components(
    edges: DataFrame, edges_in_memory: int = 2_000_000
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    Args:
        edges: two non-null columns of the same numeric or string type.
        edges_in_memory: approximate number of edges a task contracts at a time.

    Returns:
        One row per node, excluding the smallest node of each component.
    """
    src, dst = edges.columns
    edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    while True:
        edges = materialize(
            _contract_within_tasks(edges, edges_in_memory), "components"
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges), "components"))


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of the ``endpoint`` node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_join(edges, min_neighbours, [endpoint], "left")
    return joined.withColumn("lowest", coalesce("lowest", endpoint))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low").selectExpr("high", "lowest AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    not_converged = expr("count(*) > 1 AND bool_or(is_high) AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()


def _contract_within_tasks(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each bounded chunk of edges with a star forest that has the same connectivity.

    The helpers are nested so that they are serialized with the task. Executors need NumPy and
    PyArrow, but not this package.
    """

    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        nodes = (
            pa.chunked_array(chunk["high"].chunks + chunk["low"].chunks).unique().sort()
        )
        high, low = (pc.index_in(column, nodes).to_numpy() for column in chunk.columns)
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            endpoint_roots = root[high], root[low]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
        ).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield from contract_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from contract_chunk(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)
