"""Distributed connected components for graphs too large for a single machine.

Edges always point from a higher node ID to a lower one. Each iteration first contracts every
task's local subgraph into stars, then attaches each star to the smallest node it is known to
reach. Tree depth halves with each iteration, and the number of edges never increases.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from flatcast.llm.batches import prepare_workers
from flatcast.operators.lookups import join_hot_apart
from flatcast.sources.workspace import materialize

LINKS_PER_TASK = 1_000_000

Pairs = tuple[np.ndarray, np.ndarray]


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label materialized nodes (``node``, ``first_id``) with their connected component, given edges (``a``, ``b``).

    Adds ``root`` (the component's smallest node), ``component_id`` (its smallest ``first_id``) and
    ``n_nodes`` (its size). The result is materialized.
    """
    stars = find_component_roots(edges)
    members = stars.unionByName(
        stars.select(col("root").alias("node"), "root").distinct()
    )
    connected_nodes = materialize(
        members.join(nodes.select("node", "first_id"), "node")
    )
    stats = connected_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    labels = join_hot_apart(
        connected_nodes.drop("first_id"), materialize(stats), "root", uses="n_nodes"
    )
    singleton_defaults = {
        "root": col("node"),
        "component_id": col("first_id"),
        "n_nodes": lit(1),
    }
    label_cols = {
        name: coalesce(name, default) for name, default in singleton_defaults.items()
    }
    return materialize(nodes.join(labels, "node", "left").withColumns(label_cols))


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's smallest node, given integer edges (``a``, ``b``)."""
    prepare_workers(edges.sparkSession)

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )
        for pairs in rebatch_pairs(edge_batches, links_per_task):
            node_ids, endpoint_indices = np.unique(
                np.concatenate(pairs), return_inverse=True
            )
            parents = np.arange(len(node_ids))
            union_edges(parents, *np.split(endpoint_indices, 2))
            is_child = parents != np.arange(len(node_ids))
            yield pa.record_batch(
                {"node": node_ids[is_child], "root": node_ids[parents[is_child]]}
            )

    while True:
        canonical = materialize(_canonicalize_edges(edges))
        n_tasks = max(1, math.ceil(canonical.count() / links_per_task))
        stars = materialize(
            canonical.coalesce(n_tasks)
            .mapInArrow(contract_to_stars, "node bigint, root bigint")
            .distinct()
        )
        junctions = materialize(_find_junctions(stars))
        if junctions.filter(col("lowest").isNotNull()).isEmpty():
            return stars
        edges = _rewire_edges(stars, junctions)


def union_edges(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges into a union-find forest in place, keeping every element pointing directly at its set's minimum."""
    while len(a):
        a, b = parents[a], parents[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def iter_spanning_edges(adjacency: np.ndarray) -> Iterator[Pairs]:
    """Yield a few edges per row and column of a bipartite adjacency matrix, preserving its connectivity."""
    n_rows, n_cols = adjacency.shape
    parents = np.arange(n_rows + n_cols)
    while np.count_nonzero(adjacency) > n_rows + n_cols:
        rows = np.flatnonzero(adjacency.any(axis=1))
        cols = np.flatnonzero(adjacency.any(axis=0))
        a = np.append(rows, adjacency.argmax(axis=0)[cols])
        b = np.append(adjacency.argmax(axis=1)[rows], cols)
        yield a, b
        union_edges(parents, a, n_rows + b)
        adjacency = adjacency & (parents[:n_rows, None] != parents[n_rows:])
    yield np.divmod(np.flatnonzero(adjacency), max(n_cols, 1))


def rebatch_pairs(batches: Iterable[Pairs], size: int) -> Iterator[Pairs]:
    """Concatenate small batches of pairs into batches of about ``size`` pairs."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").cast("bigint").alias("node"), least("a", "b").cast(
        "bigint"
    ).alias("root")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return the nodes with degree greater than 1, with their smallest lower-ID neighbour as ``lowest``.

    If ``lowest`` is null for all of them, every component is a star.
    """
    upper_endpoint = struct("node", col("root").alias("lower"))
    lower_endpoint = struct(
        col("root").alias("node"), lit(None).cast("bigint").alias("lower")
    )
    endpoints = edges.select(inline(array(upper_endpoint, lower_endpoint)))
    node_stats = endpoints.groupBy("node").agg(
        F.min("lower").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter(col("degree") > 1)


def _rewire_edges(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Apply one pointer-jumping step to each node's edge to its smallest neighbour.

    The node's other lower-ID neighbours are connected to that smallest neighbour.
    """
    for endpoint in ("node", "root"):
        lookup = junctions.toDF(endpoint, f"below_{endpoint}", "degree")
        edges = materialize(
            join_hot_apart(edges, lookup, endpoint, uses="degree").drop("degree")
        )
    source = when(col("below_node") < col("root"), col("below_node")).otherwise(
        col("node")
    )
    return edges.select(source.alias("a"), coalesce("below_root", "root").alias("b"))
