"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size, which also
splits up large clusters of near duplicates. Each shard builds its graph and increases its beam
width until a recall check passes. Every vector then queries every shard: a task loads two shards,
searches each with the other's vectors, and verifies the candidates in double precision. A vector
with more matches than its beam can hold falls back to a full shard scan, so matches aren't capped.
Edges are counted per block and stored only as a spanning forest; the full edge list is never materialized.

Search cost is the number of vectors times the number of shards, so make shards as large as memory allows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.llm import hnsw
from flatcast.llm.batches import sizes_to_offsets, prepare_workers
from flatcast.llm.components import (
    LINKS_PER_TASK,
    Pairs,
    rebatch_pairs,
    iter_spanning_edges,
    union_edges,
    with_components,
)
from flatcast.operators.frames import union_by_name
from flatcast.operators.lookups import join_hot_apart
from flatcast.sources.workspace import materialize

log = logging.getLogger(__name__)

_INDEX_DDL = (
    "dimensions int, shard int, place int, node bigint, n_rows bigint, vector {vector_type},"
    " anchor int, neighbours array<int>, beam int, recall double"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)

# Each shard is paired with twice this many others per job, which bounds the index copies on the shuffle disks.
_PARTNER_SHARDS_PER_JOB = 4
# Minimum group size on both sides at which it is worth checking for guaranteed matches.
_DENSE_GROUP_SIZE = 16
# Well above the rounding error of a double-precision cosine similarity.
_COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Cosine similarity threshold, minimum recall per shard, and shard sizing."""

    threshold: float = 0.95
    min_recall: float = 0.98
    shard_rows: int = 50_000
    min_shards: int = 4
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows that match directly. ``component_id`` is the smallest id in
    the connected component, and the row with that id is kept. Vectors that are null, empty or zero,
    or contain a null or non-finite value, match nothing, and vectors of different dimensions never
    match. Duplicate rows match each other. Other columns are ignored.
    """
    # Upcast single-precision vectors only inside tasks, which halves storage and shuffle size.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    content_hash = when(
        is_valid, concat_ws(":", xxhash64(vector), xxhash64(lit("second half"), vector))
    )
    hashed_df = embeddings.select(
        "vec_id", content_hash.alias("content"), vector.alias("vector")
    )

    grouped = hashed_df.where(is_valid).groupBy("content", "vector")
    grouped = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("n_rows"))
    distinct_df = materialize(grouped.withColumn("node", monotonically_increasing_id()))
    n_shards = max(
        settings.min_shards, math.ceil(distinct_df.count() / settings.shard_rows)
    )
    matches_df = _search_all_shards(
        build_index(distinct_df, n_shards, settings), n_shards, settings.threshold
    )

    edge_counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = materialize(
        distinct_df.drop("vector")
        .join(edge_counts_df, "node", "left")
        .fillna({"n_links": 0})
    )
    components_df = with_components(
        nodes_df, matches_df.select("node", "root").toDF("a", "b")
    )
    # Invalid vectors match nothing, so give each a unique join key to avoid skewing one task.
    unique_key = monotonically_increasing_id().cast("string")
    keyed_df = hashed_df.select(
        "vec_id", coalesce("content", unique_key).alias("content")
    )
    component_id = coalesce("component_id", "vec_id")
    return join_hot_apart(
        materialize(keyed_df), components_df, "content", uses="n_rows"
    ).select(
        "vec_id",
        coalesce(col("n_links") + col("n_rows") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def build_index(
    distinct_df: DataFrame, n_shards: int, settings: SearchSettings
) -> DataFrame:
    """Materialize each shard's graph, one row per vector, with its tuned ``beam`` and measured ``recall``."""
    prepare_workers(distinct_df.sparkSession)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("content")
        graph = hnsw.Graph.build(
            _normalize_vectors(shard).astype(np.float32), settings.threshold
        )
        beam, recall = graph.audited_beam(
            settings.threshold, settings.min_recall, settings.seed
        )
        return pa.table(
            {
                **{
                    name: shard[name]
                    for name in ("dimensions", "shard", "node", "n_rows", "vector")
                },
                "place": np.arange(len(shard), dtype=np.int32),
                "anchor": graph.anchors.astype(np.int32),
                "neighbours": _build_neighbour_lists(graph.layers),
                "beam": np.full(len(shard), beam, np.int32),
                "recall": np.full(len(shard), recall),
            }
        )

    shard_id = pmod(xxhash64("content"), lit(n_shards)).cast("int")
    sharded_df = distinct_df.drop("first_id").withColumns(
        {"shard": shard_id, "dimensions": array_size("vector")}
    )
    shards = sharded_df.repartitionById(n_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    index_df = materialize(
        shards.applyInArrow(
            build_shard_index,
            _INDEX_DDL.format(vector_type=dict(sharded_df.dtypes)["vector"]),
        )
    )
    log.info(
        "Widest beam %s, lowest audited recall %s",
        *index_df.agg(F.max("beam"), F.min("recall")).first(),
    )
    return index_df


def _search_all_shards(
    index_df: DataFrame, n_shards: int, threshold: float
) -> DataFrame:
    """Search each shard pair once by pairing every host shard with the next half of the shards, wrapping around.

    A shard's self-search runs in the task that pairs it with the next shard, which saves a copy of the index.
    """

    def search_pair(pair_table: pa.Table) -> pa.Table:
        shard_ids = sorted(pc.unique(pair_table["shard"]).to_pylist())
        shards = {
            shard_id: _Shard(pair_table.filter(pc.field("shard") == shard_id))
            for shard_id in shard_ids
        }
        searches = [list(shards.values())] if len(shards) == 2 else []
        if pair_table["gap"][0].as_py() == 1 and (
            host := shards.get(pair_table["host"][0].as_py())
        ):
            searches.append([host])
        return pa.concat_tables(
            [
                _SEARCH_RESULT_SCHEMA.empty_table(),
                *(
                    _search_shard_pair(shard_group, threshold)
                    for shard_group in searches
                ),
            ]
        )

    gaps = list(range(1, max(n_shards // 2, 1) + 1))
    result_dfs = []
    for start in range(0, len(gaps), _PARTNER_SHARDS_PER_JOB):
        gap_batch = gaps[start : start + _PARTNER_SHARDS_PER_JOB]
        hosts = array_distinct(
            array("shard", pmod(col("shard") - col("gap"), lit(n_shards)))
        )
        replicated_df = index_df.withColumn("gap", explode(lit(gap_batch))).withColumn(
            "host", explode(hosts)
        )
        # For shards half the ring apart, only the lower id hosts the pair; the higher may still need its self-search.
        unique_pairs_df = replicated_df.where(
            f"2 * gap < {n_shards} OR host < gap OR (gap = 1 AND host = shard)"
        )
        keyed_df = unique_pairs_df.withColumn(
            "meeting", (col("gap") - start) * n_shards + col("host")
        )
        tasks = keyed_df.repartitionById(len(gap_batch) * n_shards, "meeting").groupBy(
            "meeting", "dimensions"
        )
        result_dfs.append(
            materialize(
                tasks.applyInArrow(
                    search_pair, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
                )
            )
        )
    return union_by_name(result_dfs)


class _Shard:
    """An in-memory shard, reconstructed from its index rows inside a search task."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("place")
        self.nodes = rows["node"].to_numpy()
        self.n_rows = rows["n_rows"].to_numpy()
        self.beam = rows["beam"][0].as_py()
        self.vectors = _normalize_vectors(rows)
        neighbour_lists = (
            pc.list_flatten(rows["neighbours"]).to_numpy().reshape(-1, hnsw.DEGREE)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(rows["neighbours"]).to_numpy() // hnsw.DEGREE
        )
        layers_bottom_up = [
            neighbour_lists[offsets[:size] + level]
            for level, size in enumerate(hnsw.layer_sizes(len(rows))[::-1])
        ]
        self.graph = hnsw.Graph(
            self.vectors.astype(np.float32),
            rows["anchor"].to_numpy(),
            layers_bottom_up[::-1],
        )

    def search_in(
        self, other: "_Shard", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (local anchor, ``other`` anchor) pairs and a mask of local vectors that need a full scan."""
        query_indices, candidate_nodes, is_saturated = other.graph.candidates(
            self.graph.vectors, threshold, other.beam
        )
        anchors = self.graph.anchors
        return np.column_stack([anchors[query_indices], candidate_nodes]), np.isin(
            anchors, anchors[is_saturated]
        )


class _EdgeAccumulator:
    """Per-vector edge counts between two shards or within one. The left shard's vectors are indexed first."""

    def __init__(self, left: _Shard, right: _Shard, threshold: float) -> None:
        self._left = left
        self._right = right
        self._threshold = threshold
        self._shift = 0 if left is right else len(left.nodes)
        self.counts = np.zeros(self._shift + len(right.nodes), np.int64)

    def verify(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> Iterator[Pairs]:
        """Count the edges between the left and right indices, and yield a subset that preserves connectivity.

        Vectors within half the threshold angle of a centroid all match, so a dense cluster's core skips comparison.
        """
        if min(len(left_indices), len(right_indices)) >= _DENSE_GROUP_SIZE:
            centroid = self._left.vectors[left_indices].sum(axis=0)
            min_dot_product = np.linalg.norm(centroid) * (
                math.cos(math.acos(self._threshold) / 2) + _COSINE_MARGIN
            )
            in_left_core = self._left.vectors[left_indices] @ centroid > min_dot_product
            in_right_core = (
                self._right.vectors[right_indices] @ centroid > min_dot_product
            )
            if in_left_core.any() and in_right_core.any():
                yield from self._link_all(
                    left_indices[in_left_core], right_indices[in_right_core]
                )
                yield from self._compare(
                    left_indices[in_left_core], right_indices[~in_right_core]
                )
                left_indices = left_indices[~in_left_core]
        yield from self._compare(left_indices, right_indices)

    def _link_all(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> Iterator[Pairs]:
        left_row_counts = self._left.n_rows[left_indices]
        targets = right_indices + self._shift
        self.counts[left_indices] += self._right.n_rows[
            right_indices
        ].sum() - left_row_counts * np.isin(left_indices, targets)
        if self._shift:
            self.counts[targets] += left_row_counts.sum()
        yield left_indices, np.full(len(left_indices), targets[0])
        yield np.full(len(targets), left_indices[0]), targets

    def _compare(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> Iterator[Pairs]:
        right_vectors = self._right.vectors[right_indices].T
        targets = right_indices + self._shift
        for block in hnsw.iter_block_slices(len(left_indices), len(right_indices)):
            sources = left_indices[block]
            is_edge = (
                self._left.vectors[sources] @ right_vectors >= self._threshold
            ) & (sources[:, None] != targets)
            self.counts[sources] += np.einsum(
                "ij,j->i", is_edge, self._right.n_rows[right_indices]
            )
            if self._shift:
                self.counts[targets] += np.einsum(
                    "ij,i->j", is_edge, self._left.n_rows[sources]
                )
            for rows, columns in iter_spanning_edges(is_edge):
                yield sources[rows], targets[columns]


def _search_shard_pair(shards: list[_Shard], threshold: float) -> pa.Table:
    """Return the edge count and component root of each matched vector, within one shard or between two."""
    nodes = np.concatenate([shard.nodes for shard in shards])
    accumulator = _EdgeAccumulator(shards[0], shards[-1], threshold)
    roots = np.arange(len(nodes))
    verified_edges = starmap(
        accumulator.verify, _iter_candidate_blocks(shards[0], shards[-1], threshold)
    )
    for a, b in rebatch_pairs(chain.from_iterable(verified_edges), LINKS_PER_TASK):
        union_edges(roots, a, b)
    has_edges = accumulator.counts > 0
    return pa.table(
        {
            "node": nodes[has_edges],
            "n_links": accumulator.counts[has_edges],
            "root": nodes[roots[has_edges]],
        }
    )


def _iter_candidate_blocks(
    left: _Shard, right: _Shard, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices) blocks of candidate matches found in either search direction.

    Each pair appears once, except within a single shard, where it appears in both orders.
    """
    forward, left_needs_scan = left.search_in(right, threshold)
    if left is right:
        shared_anchors = np.flatnonzero(np.bincount(left.graph.anchors) > 1)
        forward = np.vstack(
            [
                forward[forward[:, 0] != forward[:, 1]],
                np.column_stack([shared_anchors, shared_anchors]),
            ]
        )
    backward, right_needs_scan = (
        (forward, left_needs_scan)
        if left is right
        else right.search_in(left, threshold)
    )
    yield np.flatnonzero(left_needs_scan), np.arange(len(right.nodes))
    yield np.flatnonzero(~left_needs_scan), np.flatnonzero(right_needs_scan)

    pairs = np.vstack([forward, backward[:, ::-1]])
    pairs = np.unique(
        pairs[~left_needs_scan[pairs[:, 0]] & ~right_needs_scan[pairs[:, 1]]], axis=0
    )
    left_anchors, offsets = np.unique(pairs[:, 0], return_index=True)
    for left_anchor, right_anchors in zip(
        left_anchors, np.split(pairs[:, 1], offsets[1:])
    ):
        yield left.graph.members(left_anchor), np.concatenate(
            [right.graph.members(right_anchor) for right_anchor in right_anchors]
        )


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    """L2-normalize the vectors. Prescaling by a power of two is exact and avoids overflow and underflow in the norm."""
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_neighbour_lists(layers: list[np.ndarray]) -> pa.ListArray:
    """Concatenate each vector's neighbours across the layers that contain it, bottom layer first."""
    vector_indices = np.concatenate([np.arange(len(layer)) for layer in layers[::-1]])
    neighbour_lists = np.vstack(layers[::-1])[np.argsort(vector_indices, kind="stable")]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(vector_indices) * hnsw.DEGREE).astype(np.int32),
        neighbour_lists.ravel(),
    )
