"""Hierarchical navigable small-world (HNSW) graph for one shard of unit vectors (Malkov and Yashunin, 2018).

Vectors must be in random order. Each layer then holds a prefix of them, which is equivalent to
assigning random levels and inserting the highest first. Insertions and searches are vectorized over blocks.

A vector that is a near duplicate of an existing node at insertion is attached to that node, its
*anchor*, and gets no edges of its own. Otherwise a large cluster of near duplicates would saturate
the beam of every search that reaches it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from flatcast.llm.batches import sizes_to_offsets

DEGREE = 32
BUILD_BEAM_WIDTH = 48
INITIAL_BEAM_WIDTH = 8

_LAYER_RATIO = 32
_BATCH_GROWTH = 0.2
_AUDIT_PROBES = 500
_MAX_VALUES_PER_BLOCK = 1_000_000
# Extra search radius in radians, to allow for single-precision rounding error.
_ANGLE_MARGIN = 0.005


def layer_sizes(n_vectors: int) -> list[int]:
    """Return the number of vectors in each layer, top layer first."""
    upper_size = n_vectors // _LAYER_RATIO
    return [*layer_sizes(upper_size), n_vectors] if upper_size > 1 else [n_vectors]


def iter_block_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to keep intermediate arrays small."""
    step = max(1, _MAX_VALUES_PER_BLOCK // max(values_per_row, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


class Candidates(NamedTuple):
    """Search results, where node ``found[k]`` is a candidate for query ``asked[k]``.

    ``is_crowded`` flags saturated queries, whose candidates fill over half the beam. These may have any
    number of matches, so none are listed and the caller must fall back to a full shard scan.
    """

    asked: np.ndarray
    found: np.ndarray
    is_crowded: np.ndarray


@dataclass
class Graph:
    """HNSW index of float32 unit vectors, their anchors, and per-layer neighbour lists padded with self-loops."""

    vectors: np.ndarray
    anchors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> Self:
        """Build the graph by inserting all vectors in batches that grow with its size."""
        graph = cls(vectors, np.arange(len(vectors)), [])
        n_inserted = 1
        for size in layer_sizes(len(vectors)):
            layer = np.repeat(np.arange(size, dtype=np.int32)[:, None], DEGREE, axis=1)
            if graph.layers:
                layer[:n_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while n_inserted < size:
                end = min(size, n_inserted + 1 + int(n_inserted * _BATCH_GROWTH))
                graph._insert(np.arange(n_inserted, end), threshold)
                n_inserted = end
        return graph

    def members(self, anchor: int) -> np.ndarray:
        """Return the indices of an anchor and the vectors attached to it."""
        order, offsets = self._by_anchor
        return order[offsets[anchor] : offsets[anchor + 1]]

    def candidates(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Candidates:
        """Find the nodes close enough to each query that one of their members could meet the threshold."""
        min_cosines = np.cos(
            np.minimum(np.arccos(threshold) + self._spreads + _ANGLE_MARGIN, np.pi)
        )
        query_indices = []
        candidate_nodes = []
        is_saturated = np.zeros(len(queries), bool)
        for block in iter_block_slices(len(queries), self._values_per_query(beam)):
            nodes, cosines = self._search(queries[block], beam)
            is_candidate = cosines >= min_cosines[nodes]
            is_saturated[block] = 2 * is_candidate.sum(axis=1) > beam
            rows, columns = np.nonzero(is_candidate & ~is_saturated[block, None])
            query_indices.append(block.start + rows)
            candidate_nodes.append(self.anchors[nodes[rows, columns]])
        return Candidates(
            np.concatenate(query_indices), np.concatenate(candidate_nodes), is_saturated
        )

    def audited_beam(
        self, threshold: float, min_recall: float, seed: int
    ) -> tuple[int, float]:
        """Widen the beam until probe recall against brute force reaches ``min_recall``; return the width and recall.

        Each probe is an indexed vector rotated to just within the threshold, where matches are hardest to find.
        """
        rng = np.random.default_rng(seed)
        sources = self.vectors[rng.choice(np.unique(self.anchors), _AUDIT_PROBES)]
        orthogonal = rng.standard_normal(sources.shape)
        orthogonal -= sources * np.sum(orthogonal * sources, axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30
        )
        angle = 0.99 * np.arccos(threshold)
        probes = np.cos(angle) * sources + np.sin(angle) * orthogonal
        probes = (probes / np.linalg.norm(probes, axis=1, keepdims=True)).astype(
            np.float32
        )

        ground_truth = [
            self.anchors[self.vectors @ probe >= threshold] for probe in probes
        ]
        beam = INITIAL_BEAM_WIDTH
        while True:
            query_indices, candidate_nodes, is_saturated = self.candidates(
                probes, threshold, beam
            )
            eval_indices = (
                i for i in np.flatnonzero(~is_saturated) if len(ground_truth[i])
            )
            probe_recalls = [
                np.isin(ground_truth[i], candidate_nodes[query_indices == i]).mean()
                for i in eval_indices
            ]
            recall = float(np.mean(probe_recalls or [1.0]))
            if recall >= min_recall or beam >= len(self.vectors):
                return beam, recall
            beam += beam // 2

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest nodes found and their cosines, using brute force if the beam covers the whole shard."""
        if beam >= len(self.vectors):
            cosines = queries @ self.vectors.T
            return np.broadcast_to(np.arange(len(self.vectors)), cosines.shape), cosines
        return self._descend(queries, beam)

    def _descend(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search until every node in each beam is expanded. Unused slots have cosine -inf."""
        active = np.arange(len(queries))
        nodes = np.repeat(entry_points[:, None], beam, axis=1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, nodes[:, :1])
        unexpanded = cosines.copy()
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[active * len(layer) + entry_points] = True
        while len(active):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            visit_indices = active[:, None] * len(layer) + neighbours
            neighbour_cosines = np.where(
                visited[visit_indices],
                -np.inf,
                self._cosines(queries[active], neighbours),
            )
            visited[visit_indices] = True

            pool = np.hstack([cosines[active], neighbour_cosines])
            top_indices = (
                np.argpartition(pool, DEGREE, axis=1)[:, DEGREE:]
                + pool.shape[1] * np.arange(len(pool))[:, None]
            )
            cosines[active] = pool.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
            unexpanded[active] = frontier = np.hstack(
                [unexpanded[active], neighbour_cosines]
            ).take(top_indices)
            active = active[frontier.max(axis=1) > -np.inf]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, threshold: float) -> None:
        layer = self.layers[-1]
        for block in iter_block_slices(
            len(new_nodes), self._values_per_query(BUILD_BEAM_WIDTH)
        ):
            batch = new_nodes[block]
            nodes, cosines = self._descend(self.vectors[batch], BUILD_BEAM_WIDTH)
            is_duplicate = cosines.max(axis=1) >= threshold
            self.anchors[batch[is_duplicate]] = nodes[
                is_duplicate, cosines[is_duplicate].argmax(axis=1)
            ]
            candidates = np.where(cosines > -np.inf, nodes, batch[:, None])
            layer[batch[~is_duplicate]] = self._diverse_neighbours(
                batch[~is_duplicate], candidates[~is_duplicate]
            )
        self._link_back(new_nodes)

    def _link_back(self, new_nodes: np.ndarray) -> None:
        """Add reverse edges: each target reselects from its neighbours and the new nodes that rank it highest."""
        layer = self.layers[-1]
        ranks, rows = np.nonzero(layer[new_nodes].T != new_nodes)
        order = np.argsort(layer[new_nodes[rows], ranks], kind="stable")
        sources = new_nodes[rows[order]]
        targets = layer[new_nodes[rows[order]], ranks[order]]
        unique_targets, offsets, group_ids = np.unique(
            targets, return_index=True, return_inverse=True
        )
        slots = np.arange(len(targets)) - offsets[group_ids]
        incoming = np.repeat(unique_targets[:, None], DEGREE, axis=1)
        incoming[group_ids[slots < DEGREE], slots[slots < DEGREE]] = sources[
            slots < DEGREE
        ]
        candidates = np.hstack(
            [layer[unique_targets], incoming[:, : slots.max(initial=0) + 1]]
        )
        for block in iter_block_slices(
            len(unique_targets), self._values_per_query(2 * DEGREE)
        ):
            layer[unique_targets[block]] = self._diverse_neighbours(
                unique_targets[block], candidates[block]
            )

    def _diverse_neighbours(
        self, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Select the nearest candidates closer to the node than to any already selected; backfill with the rest."""
        cosines = np.where(
            candidates == nodes[:, None],
            -np.inf,
            self._cosines(self.vectors[nodes], candidates),
        )
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors
            @ np.ascontiguousarray(candidate_vectors.transpose(0, 2, 1))
            > cosines[:, None, :]
        )
        is_pruned = cosines == -np.inf
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :DEGREE], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _values_per_query(self, beam: int) -> int:
        return DEGREE * self.vectors.shape[1] + beam + len(self.vectors) // DEGREE

    @cached_property
    def _by_anchor(self) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.bincount(self.anchors, minlength=len(self.anchors))
        return np.argsort(self.anchors, kind="stable"), sizes_to_offsets(sizes)

    @cached_property
    def _spreads(self) -> np.ndarray:
        """Maximum angle between each node and any of its members."""
        cosines = np.einsum("ij,ij->i", self.vectors, self.vectors[self.anchors])
        max_angles = np.zeros(len(cosines))
        np.maximum.at(max_angles, self.anchors, np.arccos(np.clip(cosines, -1, 1)))
        return max_angles
