"""Gradient boosting with squared error loss. One Spark job per tree level aggregates histograms for split finding."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from flatcast.models.histograms import (
    N_SUMS,
    Binning,
    Block,
    RoutingTable,
    node_histograms,
    add_tree_predictions,
)

# Levels whose histograms exceed this size (e.g. with thousands of categories) take multiple passes.
_BYTES_PER_PASS = 16 * 1024 * 1024
# If an executor loses cached predictions, they are recomputed from the last checkpoint.
_TREES_PER_CHECKPOINT = 25


@dataclass
class Node:
    """A tree node with the three sufficient statistics of its rows. ``children`` maps bins of ``feature`` to node IDs.

    A leaf maps every bin to itself. The right child of a split has ID ``left + 1``.
    """

    sums: np.ndarray
    depth: int
    feature: int
    children: np.ndarray
    left: int | None = None
    gain: float = -1.0

    @property
    def mean(self) -> float:
        """The weighted mean target, used as the node's prediction."""
        return self.sums[1] / self.sums[0]


class Tree:
    """A regression tree, initialized as a single leaf."""

    def __init__(self, binning: Binning, max_depth: int) -> None:
        self.nodes: list[Node] = []
        self._binning = binning
        self._max_depth = max_depth
        self._add_leaf(np.zeros(N_SUMS), 0)

    def routes(self) -> RoutingTable:
        """Flatten the tree into a routing table for use on executors."""
        depths, features, children = zip(
            *((node.depth, node.feature, node.children) for node in self.nodes)
        )
        return RoutingTable.of(max(depths), features, children)

    def grow(self, blocks: RDD[Block], subtract: bool) -> None:
        """Grow the tree level by level. With ``subtract``, the heavier child's histogram is parent minus sibling."""
        histograms = node_histograms(blocks, self._binning, self.routes(), [0])
        self.nodes[0].sums = self._total(histograms[:, 0])
        pending = self._split([0], histograms) if self._max_depth else []
        while pending:
            parent_ids, parent_histograms = pending.pop()
            lighter_ids, heavier_ids = zip(*map(self._sides_by_weight, parent_ids))
            child_ids = [*lighter_ids, *heavier_ids]
            histograms = node_histograms(
                blocks,
                self._binning,
                self.routes(),
                list(lighter_ids) if subtract else child_ids,
            )
            if subtract:
                sibling_histograms = parent_histograms - histograms
                histograms = np.concatenate(
                    [
                        histograms,
                        np.where(sibling_histograms[0] > 0, sibling_histograms, 0),
                    ],
                    axis=1,
                )
            pending += self._split(child_ids, histograms)

    def _split(
        self, node_ids: Sequence[int], histograms: np.ndarray
    ) -> list[tuple[list[int], np.ndarray]]:
        """Split leaves with positive gain. Return IDs and histograms of those with splittable children, batched per pass."""
        variances = variance(
            np.column_stack([self.nodes[node_id].sums for node_id in node_ids])
        )
        features = zip(self._binning.spans, self._binning.thresholds)
        gains, splits = zip(
            *(
                _find_best_splits(histograms[..., span], variances, edges is None)
                for span, edges in features
            )
        )
        expandable = []
        for index, (node_id, feature) in enumerate(
            zip(node_ids, np.argmax(gains, axis=0).tolist())
        ):
            node = self.nodes[node_id]
            gain = gains[feature].item(index)
            if gain > 0 and self._may_split(node):
                is_left, *child_sums = (part[index] for part in splits[feature])
                node.feature, node.gain, node.left = feature, gain, len(self.nodes)
                node.children = np.int32(node.left) + ~is_left
                for sums in child_sums:
                    self._add_leaf(sums, node.depth + 1)
                if any(map(self._may_split, self.nodes[-2:])):
                    expandable.append(index)
        batch_size = max(1, _BYTES_PER_PASS // (2 * self._binning.node_bytes))
        batches = (
            expandable[start : start + batch_size]
            for start in range(0, len(expandable), batch_size)
        )
        return [
            ([node_ids[index] for index in batch], histograms[:, batch])
            for batch in batches
        ]

    def _total(self, histogram: np.ndarray) -> np.ndarray:
        """Compute a node's sums by adding both sides of its first candidate split, to match MLlib's rounding."""
        span = max(self._binning.spans, key=lambda bins: bins.stop - bins.start > 1)
        cumulative = histogram[:, span].cumsum(axis=1)
        return cumulative[:, 0] + (cumulative[:, -1] - cumulative[:, 0])

    def _sides_by_weight(self, node_id: int) -> list[int]:
        left_id = self.nodes[node_id].left
        return sorted(
            [left_id, left_id + 1], key=lambda child_id: self.nodes[child_id].sums[0]
        )

    def _may_split(self, node: Node) -> bool:
        return (
            node.depth < self._max_depth
            and abs(variance(node.sums)) >= np.finfo(float).eps
        )

    def _add_leaf(self, sums: np.ndarray, depth: int) -> None:
        n_bins = min(self._binning.widths)
        self_loops = np.full(n_bins, len(self.nodes), np.int32)
        self.nodes.append(
            Node(sums, depth, self._binning.widths.index(n_bins), self_loops)
        )


def boost(
    blocks: RDD[Block],
    binning: Binning,
    tree_weights: Sequence[float],
    depth: int,
    subtract: bool,
) -> list[Tree]:
    """Fit one tree per weight, each on the residuals of the preceding trees. The input blocks are not modified."""
    trees, cached_rdds = [], []
    try:
        for weight in tree_weights:
            tree = Tree(binning, depth)
            tree.grow(blocks, subtract)
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(trees) < len(tree_weights):
                blocks = add_tree_predictions(
                    blocks,
                    tree.routes(),
                    weight * np.array([node.mean for node in tree.nodes]),
                )
                cached_rdds.append(blocks)
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def variance(sums: np.ndarray) -> np.ndarray:
    """Compute the weighted target variance from the three sufficient statistics."""
    total_weight, target_sum, sum_squares = sums
    return (sum_squares - target_sum * target_sum / total_weight) / total_weight


@np.errstate(divide="ignore", invalid="ignore")
def _find_best_splits(
    histograms: np.ndarray, variances: np.ndarray, is_code: bool
) -> tuple[np.ndarray, tuple]:
    """Find each node's best split on one feature, returning its gain, left-bin mask and sums for both children.

    Categorical values are sorted by mean target before splitting, which yields the optimal subset.
    """
    weights, target_sums, _ = histograms
    ranks = np.arange(weights.shape[1])
    if is_code:
        order = np.argsort(
            np.where(weights > 0, target_sums / weights, np.inf), axis=1, kind="stable"
        )
        histograms = np.take_along_axis(histograms, order[None], axis=2)
        ranks = np.argsort(order, axis=1)
    left = histograms.cumsum(axis=2)
    right = left[..., -1:] - left
    total_weight = left[0, :, -1:]
    gains = (
        variances[:, None]
        - left[0] / total_weight * variance(left)
        - right[0] / total_weight * variance(right)
    )
    gains[(left[0] == 0) | (right[0] == 0)] = -np.inf
    nodes = np.arange(len(gains))
    best_bins = gains.argmax(axis=1)
    return gains[nodes, best_bins], (
        ranks <= best_bins[:, None],
        left[:, nodes, best_bins].T,
        right[:, nodes, best_bins].T,
    )
