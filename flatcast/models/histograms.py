"""Cached blocks of binned training rows, and the Spark jobs that aggregate them into per-node histograms.

Each row uses one byte per feature plus about 17 bytes, so a full scan is cheap and allocates no per-row objects.
Histograms are indexed by (statistic, node, bin). The three statistics are the sums of weights, weighted
targets and weighted squared targets. The bins of all features are concatenated along the last axis.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from flatcast.sources.workspace import ship_library

N_SUMS = 3

# A block's working arrays should fit in one core's CPU cache.
_BLOCK_ROWS = 30_000
# Maximum size of the partial histograms that a single task or the driver receives.
_GATHERED_BYTES = 64 * 1024 * 1024
# Blocks are already serialized. Serializing them again would add decompression to every pass.
_AS_THEY_ARE = StorageLevel.MEMORY_AND_DISK_DESER


class Binning(NamedTuple):
    """Bin counts and thresholds per feature. Categorical features have one bin per value and no thresholds."""

    widths: list[int]
    thresholds: list[np.ndarray | None]

    @property
    def spans(self) -> list[slice]:
        """Each feature's slice of the histogram bin axis."""
        return [
            slice(end - width, end)
            for width, end in zip(self.widths, np.cumsum(self.widths).tolist())
        ]

    @property
    def node_bytes(self) -> int:
        """The size of one node's histogram in bytes."""
        return N_SUMS * sum(self.widths) * np.dtype(float).itemsize

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(self.widths) - 1)

    def bins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Convert per-feature value arrays into a (row, feature) matrix of bin indices."""
        bins = np.empty((len(features[0]), len(features)), self.dtype)
        for index, (values, thresholds) in enumerate(zip(features, self.thresholds)):
            bins[:, index] = (
                values if thresholds is None else np.searchsorted(thresholds, values)
            )
        return bins


class Block(NamedTuple):
    """A batch of binned training rows. ``predictions`` is the current ensemble output, or None before the first tree."""

    bins: np.ndarray
    prices: np.ndarray
    weights: np.ndarray
    predictions: np.ndarray | None = None

    def targets(self, rows: np.ndarray) -> np.ndarray:
        """Return the next tree's targets: prices for the first tree, then the negative gradient of squared error."""
        prices = self.prices.take(rows)
        return (
            prices
            if self.predictions is None
            else 2 * (prices - self.predictions.take(rows))
        )


class RoutingTable(NamedTuple):
    """A flattened tree: node ``n`` routes bin ``b`` of ``features[n]`` to ``children[starts[n] + b]``."""

    depth: int
    features: np.ndarray
    starts: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls, depth: int, features: Sequence[int], children: Sequence[np.ndarray]
    ) -> Self:
        """Build a routing table from each node's split feature and bin-to-child mapping. Leaves map to themselves."""
        offsets = np.cumsum([0, *map(len, children)], dtype=np.intp)
        node_dtype = np.min_scalar_type(len(children))
        return cls(
            depth,
            np.array(features, np.intp),
            offsets,
            np.concatenate(children).astype(node_dtype),
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        feature_bits = bins.shape[1].bit_length()
        # Bit-pack each node's offset and feature index so each level needs one tree lookup instead of three.
        packed_nodes = self.starts[:-1] << feature_bits | self.features
        packed_children = (
            packed_nodes.take(self.children)
            if len(self.children) < len(bins) * (self.depth - 1)
            else None
        )
        routes = bins[:, self.features[0]].astype(np.intp)
        for _ in range(self.depth - 1):
            routes = (
                packed_nodes.take(self.children.take(routes))
                if packed_children is None
                else packed_children.take(routes)
            )
            flat_indices = routes & ((1 << feature_bits) - 1)
            flat_indices += row_offsets
            routes >>= feature_bits
            routes += bins.take(flat_indices)
        return self.children.take(routes)


def build_binned_blocks(rows: DataFrame, binning: Binning, n_tasks: int) -> RDD[Block]:
    """Bin rows of doubles (features, price, weight) and cache them as blocks in at most ``n_tasks`` partitions."""
    ship_library(rows.sparkSession)
    packed = rows.mapInArrow(
        partial(_pack_blocks, binning), "bins binary, prices binary, weights binary"
    )
    blocks = (
        packed.coalesce(n_tasks)
        .rdd.map(partial(_unpack_block, binning))
        .persist(_AS_THEY_ARE)
    )
    blocks.count()
    return blocks


def add_tree_predictions(
    blocks: RDD[Block], routes: RoutingTable, steps: np.ndarray
) -> RDD[Block]:
    """Add each row's leaf value from ``steps`` to its prediction. The returned RDD is cached lazily."""
    broadcast_tree = blocks.context.broadcast((routes, steps))

    def update_predictions(block: Block) -> Block:
        routing_table, node_values = broadcast_tree.value
        delta = node_values.take(routing_table.leaves(block.bins))
        return block._replace(
            predictions=(
                delta if block.predictions is None else block.predictions + delta
            )
        )

    return blocks.map(update_predictions).persist(_AS_THEY_ARE)


def node_histograms(
    blocks: RDD[Block], binning: Binning, routes: RoutingTable, nodes: Sequence[int]
) -> np.ndarray:
    """Aggregate the given leaves' histograms over all rows, merging in partition order for deterministic rounding."""
    partials = blocks.mapPartitionsWithIndex(
        lambda index, partition: [
            (index, _compute_histograms(partition, binning, routes, nodes))
        ]
    )
    fan_in = max(2, _GATHERED_BYTES // (len(nodes) * binning.node_bytes))
    while (n_partitions := partials.getNumPartitions()) > fan_in:
        shuffled = partials.partitionBy(
            math.ceil(n_partitions / fan_in), lambda index: index // fan_in
        )
        partials = shuffled.mapPartitionsWithIndex(
            lambda index, partition: [(index, _merge_histograms(partition))]
        )
    return _merge_histograms(partials.collect())


def _pack_blocks(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch(batches):
        *features, prices, weights = (column.to_numpy() for column in table.columns)
        bins = binning.bins(features)
        yield pa.record_batch(
            {
                "bins": [bins.tobytes()],
                "prices": [prices.tobytes()],
                "weights": [weights.tobytes()],
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_block(binning: Binning, packed: Row) -> Block:
    bins = np.frombuffer(packed.bins, binning.dtype).reshape(-1, len(binning.widths))
    weights = np.frombuffer(packed.weights)
    return Block(
        bins,
        np.frombuffer(packed.prices),
        weights.astype(np.min_scalar_type(int(weights.max(initial=0)))),
    )


def _compute_histograms(
    blocks: Iterable[Block],
    binning: Binning,
    routes: RoutingTable,
    nodes: Sequence[int],
) -> np.ndarray:
    spans, n_bins = binning.spans, sum(binning.widths)
    node_offsets = np.full(len(routes.features), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * n_bins
    # Pack weights and weighted targets as real and imaginary parts so one scatter-add accumulates both.
    packed_sums = np.zeros(len(nodes) * n_bins, complex)
    sum_squares = np.zeros(len(nodes) * n_bins)
    for block in blocks:
        offsets = node_offsets.take(routes.leaves(block.bins))
        row_indices = np.flatnonzero(offsets >= 0)
        offsets = offsets.take(row_indices)
        bins = block.bins.take(row_indices, axis=0)
        weights = block.weights.take(row_indices).astype(float)
        targets = block.targets(row_indices)
        weighted_targets = weights * targets
        terms = (
            np.column_stack([weights, weighted_targets]).view(complex).ravel(),
            weighted_targets * targets,
        )
        for feature, span in enumerate(spans):
            flat_indices = offsets + bins[:, feature]
            for total, term in zip((packed_sums, sum_squares), terms):
                np.add.at(total[span.start :], flat_indices, term)
    return np.stack([packed_sums.real, packed_sums.imag, sum_squares]).reshape(
        N_SUMS, len(nodes), n_bins
    )


def _merge_histograms(partials: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(
        histograms for _, histograms in sorted(partials, key=lambda item: item[0])
    )
