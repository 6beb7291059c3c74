"""Vectorized scoring for large models, evaluating one tree at a time over a batch of rows.

MLlib evaluates all trees for one row before moving to the next, so in a large model nearly every node
lookup is a cache miss. A single tree's routing table stays in the CPU cache for a whole batch.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, col

from flatcast.models import mllib
from flatcast.models.histograms import Binning, RoutingTable
from flatcast.sources.workspace import ship_library


def make_table_scorer(
    spark: SparkSession, model: GBTRegressionModel
) -> Callable[[Sequence[str]], Column]:
    """Return a function mapping the model's ordered feature columns to a prediction. Category indices must be in range."""
    staged_scorer = make_staged_scorer(spark, model, [model.getNumTrees])
    return lambda feature_cols: staged_scorer(feature_cols)[0]


def make_staged_scorer(
    spark: SparkSession, model: GBTRegressionModel, tree_counts: Sequence[int]
) -> Callable[[Sequence[str]], Column]:
    """Like ``make_table_scorer``, but outputs an array: the prediction of the first n trees for each n in ``tree_counts``."""
    nodes = mllib.extract_nodes(spark, model)
    binning = _binning(nodes, model.numFeatures)
    broadcast_tables = spark.sparkContext.broadcast(
        [
            (
                _build_routing_table(tree, binning, model.getMaxDepth()),
                weight * tree.prediction.to_numpy(),
            )
            for weight, (_, tree) in zip(model.treeWeights, nodes.groupby("tree"))
        ]
    )
    ship_library(spark)

    @arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(binning.widths))
        )
        bins = binning.bins(values.T)
        running_totals = accumulate(
            node_values.take(table.leaves(bins))
            for table, node_values in broadcast_tables.value
        )
        staged_predictions = {
            count: total
            for count, total in enumerate(running_totals, 1)
            if count in tree_counts
        }
        flattened = np.column_stack(
            [staged_predictions[count] for count in tree_counts]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flattened) + 1, len(tree_counts), dtype=np.int32),
            flattened,
        )

    return lambda feature_cols: predict(
        array(*(col(name).cast("double") for name in feature_cols))
    )


def _binning(nodes: pd.DataFrame, n_features: int) -> Binning:
    """Return the coarsest binning that preserves every split in the model."""
    widths, thresholds = [], []
    for feature in range(n_features):
        splits = nodes[nodes.feature == feature]
        n_categories = max(splits.n_values, default=-1)
        thresholds.append(
            None if n_categories > 0 else np.unique([cut[0] for cut in splits.cut])
        )
        widths.append(n_categories if n_categories > 0 else len(thresholds[-1]) + 1)
    return Binning(widths, thresholds)


def _build_routing_table(
    tree: pd.DataFrame, binning: Binning, depth: int
) -> RoutingTable:
    features = np.where(tree.feature < 0, np.argmin(binning.widths), tree.feature)
    children = []
    for node, feature in zip(tree.itertuples(), features):
        is_leaf = node.feature < 0
        thresholds = binning.thresholds[feature]
        child_by_bin = np.full(
            binning.widths[feature], node.id if is_leaf else node.right, np.int32
        )
        if not is_leaf:
            left_bins = (
                node.cut.astype(int)
                if thresholds is None
                else slice(thresholds.searchsorted(node.cut[0]) + 1)
            )
            child_by_bin[left_bins] = node.left
        children.append(child_by_bin)
    return RoutingTable.of(depth, features, children)
