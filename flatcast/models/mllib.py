"""MLlib interop for training: compute candidate split thresholds and convert trees to and from MLlib models."""

import io
import json
import time
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from flatcast.models.growing import Node, Tree, variance
from flatcast.models.histograms import Binning
from flatcast.sources import files
from flatcast.sources.workspace import new_workspace

_INT, _DOUBLE = pa.int32(), pa.float64()
_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": _INT,
        "leftCategoriesOrThreshold": pa.list_(_DOUBLE),
        "numCategories": _INT,
    }
)
_NODE_TYPE = pa.struct(
    {
        "id": _INT,
        "prediction": _DOUBLE,
        "impurity": _DOUBLE,
        "impurityStats": pa.list_(_DOUBLE),
        "rawCount": pa.int64(),
        "gain": _DOUBLE,
        "leftChild": _INT,
        "rightChild": _INT,
        "split": _SPLIT_TYPE,
    }
)
_ENSEMBLE_PARAMS = ("maxIter", "stepSize")
# DecisionTreeMetadata constructor arguments that follow the row count and total weight, in order.
_LAYOUT_FIELDS = """
    numClasses maxBins featureArity unorderedFeatures numBins impurity quantileStrategy maxDepth
    minInstancesPerNode minWeightFractionPerNode minInfoGain numTrees numFeaturesPerNode
""".split()


def find_binning(
    vectors: DataFrame,
    params: Mapping,
    cardinalities: Sequence[int | None],
    n_rows: int,
    total_weight: float,
) -> Binning:
    """Compute the bins a ``GBTRegressor`` with these parameters would use. Like MLlib, fails on NaN and infinity.

    ``cardinalities`` holds the category count of each categorical feature and None for each continuous one.
    ``n_rows`` and ``total_weight`` describe ``vectors``. MLlib has no Python API for this step, so it is called via Py4J.
    """
    jvm = vectors.sparkSession._jvm
    regressor = GBTRegressor(**params)
    ml = jvm.org.apache.spark.ml
    estimator = regressor._to_java()
    instances, sample_instances = (
        _scala_object(ml.util, "DatasetUtils").extractInstances(
            estimator, df._jdf, jvm.scala.Option.empty()
        )
        for df in (vectors, vectors.limit(params["maxBins"]))
    )
    categorical_features = ml.util.MetadataUtils.getCategoricalFeatures(
        vectors._jdf.schema().apply(params["featuresCol"])
    )
    regression = jvm.org.apache.spark.mllib.tree.configuration.Algo.Regression()
    strategy = estimator.getOldBoostingStrategy(
        categorical_features, regression
    ).treeStrategy()
    # Use a sample, as MLlib would build every row's vector just to count it. Only the totals need more than maxBins rows.
    sample_metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata(
        sample_instances, strategy, 1, "all"
    )
    remaining_args = (getattr(sample_metadata, name)() for name in _LAYOUT_FIELDS)
    metadata = ml.tree.impl.DecisionTreeMetadata(
        sample_metadata.numFeatures(), n_rows, total_weight, *remaining_args
    )
    all_splits = _scala_object(ml.tree.impl, "RandomForest").findSplits(
        instances, metadata, params["seed"]
    )
    thresholds = [
        None if size else np.array([split.threshold() for split in splits])
        for size, splits in zip(cardinalities, all_splits)
    ]
    return Binning(
        [size or len(edges) + 1 for size, edges in zip(cardinalities, thresholds)],
        thresholds,
    )


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
    binning: Binning,
    params: Mapping,
) -> GBTRegressionModel:
    """Convert trees to an MLlib model by writing them to a workspace in MLlib's persistence format and loading it."""
    path = new_workspace(spark)
    tree_params = {
        name: value for name, value in params.items() if name not in _ENSEMBLE_PARAMS
    }
    tree_metadata = [
        _build_metadata_json(spark, "DecisionTreeRegressionModel", tree_params)
        for _ in trees
    ]
    tables = {
        "treesMetadata": pa.table(
            {
                "_1": pa.array(range(len(trees)), _INT),
                "_2": tree_metadata,
                "_3": tree_weights,
            }
        ),
        "data": pa.concat_tables(
            _node_table(tree_id, tree, binning) for tree_id, tree in enumerate(trees)
        ),
    }
    for name, table in tables.items():
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        files.write_bytes(spark, f"{path}/{name}/part-00000.parquet", buffer.getvalue())
    extra_metadata = {"numFeatures": len(binning.widths), "numTrees": len(trees)}
    files.write_text(
        spark,
        f"{path}/metadata/part-00000",
        _build_metadata_json(spark, "GBTRegressionModel", params, **extra_metadata),
    )
    return GBTRegressionModel.load(path)


def extract_nodes(spark: SparkSession, model: GBTRegressionModel) -> pd.DataFrame:
    """Return a model's nodes as MLlib saves them, sorted by tree and node ID. Leaves have ``feature`` set to -1.

    ``cut`` holds the threshold of a continuous split, or the left categories (out of ``n_values``) of a categorical one.
    """
    path = new_workspace(spark)
    model.save(path)
    node_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = node_data.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.*"
    )
    renamed = nodes.toDF(
        "tree", "id", "prediction", "left", "right", "feature", "cut", "n_values"
    )
    return renamed.toArrow().to_pandas().sort_values(["tree", "id"])


def _scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")


def _node_table(tree_id: int, tree: Tree, binning: Binning) -> pa.Table:
    records = [
        (
            node_id,
            node.mean,
            variance(node.sums),
            node.sums,
            int(node.sums[0]),
            node.gain,
            *_encode_split(node, binning),
        )
        for node_id, node in enumerate(tree.nodes)
    ]
    return pa.table(
        {
            "treeID": pa.array([tree_id] * len(records), _INT),
            "nodeData": pa.array(records, _NODE_TYPE),
        }
    )


def _encode_split(node: Node, binning: Binning) -> tuple[int, int, tuple]:
    if node.left is None:
        return -1, -1, (-1, [], -1)
    left_bins = np.flatnonzero(node.children == node.left)
    thresholds = binning.thresholds[node.feature]
    if thresholds is None:
        return (
            node.left,
            node.left + 1,
            (node.feature, left_bins.astype(float), len(node.children)),
        )
    return node.left, node.left + 1, (node.feature, thresholds[left_bins[-1:]], -1)


def _build_metadata_json(
    spark: SparkSession, kind: str, params: Mapping, **extra_metadata: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": {"impurity": "variance"},
            **extra_metadata,
        }
    )
