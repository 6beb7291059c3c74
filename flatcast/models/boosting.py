"""Training and persistence of gradient-boosted regression trees, shared by both models."""

import json
import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.models import mllib
from flatcast.models.growing import boost
from flatcast.models.histograms import Binning, Block, build_binned_blocks
from flatcast.operators.frames import report_frame, union_by_name
from flatcast.session import run_concurrently
from flatcast.sources import files
from flatcast.sources.tables import write_parquet
from flatcast.sources.workspace import materialize

TARGET = "resale_price"
VECTOR = "features"
WEIGHT = "n_copies"

# Each task sends full histograms at every tree level, so it needs enough rows to amortize that cost.
_MIN_ROWS_PER_TASK = 30_000
# About 100 MB of blocks.
_MAX_BINNED_ROWS_PER_TASK = 4_000_000
# Histogram subtraction skips most rows but adds some rounding error, so it is only worthwhile on large datasets.
_MIN_ROWS_TO_SUBTRACT = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees."""

    trees: int
    depth: int
    bins: int
    rate: float = 0.1
    seed: int = DEFAULT_SEED


def aggregate_duplicates(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate rows with identical features into one row with their mean price, weighted by their count.

    Squared error ranks splits the same either way, and each tree level reads one row per group
    instead of every duplicate. The shuffle also balances partitions, and the sort makes training
    independent of input order. The result is materialized.
    """
    aggregated = rows.groupBy(*features).agg(
        avg(TARGET).alias(TARGET), count("*").alias(WEIGHT)
    )
    return materialize(aggregated.sortWithinPartitions(*features))


class TrainingSet:
    """Weighted, non-null feature rows from ``aggregate_duplicates``, prepared once and reused across fits."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        cardinalities: Mapping[str, int] | None = None,
    ) -> None:
        """``cardinalities`` maps each categorical feature to its number of categories."""
        n_rows, total_weight = rows.agg(count("*"), F.sum(WEIGHT)).first()
        if n_rows == 0:
            raise ValueError("There are no complete rows to train on.")
        categoricals = {
            name: size for name, size in (cardinalities or {}).items() if size > 1
        }
        # MLlib needs at least as many rows as categories, even unused ones. Replicating all rows preserves the splits.
        n_repeats = math.ceil(max(categoricals.values(), default=1) / n_rows)
        numeric_rows = rows.select(
            *(col(name).cast("double") for name in (*features, TARGET, WEIGHT))
        )
        self._rows = union_by_name([numeric_rows] * n_repeats).coalesce(
            math.ceil(n_rows / _MIN_ROWS_PER_TASK)
        )
        vectors = self._rows.select(feature_vector(features), TARGET, WEIGHT)
        self._vectors = vectors.withMetadata(
            VECTOR, _vector_metadata(features, categoricals)
        )
        self._code_sizes = [categoricals.get(name) for name in features]
        self._n_rows = n_rows
        self._totals = n_rows * n_repeats, float(total_weight * n_repeats)
        self._n_tasks = _task_count(
            rows.sparkSession, n_rows, _MAX_BINNED_ROWS_PER_TASK
        )
        self._binned: dict[tuple[int, int], tuple[Binning, RDD[Block]]] = {}
        self._binning_rows = threading.Lock()

    @property
    def fills_cores(self) -> bool:
        """Whether a fit has more tasks than cores, in which case a concurrent fit would only add cache pressure."""
        return self._n_tasks > self._rows.sparkSession.sparkContext.defaultParallelism

    def fit(self, settings: TreeSettings) -> GBTRegressionModel:
        """Train the same trees as ``GBTRegressor``, increasing the bin count if a categorical feature requires it."""
        if settings.trees < 1:
            raise ValueError(f"A model needs at least one tree, not {settings.trees}.")
        params = {
            "featuresCol": VECTOR,
            "labelCol": TARGET,
            "weightCol": WEIGHT,
            "maxIter": settings.trees,
            "maxDepth": settings.depth,
            "maxBins": max([settings.bins, *filter(None, self._code_sizes)]),
            "stepSize": float(settings.rate),
            "seed": settings.seed,
        }
        binning, blocks = self._blocks(params)
        tree_weights = [1.0] + [params["stepSize"]] * (settings.trees - 1)
        trees = boost(
            blocks,
            binning,
            tree_weights,
            settings.depth,
            subtract=self._n_rows >= _MIN_ROWS_TO_SUBTRACT,
        )
        return mllib.to_mllib_model(
            self._rows.sparkSession, trees, tree_weights, binning, params
        )

    def _blocks(self, params: Mapping) -> tuple[Binning, RDD[Block]]:
        """Return the binning and binned blocks, cached across fits by bin count and seed."""
        cache_key = params["maxBins"], params["seed"]
        with self._binning_rows:
            if cache_key not in self._binned:
                binning = mllib.find_binning(
                    self._vectors, params, self._code_sizes, *self._totals
                )
                self._binned[cache_key] = binning, build_binned_blocks(
                    self._rows, binning, self._n_tasks
                )
            return self._binned[cache_key]


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble features into a dense vector in the given order. Nulls become NaN, as vectors cannot hold nulls."""
    nan = lit(math.nan)
    return array_to_vector(
        array(*(coalesce(feature, nan) for feature in features))
    ).alias(VECTOR)


def importances(
    trees: GBTRegressionModel, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return each feature's importance (share of error reduction) in descending order; ties keep input order."""
    return sorted(
        zip(features, trees.featureImportances.toArray().tolist()),
        key=lambda item: item[1],
        reverse=True,
    )


def rank_feature_importances(
    spark: SparkSession, trees: GBTRegressionModel, features: Sequence[str]
) -> DataFrame:
    """Return feature importances as a DataFrame, ranked from 1."""
    rows = [
        (feature, score, rank)
        for rank, (feature, score) in enumerate(importances(trees, features), 1)
    ]
    return report_frame(
        spark,
        rows,
        {"feature": "string", "importance": "double", "importance_rank": "int"},
    )


def save_model(
    path: str, trees: GBTRegressionModel, codes: DataFrame, metadata: Mapping
) -> None:
    """Save a tree ensemble with its category codes and metadata.

    The manifest is cleared first and written last, so an interrupted save cannot leave a loadable
    model that combines new trees with stale codes.
    """
    spark = codes.sparkSession
    files.write_text(spark, f"{path}/manifest.json", "")
    run_concurrently(
        spark,
        lambda: trees.write().overwrite().save(f"{path}/trees"),
        lambda: write_parquet(codes, codes_path(path)),
    )
    files.write_text(spark, f"{path}/manifest.json", json.dumps(metadata, indent=2))


def load_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[GBTRegressionModel, dict]:
    """Load a model's trees and metadata. Raises ``FileNotFoundError`` if no complete model of ``kind`` exists."""
    metadata = json.loads(files.read_text(spark, f"{path}/manifest.json") or "{}")
    if metadata.get("kind") != kind:
        raise FileNotFoundError(f"There is no saved {kind} at {path}.")
    return GBTRegressionModel.load(f"{path}/trees"), metadata


def codes_path(model_path: str) -> str:
    """Return the path to a saved model's category codes."""
    return f"{model_path}/codes"


def _task_count(spark: SparkSession, n_rows: int, max_rows_per_task: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``max_rows_per_task``."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / (n_cores * max_rows_per_task))


def _vector_metadata(features: Sequence[str], cardinalities: Mapping[str, int]) -> dict:
    """Build the MLlib attribute metadata that marks each vector slot as numeric or categorical."""
    slots = [{"idx": index, "name": name} for index, name in enumerate(features)]
    attributes = {
        "numeric": [slot for slot in slots if slot["name"] not in cardinalities],
        "nominal": [
            slot | {"num_vals": cardinalities[slot["name"]]}
            for slot in slots
            if slot["name"] in cardinalities
        ],
    }
    return {
        "ml_attr": {
            "attrs": {kind: attrs for kind, attrs in attributes.items() if attrs},
            "num_attrs": len(slots),
        }
    }
