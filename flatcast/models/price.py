"""Price model: predicts a flat's price from its categorical features, size, age, storey and month of sale."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, when

from flatcast.functions.conditions import all_not_null
from flatcast.models import boosting
from flatcast.models.boosting import VECTOR, WEIGHT, TrainingSet, TreeSettings
from flatcast.models.tree_tables import make_table_scorer
from flatcast.operators.frames import ensure_parallelism, select_with_pushdown_barrier
from flatcast.operators.labels import build_frequency_codes
from flatcast.operators.lookups import LookupTable
from flatcast.operators.splits import RandomSplit, filter_split
from flatcast.schemas import LABEL_CODE_SCHEMA, LABEL_COLUMNS
from flatcast.session import run_concurrently
from flatcast.sources.tables import read_parquet

CODE_FEATURES = tuple(f"{name}_index" for name in LABEL_COLUMNS)
NUMBER_FEATURES = (
    "floor_area_sqm",
    "floor_area_log",
    "flat_age",
    "storey_median",
    "month_num",
    "year",
)
PRICE_FEATURES = (*CODE_FEATURES, *NUMBER_FEATURES)

PRICE_TREES = TreeSettings(trees=100, depth=10, bins=64)

# Building routing tables has a setup cost that only pays off if the model exceeds the CPU cache or there are many rows.
_MIN_NODES_FOR_TABLES = 20_000
_MIN_ROWS_FOR_TABLES = 2_000_000

_KIND = "price model"
_GIVEN_NUMBERS = ("floor_area_sqm", "flat_age", "storey_median", "month_num", "year")


def is_usable() -> Column:
    """Check that all six numeric features are available. ``log1p`` requires a floor area greater than -1."""
    return all_not_null(_GIVEN_NUMBERS) & (col("floor_area_sqm") > -1)


def filter_usable_sales(features: DataFrame) -> DataFrame:
    """Return the sales that are valid for training and scoring."""
    passthrough_cols = [name for name in features.columns if name != "storey_median"]
    return select_with_pushdown_barrier(
        features, passthrough_cols, {"storey_median": col("storey_median")}
    ).filter(is_usable())


def build_weighted_sales(usable_sales: DataFrame) -> DataFrame:
    """Aggregate duplicate sales into weighted rows, materialized so the encoder and the trees are fit from one scan."""
    return boosting.aggregate_duplicates(
        usable_sales, [*LABEL_COLUMNS, *_GIVEN_NUMBERS]
    )


class CategoryEncoder:
    """Indexes town, flat type and flat model by descending frequency. Null and unseen labels share the last index."""

    def __init__(self, table: DataFrame, sizes: dict[str, int]) -> None:
        """``sizes`` maps each categorical column to its number of indices."""
        self.table = table
        self.sizes = sizes
        # Size each lookup separately, so a high-cardinality town column doesn't force a shuffle join on flat type.
        lookup_builders = (
            partial(LookupTable, self.of(name), name) for name in LABEL_COLUMNS
        )
        self._lookups = run_concurrently(table.sparkSession, *lookup_builders)

    @classmethod
    def learn(cls, sales: DataFrame, weight: str | None = None) -> Self:
        """Fit the encoder on ``sales``, optionally weighting label frequencies by the ``weight`` column."""
        table = build_frequency_codes(sales, weight=weight)
        return cls(table, dict(table.groupBy("column_name").count().collect()))

    def of(self, label: str) -> DataFrame:
        """Return the known values of one categorical column with their indices."""
        known_labels = self.table.filter(
            (col("column_name") == label) & col("label").isNotNull()
        )
        return known_labels.select("label", "label_index").toDF(label, f"{label}_index")

    def encode(self, flats: DataFrame) -> DataFrame:
        """Add the derived model features: the three category indices and ``floor_area_log``."""
        encoded = flats
        for label, index_col, lookup in zip(
            LABEL_COLUMNS, CODE_FEATURES, self._lookups
        ):
            encoded = lookup.join(encoded).fillna({index_col: self.sizes[label] - 1})
        return encoded.select(
            *flats.columns,
            *CODE_FEATURES,
            log1p("floor_area_sqm").alias("floor_area_log"),
        )

    def vectorize(self, flats: DataFrame) -> DataFrame:
        """Assemble all nine features into a ``features`` vector column, in ``PRICE_FEATURES`` order."""
        return self.encode(flats).select(
            *flats.columns, boosting.feature_vector(PRICE_FEATURES)
        )

    def training_set(self, sales: DataFrame) -> TrainingSet:
        """Encode weighted sales as a training set."""
        cardinalities = {
            index_col: self.sizes[label]
            for label, index_col in zip(LABEL_COLUMNS, CODE_FEATURES)
        }
        return TrainingSet(self.encode(sales), PRICE_FEATURES, cardinalities)


@dataclass(frozen=True)
class PriceModel:
    """A GBT model with its category encoder and the train/test split that identifies its held-out sales."""

    trees: GBTRegressionModel
    codes: CategoryEncoder
    split: RandomSplit

    @classmethod
    def fit(cls, features: DataFrame, settings: TreeSettings = PRICE_TREES) -> Self:
        """Fit the encoder and the trees on a random 80% of the usable sales."""
        split = RandomSplit(seed=settings.seed)
        train = build_weighted_sales(
            filter_split(split.apply(filter_usable_sales(features)), "train")
        )
        encoder = CategoryEncoder.learn(train, WEIGHT)
        return cls(encoder.training_set(train).fit(settings), encoder, split)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model; raises ``FileNotFoundError`` if there is none."""
        trees, metadata = boosting.load_model(spark, path, _KIND)
        encoder = CategoryEncoder(
            read_parquet(spark, boosting.codes_path(path), LABEL_CODE_SCHEMA),
            metadata["code_sizes"],
        )
        return cls(trees, encoder, RandomSplit(**metadata["split"]))

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        metadata = {
            "kind": _KIND,
            "code_sizes": self.codes.sizes,
            "split": asdict(self.split),
        }
        boosting.save_model(path, self.trees, self.codes.table, metadata)

    def as_pipeline(self) -> PipelineModel:
        """Convert to a standard MLlib pipeline. It holds all labels in memory, as the trees already do for the indices."""
        indexers = []
        for label, index_col in zip(LABEL_COLUMNS, CODE_FEATURES):
            ordered_labels = (
                self.codes.of(label).toArrow().sort_by(index_col)[label].to_pylist()
            )
            indexers.append(
                StringIndexerModel.from_labels(
                    ordered_labels, label, index_col, handleInvalid="keep"
                )
            )
        return PipelineModel(
            [
                *indexers,
                VectorAssembler(inputCols=list(PRICE_FEATURES), outputCol=VECTOR),
                self.trees,
            ]
        )

    def predict(self, flats: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null for flats that fail ``is_usable``."""
        return self._predict(flats, by_tables=self._is_large)

    def predict_scan(self, scan_df: DataFrame, n_rows: float) -> DataFrame:
        """Like ``predict``, for a file scan of approximately ``n_rows`` flats.

        With a small model and many rows, batch scoring within the scan partitions is cheaper than repartitioning.
        """
        if n_rows >= _MIN_ROWS_FOR_TABLES and not self._is_large:
            return self._predict(scan_df, by_tables=True)
        return self.predict(ensure_parallelism(scan_df))

    def split_sales(self, features: DataFrame) -> DataFrame:
        """Return the usable sales with the ``split`` each was assigned during training."""
        return self.split.apply(filter_usable_sales(features))

    def _predict(self, flats: DataFrame, by_tables: bool) -> DataFrame:
        if by_tables:
            scored = self.codes.encode(flats).select(
                *flats.columns, self._scorer(PRICE_FEATURES).alias("prediction")
            )
        else:
            scored = self.trees.transform(self.codes.vectorize(flats)).drop(VECTOR)
        return scored.withColumn("prediction", when(is_usable(), col("prediction")))

    @property
    def _is_large(self) -> bool:
        return self.trees.totalNumNodes >= _MIN_NODES_FOR_TABLES

    @cached_property
    def _scorer(self) -> Callable[[Sequence[str]], Column]:
        return make_table_scorer(self.codes.table.sparkSession, self.trees)
