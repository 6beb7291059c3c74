"""Model that predicts a series' monthly mean price from lagged prices and flat attributes.

The model is trained on monthly means. Streaming jobs score individual flats, whose features vary
far more, so those predictions are biased toward the town's price level. Holdout scores also
overstate forecast accuracy because of target leakage: a month's ``psm`` times its floor area
nearly equals its price. Use a backtest for a realistic estimate.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, bround, coalesce, col, lit, try_divide, when

from flatcast.functions.conditions import all_not_null
from flatcast.models import boosting
from flatcast.models.boosting import TrainingSet, TreeSettings
from flatcast.operators.towns import extend_stored_codes, extend_codes
from flatcast.schemas import FORECAST_FEATURES, TOWN_CODE_SCHEMA
from flatcast.sources import files
from flatcast.sources.tables import read_parquet

FORECAST_TREES = TreeSettings(trees=100, depth=6, bins=256)

_KIND = "forecaster"
_FILLED_FEATURES = ("floor_area_sqm", "flat_age", "storey_median", "town_index")


@dataclass(frozen=True)
class Forecaster:
    """A tree ensemble with the town codes it was trained on and the training means used for imputation.

    ``dictionary_path`` points to the persisted town dictionary shared by all jobs that use the
    forecaster. A forecaster trained without one gets its own dictionary when saved.
    """

    trees: GBTRegressionModel
    town_codes: DataFrame
    means: dict[str, float]
    dictionary_path: str | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        town_codes: DataFrame,
        settings: TreeSettings = FORECAST_TREES,
    ) -> Self:
        """Fit one global model for all series on materialized training data. The town code is treated as numeric."""
        trees = TrainingSet(
            boosting.aggregate_duplicates(train_df, FORECAST_FEATURES),
            FORECAST_FEATURES,
        ).fit(settings)
        means = (
            train_df.agg(*(avg(name).alias(name) for name in _FILLED_FEATURES))
            .first()
            .asDict()
        )
        return cls(trees, town_codes, means)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved forecaster; raises ``FileNotFoundError`` if there is none."""
        trees, metadata = boosting.load_model(spark, path, _KIND)
        model_codes_path = boosting.codes_path(path)
        dictionary_path = metadata.get("dictionary") or model_codes_path
        if not files.exists(spark, dictionary_path):
            raise FileNotFoundError(
                f"The forecaster's town dictionary at {dictionary_path} is gone."
            )
        return cls(
            trees,
            read_parquet(spark, model_codes_path, TOWN_CODE_SCHEMA),
            metadata["means"],
            dictionary_path,
        )

    def save(self, path: str) -> None:
        """Save the forecaster and its town codes, overwriting any existing model at ``path``."""
        metadata = {
            "kind": _KIND,
            "means": self.means,
            "dictionary": self.dictionary_path,
        }
        boosting.save_model(path, self.trees, self.town_codes, metadata)

    def codes_for(self, df: DataFrame) -> DataFrame:
        """Return the town codes extended with unseen towns in ``df``, updating the persisted dictionary if any."""
        if self.dictionary_path is None:
            return extend_codes(self.town_codes, df)
        return extend_stored_codes(self.dictionary_path, df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector and an unrounded ``prediction``. Lags are required; other inputs may be null."""
        return self.trees.transform(df.select("*", self._vector))

    def quote(
        self, requests: DataFrame, output_col: str = "predicted_resale_price"
    ) -> DataFrame:
        """Add the prediction as ``output_col``, rounded to two decimals, or null if any feature is missing."""
        price = when(all_not_null(FORECAST_FEATURES), bround("prediction", 2))
        return self.predict(requests).select(*requests.columns, price.alias(output_col))

    @cached_property
    def _vector(self) -> Column:
        """The ten-feature vector. Null ``psm`` is imputed from ``lag_1``, since its mean spans decades of growth."""
        features = {name: col(name) for name in FORECAST_FEATURES}
        features |= {
            name: coalesce(name, lit(mean)) for name, mean in self.means.items()
        }
        implied_psm = (
            try_divide("lag_1", area)
            for area in ("floor_area_sqm", lit(self.means["floor_area_sqm"]))
        )
        features["psm"] = coalesce("psm", *implied_psm)
        return boosting.feature_vector(list(features.values()))
