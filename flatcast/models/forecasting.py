"""Forecaster training, recursive forecasting and out-of-time evaluation on panel data.

The panel is scanned several times, so it should be materialized or read from storage.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatcast.models.boosting import TreeSettings
from flatcast.models.forecaster import FORECAST_TREES, Forecaster
from flatcast.operators import splits
from flatcast.operators.forecast import (
    HORIZON_MONTHS,
    recent_price,
    forecast_recursively,
    with_actuals,
)
from flatcast.operators.panel import TOWN_KEY, build_lag_snapshot, build_training_rows
from flatcast.operators.towns import extend_stored_codes, town_codes, with_town_index
from flatcast.session import run_concurrently
from flatcast.sources.workspace import materialize


class TrainingResult(NamedTuple):
    """A fitted forecaster and all training rows, labeled with their ``split``."""

    forecaster: Forecaster
    rows: DataFrame


def train_with_town_holdout(
    panel: DataFrame,
    settings: TreeSettings = FORECAST_TREES,
    dictionary_path: str | None = None,
) -> TrainingResult:
    """Train on the first 80% of the training rows ordered by town, holding out the last towns.

    Towns are encoded with the dictionary at ``dictionary_path`` if given, otherwise alphabetically.
    """
    codes = (
        extend_stored_codes(dictionary_path, panel)
        if dictionary_path
        else town_codes(panel)
    )
    split_df = splits.ordered_split(build_training_rows(panel, codes))
    forecaster = Forecaster.fit(splits.filter_split(split_df, "train"), codes, settings)
    return TrainingResult(
        replace(forecaster, dictionary_path=dictionary_path), split_df
    )


def forecast_prices(
    panel: DataFrame,
    forecaster: Forecaster,
    horizon: int = HORIZON_MONTHS,
    series_key: Sequence[str] = TOWN_KEY,
) -> DataFrame:
    """Forecast each series with at least three observed months, using its latest month as the origin.

    Each row includes the series' ``last_price`` and ``recent_price`` (the mean of its last three prices).
    Unseen towns are assigned codes after the existing ones.
    """
    snapshot, codes = run_concurrently(
        panel.sparkSession,
        lambda: materialize(build_lag_snapshot(panel, series_key)),
        lambda: forecaster.codes_for(panel),
    )
    baseline_prices = {"last_price": col("lag_1"), "recent_price": recent_price()}
    forecast_origins = with_town_index(snapshot, codes).withColumns(baseline_prices)
    return forecast_recursively(forecast_origins, forecaster.predict, horizon)


def evaluate_time_holdout(
    panel: DataFrame,
    settings: TreeSettings = FORECAST_TREES,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Train on all but the latest ``months`` months, then predict each holdout month from its observed features."""
    codes = town_codes(panel)
    features_df = materialize(build_training_rows(panel, codes))
    is_train = col("year_month") <= splits.get_time_cutoff(panel, months)
    forecaster = Forecaster.fit(features_df.filter(is_train), codes, settings)
    return predict_with_actuals(forecaster, features_df.filter(~is_train))


def backtest(
    panel: DataFrame,
    settings: TreeSettings = FORECAST_TREES,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Train and forecast as of ``horizon`` months before the panel ends, adding observed prices as ``actual``."""
    history = panel.filter(col("year_month") <= splits.get_time_cutoff(panel, horizon))
    forecaster = train_with_town_holdout(history, settings).forecaster
    return with_actuals(forecast_prices(history, forecaster, horizon), panel)


def predict_with_actuals(forecaster: Forecaster, df: DataFrame) -> DataFrame:
    """Score labeled rows, returning the observed mean price as ``actual`` and the prediction as ``predicted``."""
    return forecaster.predict(df).withColumnsRenamed(
        {"resale_price": "actual", "prediction": "predicted"}
    )
