"""Jobs that train the forecaster and publish its forecasts."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flatcast.functions.metrics import error_metrics
from flatcast.models import forecasting
from flatcast.models.forecaster import FORECAST_TREES, Forecaster
from flatcast.operators.forecast import HORIZON_MONTHS, union_with_history
from flatcast.operators.panel import (
    STREET_KEY,
    build_monthly_panel,
    find_short_series,
    build_training_rows,
)
from flatcast.operators.splits import ORDER_BY_TOWN, filter_split
from flatcast.operators.towns import town_codes
from flatcast.plans.ingestion import read_features
from flatcast.plans.panel_store import upsert_town_panel
from flatcast.sources import exports, tables
from flatcast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Column headers for the forecaster's two CSV reports.
METRIC_HEADINGS = {"rmse": "RMSE", "mae": "MAE", "r2": "R2_Score", "mape": "MAPE (%)"}
PREDICTION_HEADINGS = {"actual": "Actual", "predicted": "Predicted"}

# Forecast subdirectory listing towns with insufficient history. It is ignored when the forecast is read.
SKIPPED_TOWNS_DIR = "_skipped_towns"


def train_town_forecaster(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    report_path: str,
    trees: int = FORECAST_TREES.trees,
    depth: int = FORECAST_TREES.depth,
    codes_path: str | None = None,
) -> DataFrame:
    """Train and save the forecaster, and write its test ``metrics`` and ``predictions`` as CSV.

    If ``codes_path`` is set, the model and downstream jobs share the town lookup table stored there,
    which keeps town codes stable across retraining.
    Returns the ``split``, actual price and predicted price of every training row.
    """
    panel = _load_town_panel(spark, features_path)
    tree_params = replace(FORECAST_TREES, trees=trees, depth=depth)
    forecaster, split_df = forecasting.train_with_town_holdout(
        panel, tree_params, codes_path
    )
    forecaster.save(model_path)

    scored_df = forecasting.predict_with_actuals(forecaster, split_df)
    scored_df = materialize(
        scored_df.select(*ORDER_BY_TOWN, "split", "actual", "predicted")
    )
    test_df = filter_split(scored_df, "test")
    metrics = materialize(
        test_df.agg(*error_metrics("actual", "predicted")).withColumnsRenamed(
            METRIC_HEADINGS
        )
    )
    log.info("Forecaster on held-out towns: %s", metrics.first().asDict())
    exports.write_csv(metrics, f"{report_path}/metrics")
    predictions = (
        exports.to_single_partition(test_df, ORDER_BY_TOWN)
        .select(*PREDICTION_HEADINGS)
        .withColumnsRenamed(PREDICTION_HEADINGS)
    )
    exports.write_csv(predictions, f"{report_path}/predictions")
    return scored_df


def forecast_town_prices(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    forecast_path: str,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast every town's mean price with the saved forecaster and write a single sorted CSV file.

    Towns with insufficient history are listed in the ``_skipped_towns`` subdirectory.
    """
    forecaster = Forecaster.load(spark, model_path)
    return write_forecast(
        _load_town_panel(spark, features_path), forecaster, forecast_path, horizon
    )


def write_forecast(
    panel: DataFrame, forecaster: Forecaster, path: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Write the same output as ``forecast_town_prices`` from an already materialized panel."""
    forecast = forecasting.forecast_prices(panel, forecaster, horizon)
    return _write_with_skipped_towns(
        forecast.select("year_month", "town", "resale_price"), panel, path
    )


def history_with_forecast(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    series_path: str,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Write every town's observed monthly prices, followed by its forecast, as a single sorted CSV file."""
    forecaster = Forecaster.load(spark, model_path)
    return write_series(
        _load_town_panel(spark, features_path), forecaster, series_path, horizon
    )


def write_series(
    panel: DataFrame, forecaster: Forecaster, path: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Write the same output as ``history_with_forecast`` from an already materialized panel."""
    return _write_with_skipped_towns(
        union_with_history(
            forecasting.forecast_prices(panel, forecaster, horizon), panel
        ),
        panel,
        path,
    )


def refresh_forecast(
    spark: SparkSession,
    new_sales_path: str,
    panel_path: str,
    model_path: str,
    forecast_path: str,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Upsert new sales into the stored panel and rerun the forecast, without retraining or scanning past sales."""
    forecaster = Forecaster.load(spark, model_path)
    panel = materialize(upsert_town_panel(spark, new_sales_path, panel_path))
    forecast = forecasting.forecast_prices(panel, forecaster, horizon)
    return _write_with_skipped_towns(
        forecast.select("year_month", "town", "recent_price", "resale_price"),
        panel,
        forecast_path,
    )


def forecast_street_prices(
    spark: SparkSession,
    features_path: str,
    forecast_path: str,
    horizon: int = HORIZON_MONTHS,
    trees: int = FORECAST_TREES.trees,
    depth: int = FORECAST_TREES.depth,
) -> DataFrame:
    """Train one forecaster on the monthly series of all streets and write each street's forecast as Parquet."""
    features = read_features(spark, features_path)
    codes = town_codes(features)
    panel = materialize(build_monthly_panel(features, STREET_KEY))
    train_df = materialize(
        build_training_rows(panel, codes, STREET_KEY).drop(*STREET_KEY)
    )
    forecaster = Forecaster.fit(
        train_df, codes, replace(FORECAST_TREES, trees=trees, depth=depth)
    )
    forecast = forecasting.forecast_prices(panel, forecaster, horizon, STREET_KEY)
    return tables.write_and_reload(
        forecast.select(*STREET_KEY, "year_month", "recent_price", "resale_price"),
        forecast_path,
    )


def _load_town_panel(spark: SparkSession, features_path: str) -> DataFrame:
    return materialize(build_monthly_panel(read_features(spark, features_path)))


def _write_with_skipped_towns(
    series: DataFrame, panel: DataFrame, path: str
) -> DataFrame:
    output_df = materialize(series)
    skipped_df = find_short_series(panel)
    exports.write_csv(exports.to_single_partition(output_df, ORDER_BY_TOWN), path)
    exports.write_csv(
        exports.to_single_partition(skipped_df, ["town"]), f"{path}/{SKIPPED_TOWNS_DIR}"
    )
    if n_skipped := skipped_df.count():
        log.warning(
            "Skipped %d towns with too short a history; see %s/%s",
            n_skipped,
            path,
            SKIPPED_TOWNS_DIR,
        )
    return output_df
