"""Queries for forecaster training, model and baseline forecasts, and backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flatcast.functions.metrics import error_metrics
from flatcast.models import boosting, forecasting
from flatcast.models.forecaster import Forecaster
from flatcast.operators import forecast, panel, splits, towns
from flatcast.plans import chains
from flatcast.plans import forecasts as jobs
from flatcast.plans.panel_store import PanelStore
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.queries.panel import ORDERED_PANEL_SPLIT_SQL, forecaster_training_rows
from flatcast.schemas import FORECAST_FEATURES
from flatcast.sources.tables import table_path
from flatcast.sources.workspace import materialize, new_workspace


def _get_compact_tree_params() -> dict[str, int]:
    return {
        "trees": inputs.COMPACT_FORECAST_TREES.trees,
        "depth": inputs.COMPACT_FORECAST_TREES.depth,
    }


def train_town_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the full-size forecaster (100 trees of depth 6) and return each row's split and predicted price."""
    workspace = new_workspace(spark)
    features_path = inputs.write_feature_table(spark, sf_dir, workspace)
    return jobs.train_town_forecaster(
        spark, features_path, f"{workspace}/forecaster", f"{workspace}/report"
    )


def forecast_town_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively forecast each town's mean price for the 24 months after its last observed month."""
    workspace = new_workspace(spark)
    panel_df = inputs.load_panel_from_sales(
        spark, inputs.write_feature_table(spark, sf_dir, workspace)
    )
    forecaster = Forecaster.load(
        spark, inputs.saved_panel_forecaster(panel_df, workspace)
    )
    return jobs.write_forecast(panel_df, forecaster, f"{workspace}/forecast")


def history_with_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each town's observed monthly prices followed by its forecast, as a single series for charting."""
    workspace = new_workspace(spark)
    panel_df = inputs.load_town_panel(spark, sf_dir)
    forecaster = Forecaster.load(
        spark, inputs.saved_panel_forecaster(panel_df, workspace)
    )
    return jobs.write_series(panel_df, forecaster, f"{workspace}/series")


def refresh_forecast_with_new_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the town forecast with new sales, reusing the saved forecaster and its town codes."""
    workspace = new_workspace(spark)
    store = PanelStore.create(
        inputs.load_sale_features(spark, sf_dir), f"{workspace}/panel"
    )
    model_path = inputs.saved_panel_forecaster(materialize(store.read()), workspace)
    return jobs.refresh_forecast(
        spark,
        table_path(sf_dir, "new_resales"),
        store.path,
        model_path,
        f"{workspace}/forecast",
    )


def forecast_street_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast 24 months of prices for every street with a single global model."""
    return jobs.forecast_street_prices(
        spark,
        table_path(sf_dir, "resales"),
        new_workspace(spark),
        **_get_compact_tree_params(),
    )


def run_extracts_to_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end forecasting pipeline on the raw extracts and return the town forecast."""
    workspace = new_workspace(spark)
    extract_paths = inputs.write_extracts_as_csv(spark, sf_dir, workspace)
    return chains.run_extracts_to_forecast(
        spark, extract_paths, f"{workspace}/project", **_get_compact_tree_params()
    )


def forecaster_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the full-size forecaster's feature importances, to compare lags with features held constant in a forecast."""
    forecaster, _ = forecasting.train_with_town_holdout(
        inputs.load_town_panel(spark, sf_dir)
    )
    return boosting.rank_feature_importances(spark, forecaster.trees, FORECAST_FEATURES)


def forecaster_time_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the latest two years for every town with a forecaster trained only on earlier data."""
    scored_df = forecasting.evaluate_time_holdout(
        inputs.load_town_panel(spark, sf_dir), inputs.COMPACT_FORECAST_TREES
    )
    return scored_df.select("town", "year_month", "actual", "lag_1", "predicted")


def backtest_town_forecaster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest training and the 24-month forecast from a cutoff two years back, returning forecasts and actuals."""
    backtest_df = forecasting.backtest(
        inputs.load_town_panel(spark, sf_dir), inputs.COMPACT_FORECAST_TREES
    )
    forecast_col = col("resale_price").alias("forecast")
    return backtest_df.select(
        "town", "step", "year_month", "last_price", forecast_col, "actual"
    )


def last_price_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error metrics per split for the naive baseline that predicts the last observed price."""
    prices = forecaster_training_rows(spark, sf_dir).select(
        *splits.ORDER_BY_TOWN, "resale_price", "lag_1"
    )
    split_df = splits.ordered_split(prices)
    return split_df.groupBy("split").agg(
        count("*").alias("n_rows"), *error_metrics("resale_price", "lag_1")
    )


LAST_PRICE_BASELINE_SQL = f"""
WITH {sql.TRAINING_ROWS_CTE}
SELECT split, count(*) AS n_rows, {sql.error_metrics_sql("resale_price", "lag_1", "rmse", "mae", "r2", "mape")}
FROM training JOIN ({ORDERED_PANEL_SPLIT_SQL}) USING (town, year_month) GROUP BY split"""


def forecast_lag_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast 24 months per town using a moving average of the last three prices, with each step's features."""
    panel_df = inputs.load_town_panel(spark, sf_dir)
    origins = towns.with_town_index(
        panel.build_lag_snapshot(panel_df), towns.town_codes(panel_df)
    )
    forecast_df = forecast.forecast_recursively(origins, forecast.lag_mean)
    return forecast_df.select(
        "town", "step", "year_month", *FORECAST_FEATURES, "resale_price"
    )


def _recursive_forecast_cte(origins_table: str) -> str:
    return f"""rolled AS (
        SELECT town, last_month, 1 AS step, lag_1, lag_2, lag_3 FROM {origins_table}
        UNION ALL
        SELECT town, last_month, step + 1, (lag_1 + lag_2 + lag_3) / 3, lag_1, lag_2 FROM rolled WHERE step < 24),
    steps AS (
        SELECT *, (last_month + to_months(step))::DATE AS year_month, (lag_1 + lag_2 + lag_3) / 3 AS forecast
        FROM rolled)"""


FORECAST_LAG_MEAN_SQL = f"""
WITH RECURSIVE {sql.SNAPSHOT_CTE}, {_recursive_forecast_cte("snapshot")}
SELECT town, step, year_month, s.lag_1, s.lag_2, s.lag_3, floor_area_sqm, flat_age + step / 12 AS flat_age,
    storey_median, psm, month(year_month)::INT AS month_num, year(year_month)::INT AS year, town_index,
    forecast AS resale_price
FROM steps s JOIN snapshot USING (town) JOIN codes USING (town)"""


def backtest_lag_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the moving-average baseline from every past month and return error metrics per town and step."""
    return forecast.errors_by_step(
        inputs.load_town_panel(spark, sf_dir), forecast.lag_mean
    )


BACKTEST_LAG_MEAN_SQL = f"""
WITH RECURSIVE {sql.LAGGED_PANEL_CTE},
origins (town, last_month, lag_1, lag_2, lag_3) AS (
    SELECT town, year_month, resale_price, lag_1, lag_2 FROM lagged WHERE lag_2 IS NOT NULL),
{_recursive_forecast_cte("origins")}
SELECT town, step, count(*) AS n_origins, {sql.error_metrics_sql("resale_price", "forecast", "mae", "rmse")}
FROM steps JOIN panel USING (town, year_month) GROUP BY town, step"""
