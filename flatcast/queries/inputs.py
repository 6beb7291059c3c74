"""Setup helpers that give named queries the inputs normally produced by upstream jobs."""

import datetime
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatcast.models.forecaster import FORECAST_TREES
from flatcast.models.forecasting import train_with_town_holdout
from flatcast.models.price import PRICE_TREES, PriceModel
from flatcast.operators.features import with_features
from flatcast.operators.panel import build_monthly_panel
from flatcast.plans.ingestion import build_feature_table, read_features
from flatcast.session import run_concurrently
from flatcast.sources.exports import write_csv
from flatcast.sources.tables import EXTRACT_TABLES, read_table, table_path
from flatcast.sources.workspace import materialize

# As-of date for the named queries, used as both the scenario start date and the request date.
AS_OF = datetime.date(2025, 5, 1)

# Smaller models for inference-only queries. Results are close to those of the full-size models that the jobs use.
COMPACT_PRICE_TREES = replace(PRICE_TREES, trees=15, depth=8)
COMPACT_FORECAST_TREES = replace(FORECAST_TREES, trees=40)


def load_sale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cleaned sales and derive their features."""
    return with_features(read_table(spark, sf_dir, "resales"))


def load_town_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the monthly town panel and materialize it to avoid rescanning the sales on each use."""
    return materialize(build_monthly_panel(load_sale_features(spark, sf_dir)))


def write_feature_table(spark: SparkSession, sf_dir: str, workspace: str) -> str:
    """Build the feature table and return its path."""
    path = f"{workspace}/features"
    build_feature_table(spark, table_path(sf_dir, "resales"), path)
    return path


def saved_price_model(spark: SparkSession, sales_path: str, workspace: str) -> str:
    """Train and save a compact price model on a cleaned table or a feature table, and return its path."""
    path = f"{workspace}/price_model"
    PriceModel.fit(read_features(spark, sales_path), COMPACT_PRICE_TREES).save(path)
    return path


def saved_forecaster(spark: SparkSession, sales_path: str, workspace: str) -> str:
    """Train and save a compact forecaster on a cleaned table or a feature table, and return its path."""
    return saved_panel_forecaster(load_panel_from_sales(spark, sales_path), workspace)


def load_panel_from_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    """Build and materialize the monthly town panel from a cleaned table or a feature table."""
    return materialize(build_monthly_panel(read_features(spark, sales_path)))


def saved_panel_forecaster(panel: DataFrame, workspace: str) -> str:
    """Train and save a compact forecaster on a materialized panel, and return its path."""
    path = f"{workspace}/forecaster"
    train_with_town_holdout(panel, COMPACT_FORECAST_TREES).forecaster.save(path)
    return path


def extract_paths(sf_dir: str) -> list[str]:
    """Return the paths to the Parquet copies of the raw extracts."""
    return [table_path(sf_dir, table_name) for table_name in EXTRACT_TABLES]


def write_extracts_as_csv(
    spark: SparkSession, sf_dir: str, workspace: str
) -> list[str]:
    """Write each extract in its original format (CSV with a header), preserving its schema, and return the paths."""

    def write_extract(table_name: str) -> str:
        write_csv(
            spark.read.parquet(table_path(sf_dir, table_name)),
            f"{workspace}/{table_name}",
        )
        return f"{workspace}/{table_name}"

    return run_concurrently(
        spark, *(partial(write_extract, table_name) for table_name in EXTRACT_TABLES)
    )
