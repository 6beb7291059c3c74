"""Jobs that train, evaluate and apply the price model."""

import datetime
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flatcast import schemas
from flatcast.functions.draws import DEFAULT_SEED
from flatcast.functions.metrics import error_metrics
from flatcast.models import boosting, tuning, valuation
from flatcast.models.price import PRICE_FEATURES, PRICE_TREES, PriceModel
from flatcast.operators.features import with_features
from flatcast.operators.frames import ensure_parallelism, report_frame
from flatcast.operators.sales import deduplicate_new_sales
from flatcast.operators.scenarios import ScenarioGrid, sample_flats
from flatcast.operators.splits import report_split_sizes, filter_split
from flatcast.plans.ingestion import read_features
from flatcast.sources import exports, files, tables
from flatcast.sources.workspace import materialize

log = logging.getLogger(__name__)

# Days between scenario dates when not stepping by calendar month.
SCENARIO_STEP_DAYS = 30

_SAMPLE_SIZE = 10


def train_price_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    trees: int = PRICE_TREES.trees,
    depth: int = PRICE_TREES.depth,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save the price model, and report on it in the log and in its folder's ``training_report.json``.

    Returns every usable sale's ``split``, price and prediction.
    """
    features = read_features(spark, features_path)
    model = PriceModel.fit(
        features, replace(PRICE_TREES, trees=trees, depth=depth, seed=seed)
    )
    model.save(model_path)

    scored_df = _materialize_scores(
        model.predict_scan(model.split_sales(features), features.count()), "split"
    )
    test_df = filter_split(scored_df, "test")
    report = {
        "rows": report_split_sizes(scored_df),
        "sample": [
            sale.asDict()
            for sale in test_df.select("resale_price", "prediction").take(_SAMPLE_SIZE)
        ],
        "scores": _report_scores(test_df),
        "importances": dict(boosting.importances(model.trees, PRICE_FEATURES)),
    }
    for sale in report["sample"]:
        log.info("Sold for %(resale_price).0f, predicted %(prediction).0f", sale)
    for feature, importance in report["importances"].items():
        log.info("Importance of %s: %.4f", feature, importance)
    files.write_text(
        spark, f"{model_path}/training_report.json", json.dumps(report, indent=2)
    )
    return scored_df


def check_price_model(
    spark: SparkSession, features_path: str, model_path: str, report_path: str
) -> DataFrame:
    """Evaluate the saved price model on its test split and write the ``predictions`` and ``metrics`` reports as CSV.

    Returns each test sale's price and prediction, along with the overall ``rmse`` and ``r2``.
    """
    model = PriceModel.load(spark, model_path)
    features = read_features(spark, features_path)
    test_df = filter_split(model.split_sales(features), "test")
    scored_df = _materialize_scores(
        model.predict_scan(test_df, (1 - model.split.train_share) * features.count())
    )
    scores = _report_scores(scored_df)
    exports.write_csv(
        scored_df.select("resale_price", "prediction"), f"{report_path}/predictions"
    )
    metrics = report_frame(
        spark, [list(scores.values())], dict.fromkeys(scores, "double")
    )
    exports.write_csv(metrics, f"{report_path}/metrics")
    return scored_df.withColumns(
        {name: lit(score).cast("double") for name, score in scores.items()}
    )


def tune_price_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    depths: Sequence[int] = tuning.DEPTHS,
    tree_counts: Sequence[int] = tuning.TREE_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune tree depth and tree count on a shared validation set and save the best price model."""
    best_model, scores = tuning.tune(
        read_features(spark, features_path), depths, tree_counts, seed
    )
    best_model.save(model_path)
    log.info(
        "Saved the best model: %d trees of depth %d",
        best_model.trees.getNumTrees,
        best_model.trees.getMaxDepth(),
    )
    return scores


def draw_scenarios(
    spark: SparkSession,
    features_path: str,
    scenarios_path: str,
    start: datetime.date | None = None,
    steps: int = ScenarioGrid.steps,
    flats_per_step: int = ScenarioGrid.flats_per_step,
    calendar_months: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write scenario flats sampled from the historical sales profile, starting at ``start`` or the current month."""
    start = start or datetime.date.today().replace(day=1)
    grid = ScenarioGrid(
        start, steps, flats_per_step, None if calendar_months else SCENARIO_STEP_DAYS
    )
    return tables.write_and_reload(
        sample_flats(read_features(spark, features_path), grid, seed), scenarios_path
    )


def generate_and_price_scenarios(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    scenarios_path: str,
    export_path: str,
    start: datetime.date | None = None,
    steps: int = ScenarioGrid.steps,
    flats_per_step: int = ScenarioGrid.flats_per_step,
    calendar_months: bool = False,
    seed: int = DEFAULT_SEED,
    single_file: bool = True,
) -> DataFrame:
    """Sample and write scenario flats, predict their prices, and export the results as Parquet, CSV and JSON Lines.

    Disable ``single_file`` for a large grid, so that the two text exports are written in parallel.
    """
    model = PriceModel.load(spark, model_path)
    flats = draw_scenarios(
        spark,
        features_path,
        scenarios_path,
        start,
        steps,
        flats_per_step,
        calendar_months,
        seed,
    )
    scored_df = materialize(model.predict(flats).drop("year", "month_num"))
    exports.export_formats(scored_df.drop("step", "slot"), export_path, single_file)
    return scored_df


def export_price_model(spark: SparkSession, model_path: str, export_path: str) -> None:
    """Export the price model as a standalone MLlib pipeline that Spark can load and apply without this library.

    The pipeline takes three categorical string columns and six numeric columns, including ``floor_area_log``,
    and adds ``prediction``.
    The export path must not exist: exports are never overwritten because consumers may still be loading them.
    """
    PriceModel.load(spark, model_path).as_pipeline().save(export_path)


def price_flats(
    spark: SparkSession, flats_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Score a batch of candidate flats with the saved model and write the results."""
    model = PriceModel.load(spark, model_path)
    flats = tables.read_parquet(spark, flats_path, schemas.CANDIDATE_FLAT_SCHEMA)
    return tables.write_and_reload(
        model.predict(ensure_parallelism(flats)), output_path
    )


def price_new_sales(
    spark: SparkSession,
    new_sales_path: str,
    history_path: str,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Score sales not yet in the history table with the saved model and write their residuals."""
    model = PriceModel.load(spark, model_path)
    incoming_sales = tables.read_parquet(
        spark, new_sales_path, schemas.KEYED_SALE_SCHEMA
    )
    new_sales = deduplicate_new_sales(
        incoming_sales, tables.read_parquet(spark, history_path, {"row_id": "bigint"})
    )
    return tables.write_and_reload(
        valuation.compute_residuals(with_features(new_sales), model), output_path
    )


def _materialize_scores(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize predictions so inference runs once for all reports. Sales from extracts have no ``row_id``."""
    key_cols = [col_name for col_name in scored_df.columns if col_name == "row_id"]
    return materialize(
        scored_df.select(*key_cols, *extra_cols, "resale_price", "prediction")
    )


def _report_scores(test_df: DataFrame) -> dict[str, float | None]:
    metrics = error_metrics("resale_price", "prediction", ("rmse", "r2"))
    n_sales, rmse, r2 = test_df.agg(count("*"), *metrics).first()
    log.info("%d held-out sales: RMSE %s, R-squared %s", n_sales, rmse, r2)
    return {"rmse": rmse, "r2": r2}
