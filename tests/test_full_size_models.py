"""Tests for queries that train full-size models. These take minutes on any dataset, so they run concurrently."""

import pytest

from flatcast.models.forecaster import FORECAST_TREES
from flatcast.models.price import PRICE_TREES
from flatcast.queries import sql_parts
from flatcast.queries.panel import ORDERED_PANEL_SPLIT_SQL
from tests.support import (
    assert_same_rows,
    assert_proportion,
    r_squared,
    run_sql,
    running_queries,
)

USABLE_SALES_SQL = f"""WITH {sql_parts.FEATURES_CTE}
    SELECT row_id, resale_price FROM features WHERE floor_area_sqm > -1 AND flat_age + storey_median IS NOT NULL"""


@pytest.fixture(scope="module")
def results(spark, market_dir):
    query_names = [
        "train_price_model",
        "train_town_forecaster",
        "tune_price_model",
        "forecaster_feature_importance",
    ]
    with running_queries(spark, market_dir, query_names) as futures:
        yield futures


def test_price_model_meets_r2_threshold_on_test_split(results, market_dir):
    assert (PRICE_TREES.trees, PRICE_TREES.depth) == (100, 10)
    scored = results["train_price_model"].result()
    assert_same_rows(
        scored.select(["row_id", "resale_price"]), run_sql(market_dir, USABLE_SALES_SQL)
    )
    assert scored["prediction"].null_count == 0
    test_pdf = scored.to_pandas().query("split == 'test'")
    assert_proportion(len(test_pdf), len(scored), 0.2)
    assert r_squared(test_pdf.resale_price, test_pdf.prediction) > 0.75


def test_forecaster_meets_r2_threshold_on_held_out_towns(results, market_dir):
    assert (FORECAST_TREES.trees, FORECAST_TREES.depth) == (100, 6)
    scored = results["train_town_forecaster"].result()
    expected_sql = f"""WITH {sql_parts.TRAINING_ROWS_CTE} SELECT town, year_month, split, resale_price
        FROM training JOIN ({ORDERED_PANEL_SPLIT_SQL}) USING (town, year_month)"""
    assert_same_rows(
        scored.drop_columns("predicted"), run_sql(market_dir, expected_sql)
    )
    test_pdf = scored.to_pandas().query("split == 'test'")
    assert r_squared(test_pdf.actual, test_pdf.predicted) > 0.9


def test_tuning_selects_hyperparameters_with_lowest_validation_error(
    results, market_dir
):
    metrics_pdf = results["tune_price_model"].result().to_pandas()
    assert sorted(zip(metrics_pdf.max_depth, metrics_pdf.n_trees)) == [
        (depth, n) for depth in (4, 7, 10) for n in (10, 20)
    ]
    (best,) = metrics_pdf[metrics_pdf.is_best].itertuples()
    assert (
        best.rmse == metrics_pdf.rmse.min() and best.r2 == metrics_pdf.r2.max() > 0.75
    )
    assert best.n_usable == len(run_sql(market_dir, USABLE_SALES_SQL))
    assert_proportion(best.n_validation, best.n_usable, 0.2)


def test_uninformative_features_have_low_importance(results):
    importances = (
        results["forecaster_feature_importance"]
        .result()
        .to_pandas()
        .set_index("feature")
        .importance
    )
    assert (
        importances["flat_age"] + importances["storey_median"]
        < 0.05
        < importances["floor_area_sqm"]
    )
