"""Model accuracy tests on a sample of about 30,000 sales. The queries take minutes, so they run concurrently."""

import os

import pytest

from flatcast import schemas
from tests.support import median_relative_error, r_squared, run_sql, running_queries

QUERIES = """
    export_price_model train_price_model train_town_forecaster forecaster_feature_importance tune_price_model
    check_price_model price_error_by_segment price_new_sales generate_and_price_scenarios
    run_extracts_to_scenario_prices forecast_town_prices run_extracts_to_forecast forecaster_time_holdout
    backtest_town_forecaster score_request_stream
""".split()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def result(spark, folder):
    with running_queries(spark, folder, QUERIES) as futures:
        yield lambda name: futures[name].result().to_pandas()


def test_price_models_of_all_sizes_meet_holdout_r2_threshold(result):
    test_df = result("train_price_model").query("split == 'test'")
    full_r2 = r_squared(test_df.resale_price, test_df.prediction)
    assert full_r2 >= 0.85 and result("tune_price_model").r2.max() >= 0.85
    assert result("check_price_model").r2[0] >= max(0.85, full_r2 - 0.01)


def test_price_error_is_bounded_across_segments_and_on_new_sales(result):
    segments_df = result("price_error_by_segment")
    sales_df = result("price_new_sales")
    mean_price = (
        segments_df.mean_price * segments_df.n_usable
    ).sum() / segments_df.n_usable.sum()
    assert (
        0
        < (segments_df.mae * segments_df.n_test).sum() / segments_df.n_test.sum()
        <= 0.25 * mean_price
    )
    assert median_relative_error(sales_df.resale_price, sales_df.prediction) <= 0.2
    assert sales_df.prediction.corr(sales_df.resale_price) >= 0.5


@pytest.mark.parametrize(
    "name",
    [
        "generate_and_price_scenarios",
        "run_extracts_to_scenario_prices",
        "export_price_model",
    ],
)
def test_scenario_predictions_track_floor_area_and_recent_prices(result, folder, name):
    last_year_filter = "month >= (SELECT date_trunc('month', max(month)) - INTERVAL 11 MONTH FROM resales)"
    recent_price = run_sql(
        folder, f"SELECT avg(resale_price) FROM resales WHERE {last_year_filter}"
    )[0][0].as_py()
    scored_df = result(name)
    assert scored_df.prediction.corr(scored_df.floor_area_sqm) >= 0.4
    assert 0.7 <= scored_df.prediction.mean() / recent_price <= 1.6


def test_exported_model_matches_original(result):
    scored_df = result("export_price_model")
    assert list(scored_df.exported_prediction) == pytest.approx(
        list(scored_df.prediction), rel=1e-9
    )


def test_forecaster_meets_holdout_and_backtest_thresholds(result):
    test_df = result("train_town_forecaster").query("split == 'test'")
    time_holdout_df = result("forecaster_time_holdout")
    assert r_squared(test_df.actual, test_df.predicted) >= 0.8
    assert (
        median_relative_error(time_holdout_df.actual, time_holdout_df.predicted) <= 0.15
    )
    backtest_df = result("backtest_town_forecaster")
    assert median_relative_error(
        backtest_df.actual, backtest_df.forecast
    ) <= 2 * median_relative_error(backtest_df.actual, backtest_df.last_price)


@pytest.mark.parametrize("name", ["forecast_town_prices", "run_extracts_to_forecast"])
def test_forecasts_vary_by_month_and_stay_near_recent_prices(result, folder, name):
    recent_prices_sql = """SELECT town, list_avg(max_by(p, m, 3)) AS recent_price
        FROM (SELECT town, date_trunc('month', month) AS m, avg(resale_price) AS p FROM resales GROUP BY ALL)
        GROUP BY town"""
    forecast_df = result(name).merge(run_sql(folder, recent_prices_sql).to_pandas())
    assert (forecast_df.groupby("town").resale_price.nunique() > 1).mean() >= 0.95
    assert (forecast_df.resale_price / forecast_df.recent_price).between(
        0.5, 2
    ).mean() >= 0.8
    assert forecast_df.resale_price.corr(forecast_df.recent_price) >= 0.3


def test_request_predictions_are_close_to_reported_prices(result):
    log_df = result("score_request_stream").query("resale_price > 0")
    assert (
        median_relative_error(log_df.resale_price, log_df.predicted_resale_price)
        <= 0.25
    )
    assert log_df.resale_price.corr(log_df.predicted_resale_price) > 0


def test_forecaster_feature_importance_ranks_year_above_month(result):
    importances = (
        result("forecaster_feature_importance")
        .sort_values("importance_rank")
        .set_index("feature")
        .importance
    )
    assert set(importances.index) == set(schemas.FORECAST_FEATURES)
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert importances["month_num"] < 0.05 < importances["year"]
