"""Tests for the forecaster: holdout accuracy, recursive forecasts against a reference loop, and downstream queries."""

import shutil
from functools import partial

import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, isnull, when

from flatcast import schemas
from flatcast.models import forecasting
from flatcast.models.forecaster import Forecaster
from flatcast.operators.requests import decode_published_requests
from flatcast.plans import forecasts as jobs
from flatcast.plans.chains import run_sales_to_prediction_log
from flatcast.plans.panel_store import store_town_panel
from flatcast.queries import forecasts, inputs, monitoring, panel, sql_parts, streams
from flatcast.queries.ingestion import INGEST_EXTRACTS_SQL
from flatcast.sources import files
from flatcast.sources.tables import table_path
from flatcast.streaming.publishing import publish_scoring_requests
from tests.support import (
    append_part_file,
    assert_same_rows,
    median_relative_error,
    list_part_files,
    r_squared,
    run_sql,
    sale,
)

pytestmark = pytest.mark.usefixtures("few_trees")

CUTOFF_SQL = "(SELECT date_trunc('month', max(month)) - INTERVAL 24 MONTH FROM resales)"


@pytest.fixture
def workspace(monkeypatch, tmp_path):
    monkeypatch.setattr(forecasts, "new_workspace", lambda _: str(tmp_path))
    return tmp_path


def forecast_months_sql(sales_relation, series_keys="town"):
    """Build SQL for the next 24 months of each series with at least three observed months.

    Each row includes the mean of the series' last three monthly prices.
    """
    return f"""
        WITH months AS (
            SELECT {series_keys}, date_trunc('month', month) AS m, avg(resale_price) AS p FROM {sales_relation} GROUP BY ALL),
        newest AS (
            SELECT {series_keys}, max(m) AS m, list_avg(max_by(p, m, 3)) AS recent_price FROM months
            GROUP BY ALL HAVING count(*) >= 3)
        SELECT {series_keys}, (m + to_months(step::INT))::DATE AS year_month, recent_price
        FROM newest, range(1, 25) t(step)"""


def assert_plausible(forecast_df, expected):
    """Assert that the forecast covers exactly the expected months and stays near each series' recent prices."""
    keys = [name for name in expected.column_names if name != "recent_price"]
    assert_same_rows(forecast_df.select(keys), expected.select(keys))
    joined_pdf = forecast_df.toPandas()[[*keys, "resale_price"]].merge(
        expected.to_pandas(), on=keys
    )
    assert joined_pdf.resale_price.notna().all()
    assert (joined_pdf.resale_price / joined_pdf.recent_price).between(
        0.5, 2
    ).mean() >= 0.8
    assert joined_pdf.resale_price.corr(joined_pdf.recent_price) >= 0.4


def test_training_saves_model_town_codes_and_reports(spark, market_dir, workspace):
    paths = (
        table_path(market_dir, "resales"),
        str(workspace / "forecaster"),
        str(workspace / "report"),
    )
    scored_df = jobs.train_town_forecaster(spark, *paths, trees=2)
    test_pdf = (
        scored_df.where("split = 'test'").orderBy("town", "year_month").toPandas()
    )
    (metrics_pdf,) = map(pd.read_csv, list_part_files(workspace / "report" / "metrics"))
    (predictions_pdf,) = map(
        pd.read_csv, list_part_files(workspace / "report" / "predictions")
    )
    assert list(metrics_pdf.columns) == ["RMSE", "MAE", "R2_Score", "MAPE (%)"]
    assert list(metrics_pdf.R2_Score) == pytest.approx(
        [r_squared(test_pdf.actual, test_pdf.predicted)]
    )
    assert list(predictions_pdf.columns) == ["Actual", "Predicted"]
    assert list(predictions_pdf.Predicted) == pytest.approx(list(test_pdf.predicted))
    saved_model = Forecaster.load(spark, str(workspace / "forecaster"))
    assert (
        saved_model.trees.getNumTrees,
        saved_model.trees.getMaxDepth(),
        saved_model.trees.getStepSize(),
    ) == (2, 6, 0.1)
    assert_same_rows(saved_model.town_codes, run_sql(market_dir, panel.TOWN_CODES_SQL))


def test_recursive_forecast_matches_reference_loop(
    spark, market_dir, shared_forecaster, workspace, caplog
):
    forecast_df = forecasts.forecast_town_prices(spark, market_dir)
    assert_plausible(forecast_df, run_sql(market_dir, forecast_months_sql("resales")))
    assert "too short a history" in caplog.text

    model = Forecaster.load(spark, shared_forecaster).trees
    expected_rows = []
    snapshot = run_sql(
        market_dir,
        f"WITH {sql_parts.SNAPSHOT_CTE} FROM snapshot JOIN codes USING (town)",
    )
    snapshot_pdf = snapshot.to_pandas().dropna()
    for row in snapshot_pdf.itertuples():
        lags = [row.lag_1, row.lag_2, row.lag_3]
        for step in range(1, 25):
            month = (row.last_month + pd.DateOffset(months=step)).date()
            flat_features = [
                row.floor_area_sqm,
                row.flat_age + step / 12,
                row.storey_median,
                row.psm,
            ]
            price = model.predict(
                Vectors.dense(
                    *lags, *flat_features, month.month, month.year, row.town_index
                )
            )
            lags = [price, *lags[:2]]
            expected_rows.append((month, row.town, price))
    assert_same_rows(
        forecast_df.where(col("town").isin(*snapshot_pdf.town)), expected_rows
    )

    (output_pdf,) = map(pd.read_csv, (workspace / "forecast").glob("part-*"))
    keys = list(zip(output_pdf.town, output_pdf.year_month))
    assert keys == sorted(keys) and len(keys) == forecast_df.count()


def test_forecasts_town_with_missing_flat_features(spark, odd_dir, as_on_a_cluster):
    series_df = forecasts.history_with_forecast(spark, odd_dir)
    observed_df = series_df.where("kind = 'observed' AND forecast_price IS NULL").drop(
        "kind", "forecast_price"
    )
    forecast_df = series_df.where(
        "kind = 'forecast' AND observed_price IS NULL AND abs(forecast_price) < 1e9"
    )
    expected_history = run_sql(odd_dir, panel.MONTHLY_TOWN_PANEL_SQL).select(
        ["town", "year_month", "resale_price"]
    )
    expected_months = run_sql(odd_dir, forecast_months_sql("resales")).select(
        ["town", "year_month"]
    )
    assert_same_rows(observed_df, expected_history)
    assert_same_rows(forecast_df.select("town", "year_month"), expected_months)
    assert series_df.count() == expected_history.num_rows + expected_months.num_rows


def test_forecast_raises_when_model_is_missing(spark, market_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="forecaster"):
        jobs.forecast_town_prices(
            spark,
            table_path(market_dir, "resales"),
            str(tmp_path),
            str(tmp_path / "forecast"),
        )


def test_refresh_includes_new_sales_and_towns(spark, market_dir):
    refreshed_df = forecasts.refresh_forecast_with_new_sales(spark, market_dir)
    expected = run_sql(
        market_dir,
        forecast_months_sql(f"(WITH {sql_parts.ALL_SALES_CTE} FROM all_sales)"),
    )
    assert_plausible(refreshed_df, expected)
    assert_same_rows(refreshed_df.select(expected.column_names), expected)


def test_forecasts_every_street_with_three_months_of_history(spark, sample_dir):
    forecast_df = forecasts.forecast_street_prices(spark, sample_dir)
    expected = run_sql(
        sample_dir,
        forecast_months_sql(
            "(FROM resales WHERE street_name IS NOT NULL)", "town, street_name"
        ),
    )
    assert_plausible(forecast_df, expected)
    assert_same_rows(forecast_df.select(expected.column_names), expected)


def test_forecasts_streets_with_outliers_without_degrading_others(spark, market_dir):
    forecast_df = forecasts.forecast_street_prices(spark, market_dir).where(
        "abs(resale_price) < 1e9"
    )
    expected_all, expected_inliers = (
        run_sql(
            market_dir,
            forecast_months_sql(
                f"(FROM resales WHERE street_name LIKE '{pattern}')",
                "town, street_name",
            ),
        )
        for pattern in ("%", "ST _")
    )
    assert_same_rows(forecast_df.select(expected_all.column_names), expected_all)
    assert_plausible(forecast_df.where("street_name LIKE 'ST _'"), expected_inliers)


def test_forecast_pipeline_covers_towns_in_cleaned_extracts(spark, market_dir):
    forecast_df = forecasts.run_extracts_to_forecast(spark, market_dir)
    assert_plausible(
        forecast_df,
        run_sql(market_dir, forecast_months_sql(f"({INGEST_EXTRACTS_SQL})")),
    )


def test_reports_all_towns_with_insufficient_history(spark, forecaster_path, tmp_path):
    sales_path = append_part_file(
        tmp_path / "sales", [sale(n, town=f"SHORT {n:02}") for n in range(25)]
    )
    model_path = str(shutil.copytree(forecaster_path, tmp_path / "model"))
    jobs.forecast_town_prices(
        spark, sales_path, model_path, str(tmp_path / "forecast"), horizon=1
    )
    (report_pdf,) = map(
        pd.read_csv, list_part_files(tmp_path / "forecast" / jobs.SKIPPED_TOWNS_DIR)
    )
    assert list(report_pdf.town) == [f"SHORT {n:02}" for n in range(25)]


def test_town_codes_are_stable_across_refresh_publish_and_retrain(spark, tmp_path):
    def make_monthly_sales(town, first_id):
        return [
            sale(first_id + n, f"2024-0{n}", town, resale_price=n) for n in range(1, 7)
        ]

    codes_path, model_path, report_path, panel_path, topic_path = (
        str(tmp_path / name) for name in ("codes", "m", "r", "panel", "topic")
    )
    sales_path = append_part_file(tmp_path / "sales", make_monthly_sales("M", 0))
    store_town_panel(spark, sales_path, panel_path)
    jobs.train_town_forecaster(
        spark, sales_path, model_path, report_path, 1, 1, codes_path
    )
    for town, first_id in (("Z", 10), ("A", 20)):
        feed_path = append_part_file(
            tmp_path / town, make_monthly_sales(town, first_id)
        )
        jobs.refresh_forecast(
            spark,
            feed_path,
            panel_path,
            model_path,
            str(tmp_path / "forecast"),
            horizon=1,
        )
    append_part_file(
        sales_path, make_monthly_sales("A", 20) + make_monthly_sales("B", 30)
    )
    jobs.train_town_forecaster(
        spark, sales_path, model_path, report_path, 1, 1, codes_path
    )
    publish_scoring_requests(spark, sales_path, topic_path, model_path=model_path)

    assert_same_rows(
        spark.read.parquet(codes_path), [("M", 0), ("Z", 1), ("A", 2), ("B", 3)]
    )
    published_df = decode_published_requests(spark.read.parquet(topic_path)).select(
        "town", "town_index"
    )
    assert_same_rows(published_df, [("M", 0), ("A", 2), ("B", 3)])


def test_serving_pipeline_logs_each_sale_once_after_resume_and_rerun(spark, tmp_path):
    sales_path = append_part_file(
        tmp_path / "sales",
        [sale(n, f"2024-0{min(n, 6)}", resale_price=n) for n in range(1, 9)],
    )
    run_pipeline = partial(
        run_sales_to_prediction_log,
        spark,
        sales_path,
        str(tmp_path),
        inputs.AS_OF,
        1,
        1,
    )
    assert run_pipeline().count() == 3
    progress_path = str(tmp_path / "finished_steps.txt")
    files.write_text(
        spark, progress_path, files.read_text(spark, progress_path).splitlines()[0]
    )
    assert run_pipeline(resume=True).count() == run_pipeline().count() == 3


def test_time_holdout_does_not_leak_future_prices(spark, market_dir):
    scored_df = forecasts.forecaster_time_holdout(spark, market_dir)
    holdout_sql = f"""WITH {sql_parts.TRAINING_ROWS_CTE}
        SELECT town, year_month, resale_price, lag_1 FROM training WHERE year_month > {CUTOFF_SQL}"""
    assert_same_rows(scored_df.drop("predicted"), run_sql(market_dir, holdout_sql))
    scored_pdf = scored_df.toPandas()
    assert median_relative_error(scored_pdf.actual, scored_pdf.predicted) < 0.15

    # The latest month's price is never a lag feature, so changing it can only affect predictions through training.
    perturbed_price = when(
        col("year_month") == scored_pdf.year_month.max(), 1e9
    ).otherwise(col("resale_price"))
    perturbed_df = inputs.load_town_panel(spark, market_dir).withColumn(
        "resale_price", perturbed_price
    )
    rescored_df = forecasting.evaluate_time_holdout(
        perturbed_df, inputs.COMPACT_FORECAST_TREES
    )
    assert_same_rows(
        *(
            df.select("town", "year_month", "predicted")
            for df in (rescored_df, scored_df)
        )
    )


def test_backtest_starts_at_cutoff_and_is_comparable_to_naive_baseline(
    spark, market_dir
):
    backtest = forecasts.backtest_town_forecaster(spark, market_dir).toArrow()
    expected_sql = f"""WITH {sql_parts.PANEL_CTE} SELECT town, year_month, resale_price
        FROM ({forecast_months_sql(f"(FROM resales WHERE date_trunc('month', month) <= {CUTOFF_SQL})")})
        LEFT JOIN panel USING (town, year_month)"""
    assert_same_rows(
        backtest.select(["town", "year_month", "actual"]),
        run_sql(market_dir, expected_sql),
    )
    pdf = backtest.to_pandas()
    assert median_relative_error(pdf.actual, pdf.forecast) <= 2 * median_relative_error(
        pdf.actual, pdf.last_price
    )


def test_rescoring_keeps_all_rows_and_leaves_incomplete_rows_unscored(
    spark, odd_dir, shared_forecaster
):
    rescored_df = monitoring.rescore_prediction_log(spark, odd_dir)
    expected_sql = (
        f"SELECT *, {' + '.join(schemas.FORECAST_FEATURES)} IS NULL FROM prediction_log"
    )
    assert_same_rows(
        rescored_df.withColumn("new_prediction", isnull("new_prediction")),
        run_sql(odd_dir, expected_sql),
    )


def test_rescored_predictions_are_close_to_reported_prices(
    spark, market_dir, shared_forecaster
):
    rescored_pdf = monitoring.rescore_prediction_log(spark, market_dir).toPandas()
    assert (
        median_relative_error(rescored_pdf.resale_price, rescored_pdf.new_prediction)
        < 0.25
    )
    assert rescored_pdf.new_prediction.equals(rescored_pdf.new_prediction.round(2))


def test_published_sales_are_scored_and_logged(
    spark, market_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(streams, "new_workspace", lambda _: str(tmp_path))
    log_df = streams.run_sales_to_prediction_log(spark, market_dir)
    feature_casts = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in schemas.FORECAST_FEATURES
    )
    requests_sql = f"""SELECT "timestamp", town, {feature_casts}, NULL::DOUBLE AS resale_price
        FROM ({streams.PUBLISH_SCORING_REQUESTS_SQL})
        WHERE floor_area_sqm + flat_age + storey_median + psm IS NOT NULL"""
    forecaster = Forecaster.load(spark, str(tmp_path / "models" / "forecaster"))
    assert_same_rows(
        log_df,
        forecaster.quote(spark.createDataFrame(run_sql(market_dir, requests_sql))),
    )
    log_pdf = log_df.toPandas()
    assert (
        median_relative_error(
            log_pdf.psm * log_pdf.floor_area_sqm, log_pdf.predicted_resale_price
        )
        < 0.3
    )
