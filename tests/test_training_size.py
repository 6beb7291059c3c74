"""Tests that training queries encode rows compactly and limit the number of rows per task."""

import pickle
import threading
from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressionModel

from flatcast.models import boosting, tuning
from flatcast.models.price import PRICE_TREES
from flatcast.queries import inputs
from flatcast.queries.catalog import get_named_queries

TRAINING_QUERIES = [
    "price_candidate_flats",
    "candidate_price_outlook",
    "check_price_model",
    "price_error_by_segment",
    "price_feature_importance",
    "price_new_sales",
    "generate_and_price_scenarios",
    "run_extracts_to_scenario_prices",
    "tune_price_model",
    "forecast_street_prices",
]


class StopBeforeTraining(Exception):
    """Raised to abort a fit once its training data is prepared."""


@pytest.fixture
def prepared(monkeypatch):
    """Capture the RDD of training blocks for each fit and abort before boosting starts."""
    captured_rdds = []

    def capture_and_abort(blocks_rdd, *_, **__):
        captured_rdds.append(blocks_rdd)
        raise StopBeforeTraining

    monkeypatch.setattr(boosting, "boost", capture_and_abort)
    return captured_rdds


def test_partition_count_scales_with_input_while_partition_size_is_bounded(
    spark, prepared, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(boosting, "_MAX_BINNED_ROWS_PER_TASK", 100)
    for n_tasks in (
        spark.sparkContext.defaultParallelism,
        2 * spark.sparkContext.defaultParallelism,
    ):
        df = spark.range(100 * n_tasks, numPartitions=2 * n_tasks)
        training_set = boosting.TrainingSet(
            df.selectExpr("id", "id AS resale_price", "1 AS n_copies"), ["id"]
        )
        with pytest.raises(StopBeforeTraining):
            training_set.fit(replace(PRICE_TREES, bins=4))
        assert [
            sum(len(block.prices) for block in partition)
            for partition in prepared[-1].glom().collect()
        ] == [100] * n_tasks


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_all_fits_in_query_share_one_compact_rdd(spark, market_dir, prepared, name):
    with pytest.raises(StopBeforeTraining):
        get_named_queries()[name](spark, market_dir)
    assert len({rdd.id() for rdd in prepared}) == 1
    blocks = prepared[0].collect()
    assert len(pickle.dumps(blocks)) < 22 * sum(len(block.prices) for block in blocks)


def test_tuning_errors_match_mllib_without_a_pass_per_depth(
    spark, market_dir, monkeypatch
):
    features_df = inputs.load_sale_features(spark, market_dir)
    evaluate_each_iteration = GBTRegressionModel.evaluateEachIteration
    monkeypatch.delattr(GBTRegressionModel, "evaluateEachIteration")
    best_model, scores_df = tuning.tune(
        features_df, depths=(3, 1), tree_counts=(3, 1, 2)
    )
    validation_df = best_model.codes.vectorize(
        tuning.split_train_validation(features_df, best_model.split).filter(
            "split = 'test'"
        )
    )
    expected_mse = evaluate_each_iteration(
        best_model.trees, validation_df.selectExpr("*", "1 AS n_copies"), "squared"
    )
    actual_mse = [
        score.rmse**2 for score in sorted(scores_df.filter("max_depth = 3").collect())
    ]
    assert actual_mse == pytest.approx(expected_mse, rel=1e-12)


def test_fits_run_sequentially_when_each_uses_all_cores(spark, market_dir, monkeypatch):
    threads = []

    def record_thread_and_abort(*_):
        threads.append(threading.current_thread())
        raise StopBeforeTraining

    monkeypatch.setattr(boosting, "_MAX_BINNED_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting.TrainingSet, "fit", record_thread_and_abort)
    with pytest.raises(StopBeforeTraining):
        tuning.tune(inputs.load_sale_features(spark, market_dir))
    assert threads == [threading.current_thread()]
