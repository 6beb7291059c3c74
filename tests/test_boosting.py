"""Tests that training on compact blocks matches MLlib's trees, however the work is split into tasks and passes."""

import pickle
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, lit, udf

from flatcast.models import boosting, growing, histograms
from flatcast.models.boosting import TARGET, VECTOR, WEIGHT, TrainingSet, TreeSettings
from flatcast.models.tree_tables import make_table_scorer

FEATURES = ["town_index", "area", "age", "constant"]
N_TOWNS = 12
SETTINGS = TreeSettings(trees=3, depth=4, bins=16)


def make_sales(spark, n_rows, start_id=0):
    """Generate synthetic sales whose price is a function of town, area and age, plus noise."""
    flats_df = spark.range(start_id, start_id + n_rows).selectExpr(
        f"double(pmod(hash(id, 1), {N_TOWNS - 1})) AS town_index",
        "pmod(hash(id, 2), 900) / 7 AS area",
        "pmod(hash(id, 3), 40) AS age",
        "1 AS constant",
        "pmod(hash(id, 4), 1000) / 3 AS noise",
    )
    return flats_df.withColumn(
        TARGET, expr("(town_index * 7 % 5 + 9) * area - 11 * age + noise")
    )


def training_set(weighted_df):
    return TrainingSet(weighted_df, FEATURES, {"town_index": N_TOWNS})


def predictions(model, df):
    return (
        model.transform(df.select(boosting.feature_vector(FEATURES)))
        .select("prediction")
        .toPandas()
        .prediction
    )


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``node_histograms`` to record the blocks, bins, tree and nodes of each training pass."""
    spy = Mock(wraps=growing.node_histograms)
    monkeypatch.setattr(growing, "node_histograms", spy)
    return spy


@pytest.mark.parametrize("n_rows, depth", [(300, 10), (15_000, 5)])
def test_trained_trees_match_mllib(spark, n_rows, depth):
    weighted_df = boosting.aggregate_duplicates(make_sales(spark, n_rows), FEATURES)
    mllib_input_df = weighted_df.coalesce(1).withMetadata(
        "town_index", {"ml_attr": {"type": "nominal", "num_vals": N_TOWNS}}
    )
    mllib_gbt = GBTRegressor(
        labelCol=TARGET,
        weightCol=WEIGHT,
        maxIter=3,
        maxDepth=depth,
        maxBins=16,
        seed=SETTINGS.seed,
    )
    mllib_model = mllib_gbt.fit(
        VectorAssembler(inputCols=FEATURES, outputCol=VECTOR).transform(mllib_input_df)
    )
    model = training_set(weighted_df).fit(replace(SETTINGS, depth=depth))
    test_df = make_sales(spark, 2000, n_rows).withColumn(
        "town_index", col("town_index") + 1
    )
    np.testing.assert_allclose(
        predictions(model, test_df), predictions(mllib_model, test_df), rtol=1e-12
    )
    np.testing.assert_allclose(
        model.featureImportances.toArray(),
        mllib_model.featureImportances.toArray(),
        atol=1e-12,
    )


def test_blocks_use_one_byte_per_feature_plus_small_row_overhead(spark, passes):
    weighted_df = boosting.aggregate_duplicates(make_sales(spark, 5000), FEATURES)
    training_set(weighted_df).fit(replace(SETTINGS, trees=2, depth=1))
    blocks = passes.call_args.args[0].collect()
    assert sum(int(block.weights.sum()) for block in blocks) == 5000
    assert len(pickle.dumps(blocks)) < (len(FEATURES) + 18) * weighted_df.count()


def test_threshold_search_builds_feature_vectors_in_one_pass(spark, monkeypatch):
    vector_count = spark.sparkContext.accumulator(0)
    original_feature_vector = boosting.feature_vector
    counting_udf = udf(lambda value: vector_count.add(1) or value, "double")
    monkeypatch.setattr(
        boosting,
        "feature_vector",
        lambda names: original_feature_vector([counting_udf(names[0]), *names[1:]]),
    )
    weighted_df = boosting.aggregate_duplicates(make_sales(spark, 5000), FEATURES)
    training_set(weighted_df).fit(replace(SETTINGS, trees=1, depth=1))
    assert (
        weighted_df.count()
        <= vector_count.value
        <= weighted_df.count() + 2 * SETTINGS.bins
    )


@pytest.mark.parametrize("column", ["area", TARGET])
def test_fit_raises_on_nan_in_last_row(spark, column):
    sales_df = make_sales(spark, 500).union(
        make_sales(spark, 1).withColumn(column, lit(np.nan))
    )
    with pytest.raises(Exception, match="NaN"):
        training_set(sales_df.withColumn(WEIGHT, lit(1))).fit(SETTINGS)


def test_large_table_code_paths_produce_same_trees(spark, monkeypatch, as_on_a_cluster):
    sales_df = make_sales(spark, 6000)
    weighted_df = boosting.aggregate_duplicates(sales_df, FEATURES)
    expected = predictions(training_set(weighted_df).fit(SETTINGS), sales_df)
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(boosting, "_MIN_ROWS_TO_SUBTRACT", 1)
    monkeypatch.setattr(growing, "_BYTES_PER_PASS", 5000)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(histograms, "_GATHERED_BYTES", 1)
    np.testing.assert_allclose(
        predictions(training_set(weighted_df).fit(SETTINGS), sales_df),
        expected,
        rtol=1e-9,
    )


def test_table_scorer_matches_mllib_including_thresholds_and_nulls(spark):
    model = training_set(
        boosting.aggregate_duplicates(make_sales(spark, 500), FEATURES)
    ).fit(replace(SETTINGS, trees=2, depth=8))
    flats_df = make_sales(spark, 3000).withColumns(
        {"age": col("age") + 0.5, "area": expr("if(age = 7, NULL, area)")}
    )
    scored_df = flats_df.select(
        make_table_scorer(spark, model)(FEATURES).alias("prediction")
    ).toPandas()
    np.testing.assert_allclose(
        scored_df.prediction, predictions(model, flats_df), rtol=1e-12
    )


@pytest.mark.parametrize("n_rows", [0, 7, 500])
def test_histograms_are_exact_and_use_two_scatter_adds_per_feature(monkeypatch, n_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 3, (n_rows, 2), np.uint8)
    weights = rng.integers(1, 9, n_rows)
    block = histograms.Block(bins, rng.random(n_rows), weights)
    children = np.array([[1, 2, 2], [1, 1, 1], [3, 4, 3], [3, 3, 3], [4, 4, 4]])
    routing_table = histograms.RoutingTable.of(2, [0, 0, 1, 0, 0], children)
    leaves = [4, 1, 3]
    expected = np.zeros((3, len(leaves), 6))
    for (first_bin, second_bin), price, weight in zip(bins, block.prices, weights):
        leaf_index = leaves.index(children[children[0, first_bin], second_bin])
        for bin_index in (first_bin, 3 + second_bin):
            expected[:, leaf_index, bin_index] += (
                weight,
                weight * price,
                weight * price * price,
            )

    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    sums = histograms._compute_histograms(
        [block], histograms.Binning([3, 3], [None, None]), routing_table, leaves
    )
    assert sums.tolist() == expected.tolist()
    assert np.add.at.call_count == 2 * bins.shape[1]
