"""Tests for the price model: test-set accuracy, persistence, edge-case inputs and downstream queries."""

import json
import logging
import shutil
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from flatcast import schemas
from flatcast.models import boosting, price, tuning
from flatcast.models.price import (
    PRICE_FEATURES,
    PRICE_TREES,
    CategoryEncoder,
    PriceModel,
    is_usable,
)
from flatcast.operators.features import with_features
from flatcast.plans import pricing as jobs
from flatcast.queries import inputs, pricing, sql_parts
from flatcast.queries.ingestion import INGEST_EXTRACTS_SQL
from flatcast.queries.profiles import FILL_CANDIDATE_DEFAULTS_SQL
from flatcast.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    create_df,
    median_relative_error,
    list_part_files,
    r_squared,
    run_sql,
    sale,
)

pytestmark = pytest.mark.usefixtures("few_trees")

IS_USABLE = (
    "floor_area_sqm > -1 AND flat_age + storey_median + month_num + year IS NOT NULL"
)
SMALL_TREES = replace(PRICE_TREES, trees=2, depth=3)


@pytest.fixture(scope="module")
def usable(market_dir):
    return run_sql(
        market_dir, f"WITH {sql_parts.FEATURES_CTE} FROM features WHERE {IS_USABLE}"
    ).to_pandas()


@pytest.fixture(scope="module")
def recent_price(market_dir):
    last_year_filter = "month >= (SELECT date_trunc('month', max(month)) - INTERVAL 11 MONTH FROM resales)"
    return run_sql(
        market_dir, f"SELECT avg(resale_price) FROM resales WHERE {last_year_filter}"
    )[0][0].as_py()


@pytest.fixture
def shared_model(monkeypatch, price_model_path):
    """Patch queries to load the shared test model instead of retraining it."""
    monkeypatch.setattr(inputs, "saved_price_model", lambda *_: price_model_path)


def test_encoder_indexes_by_frequency_with_shared_index_for_null_and_unseen(spark):
    encoder = CategoryEncoder.learn(
        create_df(spark, [sale(town=town) for town in "bacc"])
    )
    flats_df = with_features(
        create_df(spark, [sale(town=town) for town in ["c", "a", "b", "z", None]])
    )
    assert dict(encoder.encode(flats_df).select("town", "town_index").collect()) == {
        "c": 0,
        "a": 1,
        "b": 2,
        "z": 3,
        None: 3,
    }
    vector = encoder.vectorize(flats_df.where("town = 'b'")).first().features
    assert list(vector) == pytest.approx([2, 0, 0, 90, 4.5108595, 35, 11, 1, 2024])


def test_training_saves_model_with_given_hyperparameters_and_reports_metrics(
    spark, market_dir, caplog, tmp_path
):
    caplog.set_level(logging.INFO, "flatcast")
    scored_df = jobs.train_price_model(
        spark, table_path(market_dir, "resales"), str(tmp_path), trees=2, depth=3
    )
    n_test = scored_df.where("split = 'test'").count()
    assert f"{n_test} test rows" in caplog.text and "R-squared 0." in caplog.text
    assert (caplog.text.count("Sold for"), caplog.text.count("Importance of")) == (
        10,
        9,
    )
    assert (
        json.loads((tmp_path / "training_report.json").read_text())["rows"]["test"]
        == n_test
    )
    gbt_model = PriceModel.load(spark, str(tmp_path)).trees
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
        gbt_model.getMaxBins(),
    ) == (2, 3, 0.1, 64)


def test_saved_model_is_independent_of_test_rows_and_row_order(
    spark, market_dir, price_model_path
):
    saved_model = PriceModel.load(spark, price_model_path)
    features_df = inputs.load_sale_features(spark, market_dir)
    is_test = col("split") == "test"
    overrides = {"resale_price": 1.0, "town": "ELSEWHERE"}
    modified_df = saved_model.split.apply(features_df).withColumns(
        {
            name: when(is_test, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    refitted_model = PriceModel.fit(
        modified_df.repartition(3), inputs.COMPACT_PRICE_TREES
    )
    assert_same_rows(
        *(
            model.predict(features_df).select("row_id", "prediction")
            for model in (refitted_model, saved_model)
        )
    )


def test_evaluation_reports_match_test_split(
    spark, market_dir, usable, shared_model, monkeypatch, tmp_path
):
    monkeypatch.setattr(pricing, "new_workspace", lambda _: str(tmp_path))
    evaluation_pdf = pricing.check_price_model(spark, market_dir).toPandas()
    test_pdf = (
        pricing.random_sale_split(spark, market_dir).where("split = 'test'").toPandas()
    )
    assert set(evaluation_pdf.row_id) == set(test_pdf.row_id) & set(usable.row_id)
    rmse = (
        (evaluation_pdf.prediction - evaluation_pdf.resale_price) ** 2
    ).mean() ** 0.5
    expected_metrics = pytest.approx(
        {
            "rmse": rmse,
            "r2": r_squared(evaluation_pdf.resale_price, evaluation_pdf.prediction),
        }
    )
    (metrics_file,) = list_part_files(tmp_path / "report" / "metrics")
    assert pd.read_csv(metrics_file).to_dict("records") == [expected_metrics]
    assert (
        evaluation_pdf[["rmse", "r2"]].drop_duplicates().to_dict("records")
        == [expected_metrics]
        and evaluation_pdf.r2[0] > 0.75
    )
    assert sum(
        len(pd.read_csv(part))
        for part in list_part_files(tmp_path / "report" / "predictions")
    ) == len(evaluation_pdf)


def test_evaluation_raises_when_price_model_is_missing(
    spark, market_dir, forecaster_path, tmp_path
):
    for path in (str(tmp_path / "absent"), forecaster_path):
        with pytest.raises(FileNotFoundError, match="price model"):
            jobs.check_price_model(
                spark, table_path(market_dir, "resales"), path, str(tmp_path / "report")
            )


def test_edge_case_flats_are_scored_unless_numeric_feature_is_missing(
    spark, odd_dir, as_on_a_cluster
):
    scored_df = pricing.price_candidate_flats(spark, odd_dir)
    flagged_df = scored_df.withColumn(
        "prediction", coalesce(F.abs("prediction") < 1e9, lit(False))
    )
    assert_same_rows(
        flagged_df,
        run_sql(
            odd_dir, f"SELECT *, coalesce({IS_USABLE}, false) FROM candidate_flats"
        ),
    )


def test_large_model_batch_scoring_matches_mllib_on_edge_cases(
    spark, odd_dir, price_model_path, monkeypatch
):
    model = PriceModel.load(spark, price_model_path)
    known_towns_df = model.codes.of("town").select("town")
    edge_cases_df = read_table(spark, odd_dir, "candidate_flats")
    flats_df = edge_cases_df.unionByName(
        edge_cases_df.drop("town").crossJoin(known_towns_df)
    )
    expected_df = model.predict(flats_df)
    monkeypatch.setattr(price, "_MIN_NODES_FOR_TABLES", 0)
    monkeypatch.setattr(model.trees, "transform", None)
    assert_same_rows(model.predict(flats_df), expected_df)


def test_high_cardinality_town_is_treated_as_categorical(spark):
    sales = [
        sale(n, town=f"T{n % 1100}", resale_price=n % 1100 * 7919 % 1100)
        for n in range(11_000)
    ]
    features_df = with_features(create_df(spark, sales))
    model = PriceModel.fit(features_df, SMALL_TREES)
    test_pdf = model.predict(
        model.split_sales(features_df).where("split = 'test'")
    ).toPandas()
    assert (
        model.trees.getMaxBins() == 1101
        and r_squared(test_pdf.resale_price, test_pdf.prediction) >= 0.85
    )


def test_exported_pipeline_is_portable_and_matches_original_model(
    spark, odd_dir, price_model_path, tmp_path
):
    jobs.export_price_model(spark, price_model_path, str(tmp_path / "export"))
    exported_model = PipelineModel.load(
        str(shutil.copytree(tmp_path / "export", tmp_path / "copy"))
    )
    assert all(
        type(stage).__module__.startswith("pyspark.") for stage in exported_model.stages
    )
    flats_df = read_table(spark, odd_dir, "candidate_flats").where(is_usable())
    scored_df = exported_model.transform(
        flats_df.withColumn("floor_area_log", log1p("floor_area_sqm"))
    )
    original_model = PriceModel.load(spark, price_model_path)
    assert_same_rows(
        scored_df.select(*flats_df.columns, "prediction"),
        original_model.predict(flats_df),
    )


def test_model_trained_on_all_null_flat_model_can_be_exported(spark, tmp_path):
    features_df = with_features(
        create_df(spark, [sale(n, flat_model=None, resale_price=7) for n in range(9)])
    )
    PriceModel.fit(features_df, SMALL_TREES).as_pipeline().save(
        str(tmp_path / "export")
    )
    flats_df = features_df.withColumns(
        {"flat_model": lit("New"), "floor_area_log": lit(1.0)}
    )
    assert (
        PipelineModel.load(str(tmp_path / "export"))
        .transform(flats_df)
        .first()
        .prediction
        == 7
    )


def test_aggregated_duplicates_are_weighted_by_count(spark):
    sales_df = create_df(
        spark,
        [sale(resale_price=100)] * 9 + [sale(resale_price=200, floor_area_sqm=50.0)],
    )
    training_set = boosting.TrainingSet(
        boosting.aggregate_duplicates(sales_df, ["floor_area_sqm"]), ["floor_area_sqm"]
    )
    single_leaf_model = training_set.fit(replace(PRICE_TREES, trees=1, depth=0))
    assert (
        single_leaf_model.transform(
            sales_df.select(boosting.feature_vector(["floor_area_sqm"]))
        )
        .first()
        .prediction
        == 110
    )


def test_training_raises_without_complete_rows(spark):
    with pytest.raises(ValueError, match="no complete rows"):
        PriceModel.fit(
            with_features(create_df(spark, [sale(floor_area_sqm=None)])), SMALL_TREES
        )


def test_tuning_saves_best_scoring_model(spark, market_dir, tmp_path):
    scores_df = jobs.tune_price_model(
        spark, table_path(market_dir, "resales"), str(tmp_path), (2, 4), (1, 3)
    )
    (best_row,) = scores_df.where("is_best").collect()
    saved_model = PriceModel.load(spark, str(tmp_path))
    assert (saved_model.trees.getMaxDepth(), saved_model.trees.getNumTrees) == (
        best_row.max_depth,
        best_row.n_trees,
    )
    split_df = tuning.split_train_validation(
        inputs.load_sale_features(spark, market_dir), saved_model.split
    )
    validation_pdf = saved_model.predict(split_df.where("split = 'test'")).toPandas()
    assert r_squared(
        validation_pdf.resale_price, validation_pdf.prediction
    ) == pytest.approx(best_row.r2)


def test_tuning_breaks_ties_by_smallest_model(spark):
    features_df = with_features(
        create_df(
            spark, [sale(row_id, floor_area_sqm=50.0 + row_id) for row_id in range(40)]
        )
    )
    best_model, scores_df = tuning.tune(features_df, depths=(2, 1), tree_counts=(2, 1))
    assert_same_rows(
        scores_df.where("is_best").select("max_depth", "n_trees", "r2"), [(1, 1, None)]
    )
    assert best_model.trees.getNumTrees == 1


def test_year_and_size_have_high_feature_importance(spark, market_dir):
    ranking_pdf = (
        pricing.price_feature_importance(spark, market_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    importances = ranking_pdf.set_index("feature").importance
    assert set(importances.index) == set(PRICE_FEATURES) and list(
        ranking_pdf.importance_rank
    ) == list(range(1, 10))
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert (
        "year" in importances.index[:3]
        and importances[["flat_type_index", "floor_area_sqm", "floor_area_log"]].sum()
        > 0.05
    )


def test_error_metrics_by_segment(spark, market_dir, usable):
    segments_df = pricing.price_error_by_segment(spark, market_dir)
    expected_pdf = (
        usable.groupby(["town", "area_category"])
        .resale_price.agg(["size", "mean"])
        .reset_index()
    )
    assert_same_rows(
        segments_df.select("town", "area_category", "n_usable", "mean_price"),
        expected_pdf.values.tolist(),
    )
    errors_pdf = segments_df.toPandas()
    evaluated_pdf = errors_pdf[errors_pdf.n_test > 0]
    assert errors_pdf.mae.isna().equals(errors_pdf.n_test == 0)
    assert (evaluated_pdf.rmse >= evaluated_pdf.mae - 1e-6).all() and (
        evaluated_pdf.mae >= evaluated_pdf.bias.abs() - 1e-6
    ).all()
    assert (
        0
        < (evaluated_pdf.mae * evaluated_pdf.n_test).sum() / evaluated_pdf.n_test.sum()
        < 0.25 * usable.resale_price.mean()
    )


def test_new_sale_predictions_are_close_to_actual_prices(
    spark, market_dir, shared_model
):
    scored_pdf = pricing.price_new_sales(spark, market_dir).toPandas()
    new_sales = run_sql(
        market_dir,
        f"WITH {sql_parts.ALL_SALES_CTE} FROM ({sql_parts.with_features_sql('added')}) WHERE {IS_USABLE}",
    )
    assert sorted(scored_pdf.row_id) == sorted(new_sales["row_id"].to_pylist())
    assert scored_pdf.residual.equals(scored_pdf.resale_price - scored_pdf.prediction)
    assert median_relative_error(scored_pdf.resale_price, scored_pdf.prediction) < 0.2


def test_candidate_predictions_are_close_to_recent_prices(
    spark, market_dir, recent_price, shared_model
):
    scored_pdf = pricing.price_candidate_flats(spark, market_dir).toPandas()
    assert scored_pdf.prediction.corr(scored_pdf.floor_area_sqm) > 0.4
    assert 0.7 < scored_pdf.prediction.mean() / recent_price < 1.6


def test_price_outlook_aggregates_imputed_candidates(spark, market_dir):
    outlook = pricing.candidate_price_outlook(spark, market_dir).toArrow()
    expected_sql = f"""SELECT year, town, flat_type, count(*), avg(floor_area_sqm) FROM ({FILL_CANDIDATE_DEFAULTS_SQL})
        WHERE {IS_USABLE} AND town IS NOT NULL AND flat_type IS NOT NULL GROUP BY ALL"""
    assert_same_rows(outlook.select(range(5)), run_sql(market_dir, expected_sql))
    outlook_pdf = outlook.to_pandas()
    assert outlook_pdf.mean_price.between(
        outlook_pdf.min_price, outlook_pdf.max_price
    ).all()
    assert outlook_pdf.mean_price.corr(outlook_pdf.mean_area) > 0.4


def test_scenarios_are_priced_and_exported(
    spark, market_dir, recent_price, shared_model, monkeypatch, tmp_path
):
    monkeypatch.setattr(pricing, "new_workspace", lambda _: str(tmp_path))
    scored_pdf = pricing.generate_and_price_scenarios(spark, market_dir).toPandas()
    assert sorted(zip(scored_pdf.step, scored_pdf.slot)) == [
        (step, slot) for step in range(24) for slot in range(100)
    ]
    assert (
        scored_pdf.prediction.corr(scored_pdf.floor_area_sqm) > 0.4
        and 0.7 < scored_pdf.prediction.mean() / recent_price < 1.6
    )

    (csv_file,), (json_file,) = (
        list_part_files(tmp_path / "prices" / file_format)
        for file_format in ("csv", "json")
    )
    parquet_pdf = pd.read_parquet(tmp_path / "prices" / "parquet")
    for exported_pdf in (
        parquet_pdf,
        pd.read_csv(csv_file),
        pd.read_json(json_file, lines=True),
    ):
        assert list(exported_pdf.columns) == list(scored_pdf.columns[2:])
        assert sorted(exported_pdf.prediction) == pytest.approx(
            sorted(scored_pdf.prediction)
        )


def test_large_input_is_batch_scored_without_repartitioning(
    spark, market_dir, monkeypatch, tmp_path
):
    def train_and_evaluate():
        paths = table_path(market_dir, "resales"), str(tmp_path / "model")
        training_output_df = jobs.train_price_model(spark, *paths, trees=2, depth=3)
        evaluation_df = jobs.check_price_model(spark, *paths, str(tmp_path / "report"))
        return [
            df.orderBy("row_id").toPandas()
            for df in (training_output_df, evaluation_df)
        ]

    row_by_row_results = train_and_evaluate()
    monkeypatch.setattr(price, "_MIN_ROWS_FOR_TABLES", 100, raising=False)
    monkeypatch.setattr(
        price.GBTRegressionModel,
        "transform",
        lambda *_: pytest.fail("Scored row by row."),
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartition",
        lambda *_: pytest.fail("Shuffled the sales."),
    )
    for batched_pdf, expected_pdf in zip(train_and_evaluate(), row_by_row_results):
        pd.testing.assert_frame_equal(batched_pdf, expected_pdf, rtol=1e-12, atol=0)


def test_pricing_pipeline_samples_only_categories_from_cleaned_sales(spark, market_dir):
    scored_pdf = pricing.run_extracts_to_scenario_prices(spark, market_dir).toPandas()
    cleaned_pdf = run_sql(market_dir, INGEST_EXTRACTS_SQL).to_pandas()
    assert len(scored_pdf) == 2400 and scored_pdf.prediction.notna().all()
    for column in schemas.LABEL_COLUMNS:
        assert set(scored_pdf[column]) <= set(cleaned_pdf[column])
