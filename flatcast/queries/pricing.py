"""Queries that train, evaluate and apply the price model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from flatcast.models import boosting, valuation
from flatcast.models.price import (
    PRICE_FEATURES,
    CategoryEncoder,
    PriceModel,
    is_usable,
    filter_usable_sales,
)
from flatcast.operators import labels, profiles, splits
from flatcast.operators.features import with_features
from flatcast.plans import chains
from flatcast.plans import pricing as jobs
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.sources.tables import read_table, table_path
from flatcast.sources.workspace import new_workspace


def random_sale_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign sales to a random 80/20 train/test split that is reproducible across jobs."""
    split_df = (
        splits.RandomSplit()
        .apply(read_table(spark, sf_dir, "resales"))
        .select("row_id", "town", "split")
    )
    splits.report_split_sizes(split_df)
    return split_df


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index towns, flat types and flat models by descending frequency, matching the price model's encoding."""
    return labels.build_frequency_codes(read_table(spark, sf_dir, "resales"))


CATEGORY_INDEX_SQL = f"""
WITH counts AS (
    SELECT column_name, label, sum(n)::BIGINT AS n_sales
    FROM (SELECT *, 1 AS n FROM ({sql.unpivot_labels_sql("resales")})
        UNION ALL SELECT unnest(['town', 'flat_type', 'flat_model']), NULL, 0)
    GROUP BY ALL)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY label IS NULL, n_sales DESC, label) - 1)::INT AS label_index,
    label, n_sales
FROM counts"""


def price_model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode new sales as the price model's nine features, using an encoder fitted on historical sales."""
    encoder = CategoryEncoder.learn(read_table(spark, sf_dir, "resales"))
    encoded_df = encoder.encode(
        filter_usable_sales(with_features(read_table(spark, sf_dir, "new_resales")))
    )
    return encoded_df.select("row_id", *PRICE_FEATURES).dropDuplicates(["row_id"])


def _label_index_sql(label: str) -> str:
    return f"""(SELECT min(label_index) FROM label_codes
        WHERE column_name = '{label}' AND (label = f.{label} OR label IS NULL)) AS {label}_index"""


PRICE_MODEL_INPUTS_SQL = f"""
WITH label_codes AS ({CATEGORY_INDEX_SQL})
SELECT DISTINCT row_id, {_label_index_sql("town")}, {_label_index_sql("flat_type")}, {_label_index_sql("flat_model")},
    floor_area_sqm, ln(1 + floor_area_sqm) AS floor_area_log, flat_age, storey_median, month_num, year
FROM ({sql.with_features_sql("new_resales")}) f
WHERE floor_area_sqm > -1 AND flat_age IS NOT NULL AND storey_median IS NOT NULL"""


def train_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the full-size model (100 trees, depth 10) and return each usable sale with its split and prediction."""
    workspace = new_workspace(spark)
    return jobs.train_price_model(
        spark,
        inputs.write_feature_table(spark, sf_dir, workspace),
        f"{workspace}/price_model",
    )


def check_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a reloaded price model on its holdout set, returning predictions with RMSE and R-squared."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_price_model(
        spark, table_path(sf_dir, "resales"), workspace
    )
    return jobs.check_price_model(
        spark, table_path(sf_dir, "resales"), model_path, f"{workspace}/report"
    )


def tune_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation metrics for six price model sizes and save the best model."""
    return jobs.tune_price_model(
        spark, table_path(sf_dir, "resales"), new_workspace(spark)
    )


def price_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the price model's nine features by importance (share of total error reduction)."""
    model = PriceModel.fit(
        inputs.load_sale_features(spark, sf_dir), inputs.COMPACT_PRICE_TREES
    )
    return boosting.rank_feature_importances(spark, model.trees, PRICE_FEATURES)


def price_error_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the price model's holdout error by town and size class."""
    features_df = inputs.load_sale_features(spark, sf_dir)
    return valuation.error_by_segment(
        features_df, PriceModel.fit(features_df, inputs.COMPACT_PRICE_TREES)
    )


def price_new_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score newly registered sales with the saved model, returning actual and predicted prices."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_price_model(
        spark, table_path(sf_dir, "resales"), workspace
    )
    new_sales_path = table_path(sf_dir, "new_resales")
    history_path = table_path(sf_dir, "resales")
    return jobs.price_new_sales(
        spark, new_sales_path, history_path, model_path, f"{workspace}/priced"
    )


def price_candidate_flats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score users' candidate flats with the saved model. The prediction is null if a numeric feature is missing."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_price_model(
        spark, table_path(sf_dir, "resales"), workspace
    )
    return jobs.price_flats(
        spark, table_path(sf_dir, "candidate_flats"), model_path, f"{workspace}/priced"
    )


def export_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full-size model as a standard MLlib pipeline and score usable candidate flats with both."""
    workspace = new_workspace(spark)
    model = PriceModel.fit(inputs.load_sale_features(spark, sf_dir))
    model.save(f"{workspace}/price_model")
    jobs.export_price_model(spark, f"{workspace}/price_model", f"{workspace}/export")

    exported_model = PipelineModel.load(f"{workspace}/export")
    exported_model.stages[-1].setPredictionCol("exported_prediction")
    predictions_df = model.predict(
        read_table(spark, sf_dir, "candidate_flats").filter(is_usable())
    )
    comparison_df = exported_model.transform(
        predictions_df.withColumn("floor_area_log", log1p("floor_area_sqm"))
    )
    return comparison_df.select(*predictions_df.columns, "exported_prediction")


def candidate_price_outlook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize predicted candidate flat prices by year, town and flat type, after imputing missing areas and ages."""
    features_df = inputs.load_sale_features(spark, sf_dir)
    candidates_df = profiles.fill_defaults(
        read_table(spark, sf_dir, "candidate_flats"), features_df
    )
    return valuation.summarize_predicted_prices(
        candidates_df, PriceModel.fit(features_df, inputs.COMPACT_PRICE_TREES)
    )


def generate_and_price_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 100 scenario flats from all historical sales for each of 24 30-day steps, then score and export them."""
    workspace = new_workspace(spark)
    features_path = inputs.write_feature_table(spark, sf_dir, workspace)
    model_path = inputs.saved_price_model(spark, features_path, workspace)
    scenarios_path = f"{workspace}/scenarios"
    export_path = f"{workspace}/prices"
    return jobs.generate_and_price_scenarios(
        spark, features_path, model_path, scenarios_path, export_path, inputs.AS_OF
    )


def run_extracts_to_scenario_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pricing pipeline end to end from the raw extracts and return the scenario prices."""
    workspace = new_workspace(spark)
    extracts_path = inputs.write_extracts_as_csv(spark, sf_dir, workspace)
    tree_params = inputs.COMPACT_PRICE_TREES
    return chains.run_extracts_to_scenario_prices(
        spark,
        extracts_path,
        f"{workspace}/project",
        inputs.AS_OF,
        tree_params.trees,
        tree_params.depth,
    )
