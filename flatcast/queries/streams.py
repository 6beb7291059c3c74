"""Queries that run a streaming job over an entire table and return the contents of its sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from flatcast import schemas
from flatcast.operators.requests import decode_published_requests
from flatcast.plans import chains, log_reviews, panel_store
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.sources.exports import read_csv
from flatcast.sources.tables import read_parquet, read_table, table_path
from flatcast.sources.workspace import new_workspace
from flatcast.streaming import landing, monitors, publishing, scoring, town_prices
from flatcast.streaming.prediction_log import PredictionLog
from flatcast.streaming.topics import FolderTopic


def publish_scoring_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish scoring requests for the latest month's sales and return the decoded payloads."""
    workspace = new_workspace(spark)
    topic = FolderTopic(spark, f"{workspace}/requests")
    features_path = inputs.write_feature_table(spark, sf_dir, workspace)
    publishing.publish_scoring_requests(spark, features_path, topic.path, inputs.AS_OF)
    return decode_published_requests(topic.read())


def _request_fields_sql(date_expr: str) -> str:
    return f"""{date_expr}::VARCHAR AS "timestamp", town, lag_1, lag_2, lag_3, f.floor_area_sqm, f.flat_age,
        f.storey_median, f.price_per_sqm AS psm, month({date_expr})::INT AS month_num, year({date_expr})::INT AS year,
        town_index"""


PUBLISH_SCORING_REQUESTS_SQL = f"""
WITH {sql.SNAPSHOT_CTE}
SELECT {_request_fields_sql(f"(DATE '{inputs.AS_OF}')")}
FROM features f JOIN snapshot USING (town) JOIN codes USING (town)
WHERE month >= (SELECT max(year_month) FROM panel)"""


def stream_enrich_new_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich a stream of new sales, publish one request per ``row_id`` and return the decoded payloads."""
    workspace = new_workspace(spark)
    topic = FolderTopic(spark, f"{workspace}/requests")
    new_sales_path = table_path(sf_dir, "new_resales")
    history_path = table_path(sf_dir, "resales")
    publishing.enrich_new_sales(
        spark, new_sales_path, history_path, topic.path, f"{workspace}/state", once=True
    )
    return decode_published_requests(
        topic.read(), {"row_id": "bigint", **schemas.PUBLISHED_REQUEST_SCHEMA}
    )


STREAM_ENRICH_NEW_SALES_SQL = f"""
WITH {sql.SNAPSHOT_CTE}
SELECT DISTINCT row_id, {_request_fields_sql("(make_timestamp(epoch_us(registered_at))::DATE)")}
FROM ({sql.with_features_sql("new_resales")}) f JOIN snapshot USING (town) JOIN codes USING (town)"""


def decode_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode valid requests from the message stream into typed rows."""
    sink_path = new_workspace(spark)
    scoring.decode_requests(
        spark, table_path(sf_dir, "request_messages"), sink_path, once=True
    )
    return read_parquet(
        spark, sink_path, {"message_id": "bigint", **schemas.REQUEST_SCHEMA}
    )


DECODE_REQUEST_STREAM_SQL = (
    f"WITH {sql.REQUESTS_CTE} SELECT * EXCLUDE (received_at) FROM requests"
)


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine messages that cannot be scored and return them with their rejection reasons."""
    sink_path = new_workspace(spark)
    scoring.quarantine_messages(
        spark, table_path(sf_dir, "request_messages"), sink_path, once=True
    )
    return read_parquet(spark, sink_path, schemas.REJECTED_MESSAGE_SCHEMA)


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {sql.REQUESTS_CTE} SELECT message_id, reason, payload FROM checked WHERE reason IS NOT NULL"""


def score_request_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the entire message stream with the saved forecaster and return the new prediction log."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    prediction_log = PredictionLog(spark, f"{workspace}/log")
    scoring.score_requests(
        spark,
        table_path(sf_dir, "request_messages"),
        model_path,
        prediction_log.path,
        once=True,
    )
    return prediction_log.read()


def resume_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append to the existing prediction log over three incremental scoring runs and return it.

    The first run processes the earlier half of the messages, the second processes the rest, and the third is a no-op.
    """
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    topic_path = f"{workspace}/requests"
    prediction_log = PredictionLog(spark, f"{workspace}/log")
    prediction_log.add_earlier_rows(read_table(spark, sf_dir, "prediction_log"))

    messages_df = read_table(spark, sf_dir, "request_messages")
    is_first_half = col("message_id") <= lit(
        messages_df.agg(percentile_approx("message_id", 0.5)).first()[0]
    )
    for batch_df in (
        messages_df.filter(is_first_half),
        messages_df.filter(~is_first_half),
    ):
        batch_df.write.parquet(topic_path, mode="append")
        scoring.score_requests(
            spark, topic_path, model_path, prediction_log.path, once=True
        )
    scoring.score_requests(
        spark, topic_path, model_path, prediction_log.path, once=True
    )
    return prediction_log.read()


def export_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the existing log and newly scored messages to plain CSV, then read the export back."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    prediction_log = PredictionLog(spark, f"{workspace}/log")
    prediction_log.add_earlier_rows(read_table(spark, sf_dir, "prediction_log"))
    scoring.score_requests(
        spark,
        table_path(sf_dir, "request_messages"),
        model_path,
        prediction_log.path,
        once=True,
    )
    log_reviews.export_log(spark, prediction_log.path, f"{workspace}/export")
    return read_csv(spark, f"{workspace}/export", schemas.PREDICTION_LOG_SCHEMA)


def run_sales_to_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the latest month's sales as requests, score them and return the prediction log."""
    sales_path = table_path(sf_dir, "resales")
    tree_params = inputs.COMPACT_FORECAST_TREES
    return chains.run_sales_to_prediction_log(
        spark,
        sales_path,
        new_workspace(spark),
        inputs.AS_OF,
        tree_params.trees,
        tree_params.depth,
    )


def stream_hourly_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the message stream into request counts and mean prices per UTC hour and town."""
    sink_path = new_workspace(spark)
    monitors.track_hourly_requests(
        spark, table_path(sf_dir, "request_messages"), sink_path, once=True
    )
    return monitors.read_hourly_requests(spark, sink_path)


STREAM_HOURLY_REQUESTS_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, town, count(*) AS n_requests,
    count(resale_price) AS n_priced, avg(resale_price) AS mean_price, avg(psm) AS mean_psm
FROM requests GROUP BY ALL"""


def stream_prediction_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved forecaster's running error per town after processing the entire message stream."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    sink_path = f"{workspace}/errors"
    monitors.track_prediction_error(
        spark, table_path(sf_dir, "request_messages"), model_path, sink_path, once=True
    )
    return monitors.read_prediction_error(spark, sink_path)


def stream_ingest_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and clean all delivery lines as a stream and return the landing table."""
    sink_path = new_workspace(spark)
    files_path = table_path(sf_dir, "delivery_files")
    lines_path = table_path(sf_dir, "delivery_lines")
    landing.ingest_deliveries(spark, files_path, lines_path, sink_path, once=True)
    return read_parquet(spark, sink_path, landing.LANDING_SCHEMA)


STREAM_INGEST_DELIVERIES_SQL = (
    f"WITH {sql.DELIVERED_CTE} {sql.cleaned('delivered', 'file_id')}"
)


def stream_lag_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a stream of new sales with the historical panel and return each town's last three monthly prices."""
    workspace = new_workspace(spark)
    panel_path = f"{workspace}/panel"
    snapshot_path = f"{workspace}/snapshot"
    panel_store.store_town_panel(spark, table_path(sf_dir, "resales"), panel_path)
    town_prices.track_lag_snapshot(
        spark, table_path(sf_dir, "new_resales"), panel_path, snapshot_path, once=True
    )
    return town_prices.read_lag_snapshot(spark, snapshot_path)


STREAM_LAG_SNAPSHOT_SQL = f"""
WITH {sql.ALL_SALES_CTE}, panel AS ({sql.monthly_panel_sql("all_features")})
SELECT town, last_month, lag_1, lag_2, lag_3 FROM ({sql.latest_lags_sql("panel")})"""


def stream_score_with_live_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each streamed sale using town lag features that include all earlier sales in the stream."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    sink_path = f"{workspace}/live"
    new_sales_path = table_path(sf_dir, "new_resales")
    history_path = table_path(sf_dir, "resales")
    town_prices.score_with_live_lags(
        spark, new_sales_path, history_path, model_path, sink_path, once=True
    )
    return town_prices.read_live_scores(spark, sink_path)
