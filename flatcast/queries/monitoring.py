"""Monitoring queries over received scoring requests and the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from flatcast.operators import monitoring, requests, towns
from flatcast.plans import log_reviews
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.queries.panel import forecaster_training_rows, lag_snapshot
from flatcast.schemas import FORECAST_FEATURES
from flatcast.sources.tables import read_table, table_path
from flatcast.sources.workspace import new_workspace


def audit_request_town_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests by town and submitted town code, flagging codes that differ from the training encoding."""
    town_codes_df = towns.town_codes(read_table(spark, sf_dir, "resales"))
    return monitoring.audit_town_codes(
        requests.filter_valid_requests(_read_validated_messages(spark, sf_dir)),
        town_codes_df,
    )


AUDIT_REQUEST_TOWN_CODES_SQL = f"""
WITH {sql.REQUESTS_CTE}, {sql.TOWN_CODES_CTE}
SELECT town, r.town_index AS sent_index, c.town_index AS current_index,
    CASE WHEN c.town_index IS NULL THEN 'unknown_town' WHEN c.town_index = r.town_index THEN 'ok' ELSE 'stale' END
        AS status,
    count(*) AS n_messages
FROM requests r LEFT JOIN codes c USING (town) GROUP BY ALL"""


def audit_request_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare ``lag_1`` in requests with each town's current value. Publishers only compute lags at startup."""
    return monitoring.audit_lags(
        requests.filter_valid_requests(_read_validated_messages(spark, sf_dir)),
        lag_snapshot(spark, sf_dir),
    )


AUDIT_REQUEST_LAGS_SQL = f"""
WITH {sql.REQUESTS_CTE}, {sql.SNAPSHOT_CTE}
SELECT town, count(*) AS n_messages, min(r.lag_1) AS min_sent, avg(r.lag_1) AS mean_sent, max(r.lag_1) AS max_sent,
    s.lag_1 AS current_lag, avg(r.lag_1) / nullif(s.lag_1, 0) AS sent_ratio
FROM requests r LEFT JOIN snapshot s USING (town) GROUP BY town, s.lag_1"""


def request_range_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-feature drift of valid requests relative to the forecaster's training range."""
    valid_requests_df = requests.filter_valid_requests(
        _read_validated_messages(spark, sf_dir)
    )
    return monitoring.range_drift(
        valid_requests_df, forecaster_training_rows(spark, sf_dir)
    )


def _unpivot_features_sql(table: str) -> str:
    selects = (
        f"SELECT '{name}' AS feature, {name}::DOUBLE AS x FROM {table}"
        for name in FORECAST_FEATURES
    )
    return " UNION ALL ".join(selects)


REQUEST_RANGE_DRIFT_SQL = f"""
WITH {sql.REQUESTS_CTE}, {sql.TRAINING_ROWS_CTE},
learned AS (
    SELECT feature, min(x) AS train_min, max(x) AS train_max, avg(x) AS train_mean
    FROM ({_unpivot_features_sql("training")}) GROUP BY feature)
SELECT feature, train_min, train_max, train_mean, avg(x) AS request_mean,
    count(*) FILTER (x < train_min) AS n_below, count(*) FILTER (x > train_max) AS n_above
FROM (SELECT unnest({list(FORECAST_FEATURES)}) AS feature)
LEFT JOIN learned USING (feature) LEFT JOIN ({_unpivot_features_sql("requests")}) USING (feature)
GROUP BY ALL"""


def late_request_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected, late and incorrectly dated requests per UTC day."""
    return monitoring.lateness_by_day(_read_validated_messages(spark, sf_dir))


LATE_REQUEST_REPORT_SQL = f"""
WITH {sql.REQUESTS_CTE},
delays AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, reason,
        CASE WHEN reason IS NULL THEN received_on - {sql.parse_date_sql('"timestamp"')} END AS days_late
    FROM checked)
SELECT received_on, count(*) AS n_messages, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND days_late IS NULL) AS n_undated, count(*) FILTER (days_late > 0) AS n_late,
    count(*) FILTER (days_late < 0) AS n_early, (max(days_late) FILTER (days_late > 0))::INT AS max_days_late
FROM delays GROUP BY received_on"""


def prediction_log_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R-squared and MAPE for all logged predictions against the reported prices."""
    return log_reviews.report_log_metrics(
        spark, table_path(sf_dir, "prediction_log"), new_workspace(spark)
    )


PREDICTION_LOG_METRICS_SQL = f"""
SELECT count(*) AS n_priced, {sql.error_metrics_sql("resale_price", "predicted_resale_price", "rmse", "mae", "r2", "mape")}
FROM prediction_log WHERE resale_price IS NOT NULL"""


def log_error_by_town_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the deployed model's error by town and month to show when it needs retraining."""
    return monitoring.error_by_town_month(read_table(spark, sf_dir, "prediction_log"))


LOG_ERROR_BY_TOWN_MONTH_SQL = f"""
SELECT town, date_trunc('month', {sql.parse_date_sql('"timestamp"')})::DATE AS year_month, count(*) AS n_priced,
    avg(resale_price) AS mean_price, avg(predicted_resale_price) AS mean_prediction,
    {sql.error_metrics_sql("resale_price", "predicted_resale_price", "rmse", "mae", "mape")}
FROM prediction_log WHERE town IS NOT NULL AND resale_price IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL"""


def worst_logged_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per town, including ties."""
    return monitoring.worst_predictions(read_table(spark, sf_dir, "prediction_log"))


WORST_LOGGED_PREDICTIONS_SQL = """
SELECT *, (rank() OVER (PARTITION BY town ORDER BY abs_error DESC))::INT AS error_rank
FROM (
    SELECT DISTINCT town, "timestamp", resale_price, predicted_resale_price,
        abs(resale_price - predicted_resale_price) AS abs_error
    FROM prediction_log WHERE town IS NOT NULL AND resale_price IS NOT NULL)
QUALIFY error_rank <= 10"""


def approx_error_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-town error bands for reported prices relative to their predictions."""
    return monitoring.error_bands(read_table(spark, sf_dir, "prediction_log"))


def rescore_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore all logged requests with a retrained forecaster, returning the old and new predictions."""
    workspace = new_workspace(spark)
    model_path = inputs.saved_forecaster(
        spark, table_path(sf_dir, "resales"), workspace
    )
    return log_reviews.rescore_log(
        spark, table_path(sf_dir, "prediction_log"), model_path, f"{workspace}/rescored"
    )


def _read_validated_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return requests.validate_messages(read_table(spark, sf_dir, "request_messages"))
