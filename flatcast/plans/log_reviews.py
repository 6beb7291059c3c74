"""Batch jobs that evaluate, export and rescore the prediction log."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from flatcast.models.forecaster import Forecaster
from flatcast.operators.monitoring import overall_error
from flatcast.schemas import PREDICTION_LOG_SCHEMA
from flatcast.sources import exports, tables
from flatcast.sources.workspace import materialize
from flatcast.streaming.prediction_log import PredictionLog


def report_log_metrics(
    spark: SparkSession, log_path: str, report_path: str, multiline: bool = True
) -> DataFrame:
    """Write RMSE, MAE, R-squared and MAPE of all logged predictions as a one-row CSV."""
    metrics = materialize(overall_error(_read_log(spark, log_path, multiline)))
    exports.write_csv(metrics, report_path)
    return metrics


def export_log(
    spark: SparkSession,
    log_path: str,
    export_path: str,
    single_file: bool = False,
    multiline: bool = True,
) -> None:
    """Export the full log as standard CSV with a header, excluding uncommitted appends."""
    log_df = _read_log(spark, log_path, multiline)
    exports.write_csv(
        exports.to_single_partition(log_df) if single_file else log_df, export_path
    )


def rescore_log(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    output_path: str,
    multiline: bool = True,
) -> DataFrame:
    """Rescore every logged request with another forecaster and write ``new_prediction`` alongside the original."""
    forecaster = Forecaster.load(spark, model_path)
    return tables.write_and_reload(
        forecaster.quote(_read_log(spark, log_path, multiline), "new_prediction"),
        output_path,
    )


def _read_log(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read a live log directory, or a Parquet archive if the path ends in ``.parquet``."""
    if PurePosixPath(path).suffix == ".parquet":
        return tables.read_parquet(spark, path, PREDICTION_LOG_SCHEMA)
    return PredictionLog(spark, path).read(multiline)
