"""Stateless streaming jobs that decode, quarantine and score messages from a request topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flatcast.models.forecaster import Forecaster
from flatcast.operators import requests
from flatcast.streaming.prediction_log import PredictionLog
from flatcast.streaming.running import get_checkpoint_path, run_stream
from flatcast.streaming.topics import open_topic

log = logging.getLogger(__name__)

_SKIPPED = "skipped_messages"


def read_valid_requests(spark: SparkSession, topic: str) -> DataFrame:
    """Stream a topic's valid requests, counting rejected messages by reason for ``report_skipped``."""
    validated = requests.validate_messages(open_topic(spark, topic).subscribe())
    counts = (
        count_if(col("reason") == reason).alias(reason)
        for reason in requests.REJECTION_REASONS
    )
    return requests.filter_valid_requests(validated.observe(_SKIPPED, *counts))


def report_skipped(progress: StreamingQueryProgress) -> None:
    """Log how many messages ``read_valid_requests`` skipped in a batch, by rejection reason."""
    counts = progress.observedMetrics.get(_SKIPPED)
    if counts and any(counts):
        counts_by_reason = {
            reason: count for reason, count in counts.asDict().items() if count
        }
        log.warning(
            "Batch %d skipped %d messages: %s",
            progress.batchId,
            sum(counts),
            counts_by_reason,
        )


def score_requests(
    spark: SparkSession, topic: str, model_path: str, log_path: str, once: bool = False
) -> None:
    """Score each valid request with the saved forecaster and append it to the prediction log, exactly once."""
    forecaster = Forecaster.load(spark, model_path)
    writer = PredictionLog(spark, log_path).appender(
        forecaster.quote(read_valid_requests(spark, topic))
    )
    run_stream(writer, get_checkpoint_path(log_path), once, report_skipped)


def decode_requests(
    spark: SparkSession, topic: str, table_path: str, once: bool = False
) -> None:
    """Append each valid request to a Parquet table as typed columns, exactly once."""
    writer = (
        read_valid_requests(spark, topic)
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    run_stream(writer, get_checkpoint_path(table_path), once, report_skipped)


def quarantine_messages(
    spark: SparkSession, topic: str, quarantine_path: str, once: bool = False
) -> None:
    """Append each invalid message to a Parquet table with its rejection reason, exactly once."""
    rejected = requests.filter_rejected_messages(
        requests.validate_messages(open_topic(spark, topic).subscribe())
    )
    writer = rejected.writeStream.format("parquet").option("path", quarantine_path)
    run_stream(writer, get_checkpoint_path(quarantine_path), once)
