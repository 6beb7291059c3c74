"""Streaming jobs that maintain running aggregates over a request topic.

Late messages are always accepted, so there is no watermark. The state has one row per town, or per town
and hour, so it grows with time rather than with traffic. It therefore uses a small number of
``state_partitions``, fixed on the first run, instead of the shuffle partition count of a large batch job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_date

from flatcast.functions.dates import utc_date
from flatcast.models.forecaster import Forecaster
from flatcast.operators import monitoring
from flatcast.schemas import Schema
from flatcast.session import with_shuffle_partitions
from flatcast.sources.state import (
    PARTITION_COLUMN,
    StateStore,
    collect_partition_values,
)
from flatcast.sources.workspace import materialize
from flatcast.streaming.running import get_checkpoint_path, run_stream
from flatcast.streaming.scoring import report_skipped, read_valid_requests

STATE_PARTITIONS = 8

_HOURLY_KEY_SCHEMA = {"hour_start": "timestamp", "town": "string"}
_HOURLY_METRICS_SCHEMA = {
    "n_requests": "bigint",
    "n_priced": "bigint",
    "mean_price": "double",
    "mean_psm": "double",
}
_TOWN_KEY_SCHEMA = {"town": "string"}
_TOWN_METRICS_SCHEMA = {
    "n_priced": "bigint",
    **dict.fromkeys(("mean_price", "mean_prediction", "mae", "rmse"), "double"),
}


def track_hourly_requests(
    spark: SparkSession,
    topic: str,
    table_path: str,
    once: bool = False,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain request counts and mean prices per UTC hour and town."""
    hourly_metrics = monitoring.hourly_traffic(
        read_valid_requests(with_shuffle_partitions(spark, state_partitions), topic)
    )
    _upsert_stream_aggregates(
        hourly_metrics,
        _HOURLY_KEY_SCHEMA,
        coalesce(unix_date(utc_date("hour_start")), lit(0)),
        table_path,
        once,
    )


def read_hourly_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current metrics written by ``track_hourly_requests``."""
    return StateStore(spark, table_path).read(
        "figures", _HOURLY_KEY_SCHEMA | _HOURLY_METRICS_SCHEMA
    )


def track_prediction_error(
    spark: SparkSession,
    topic: str,
    model_path: str,
    table_path: str,
    once: bool = False,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain the saved forecaster's running error metrics per town, over requests with a positive price."""
    forecaster = Forecaster.load(spark, model_path)
    predictions = forecaster.quote(
        read_valid_requests(with_shuffle_partitions(spark, state_partitions), topic)
    )
    _upsert_stream_aggregates(
        monitoring.error_by_town(predictions),
        _TOWN_KEY_SCHEMA,
        lit(0),
        table_path,
        once,
    )


def read_prediction_error(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current metrics written by ``track_prediction_error``."""
    return StateStore(spark, table_path).read(
        "figures", _TOWN_KEY_SCHEMA | _TOWN_METRICS_SCHEMA
    )


def _upsert_stream_aggregates(
    aggregates: DataFrame,
    key_schema: Schema,
    partition_expr: Column,
    table_path: str,
    once: bool,
) -> None:
    """Upsert each batch's updated aggregates, rewriting only the affected partitions.

    The values are totals rather than increments, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state = StateStore(batch_df.sparkSession, table_path)
        updates = materialize(batch_df)
        existing = state.read(
            "figures",
            dict(updates.dtypes),
            collect_partition_values(updates, partition_expr),
        )
        unchanged = existing.join(
            updates,
            [existing[name].eqNullSafe(updates[name]) for name in key_schema],
            "left_anti",
        )
        state.replace(
            {
                "figures": unchanged.unionByName(updates).withColumn(
                    PARTITION_COLUMN, partition_expr
                )
            }
        )

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(writer, get_checkpoint_path(table_path), once, report_skipped)
