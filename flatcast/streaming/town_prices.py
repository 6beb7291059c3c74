"""Streaming jobs that track each town's recent prices as new sales are registered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatcast.functions.dates import utc_date
from flatcast.models.forecaster import Forecaster
from flatcast.operators import live_lags
from flatcast.operators.features import with_features
from flatcast.operators.lookups import join_lookup
from flatcast.operators.panel import build_lag_snapshot
from flatcast.operators.requests import build_requests
from flatcast.plans.panel_store import PanelStore
from flatcast.schemas import (
    KEYED_SALE_SCHEMA,
    LAG_COLUMNS,
    REQUEST_INPUT_SCHEMA,
    PUBLISHED_REQUEST_SCHEMA,
)
from flatcast.sources.id_sets import IdSet
from flatcast.sources.state import PARTITION_COLUMN, StateStore
from flatcast.sources.tables import read_parquet, write_parquet
from flatcast.sources.workspace import materialize
from flatcast.streaming.running import (
    get_checkpoint_path,
    read_parquet_stream,
    run_stream,
)

PRICE_SNAPSHOT_SCHEMA = {
    "town": "string",
    "last_month": "date",
    **dict.fromkeys(LAG_COLUMNS, "double"),
}
LIVE_SCORE_SCHEMA = {
    "row_id": "bigint",
    "registered_at": "timestamp",
    **PUBLISHED_REQUEST_SCHEMA,
    "resale_price": "double",
    "predicted_resale_price": "double",
}


def track_lag_snapshot(
    spark: SparkSession,
    new_sales_path: str,
    panel_path: str,
    snapshot_path: str,
    once: bool = False,
) -> None:
    """Upsert streamed sales into the panel and refresh the snapshot of each town's last three monthly prices.

    The panel deduplicates sales, so replaying a micro-batch after a restart is idempotent.
    The snapshot is replaced atomically, so readers never see a partial write.
    """

    def write_snapshot(store: PanelStore) -> None:
        snapshot = build_lag_snapshot(store.read()).select(
            *PRICE_SNAPSHOT_SCHEMA, lit(0).alias(PARTITION_COLUMN)
        )
        StateStore(store.spark, snapshot_path).replace(
            {"snapshot": snapshot}, afresh=True
        )

    def upsert_batch(sales: DataFrame, _batch_id: int) -> None:
        store = PanelStore(sales.sparkSession, panel_path)
        store.upsert(sales)
        write_snapshot(store)

    write_snapshot(PanelStore(spark, panel_path))
    sales_stream = read_parquet_stream(spark, new_sales_path, KEYED_SALE_SCHEMA)
    run_stream(
        sales_stream.writeStream.foreachBatch(upsert_batch),
        get_checkpoint_path(snapshot_path),
        once,
    )


def read_lag_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the latest snapshot written by ``track_lag_snapshot``."""
    return StateStore(spark, snapshot_path).read("snapshot", PRICE_SNAPSHOT_SCHEMA)


def score_with_live_lags(
    spark: SparkSession,
    new_sales_path: str,
    history_path: str,
    model_path: str,
    scores_path: str,
    once: bool = False,
) -> None:
    """Score each streamed sale once, using town lags computed from the history and all earlier streamed sales.

    A sale is excluded from its own lags unless it is already in the history. A sale with a missing
    feature, or whose town has fewer than three observed months, is kept without a prediction.
    New towns are added to the forecaster's dictionary. The history is only read on the first run.
    """
    forecaster = Forecaster.load(spark, model_path)
    state = StateStore(spark, f"{scores_path}/state")
    history_ids = IdSet(state, "history_ids")
    scored_ids = IdSet(state, "scored_ids")
    if state.version < 0:
        history = read_parquet(spark, history_path, KEYED_SALE_SCHEMA)
        totals = live_lags.recent_totals(history).withColumn(PARTITION_COLUMN, lit(0))
        state.replace({"totals": totals} | history_ids.adding(history, afresh=True))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch commits the next state version last, so a replayed batch is either complete or sees the same state.
        if state.version > batch_id:
            return
        previous_totals = state.read("totals", live_lags.MONTHLY_TOTAL_SCHEMA)
        sales = materialize(
            history_ids.flag(materialize(scored_ids.unseen(batch_df)), "is_new")
        )
        features_df = with_features(live_lags.with_live_lags(sales, previous_totals))
        encoded_df = join_lookup(features_df, forecaster.codes_for(sales), "town")
        requests = build_requests(
            encoded_df,
            utc_date("registered_at"),
            keep=["row_id", "registered_at", "resale_price"],
        )
        write_parquet(
            forecaster.quote(requests).select(*LIVE_SCORE_SCHEMA),
            f"{scores_path}/scores/batch_id={batch_id}",
        )
        updated_totals = live_lags.recent_totals(
            sales.filter("is_new"), previous_totals
        ).withColumn(PARTITION_COLUMN, lit(0))
        state.replace({"totals": updated_totals} | scored_ids.adding(sales))

    sales_stream = read_parquet_stream(spark, new_sales_path, REQUEST_INPUT_SCHEMA)
    run_stream(
        sales_stream.writeStream.foreachBatch(score_batch),
        get_checkpoint_path(scores_path),
        once,
    )


def read_live_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """Read the sales scored by ``score_with_live_lags``."""
    return read_parquet(spark, f"{scores_path}/scores", LIVE_SCORE_SCHEMA)
