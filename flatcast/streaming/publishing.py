"""Jobs that turn sales into scoring requests and publish them."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatcast.functions.dates import utc_date
from flatcast.models.forecaster import Forecaster
from flatcast.operators import requests, towns
from flatcast.operators.features import with_features
from flatcast.operators.lookups import LookupTable
from flatcast.operators.panel import get_latest_months, build_monthly_panel
from flatcast.operators.sales import filter_latest_month
from flatcast.plans.ingestion import read_features
from flatcast.schemas import REQUEST_INPUT_SCHEMA
from flatcast.sources.id_sets import IdSet
from flatcast.sources.state import StateStore
from flatcast.sources.workspace import materialize
from flatcast.streaming.running import (
    get_checkpoint_path,
    read_parquet_stream,
    run_stream,
)
from flatcast.streaming.topics import open_topic


def publish_scoring_requests(
    spark: SparkSession,
    features_path: str,
    topic: str,
    sent_on: datetime.date | None = None,
    model_path: str | None = None,
    record_path: str | None = None,
) -> None:
    """Publish a request for each sale in the latest month whose town has three months of history.

    Requests are dated ``sent_on``, which defaults to today.
    Pass ``model_path`` to use the saved forecaster's town codes instead of generating new ones.
    With a ``record_path`` on the topic's file system, each date is published only once, even if the job is rerun.
    """
    sent_on = sent_on or datetime.date.today()
    features = read_features(spark, features_path)
    sales = _build_town_lookup(features, model_path).join(
        filter_latest_month(features), "inner"
    )
    payloads = requests.encode_requests(requests.build_requests(sales, lit(sent_on)))
    if record_path:
        open_topic(spark, topic).publish_once(
            payloads, str(sent_on), f"{record_path}/{sent_on}"
        )
    else:
        open_topic(spark, topic).publish(payloads)


def enrich_new_sales(
    spark: SparkSession,
    new_sales_path: str,
    features_path: str,
    topic: str,
    state_path: str,
    model_path: str | None = None,
    once: bool = False,
) -> None:
    """Publish one request per streamed sale, dated by its registration, with lags and town codes fixed at startup.

    Sales are deduplicated no matter how late a duplicate arrives. Published ids are therefore stored
    by range at ``state_path``, which must be on the topic's file system, and each batch reads only
    the ranges it needs. Each message includes its ``row_id`` as an extra field.
    """
    town_lookup = _build_town_lookup(read_features(spark, features_path), model_path)
    destination = open_topic(spark, topic)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state = StateStore(spark, f"{state_path}/sent")
        published_ids = IdSet(state, "ids")
        sales = materialize(
            town_lookup.join(with_features(published_ids.unseen(batch_df)), "inner")
        )
        requests_df = requests.build_requests(
            sales, utc_date("registered_at"), keep=["row_id"]
        )
        # A retried batch either sees the same state version, and so reuses its name, or has nothing left to publish.
        batch_name = f"after {state.version}"
        destination.publish_once(
            requests.encode_requests(requests_df, keep=["row_id"]),
            batch_name,
            f"{state_path}/sending",
        )
        state.replace(published_ids.adding(sales))

    sales_stream = read_parquet_stream(spark, new_sales_path, REQUEST_INPUT_SCHEMA)
    run_stream(
        sales_stream.writeStream.foreachBatch(publish_batch),
        get_checkpoint_path(state_path),
        once,
    )


def _build_town_lookup(features: DataFrame, model_path: str | None) -> LookupTable:
    get_town_codes = (
        Forecaster.load(features.sparkSession, model_path).codes_for
        if model_path
        else towns.town_codes
    )
    prices = materialize(
        get_latest_months(
            build_monthly_panel(features).select("town", "year_month", "resale_price")
        )
    )
    return requests.build_town_lookup(prices, get_town_codes(prices))
