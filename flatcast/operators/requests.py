"""Build scoring requests from sales and decode them from messages. Supports both streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, when

from flatcast.functions import json_text
from flatcast.functions.conditions import first_null_name
from flatcast.functions.dates import calendar_parts
from flatcast.operators.frames import select_with_pushdown_barrier
from flatcast.operators.lookups import LookupTable
from flatcast.operators.panel import build_lag_snapshot
from flatcast.operators.towns import with_town_index
from flatcast.schemas import (
    FORECAST_FEATURES,
    LAG_COLUMNS,
    REQUEST_SCHEMA,
    PUBLISHED_REQUEST_SCHEMA,
    Schema,
    to_ddl,
)
from flatcast.sources.workspace import materialize

# Order matters: the first missing field is reported as the rejection reason.
REQUIRED_FIELDS = ("timestamp", "town", *FORECAST_FEATURES)
REJECTION_REASONS = ("empty", "malformed", *REQUIRED_FIELDS)

_JSON_PARSERS = {"string": json_text.string_value, "double": json_text.number_value}


def build_town_lookup(panel: DataFrame, codes: DataFrame) -> LookupTable:
    """Build a lookup table of lags and town codes for towns with at least three observed months."""
    return LookupTable(
        materialize(
            with_town_index(
                build_lag_snapshot(panel).select("town", *LAG_COLUMNS), codes
            )
        ),
        "town",
    )


def build_requests(
    sales: DataFrame, sent_on: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Build requests from sales enriched with features, lags and town codes. Calendar fields come from ``sent_on``."""
    requests_df = sales.withColumns(
        {
            "timestamp": sent_on.cast("string"),
            "psm": col("price_per_sqm"),
            **calendar_parts(sent_on),
        }
    )
    return requests_df.select(*keep, *PUBLISHED_REQUEST_SCHEMA)


def encode_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each request to a flat JSON ``payload``."""
    return requests.select(
        *keep, json_text.encode_object(requests.columns).alias("payload")
    )


def decode_published_requests(
    messages: DataFrame, schema: Schema = PUBLISHED_REQUEST_SCHEMA
) -> DataFrame:
    """Deserialize messages published by this library to their original field types, without validation."""
    return messages.select(
        from_json("payload", to_ddl(schema)).alias("request")
    ).select("request.*")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded request fields and a rejection ``reason``, which is null for valid messages.

    The reason is ``empty``, ``malformed`` (not exactly one JSON object) or the name of the first
    required field that is missing or has the wrong type. Each payload is parsed once.
    """
    payload, body = col("payload"), col("body")
    parsed_df = select_with_pushdown_barrier(
        messages,
        messages.columns,
        {"body": json_text.decode_object(payload, list(REQUEST_SCHEMA))},
    )
    fields = {
        name: _JSON_PARSERS[data_type](body[name])
        for name, data_type in REQUEST_SCHEMA.items()
    }
    decoded_df = select_with_pushdown_barrier(
        parsed_df, messages.columns, {"is_malformed": body.isNull(), **fields}
    )
    reason = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(col("is_malformed"), "malformed")
        .otherwise(first_null_name({name: col(name) for name in REQUIRED_FIELDS}))
    )
    return decoded_df.withColumn("reason", reason).drop("is_malformed")


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "payload")


def filter_rejected_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and original payload."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "message_id", "reason", "payload"
    )
