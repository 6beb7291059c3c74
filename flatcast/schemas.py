"""Schemas for input and output tables, messages and logs."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SALE_SCHEMA = {
    "month": "date",
    "town": "string",
    "flat_type": "string",
    "block": "string",
    "street_name": "string",
    "storey_range": "string",
    "floor_area_sqm": "double",
    "flat_model": "string",
    "lease_commence_date": "int",
    "resale_price": "double",
}
KEYED_SALE_SCHEMA = {"row_id": "bigint", **SALE_SCHEMA}
REGISTERED_SALE_SCHEMA = {**KEYED_SALE_SCHEMA, "registered_at": "timestamp"}

# Only the registered sale columns needed for a scoring request, since Spark can't prune columns passed to foreachBatch.
REQUEST_INPUT_SCHEMA = {
    name: data_type
    for name, data_type in REGISTERED_SALE_SCHEMA.items()
    if name not in ("flat_type", "block", "street_name", "flat_model")
}

# Derived columns added to each sale in the feature table.
SALE_FEATURES_SCHEMA = {
    "year": "int",
    "month_num": "int",
    "flat_age": "int",
    "storey_low": "int",
    "storey_high": "int",
    "storey_median": "double",
    "area_category": "string",
    "price_per_sqm": "double",
}

# The categorical columns of a flat.
LABEL_COLUMNS = ("town", "flat_type", "flat_model")

CANDIDATE_FLAT_SCHEMA = {
    "month": "string",
    "year": "int",
    "month_num": "int",
    "town": "string",
    "flat_type": "string",
    "flat_model": "string",
    "floor_area_sqm": "double",
    "storey_median": "int",
    "flat_age": "int",
}

DELIVERY_FILE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp",
    "header_line": "string",
}
DELIVERY_LINE_SCHEMA = {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}

TOWN_CODE_SCHEMA = {"town": "string", "town_index": "int"}
LABEL_CODE_SCHEMA = {
    "column_name": "string",
    "label_index": "int",
    "label": "string",
    "n_sales": "bigint",
}

# The forecaster's input columns, in feature vector order.
LAG_COLUMNS = ("lag_1", "lag_2", "lag_3")
FLAT_PROFILE_COLUMNS = ("floor_area_sqm", "flat_age", "storey_median", "psm")
FORECAST_FEATURES = (
    *LAG_COLUMNS,
    *FLAT_PROFILE_COLUMNS,
    "month_num",
    "year",
    "town_index",
)

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}
REJECTED_MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "reason": "string",
    "payload": "string",
}

# Publisher-side request schema. Consumers parse every numeric field as a double.
PUBLISHED_REQUEST_SCHEMA = {
    "timestamp": "string",
    "town": "string",
    "lag_1": "double",
    "lag_2": "double",
    "lag_3": "double",
    "floor_area_sqm": "double",
    "flat_age": "int",
    "storey_median": "double",
    "psm": "double",
    "month_num": "int",
    "year": "int",
    "town_index": "int",
}
REQUEST_SCHEMA = {
    "timestamp": "string",
    "town": "string",
    **dict.fromkeys(FORECAST_FEATURES, "double"),
    "resale_price": "double",
}
PREDICTION_LOG_SCHEMA = {**REQUEST_SCHEMA, "predicted_resale_price": "double"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )
