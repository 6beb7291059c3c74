"""Test data builders and assertion helpers."""

import datetime
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatcast import schemas
from flatcast.queries.catalog import get_named_queries

# Force large-table query plans on small inputs: multiple shuffle partitions and no broadcast joins.
# The session time zone is also set far from UTC.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.flatcast.broadcastLimitBytes": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
    "struct<office:string,counter_no:int>": pa.struct(
        [("office", pa.string()), ("counter_no", pa.int32())]
    ),
}


def day(text):
    """Parse a ``yyyy-MM-dd`` or ``yyyy-MM`` date, defaulting to the first day of the month."""
    return datetime.date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def parse_utc_timestamp(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def sale(row_id=1, month="2024-01", town="NORTH", resale_price=400000.0, **others):
    """Build a cleaned sale record from defaults and the given overrides."""
    return {
        "row_id": row_id,
        "month": day(month),
        "town": town,
        "flat_type": "4 ROOM",
        "block": "12A",
        "street_name": "NORTH ST 1",
        "storey_range": "10 TO 12",
        "floor_area_sqm": 90.0,
        "flat_model": "Standard",
        "lease_commence_date": 1990,
        "resale_price": float(resale_price),
        "registered_at": parse_utc_timestamp("2025-05-02 10:00"),
    } | others


def make_request(**overrides):
    """Build a request dict from defaults and the given overrides."""
    features = dict(
        zip(
            schemas.FORECAST_FEATURES,
            [450000.0, 440000.0, 430000.0, 90.0, 35, 11.0, 5000.0, 5, 2025, 0],
        )
    )
    return {
        "timestamp": "2025-05-01",
        "town": "NORTH",
        **features,
        "resale_price": 455000.0,
    } | overrides


def make_message(message_id, payload, received_at="2025-05-01 10:15"):
    """Build a message record. Dict payloads are serialized to JSON; other payloads are used as is."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "message_id": message_id,
        "received_at": parse_utc_timestamp(received_at),
        "payload": text,
    }


def to_arrow_table(rows, schema):
    """Convert rows (dicts, or tuples in schema order) to an Arrow table."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
        ),
    )


def create_df(spark, rows, schema=schemas.KEYED_SALE_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def append_part_file(folder, rows, schema=schemas.KEYED_SALE_SCHEMA):
    """Write rows to a new Parquet file in ``folder`` and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), Path(folder) / f"{uuid.uuid4().hex}.parquet"
    )
    return str(folder)


def write_data_folder(folder, tables):
    """Write a ``{name: (rows, schema)}`` mapping as Parquet files in ``folder`` and return the folder path."""
    for name, (rows, schema) in tables.items():
        pq.write_table(to_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def evaluate_expression(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to ``values`` and collect the results."""
    df = create_df(spark, [(value,) for value in values], {"value": data_type})
    return [row[0] for row in df.select(column_fn(df.value)).collect()]


def list_part_files(folder):
    """Return the part files under a Spark output directory, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def delete_last_commit(output_path):
    """Delete a stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(output_path) / "_progress" / "commits"
    latest_commit = max(
        (entry for entry in commits_dir.iterdir() if entry.name.isdigit()),
        key=lambda entry: int(entry.name),
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def running_queries(spark, folder, names, settings=None):
    """Run named queries concurrently in separate sessions and yield Arrow table futures keyed by query name."""

    def run_query(name):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return get_named_queries()[name](session, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder, statement):
    """Run DuckDB SQL against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that DataFrames, Arrow tables or tuple lists match, ignoring row order, with a 1e-9 float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_proportion(count, total, probability):
    """Assert that a binomial count is within five standard errors of its expected value."""
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def median_relative_error(actual, predicted):
    """Return the median absolute relative error of two pandas Series, over rows where ``actual`` is positive."""
    return (predicted / actual - 1)[actual > 0].abs().median()


def r_squared(actual, predicted):
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def _sorted_rows(rows):
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
            for column in rows.columns
        )
        rows = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row):
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [float(f"{value:.6e}") for value in row if isinstance(value, float)],
        repr(row),
    )


def max_partition_size(df):
    """Return the row count of the largest partition."""
    return max(
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
