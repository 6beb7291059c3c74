"""Round-trip tests for exports, using synthetic edge-case strings."""

import random

import pandas as pd

from flatcast.sources import exports
from tests.support import assert_same_rows, create_df, list_part_files

SCHEMA = {"label": "string", "amount": "double", "note": "string"}


def make_edge_case_rows():
    rng = random.Random(5)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "'",
        "é",
        "湖",
        "NA",
    ]
    strings = [
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(600)
    ] + [None, "x" * 20000]
    return [
        (label, rng.choice([1 / 3, 1e-300, None]), rng.choice(strings))
        for label in strings
    ] + [(None, None, None)]


def test_csv_parquet_and_json_round_trip(spark, tmp_path):
    rows = make_edge_case_rows()
    exports.export_formats(create_df(spark, rows, SCHEMA), str(tmp_path))
    csv_rows = [
        ("csv", label or None, amount, note or None) for label, amount, note in rows
    ]
    lossless_rows = [
        (file_format, *row) for file_format in ("parquet", "json") for row in rows
    ]
    assert_same_rows(
        exports.read_exports(spark, str(tmp_path), SCHEMA), csv_rows + lossless_rows
    )


def test_csv_can_distinguish_empty_string_from_null(spark, tmp_path):
    rows = make_edge_case_rows()
    exports.write_csv(create_df(spark, rows, SCHEMA), str(tmp_path))
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True), rows
    )


def test_export_overwrites_existing_output_and_supports_single_file(spark, tmp_path):
    exports.export_formats(spark.range(100, numPartitions=4), str(tmp_path))
    exports.export_formats(
        spark.range(8, numPartitions=4), str(tmp_path), single_file=True
    )
    assert exports.read_exports(spark, str(tmp_path), {"id": "bigint"}).count() == 3 * 8
    assert (
        len(list_part_files(tmp_path / "csv"))
        == len(list_part_files(tmp_path / "json"))
        == 1
    )


def test_single_partition_writes_one_sorted_file_for_large_input(spark, tmp_path):
    df = spark.range(5_000_100, numPartitions=4).selectExpr("int(-id) AS n")
    exports.write_csv(exports.to_single_partition(df, ["n"]), str(tmp_path))
    (output_df,) = map(pd.read_csv, list_part_files(tmp_path))
    assert len(output_df) == 5_000_100 and output_df.n.is_monotonic_increasing
