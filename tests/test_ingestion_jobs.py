"""Tests for the jobs that ingest sales and update stored tables, including reruns after an interruption."""

import csv
import shutil
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from flatcast import schemas
from flatcast.operators import cleaning
from flatcast.operators.deliveries import parse_deliveries
from flatcast.plans import ingestion
from flatcast.sources.extracts import read_extract
from flatcast.sources.tables import read_parquet
from tests.support import (
    append_part_file,
    assert_same_rows,
    day,
    parse_utc_timestamp,
    list_part_files,
    sale,
)


def test_extracts_are_aligned_to_schema_by_header(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        'month,town,flat_type,resale_price\n2001-05,"UPPER,\nEAST",3 ROOM,1e5\n2001-13,A,B,1\n'
    )
    (tmp_path / "new.csv").write_bytes(
        "\N{BYTE ORDER MARK} Resale Price ,Remaining Lease,TOWN,Flat Type,Month,Block,town\r\n"
        "5,70 years,NORTH,4 ROOM,2020-01,0012,IGNORED\r\n".encode()
    )
    (tmp_path / "empty.csv").write_text("")
    paths = [str(tmp_path / name) for name in ("new.csv", "old.csv", "empty.csv")]
    ingestion.ingest_extracts(
        spark, paths, str(tmp_path / "cleaned"), str(tmp_path / "copy")
    )
    cleaned_df = spark.read.parquet(str(tmp_path / "cleaned"))
    assert dict(cleaned_df.dtypes) == schemas.SALE_SCHEMA
    assert_same_rows(
        cleaned_df.select("month", "town", "block", "resale_price"),
        [
            (day("2001-05"), "UPPER,\nEAST", None, 100000.0),
            (day("2020-01"), "NORTH", "0012", 5.0),
        ],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_read_extract_requires_matching_headers_across_files(
    spark, tmp_path, multiline
):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\N{BYTE ORDER MARK}Month, Town ,Clerk `Note`.1\n2020-01,NORTH,x\n"
        )
    assert_same_rows(
        read_extract(spark, str(tmp_path), multiline).select("town"), [("NORTH",)] * 2
    )
    (tmp_path / "c.csv").write_text(" Town ,Month,Clerk `Note`.1\nNORTH,2020-01,x\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), multiline).collect()


@pytest.mark.parametrize("row_ids", [False, True])
def test_outputs_are_sorted_by_month_and_skewed_month_spans_files(
    spark, tmp_path, as_on_a_cluster, row_ids
):
    months = [f"{2020 - i % 20}-01" for i in range(100)] + ["2010-06"] * 200
    (tmp_path / "raw.csv").write_text(
        "month,town,flat_type,resale_price\n" + "".join(f"{m},A,B,1\n" for m in months)
    )
    output_paths = str(tmp_path / "cleaned"), str(tmp_path / "copy")
    ingestion.ingest_extracts(
        spark, [str(tmp_path / "raw.csv")], *output_paths, row_ids=row_ids
    )

    sorted_months = sorted(map(day, months))
    months_by_file = [
        pq.read_table(part)["month"].to_pylist()
        for part in list_part_files(tmp_path / "cleaned")
    ]
    assert [
        month for file_months in months_by_file for month in file_months
    ] == sorted_months
    assert max(map(len, months_by_file)) < 100
    csv_rows = [
        row
        for part in list_part_files(tmp_path / "copy")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [day(row["month"]) for row in csv_rows] == sorted_months
    assert [row.get("row_id") for row in csv_rows] == [
        str(i) if row_ids else None for i in range(300)
    ]


@pytest.mark.parametrize("n_sales, rows_per_file", [(0, 0), (300, 0), (300, 7)])
def test_csv_export_preserves_parquet_order_without_range_repartitioning(
    spark, tmp_path, as_on_a_cluster, configure, monkeypatch, n_sales, rows_per_file
):
    configure({"spark.sql.files.maxRecordsPerFile": rows_per_file})
    lines = "".join(
        f"{2020 - block % 3}-01,A,B,{block},1\n" for block in range(n_sales)
    )
    (tmp_path / "raw.csv").write_text(
        "month,town,flat_type,block,resale_price\n" + lines
    )
    write_csv_spy = Mock(wraps=ingestion.exports.write_csv)
    monkeypatch.setattr(ingestion.exports, "write_csv", write_csv_spy)
    ingestion.ingest_extracts(
        spark,
        [str(tmp_path / "raw.csv")],
        str(tmp_path / "cleaned"),
        str(tmp_path / "copy"),
    )

    parquet_blocks = [
        block
        for part in list_part_files(tmp_path / "cleaned")
        for block in pq.read_table(part)["block"].to_pylist()
    ]
    csv_readers = [
        csv.DictReader(part.read_text().splitlines())
        for part in list_part_files(tmp_path / "copy")
    ]
    assert {tuple(reader.fieldnames) for reader in csv_readers} == {
        tuple(schemas.SALE_SCHEMA)
    }
    assert [
        row["block"] for reader in csv_readers for row in reader
    ] == parquet_blocks and len(parquet_blocks) == n_sales
    assert (
        "rangepartitioning"
        not in write_csv_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_large_file_is_read_once_and_cleaned_in_parallel(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        "month,town,flat_type,resale_price\n" + '2020-01,"UPPER\nEAST",B,1\n' * 2000
    )
    observation = Observation()
    original_clean_sales = cleaning.clean_sales
    original_materialize = ingestion.materialize
    metrics = count("*").alias("n_rows"), F.max("task").alias("last_task")

    def clean_and_observe(df):
        return (
            original_clean_sales(df)
            .withColumn("task", spark_partition_id())
            .observe(observation, *metrics)
        )

    def materialize_and_truncate_source(df):
        materialized_df = original_materialize(df)
        raw_path.write_text("")
        return materialized_df

    monkeypatch.setattr(cleaning, "clean_sales", clean_and_observe)
    monkeypatch.setattr(ingestion, "materialize", materialize_and_truncate_source)
    ingestion.ingest_extracts(
        spark, [str(raw_path)], str(tmp_path / "cleaned"), str(tmp_path / "copy")
    )
    assert observation.get == {"n_rows": 2000, "last_task": 4}
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cleaned")).groupBy("town").count(),
        [("UPPER\nEAST", 2000)],
    )


def test_skewed_month_of_duplicates_is_written_by_multiple_tasks(
    spark, tmp_path, as_on_a_cluster
):
    sales_path = append_part_file(
        tmp_path / "sales", [sale()] * 900 + [sale(month="2020-01")] * 100
    )
    ingestion.store_sales_by_month(spark, sales_path, str(tmp_path / "table"))
    assert len(list_part_files(tmp_path / "table" / "sale_month=2024-01-01")) > 1
    assert len(list_part_files(tmp_path / "table" / "sale_month=2020-01-01")) == 1


def test_deliveries_use_per_file_headers_across_input_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    delivery_dir = tmp_path / "delivered"
    delivery_dir.mkdir()
    (delivery_dir / "large.csv").write_text(
        "town,block\n"
        + "".join(f"A,{block}\n" for block in range(999))
        + "town,block\n"
    )
    (delivery_dir / "small.csv").write_bytes(b'Block,Town\r\n7,"B, EAST"\r\n\r\n')
    (delivery_dir / "bare.csv").write_text("town\n")
    output_paths = str(tmp_path / "files"), str(tmp_path / "lines")
    ingestion.register_deliveries(spark, str(delivery_dir), *output_paths)

    files_df, lines_df = map(spark.read.parquet, output_paths)
    assert (dict(files_df.dtypes), dict(lines_df.dtypes), files_df.count()) == (
        schemas.DELIVERY_FILE_SCHEMA,
        schemas.DELIVERY_LINE_SCHEMA,
        3,
    )
    expected = [("A", str(block)) for block in range(999)] + [
        ("town", "block"),
        ("B, EAST", "7"),
    ]
    assert_same_rows(
        parse_deliveries(files_df, lines_df).select("town", "block"), expected
    )


def test_merge_inserts_new_sales_once_and_preserves_other_partitions(spark, tmp_path):
    features_path = str(tmp_path / "features")
    history_path = append_part_file(
        tmp_path / "history", [sale(1, "2020-01"), sale(2, "2024-01")]
    )
    ingestion.build_feature_table(spark, history_path, features_path, by_year=True)
    original_files = list_part_files(tmp_path / "features" / "year=2020")

    feed_path = append_part_file(
        tmp_path / "feed",
        [sale(2, "2020-01", resale_price=1), sale(3, "2024-01"), sale(3, "2024-01")],
    )
    ingestion.merge_new_sales(spark, feed_path, features_path)
    append_part_file(feed_path, [sale(4, "2025-02")])
    ingestion.merge_new_sales(spark, feed_path, features_path)

    merged_df = ingestion.read_features(spark, features_path).select(
        "row_id", "year", "resale_price"
    )
    assert_same_rows(
        merged_df,
        [
            (1, 2020, 400000.0),
            (2, 2024, 400000.0),
            (3, 2024, 400000.0),
            (4, 2025, 400000.0),
        ],
    )
    assert list_part_files(tmp_path / "features" / "year=2020") == original_files


def test_partitioning_features_by_year_avoids_sort_and_shuffle(spark, tmp_path):
    append_part_file(
        tmp_path / "cleaned",
        [sale(n, month=f"{1990 + n * 7 % 36}-01") for n in range(108)],
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    ingestion.build_feature_table(
        spark, str(tmp_path / "cleaned"), str(tmp_path / "features"), by_year=True
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    features_df = spark.read.parquet(str(tmp_path / "features"))
    assert_same_rows(
        features_df.select("row_id", "year"),
        [(n, 1990 + n * 7 % 36) for n in range(108)],
    )
    assert len(features_df.inputFiles()) == 36
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_merge_rejects_table_not_partitioned_by_year(spark, tmp_path):
    sales_path = append_part_file(tmp_path / "sales", [sale()])
    with pytest.raises(ValueError, match="by year"):
        ingestion.merge_new_sales(spark, sales_path, sales_path)


class TestReissuedMonths:
    """Tests for overwriting reissued months. File 2 is newer than file 1, and only file 1 covers March."""

    ISSUES = {
        1: ("2024-08-03", ["2024-02,OLD,A,1", "2024-03,OLD,A,1"]),
        2: (
            "2024-09-03",
            ["2024-02-15,NEW,A,2", "2024-02-15,NEW,A,2", "2024-01,NEW,A,withheld"],
        ),
    }
    RESULT = [
        (day("2024-01"), "NORTH", None),
        (day("2024-02-15"), "NEW", 2),
        (day("2024-02-15"), "NEW", 2),
        (day("2024-03"), "OLD", 1),
    ]

    @pytest.fixture(autouse=True)
    def stored_table(self, spark, tmp_path):
        self.spark, self.folder, self.table = spark, tmp_path, str(tmp_path / "table")
        history_path = append_part_file(
            tmp_path / "history",
            [sale(1, "2024-01"), sale(2, "2024-02"), sale(3, "2024-02-20")],
        )
        ingestion.store_sales_by_month(spark, history_path, self.table)

    def apply(self, file_id):
        delivered_at, lines = self.ISSUES[file_id]
        files_path = self.folder / f"files_{file_id}"
        lines_path = self.folder / f"lines_{file_id}"
        if not files_path.exists():
            file_record = (
                file_id,
                "issue.csv",
                parse_utc_timestamp(delivered_at),
                "month,town,flat_type,resale_price",
            )
            append_part_file(files_path, [file_record], schemas.DELIVERY_FILE_SCHEMA)
            append_part_file(
                lines_path,
                [(i, file_id, line) for i, line in enumerate(lines)],
                schemas.DELIVERY_LINE_SCHEMA,
            )
        ingestion.replace_reissued_months(
            self.spark, str(files_path), str(lines_path), self.table
        )
        return read_parquet(self.spark, self.table, ingestion.ISSUED_SALE).select(
            "month", "town", "file_id"
        )

    def test_older_file_does_not_overwrite_newer_data(self):
        self.apply(2)
        assert_same_rows(self.apply(1), self.RESULT)

    def test_rerun_restores_partition_missing_after_interruption(self):
        self.apply(1)
        assert_same_rows(self.apply(2), self.RESULT)
        shutil.rmtree(self.folder / "table" / "sale_month=2024-02-01")
        assert_same_rows(self.apply(2), self.RESULT)
        assert_same_rows(self.apply(2), self.RESULT)
