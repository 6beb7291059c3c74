"""Tests that streams match batch results across micro-batch boundaries, restarts and failures. Invalid messages are synthetic."""

import csv

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, get_json_object, raise_error, when

from flatcast import schemas
from flatcast.models.forecaster import Forecaster
from flatcast.plans.ingestion import register_deliveries
from flatcast.plans.log_reviews import export_log
from flatcast.plans.panel_store import store_town_panel
from flatcast.queries import streams
from flatcast.sources.state import StateStore
from flatcast.sources.tables import read_parquet, read_table
from flatcast.streaming import (
    landing,
    monitors,
    publishing,
    running,
    scoring,
    topics,
    town_prices,
)
from flatcast.streaming.prediction_log import PredictionLog
from tests.support import (
    append_part_file,
    assert_same_rows,
    day,
    delete_last_commit,
    create_df,
    parse_utc_timestamp,
    median_relative_error,
    make_message,
    list_part_files,
    make_request,
    run_sql,
    sale,
)

THREE_MONTH_SALES = [
    sale(1, "2024-01", "NORTH", 1),
    sale(2, "2024-02", "NORTH", 2),
    sale(3, "2024-04", "NORTH", 3),
]


def score_in_batch(spark, data_dir, forecaster_path):
    valid_df = spark.createDataFrame(
        run_sql(data_dir, streams.DECODE_REQUEST_STREAM_SQL)
    ).drop("message_id")
    return Forecaster.load(spark, forecaster_path).quote(valid_df)


def publish_messages(topic_path, *messages):
    return append_part_file(topic_path, messages, schemas.MESSAGE_SCHEMA)


def test_prediction_log_matches_batch_scoring(
    spark, market_dir, shared_forecaster, caplog
):
    log_df = streams.score_request_stream(spark, market_dir)
    assert_same_rows(log_df, score_in_batch(spark, market_dir, shared_forecaster))
    assert "skipped" in caplog.text
    log_pdf = log_df.toPandas()
    assert (
        median_relative_error(log_pdf.resale_price, log_pdf.predicted_resale_price)
        < 0.25
    )


def test_resumed_log_keeps_existing_rows_and_appends_each_message_once(
    spark, odd_dir, shared_forecaster
):
    expected_df = read_table(spark, odd_dir, "prediction_log").union(
        score_in_batch(spark, odd_dir, shared_forecaster)
    )
    assert_same_rows(streams.resume_prediction_log(spark, odd_dir), expected_df)


def test_failed_write_does_not_lose_or_duplicate_rows(
    spark, forecaster_path, tmp_path, monkeypatch
):
    topic_path = tmp_path / "topic"
    log = PredictionLog(spark, str(tmp_path / "log"))
    scoring.score_requests(
        spark,
        publish_messages(topic_path, make_message(1, make_request(town="A"))),
        forecaster_path,
        log.path,
        once=True,
    )
    publish_messages(topic_path, make_message(2, make_request(town="B")))
    publish_messages(
        topic_path,
        make_message(3, make_request(town="C")),
        make_message(4, make_request(town="FAIL")),
    )

    original_quote = Forecaster.quote
    failing_town_col = when(col("town") == "FAIL", raise_error("lost")).otherwise(
        col("town")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Forecaster,
            "quote",
            lambda self, df: original_quote(self, df).withColumn(
                "town", failing_town_col
            ),
        )
        scoring.score_requests(
            spark, str(topic_path), forecaster_path, log.path, once=True
        )
    assert [row.town for row in log.read().collect()] == ["A"]

    scoring.score_requests(spark, str(topic_path), forecaster_path, log.path, once=True)
    delete_last_commit(log.path)
    scoring.score_requests(spark, str(topic_path), forecaster_path, log.path, once=True)
    assert sorted(row.town for row in log.read().collect()) == ["A", "B", "C", "FAIL"]


def test_scorer_requires_model_before_creating_log_with_header(
    spark, forecaster_path, tmp_path
):
    topic_path = tmp_path / "topic"
    log_path = tmp_path / "log"
    topic_path.mkdir()
    with pytest.raises(FileNotFoundError):
        scoring.score_requests(
            spark, str(topic_path), str(tmp_path / "absent"), str(log_path), once=True
        )
    assert not log_path.exists()
    scoring.score_requests(
        spark, str(topic_path), forecaster_path, str(log_path), once=True
    )
    assert (log_path / "header.csv").read_text().strip().split(",") == list(
        schemas.PREDICTION_LOG_SCHEMA
    )
    assert PredictionLog(spark, str(log_path)).read().isEmpty()


def test_running_scorer_appends_until_interrupted(
    spark, forecaster_path, tmp_path, monkeypatch
):
    topic_path = publish_messages(tmp_path / "topic", make_message(1, make_request()))
    log = PredictionLog(spark, str(tmp_path / "log"))

    def after_batch(progress):
        if progress.batchId > 0:
            raise KeyboardInterrupt
        publish_messages(topic_path, make_message(2, make_request()))

    monkeypatch.setattr(running, "TRIGGER_SECONDS", 1)
    monkeypatch.setattr(scoring, "report_skipped", after_batch)
    with pytest.raises(KeyboardInterrupt):
        scoring.score_requests(spark, topic_path, forecaster_path, log.path)
    assert log.read().count() == 2 and not spark.streams.active


def test_each_message_is_decoded_or_quarantined_exactly_once(spark, tmp_path):
    decoded_path = str(tmp_path / "decoded")
    rejected_path = str(tmp_path / "rejected")
    for first_id in (0, 2):
        topic_path = publish_messages(
            tmp_path / "topic",
            make_message(first_id, make_request()),
            make_message(first_id + 1, "heartbeat"),
        )
        scoring.decode_requests(spark, topic_path, decoded_path, once=True)
        scoring.quarantine_messages(spark, topic_path, rejected_path, once=True)
        delete_last_commit(rejected_path)
    assert_same_rows(
        spark.read.parquet(decoded_path).select("message_id"), [(0,), (2,)]
    )
    assert_same_rows(
        spark.read.parquet(rejected_path),
        [(1, "malformed", "heartbeat"), (3, "malformed", "heartbeat")],
    )


def test_hourly_metrics_handle_late_messages_and_batch_replay(spark, tmp_path):
    hourly_path = str(tmp_path / "hourly")
    topic_path = publish_messages(
        tmp_path / "topic",
        make_message(1, make_request(resale_price=100)),
        make_message(2, make_request(), "2025-06-30 08:00"),
    )
    monitors.track_hourly_requests(spark, topic_path, hourly_path, once=True)
    delete_last_commit(hourly_path)
    publish_messages(
        topic_path,
        make_message(3, make_request(resale_price=200), "2025-05-01 10:00"),
        make_message(4, make_request(resale_price=None)),
    )
    monitors.track_hourly_requests(spark, topic_path, hourly_path, once=True)
    metrics_df = monitors.read_hourly_requests(spark, hourly_path).select(
        "n_requests", "n_priced", "mean_price"
    )
    assert_same_rows(metrics_df, [(3, 2, 150.0), (1, 1, 455000.0)])


def test_backlog_is_fully_processed_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "BATCH_BYTES", 1)
    for message_id in range(3):
        topic_path = publish_messages(
            tmp_path / "topic", make_message(message_id, make_request())
        )
    hourly_path = str(tmp_path / "hourly")
    monitors.track_hourly_requests(
        spark, topic_path, hourly_path, once=True, state_partitions=2
    )
    assert (
        StateStore(spark, hourly_path).version == 2
        and spark.conf.get("spark.sql.shuffle.partitions") != "2"
    )
    assert_same_rows(
        monitors.read_hourly_requests(spark, hourly_path).select("n_requests"), [(3,)]
    )


def test_streaming_error_metrics_match_batch_result(
    spark, market_dir, shared_forecaster
):
    scored_pdf = (
        score_in_batch(spark, market_dir, shared_forecaster)
        .where("resale_price > 0")
        .toPandas()
    )
    expected = []
    for town, town_pdf in scored_pdf.groupby("town"):
        prices = town_pdf.resale_price
        predictions = town_pdf.predicted_resale_price
        errors = (predictions - prices).abs()
        expected.append(
            (
                town,
                len(town_pdf),
                prices.mean(),
                predictions.mean(),
                errors.mean(),
                (errors**2).mean() ** 0.5,
            )
        )
    assert_same_rows(streams.stream_prediction_error(spark, market_dir), expected)


def test_redelivered_sale_is_deduplicated_across_restarts(spark, tmp_path):
    history_path = append_part_file(tmp_path / "history", THREE_MONTH_SALES)
    topic = topics.FolderTopic(spark, str(tmp_path / "topic"))
    for sales in (
        [sale(10), sale(10), sale(11, town="NO HISTORY")],
        [sale(10), sale(12)],
    ):
        feed_path = append_part_file(
            tmp_path / "feed", sales, schemas.REGISTERED_SALE_SCHEMA
        )
        publishing.enrich_new_sales(
            spark, feed_path, history_path, topic.path, str(tmp_path), once=True
        )
        delete_last_commit(tmp_path)
    assert_same_rows(
        topic.read().select(get_json_object("payload", "$.row_id")), [("10",), ("12",)]
    )


def test_each_delivery_is_ingested_once_using_its_own_header(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    deliveries = {
        1: ("month,town,flat_type,resale_price", "2024-01,A,X,1"),
        2: ("Resale Price,Town,Month,Flat Type", "2,B,2024-02,X"),
    }
    for file_id, (header, line) in deliveries.items():
        file_record = (file_id, "issue.csv", parse_utc_timestamp("2024-08-03"), header)
        line_records = [
            (index, file_id, text)
            for index, text in enumerate([line, line, header, '"broken'])
        ]
        files_path = append_part_file(
            tmp_path / "files", [file_record], schemas.DELIVERY_FILE_SCHEMA
        )
        lines_path = append_part_file(
            tmp_path / "lines", line_records, schemas.DELIVERY_LINE_SCHEMA
        )
        landing.ingest_deliveries(
            spark, files_path, lines_path, landing_path, once=True
        )
        delete_last_commit(landing_path)
    landed_df = read_parquet(spark, landing_path, landing.LANDING_SCHEMA).select(
        "file_id", "town", "resale_price"
    )
    assert_same_rows(landed_df, [(1, "A", 1.0), (2, "B", 2.0)] * 2)


def read_landed_towns(spark, landing_path):
    return sorted(
        row.town
        for row in read_parquet(spark, landing_path, landing.LANDING_SCHEMA).collect()
    )


def test_incremental_registration_ingests_only_new_files(spark, tmp_path):
    delivery_dir = tmp_path / "delivered"
    paths = [str(tmp_path / name) for name in ("files", "lines", "landing")]
    delivery_dir.mkdir()
    for town in ("T1", "T2", None):
        if town:
            (delivery_dir / f"{town}.csv").write_text(
                f"month,town,flat_type,resale_price\n2024-01,{town},X,1\n"
            )
        register_deliveries(spark, str(delivery_dir), *paths[:2])
        landing.ingest_deliveries(spark, *paths, once=True)
    assert read_landed_towns(spark, paths[2]) == ["T1", "T2"]


def test_lines_are_buffered_until_file_metadata_arrives(spark, tmp_path):
    files_path, lines_path, landing_path = (
        str(tmp_path / name) for name in ("files", "lines", "landing")
    )
    file_records = {
        n: (
            n,
            "issue.csv",
            parse_utc_timestamp("2024-08-03"),
            "month,town,flat_type,resale_price",
        )
        for n in (1, 2)
    }
    append_part_file(
        lines_path,
        [(n, n, f"2024-01,T{n},X,1") for n in file_records],
        schemas.DELIVERY_LINE_SCHEMA,
    )
    for file_id, expected in ((2, ["T2"]), (1, ["T1", "T2"])):
        append_part_file(
            files_path, [file_records[file_id]], schemas.DELIVERY_FILE_SCHEMA
        )
        landing.ingest_deliveries(
            spark, files_path, lines_path, landing_path, once=True
        )
        assert read_landed_towns(spark, landing_path) == expected
    delete_last_commit(landing_path)
    landing.ingest_deliveries(spark, files_path, lines_path, landing_path, once=True)
    assert read_landed_towns(spark, landing_path) == expected


def test_failure_after_publish_does_not_duplicate_requests(
    spark, tmp_path, monkeypatch
):
    history_path = append_part_file(tmp_path / "history", THREE_MONTH_SALES)
    topic_path = str(tmp_path / "topic")
    feed_path = append_part_file(
        tmp_path / "feed", [sale(10)], schemas.REGISTERED_SALE_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StateStore, "replace")
        publishing.enrich_new_sales(
            spark, feed_path, history_path, topic_path, str(tmp_path), once=True
        )
    publishing.enrich_new_sales(
        spark, feed_path, history_path, topic_path, str(tmp_path), once=True
    )
    assert spark.read.parquet(topic_path).count() == 1


def test_exported_log_is_readable_without_spark(spark, forecaster_path, tmp_path):
    log = PredictionLog(spark, str(tmp_path / "log"))
    towns = [' É, "OLD"\n\\', "TWICE", "TWICE"]
    log.add_earlier_rows(
        create_df(
            spark,
            [make_request(town=town) for town in towns],
            schemas.PREDICTION_LOG_SCHEMA,
        )
    )
    for single_file in (False, True):
        towns.append(f"NEW,\r\n{single_file}")
        topic_path = publish_messages(
            tmp_path / "topic", make_message(len(towns), make_request(town=towns[-1]))
        )
        scoring.score_requests(spark, topic_path, forecaster_path, log.path, once=True)
        (tmp_path / "log" / "appended" / "part-unfinished.csv").write_text(
            "timestamp,town\n2025-05-01,LOST\n"
        )
        export_log(spark, log.path, str(tmp_path / "export"), single_file)

        file_contents = (
            part.read_bytes().decode() for part in list_part_files(tmp_path / "export")
        )
        readers = [
            csv.DictReader(text.splitlines(keepends=True)) for text in file_contents
        ]
        assert sorted(row["town"] for reader in readers for row in reader) == sorted(
            towns
        )
        assert all(
            reader.fieldnames == list(schemas.PREDICTION_LOG_SCHEMA)
            for reader in readers
        )
        assert (len(readers) == 1) == single_file


def test_lag_snapshot_counts_late_and_duplicate_sales_once(spark, tmp_path):
    panel_path = str(tmp_path / "panel")
    snapshot_path = str(tmp_path / "snapshot")
    store_town_panel(
        spark, append_part_file(tmp_path / "history", THREE_MONTH_SALES), panel_path
    )
    april_sale = sale(10, "2024-04", resale_price=5)
    for sales in (
        [april_sale, THREE_MONTH_SALES[2]],
        [april_sale, sale(11, "2024-03", resale_price=7)],
    ):
        town_prices.track_lag_snapshot(
            spark,
            append_part_file(tmp_path / "feed", sales),
            panel_path,
            snapshot_path,
            once=True,
        )
        delete_last_commit(snapshot_path)
    assert_same_rows(
        town_prices.read_lag_snapshot(spark, snapshot_path),
        [("NORTH", day("2024-04"), 4.0, 7.0, 2.0)],
    )


def test_identical_payloads_get_unique_message_ids(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    for _ in range(2):
        topic.publish(create_df(spark, [("{}",)] * 5, {"payload": "string"}))
    assert topic.read().select("message_id").distinct().count() == 10


def test_open_topic_parses_and_validates_kafka_uri(spark):
    topic = topics.open_topic(spark, "kafka://a:9092,b:9092/requests")
    assert topic == topics.KafkaTopic(spark, "a:9092,b:9092", "requests")
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        topics.open_topic(spark, "kafka://a:9092")


def test_kafka_publish_once_skips_already_published_batches(
    spark, tmp_path, monkeypatch
):
    published_rows = []
    monkeypatch.setattr(
        topics.KafkaTopic,
        "publish",
        lambda _, payloads_df: published_rows.extend(payloads_df.collect()),
    )
    topic = topics.open_topic(spark, "kafka://a:9092/requests")
    for batch_key in "aab":
        topic.publish_once(
            create_df(spark, [(batch_key,)], {"payload": "string"}),
            batch_key,
            str(tmp_path / "sent"),
        )
    assert_same_rows(published_rows, [("a",), ("b",)])


def test_payloads_round_trip_through_kafka_records_as_utf8(spark):
    produced_df = topics.to_kafka_records(
        create_df(spark, [("É湖",)], {"payload": "string"})
    )
    assert produced_df.first().asDict() == {"value": "É湖".encode()}
    consumed_df = produced_df.selectExpr(
        "value",
        "explode(array(0, 1)) AS partition",
        "7L AS offset",
        "now() AS timestamp",
    )
    assert_same_rows(
        topics.from_kafka_records(consumed_df).drop("received_at"),
        [(7, "É湖"), (2**48 + 7, "É湖")],
    )
