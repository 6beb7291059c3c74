"""Tests that persisted state survives failures and that reads per micro-batch stay bounded as a stream runs."""

import pyarrow.parquet as pq
import pytest

from flatcast import schemas
from flatcast.plans.panel_store import store_town_panel
from flatcast.sources import files, id_sets
from flatcast.sources.id_sets import IdSet
from flatcast.sources.state import PARTITION_COLUMN, ExactlyOnceAppender, StateStore
from flatcast.streaming import monitors, publishing, running, town_prices
from tests.support import (
    append_part_file,
    assert_same_rows,
    delete_last_commit,
    create_df,
    make_message,
    make_request,
    sale,
)

N_BATCHES = 5
VALUE_SCHEMA = {"value": "string", PARTITION_COLUMN: "int"}


def stop(*_):
    raise OSError("stopped")


def test_readers_see_previous_version_until_replace_commits(
    spark, tmp_path, monkeypatch
):
    StateStore(spark, str(tmp_path)).replace(
        {"t": create_df(spark, [("old", -1), ("other", 2)], VALUE_SCHEMA)}
    )
    updates = {"t": create_df(spark, [("new", -1)], VALUE_SCHEMA)}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", stop)
        StateStore(spark, str(tmp_path)).replace(updates)
    # Simulate a manifest truncated by an interrupted write.
    (tmp_path / "manifest_1.json").write_text('[1, {"t"')
    previous_df = StateStore(spark, str(tmp_path)).read("t", {"value": "string"})
    StateStore(spark, str(tmp_path)).replace(updates)
    assert_same_rows(previous_df, [("old",), ("other",)])
    assert_same_rows(
        StateStore(spark, str(tmp_path)).read("t", {"value": "string"}),
        [("new",), ("other",)],
    )


def test_id_set_supports_full_int64_range(spark, tmp_path):
    state = StateStore(spark, str(tmp_path))
    seen_ids = [0, 63, 64, -1, 2**63 - 1, -(2**63)]
    new_ids = [1, 62, -64, 2**40]
    for id_batch in (seen_ids[::2], seen_ids[1::2]):
        state.replace(IdSet(state, "ids").adding(create_df(spark, map(sale, id_batch))))
    unseen_df = IdSet(state, "ids").unseen(
        create_df(spark, map(sale, seen_ids + new_ids * 2))
    )
    assert_same_rows(unseen_df.select("row_id"), zip(new_ids))


@pytest.mark.parametrize("n_moves", [0, 1])
def test_interrupted_append_completes_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, n_moves
):
    paths = [str(tmp_path / name) for name in ("record", "a", "b")]
    df = spark.range(3)
    side_effects = iter([files.move_into] * n_moves + [stop])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_into", lambda *args: next(side_effects)(*args))
        ExactlyOnceAppender(spark, *paths).append("first", df, df)
    ExactlyOnceAppender(spark, *paths).append("first", df, df)
    assert [spark.read.parquet(path).count() for path in paths[1:]] == [3, 3]


@pytest.mark.parametrize("stream", ["snapshot", "enrich", "live", "hourly", "error"])
def test_files_and_rows_read_per_batch_are_bounded(
    spark, forecaster_path, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(running, "BATCH_BYTES", 1)
    monkeypatch.setattr(id_sets, "RANGE_BITS", 7)
    history_path = append_part_file(
        tmp_path / "history", [sale(-n, f"2024-0{n}") for n in (1, 2, 3)]
    )
    for n in range(N_BATCHES):
        feed_path = append_part_file(
            tmp_path / "feed",
            [sale(64 * n, "2024-03"), sale(-1)],
            schemas.REGISTERED_SALE_SCHEMA,
        )
        topic_path = append_part_file(
            tmp_path / "topic",
            [make_message(n, make_request(), f"2025-05-0{1 + n // 2} 0{n}:00")],
            schemas.MESSAGE_SCHEMA,
        )
    output_path = str(tmp_path / "output")
    panel_path = str(tmp_path / "panel")
    job, *job_args = {
        "snapshot": (town_prices.track_lag_snapshot, feed_path, panel_path),
        "enrich": (
            publishing.enrich_new_sales,
            feed_path,
            history_path,
            str(tmp_path / "requests"),
        ),
        "live": (
            town_prices.score_with_live_lags,
            feed_path,
            history_path,
            forecaster_path,
        ),
        "hourly": (monitors.track_hourly_requests, topic_path),
        "error": (monitors.track_prediction_error, topic_path, forecaster_path),
    }[stream]
    if stream == "snapshot":
        store_town_panel(spark, history_path, panel_path)

    read_stats, reader_cls = [], type(spark.read)

    def read_parquet_spy(self, *paths, original_read=reader_cls.parquet):
        df = original_read(self, *paths)
        file_paths = [
            uri.removeprefix("file://")
            for uri in df.inputFiles()
            if str(tmp_path) in uri
        ]
        read_stats.append(
            (
                len(file_paths),
                sum(pq.read_metadata(path).num_rows for path in file_paths),
            )
        )
        return df

    monkeypatch.setattr(reader_cls, "parquet", read_parquet_spy)
    job(spark, *job_args, output_path, once=True)
    assert (tmp_path / "output" / "_progress" / "commits" / str(N_BATCHES - 1)).exists()
    delete_last_commit(output_path)
    job(spark, *job_args, output_path, once=True)
    assert all(n_files <= 2 and n_rows <= 3 for n_files, n_rows in read_stats)
