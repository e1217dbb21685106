"""Tests for streaming jobs, covering restarts, duplicate events and out-of-order events."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from cowatch.cli import main
from cowatch.sources.store import TableStore
from cowatch.streaming import serving, tables
from tests.datasets import event, write_table
from tests.support import rows, write_text


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def land(tmp_path):
    """Write rows to a new file in a table's landing directory and return the directory path."""

    def land_file(*records, table="rating_feed"):
        landing_dir = tmp_path / table
        staged_file = Path(write_table(landing_dir / "_landing", table, list(records)))
        staged_file.rename(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")
        return str(landing_dir)

    return land_file


@pytest.fixture(params=["before its commit", "after its commit"])
def crash(request, monkeypatch):
    """Run a job and fail its first micro-batch before Spark commits it to the checkpoint."""

    def run_and_crash(job, *args):
        original_merge = TableStore.merge

        def failing_merge(*merge_args):
            if request.param == "after its commit":
                original_merge(*merge_args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "merge", failing_merge)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(*args)

    return run_and_crash


def test_replayed_batch_appends_to_histories_exactly_once(
    spark, tmp_path, store, crash
):
    landing_dir = tmp_path / "landing"
    write_text(landing_dir / "a.txt", ["1,20,3", "1,10,5", "not a rating"])
    crash(tables.track_histories, spark, str(landing_dir), store.path)
    write_text(landing_dir / "later" / "b.txt", ["1,10,5", "2,10,1"])
    tables.track_histories(spark, str(landing_dir), store.path)
    histories = store.read(tables.USER_HISTORIES)
    assert rows(histories, "user_id", "history.movie_id") == [
        (1, [10, 10, 20]),
        (2, [10]),
    ]
    assert rows(spark.read.parquet(f"{store.path}.rejected"), "line") == [
        ("not a rating",)
    ]


def test_state_is_consistent_after_batch_replay(spark, land, store, crash):
    delete_event = event(1, 1, 10, minute=9, kind="remove", rating=None)
    update_event = event(2, 1, 20, minute=9, rating=2.0)
    crash(
        tables.track_ratings,
        spark,
        land(delete_event, update_event, event(3, 1, 30)),
        store.path,
    )
    stale_events = [event(4, 1, 10), event(5, 1, 20)]
    feed_path = land(
        update_event, *stale_events, event(6, 1, 30, kind="remove", rating=None)
    )
    tables.track_ratings(spark, feed_path, store.path)
    assert rows(store.read(tables.LIVE_RATINGS)) == [(1, 20, 2.0, 2, 2)]


def test_events_are_deduplicated_and_partitioned_by_date(spark, tmp_path, land):
    output = tmp_path / "events"
    first_batch = [event(1, 1, 10), event(2, None, 10)]
    tables.land_feed(spark, land(*first_batch), str(output))
    tables.land_feed(
        spark, land(*first_batch, event(3, 1, 10, -2880, delay_hours=48)), str(output)
    )
    assert rows(spark.read.parquet(str(output)), "event_id", "status") == [
        (1, "ok"),
        (3, "late"),
    ]
    assert rows(spark.read.parquet(f"{output}.rejected"), "status") == [
        ("missing_field",)
    ]
    partitions = sorted(path.name for path in output.glob("rated_on=*"))
    assert partitions == ["rated_on=2024-03-08", "rated_on=2024-03-10"]


def test_serving_raises_when_model_is_missing(spark, tmp_path, land, store):
    with pytest.raises(FileNotFoundError, match="no matrix"):
        serving.track_lists(
            spark, str(tmp_path / "nothing"), land(event(1, 3, 20)), store.path
        )


def test_command_with_trigger_interval_keeps_processing_new_files(
    spark, land, store, monkeypatch
):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while store.last_batch() < batch_id and not future.done():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    monkeypatch.setattr("cowatch.cli.get_session", lambda settings: spark)
    path_args = ["--feed-path", land(event(1, 1, 10)), "--store-path", store.path]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            main, ["track-ratings", *path_args, "--interval", "1 second"]
        )
        try:
            wait_for_batch(0)
            land(event(2, 1, 20))
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert rows(store.read(tables.LIVE_RATINGS), "movie_id") == [(10,), (20,)]
