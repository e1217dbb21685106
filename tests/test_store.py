"""Tests for merges, compaction and snapshot reads in ``TableStore``."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cowatch.sources.store import BUCKETS_SETTING, Table, TableStore
from tests.support import make_df, rows, settings, write_text

PRICES = Table("prices", "id int, price int", key=("id",))
NOTES = Table("notes", "note string")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def get_bucket_names(files):
    return {Path(file).parent.name for file in files}


def merge(store, prices, note="note"):
    changes = make_df(store.spark, "id int, price int, deleted boolean", prices)
    store.merge({PRICES: changes, NOTES: make_df(store.spark, NOTES.schema, [(note,)])})


def test_new_store_has_empty_tables(store):
    assert (rows(store.read(PRICES)), rows(store.read(NOTES))) == ([], [])


def test_read_applies_latest_change_per_key(spark, store):
    store.replace(
        {PRICES: make_df(spark, PRICES.schema, [(1, 10), (2, 20), (3, 30), (4, 40)])}
    )
    merge(store, [(1, 11, False), (2, None, True), (3, 31, False), (9, None, True)])
    previous_version = store.read(PRICES)
    merge(store, [(1, None, True), (2, 22, False), (3, None, False)])
    assert rows(store.read(PRICES)) == [(2, 22), (3, None), (4, 40)]
    lookup_keys = make_df(spark, "id int", [(1,), (2,), (2,), (4,)])
    assert rows(store.read(PRICES, matching=lookup_keys)) == [(2, 22), (4, 40)]
    assert rows(previous_version) == [(1, 11), (3, 31), (4, 40)]


def test_compaction_preserves_table_contents(store, monkeypatch):
    monkeypatch.setattr("cowatch.sources.store.MERGES_PER_SNAPSHOT", 2)
    with settings(store.spark, {BUCKETS_SETTING: "1"}):
        merge(store, [(1, 10, False), (2, 20, False)], "a")
    merge(store, [(1, None, True)], "b")
    merge(store, [(3, 30, False)], "c")
    assert rows(store.read(PRICES)) == [(2, 20), (3, 30)]
    assert rows(store.read(NOTES)) == [("a",), ("b",), ("c",)]
    assert len(store.superseded(PRICES)) == 2


def test_failed_merge_leaves_tables_unchanged(spark, store):
    merge(store, [(1, 10, False)], "first")
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("string").alias("note")
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.merge(
            {PRICES: make_df(spark, PRICES.schema, [(1, 99)]), NOTES: failing_df}
        )
    assert rows(store.read(PRICES)) == [(1, 10)]
    merge(store, [(2, 20, False)], "second")
    assert rows(store.read(PRICES)) == [(1, 10), (2, 20)]


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(
    spark, store, monkeypatch
):
    monkeypatch.setattr("cowatch.sources.store.MERGES_PER_SNAPSHOT", 2)
    prices = {key: 1 for key in range(5000)}
    with settings(spark, {BUCKETS_SETTING: "16"}):
        store.replace({PRICES: make_df(spark, PRICES.schema, list(prices.items()))})
    files_before = set(Path(store.path, PRICES.name).rglob("part-*"))
    merge(store, [(7, 2, False)])
    merge(store, [(7, 3, False)])
    result = store.read(PRICES, matching=make_df(spark, "id bigint", [(7,)]))
    new_files = set(Path(store.path, PRICES.name).rglob("part-*")) - files_before

    assert len(get_bucket_names(files_before)) == 16
    assert len(get_bucket_names(new_files)) == 1 and get_bucket_names(
        result.inputFiles()
    ) == get_bucket_names(new_files)
    assert len(store.superseded(PRICES)) == 3
    assert rows(result) == [(7, 3)]
    assert dict(rows(store.read(PRICES))) == prices | {7: 3}


def test_compaction_is_staggered_and_rewrites_appended_rows_once(
    spark, store, monkeypatch
):
    monkeypatch.setattr("cowatch.sources.store.MERGES_PER_SNAPSHOT", 2)
    notes = [(f"note {number}",) for number in range(200)]
    with settings(spark, {BUCKETS_SETTING: "2"}):
        for start in range(0, 200, 40):
            store.merge(
                {NOTES: make_df(spark, NOTES.schema, notes[start : start + 40])}
            )
    commits = Path(store.path, NOTES.name).iterdir()
    assert sorted(len(list(c.glob("bucket=*"))) for c in commits) == [1] * 4 + [2] * 5
    on_disk = spark.read.parquet(f"{store.path}/{NOTES.name}", recursiveFileLookup=True)
    assert rows(on_disk.groupBy("note").count().agg(F.max("count"))) == [(2,)]
    assert rows(store.read(NOTES)) == sorted(notes)


def test_unrelated_files_in_manifest_directory_are_ignored(store):
    merge(store, [(1, 10, False)])
    for name in ("notes.txt", "000000001.json.bak", "zzz.json"):
        write_text(Path(store.path, "manifests", name), ["stray"])
    merge(store, [(2, 20, False)])
    assert rows(store.read(PRICES)) == [(1, 10), (2, 20)]


def test_frozen_store_ignores_later_commits(spark, store):
    merge(store, [(1, 10, False)])
    frozen_store = TableStore(spark, store.path, frozen=True)
    merge(store, [(1, 11, False)])
    assert rows(frozen_store.read(PRICES)) == [(1, 10)]
