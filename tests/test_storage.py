"""Test atomic table store commits and the sharing and cleanup of scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import make_df, rows_of, stopped_before_commit
from tillhouse.concurrency import run_concurrently
from tillhouse.storage import files, scratch, tables
from tillhouse.storage.scratch import pin, scratch_scope


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "k int, v string")


def test_update_commits_all_tables_atomically(spark, store):
    with store.update() as txn:
        txn.replace("a", make_key_value_df(spark, (1, "x")))
        txn.replace("b", make_key_value_df(spark))
        assert store.current().tables == {}
    assert rows_of(store.read("a")) == [(1, "x")]
    assert store.read("b").dtypes == [("k", "int"), ("v", "string")]


def test_interrupted_update_leaves_tables_unchanged(spark, store):
    with store.update() as txn:
        txn.replace("a", make_key_value_df(spark, (1, "old")))
    with stopped_before_commit(), store.update() as txn:
        txn.append("a", make_key_value_df(spark, (2, "new")))
        txn.claim("a", "delivery")
    assert rows_of(store.read("a")) == [(1, "old")]
    assert not store.current().has_applied("a", "delivery")


def test_snapshot_is_isolated_from_table_overwrite(spark, store):
    with store.update() as txn:
        txn.replace("a", make_key_value_df(spark, (1, "old")))
    old_snapshot = store.current()
    with store.update() as txn:
        txn.replace("a", make_key_value_df(spark, (2, "new")))
        assert store.unused_folders() == []
    assert rows_of(old_snapshot.read("a")) == [(1, "old")]
    assert store.unused_folders() == old_snapshot.folders("a")


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.update() as slow_txn:
        slow_txn.replace("a", make_key_value_df(spark, (1, "slow")))
        with store.update() as quick_txn:
            quick_txn.replace("a", make_key_value_df(spark, (1, "quick")))
    assert rows_of(store.read("a")) == [(1, "quick")]


def test_compaction_preserves_upsert_results(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LAYERS", 4)
    expected = {}
    for step in range(6):
        changes = {step: f"first in {step}", step // 2: f"changed in {step}"}
        expected |= changes
        with store.update() as txn:
            txn.upsert("a", make_key_value_df(spark, *changes.items()), ["k"])
        assert rows_of(store.read("a")) == sorted(expected.items())
        assert len(store.current().folders("a")) < 4


def test_append_rejects_schema_mismatch(spark, store):
    with store.update() as txn:
        txn.replace("a", make_key_value_df(spark))
        with pytest.raises(ValueError, match="is declared as"):
            txn.append("a", make_df(spark, [], "k bigint, v string"))


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table sales"):
        store.read("sales")


def test_pin_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in file
        for file in pin(spark.range(5)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_from_its_own_threads(spark):
    def create_scratch_file():
        return Path(urlparse(pin(spark.range(5)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, create_scratch_file)
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.make_scratch_path(spark, "step")


def test_store_detects_external_commits_without_relisting_versions(
    spark, store, monkeypatch
):
    other_store = tables.TableStore(spark, store.location)
    with other_store.update():
        pass
    assert (store.current().number, other_store.current().number) == (1, 1)
    monkeypatch.delattr(files, "last_match")
    for writer in (other_store, other_store, store):
        with writer.update():
            pass
    assert (store.current().number, other_store.current().number) == (4, 4)
