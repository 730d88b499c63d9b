"""Test versioned stores and scratch space."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted, create_session
from wrackline.operators.concurrency import run_concurrently
from wrackline.sources import scratch
from wrackline.sources.store import (
    Transaction,
    ConcurrentChangeError,
    Snapshot,
    changing,
)

SCHEMA = "key int, name string"


@pytest.fixture
def store(spark, tmp_path) -> str:
    root = str(tmp_path / "a store")
    with changing(spark, root) as txn:
        txn.append(
            "things", create_df(spark, SCHEMA, [(1, "one"), (2, "two")]).coalesce(1)
        )
        txn.append("things", create_df(spark, SCHEMA, [(3, "three")]).coalesce(1))
    return root


def test_failed_transaction_is_not_visible_to_readers(spark, store):
    with pytest.raises(ZeroDivisionError), changing(spark, store) as txn:
        txn.replace("things", create_df(spark, SCHEMA, []))
        txn.append("others", create_df(spark, SCHEMA, [(1 // 0, "never")]))
    snapshot = Snapshot(spark, store)
    assert (snapshot.version, snapshot.names, snapshot.read("things").count()) == (
        1,
        ["things"],
        3,
    )


def test_snapshot_is_isolated_from_later_commits(spark, store):
    old_snapshot = Snapshot(spark, store)
    with changing(spark, store) as txn:
        txn.replace("things", create_df(spark, SCHEMA, [(9, "nine")]))
    assert old_snapshot.read("things").count() == 3
    assert collect_sorted(Snapshot(spark, store).read("things")) == [(9, "nine")]


def test_second_concurrent_commit_is_rejected(spark, store):
    first_txn = Transaction(spark, store)
    second_txn = Transaction(spark, store)
    first_txn.publish()
    with pytest.raises(ConcurrentChangeError):
        second_txn.publish()


def test_snapshot_resolves_latest_version(spark, store):
    for version in range(2, 11):
        Transaction(spark, store).publish()
        assert Snapshot(spark, store).version == version


def test_merge_rewrites_only_affected_directories(spark, store):
    files_before = set(Snapshot(spark, store).read("things").inputFiles())
    with changing(spark, store) as txn:
        txn.merge(
            "things", create_df(spark, SCHEMA, [(2, "TWO"), (4, "four")]), ["key"]
        )
    snapshot = Snapshot(spark, store)
    assert collect_sorted(snapshot.read("things")) == [
        (1, "one"),
        (2, "TWO"),
        (3, "three"),
        (4, "four"),
    ]
    assert len(files_before & set(snapshot.read("things").inputFiles())) == 1
    assert [Path(path).is_dir() for path in snapshot.paths("things")] == [True, True]

    (unused_dir,) = snapshot.unused_folders()
    assert collect_sorted(spark.read.parquet(unused_dir)) == [(1, "one"), (2, "two")]


def test_compaction_preserves_rows(spark, store):
    with changing(spark, store) as txn:
        txn.compact("things")
    assert len(txn.paths("things")) == 1
    assert collect_sorted(txn.read("things")) == [(1, "one"), (2, "two"), (3, "three")]


def test_append_split_routes_rows_to_multiple_tables(spark, store):
    df = create_df(spark, SCHEMA, [(4, "four"), (5, None)])
    columns_by_table = {
        "things": ["key", "name"],
        "nameless": ["key"],
        "unused": ["name"],
    }
    with changing(spark, store) as txn:
        txn.append_split(
            df, F.expr("IF(name IS NULL, 'nameless', 'things')"), columns_by_table
        )
    snapshot = Snapshot(spark, store)
    assert [collect_sorted(snapshot.read(name))[-1:] for name in columns_by_table] == [
        [(4, "four")],
        [(5,)],
        [],
    ]
    assert snapshot.unused_folders() == []


def test_copied_store_is_self_contained(spark, store, tmp_path):
    copy_path = shutil.copytree(store, tmp_path / "copy")
    df = Snapshot(spark, str(copy_path)).read("things")
    assert df.count() == 3
    assert all("/copy/" in path for path in df.inputFiles())


def test_unknown_table_error_includes_table_name(spark, store):
    with pytest.raises(LookupError, match="no table others"):
        Snapshot(spark, store).read("others")


def with_checkpoint_dir(spark, checkpoint_dir: str) -> SparkSession:
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return create_session(
        spark, allow_core_settings | {"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("belongs to someone else")
    session = with_checkpoint_dir(spark, str(tmp_path))
    with scratch.scratch_scope(session):
        (materialized_df,) = run_concurrently(
            session, lambda: scratch.materialize(session.range(3))
        )
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = with_checkpoint_dir(spark, "")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ), scratch.scratch_scope(session):
        pass
