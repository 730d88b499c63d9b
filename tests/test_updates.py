"""Test that stored tables reach the same state despite out-of-order messages, redelivery and crashes."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, collect_sorted
from wrackline.catalog import all_jobs
from wrackline.cleaning.rules import clean_samples
from wrackline.definitions import load_sql_definition
from wrackline.incremental import samples
from wrackline.incremental.dimensions import append_new_members
from wrackline.incremental.samples import REGION_TOTALS, YEAR_TOTALS, SampleTable
from wrackline.intake.archive import get_malformed_records, unpack
from wrackline.intake.deliveries import SAMPLES
from wrackline.sources.csv_input import CsvFolder
from wrackline.sources.scratch import materialize
from wrackline.sources.store import Transaction, Snapshot, changing
from wrackline.sources.tables import raw_tables, read_table
from wrackline.streaming import alerts, feed, replay, star
from wrackline.streaming.csv_ingest import CLEAN_SAMPLES, ingest_csv
from wrackline.streaming.sink import catch_up
from wrackline.warehouse.model import DATE, LOCATION, REGION

# Maps each feed job's name to its streaming function and a function that reads its result from the store.
FEED_JOBS = {
    "stream_star_append": (star.append_to_star, star.appended_samples),
    "stream_region_totals": (feed.track_region_totals, feed.region_totals),
    "stream_daily_intake": (
        feed.track_daily_intake,
        lambda snapshot: snapshot.read(feed.DAILY_INTAKE),
    ),
    "stream_critical_alerts": (
        alerts.raise_alerts,
        lambda snapshot: snapshot.read(alerts.ALERTS),
    ),
}


@pytest.fixture
def pieces(spark, awkward_folder) -> list[DataFrame]:
    """Split the out-of-order feed into two batches. Some messages are delivered in both."""
    feed_df = read_table(spark, awkward_folder, "sample_feed")
    return [
        feed_df.filter(f"_metadata.row_index {operator} 150").select(*feed_df.columns)
        for operator in (">=", "<")
    ]


def crash_while_publishing(start_job, crash_after_commit: bool) -> None:
    """Run a stream and inject a failure immediately before or after its next batch is committed to the store."""
    original_publish = Transaction.publish

    def failing_publish(txn: Transaction) -> None:
        if crash_after_commit:
            original_publish(txn)
        raise ConnectionError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "publish", failing_publish)
        catch_up(start_job())


def test_merge_is_order_independent_and_idempotent(
    spark, awkward_folder, pieces, tmp_path
):
    table = SampleTable(summaries=[YEAR_TOTALS])
    with changing(spark, tmp_path) as txn:
        table.initialize(txn, read_table(spark, awkward_folder, "plastic_samples"))
    for batch_df in pieces:
        with changing(spark, tmp_path) as merge_txn:
            table.merge(merge_txn, batch_df)
    with changing(spark, tmp_path) as replay_txn:
        table.merge(replay_txn, pieces[0])

    assert list(map(replay_txn.paths, replay_txn.names)) == list(
        map(merge_txn.paths, merge_txn.names)
    )
    assert_matches_sql(
        table.read(replay_txn), awkward_folder, load_sql_definition("upsert_samples")
    )
    expected_sql = f"SELECT year, n_after AS n_samples, total_after AS total FROM ({load_sql_definition('refresh_year_totals')})"
    assert_matches_sql(
        YEAR_TOTALS.read(replay_txn),
        awkward_folder,
        f"{expected_sql} WHERE n_after > 0",
    )


def test_change_log_compaction_preserves_tombstones(
    spark, awkward_folder, pieces, tmp_path, monkeypatch
):
    monkeypatch.setattr(samples, "MIN_FOLD_BYTES", 0)
    table = SampleTable(summaries=[REGION_TOTALS])
    has_change_log = []
    for batch_df in (*pieces, pieces[0]):
        with changing(spark, tmp_path) as txn:
            table.merge(txn, batch_df)
        has_change_log.append(samples.CHANGE_LOG_TABLE in txn.names)
    assert not has_change_log[0]
    assert_matches_sql(
        feed.region_totals(txn),
        awkward_folder,
        load_sql_definition("stream_region_totals"),
    )


def test_dimension_members_have_stable_ids_and_no_duplicates(spark, pieces, tmp_path):
    dimensions = [LOCATION, REGION, DATE]
    first_df, second_df = (materialize(clean_samples(batch_df)) for batch_df in pieces)
    states = []
    for batch_df in (first_df, second_df, first_df):
        with changing(spark, tmp_path) as txn:
            append_new_members(txn, dimensions, batch_df)
        states.append(
            [collect_sorted(txn.read(dimension.table)) for dimension in dimensions]
        )

    for after_first, after_second, after_replay in zip(*states):
        assert set(after_first) <= set(after_second) and after_second == after_replay
        assert (
            len({row[0] for row in after_second})
            == len({row[1:] for row in after_second})
            == len(after_second)
        )


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_recovers_from_crashes_before_and_after_commit(
    spark, awkward_folder, pieces, tmp_path, name
):
    job, read_result = FEED_JOBS[name]
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    if job is alerts.raise_alerts:
        alerts.store_thresholds(*raw_tables(spark, awkward_folder), store_dir)

    def start_job():
        return job(feed.read_feed(spark, input_dir), store_dir)

    for batch_df, crash_after_commit in zip(pieces, [True, False]):
        batch_df.write.mode("append").parquet(input_dir)
        crash_while_publishing(start_job, crash_after_commit)
    catch_up(start_job())
    assert_matches_sql(
        read_result(Snapshot(spark, store_dir)),
        awkward_folder,
        load_sql_definition(name),
    )


def test_csv_ingest_recovers_from_crashes_before_and_after_commit(
    spark, awkward_folder, tmp_path
):
    archive_df = read_table(spark, awkward_folder, "sample_csv")
    source = CsvFolder(str(tmp_path / "inbox"), SAMPLES.header, exact_header=True)
    store_dir = str(tmp_path / "store")
    for crash_after_commit in (True, False):
        unpack(
            archive_df.filter(f"(file_name = 'part_2.csv') = {crash_after_commit}"),
            SAMPLES,
            f"{source.path}/{crash_after_commit}",
        )
        crash_while_publishing(
            lambda: ingest_csv(spark, source, store_dir), crash_after_commit
        )
    # Add a synthetic record with intentionally malformed quoting.
    (tmp_path / "inbox" / "late.csv").write_text('1,2,in"side\n')
    catch_up(ingest_csv(spark, source, store_dir))
    quarantined_df = (
        Snapshot(spark, store_dir).read(SAMPLES.quarantine_table).drop("file_name")
    )
    assert collect_sorted(quarantined_df) == [('1,2,in"side', "broken_quoting")]
    assert_matches_sql(
        Snapshot(spark, store_dir).read(CLEAN_SAMPLES),
        awkward_folder,
        load_sql_definition("stream_csv_ingest"),
    )


@pytest.mark.parametrize("name", [*FEED_JOBS, "stream_csv_ingest"])
def test_replay_resumes_from_existing_store_and_is_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    def catch_up_then_fail(writer) -> None:
        catch_up(writer)
        raise ConnectionError("power cut")

    run_replay = partial(all_jobs()[name], spark, awkward_folder, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(replay, "catch_up", catch_up_then_fail)
        run_replay()
    run_replay()
    final_snapshot = Snapshot(spark, str(tmp_path))
    assert_matches_sql(run_replay(), awkward_folder, load_sql_definition(name))
    assert Snapshot(spark, str(tmp_path)).version == final_snapshot.version

    seen_messages = collect_sorted(
        final_snapshot.read(feed.SEEN_MESSAGES, if_absent="message_id bigint")
    )
    assert len(seen_messages) == len(set(seen_messages))
    if name == "stream_csv_ingest":
        malformed_df = get_malformed_records(
            read_table(spark, awkward_folder, "sample_csv"), SAMPLES
        )
        assert collect_sorted(
            final_snapshot.read(SAMPLES.quarantine_table)
        ) == collect_sorted(malformed_df)
