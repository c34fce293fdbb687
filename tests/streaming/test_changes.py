"""Tests for CDC streams, restarting the query between micro-batches."""

import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollbook.plans.streams.changes import (
    cdc_backfill_then_stream,
    cdc_file_sink_rotation,
    cdc_merge_replica,
)
from rollbook.sources.inputs import SCHEMAS
from rollbook.sources.tables import Table
from rollbook.streaming import sinks
from rollbook.streaming.batches import AVAILABLE_NOW_TRIGGER, play
from rollbook.streaming.expiry import RowExpiry
from rollbook.streaming.replica import Replica
from rollbook.streaming.sinks import RotatingFileSink, start_deduplicated_append
from tests.support import assert_same_rows, at, to_tuples, write_table


def day(day_of_month):
    return day_of_month and at(f"2024-03-{day_of_month:02}")


def change(seq, key, source_day, change_type="UPDATE", arrived=None):
    return (
        seq,
        "db",
        "t",
        key,
        change_type,
        day(source_day),
        day(arrived or source_day),
        f"payload {seq}",
    )


def write_row_changes(data_dir, *changes):
    column_names = [column.split()[0] for column in SCHEMAS["row_changes"].split(",")]
    write_table(data_dir, "stream_events", [])
    return write_table(
        data_dir, "row_changes", [dict(zip(column_names, values)) for values in changes]
    )


@pytest.fixture
def inbox(inbox_of):
    return inbox_of(SCHEMAS["row_changes"])


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, inbox, target):
    batches = [
        [change(3, "a", 5), change(4, "b", 5, "DELETE")],
        [change(1, "a", 1), change(2, "b", 5), change(3, "a", 5)],
        [change(5, "c", 1)],
        [change(6, "b", 2), change(7, "c", 1)],
    ]
    for batch in batches:
        inbox.send(*batch)
        Replica(spark, target).start(
            inbox.stream, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert sorted(
        to_tuples(Replica(spark, target).read().select("row_key", "change_seq"))
    ) == [("a", 3), ("c", 7)]


def test_each_run_processes_new_files_in_landing_folder(spark, inbox, target, tmp_path):
    def run_merge_job():
        replica_df = cdc_merge_replica(
            spark, "unused", landing=f"{tmp_path}/inbox", output=target
        )
        return sorted(to_tuples(replica_df.select("row_key", "change_seq")))

    inbox.send(change(1, "a", 1), change(2, "b", 1))
    assert run_merge_job() == [("a", 1), ("b", 2)]
    inbox.send(change(3, "a", 2, "DELETE"))
    assert run_merge_job() == [("b", 2)]


def test_rerun_ingests_appended_rows_and_rejects_changed_options(spark, tmp_path):
    output = f"{tmp_path}/out[1]"
    changes = [change(1, "a", 5), change(1, "a", 5), change(2, "b", 1)]
    for count in (1, 3, 3):
        sink_df = cdc_file_sink_rotation(
            spark,
            write_row_changes(tmp_path, *changes[:count]),
            batches=1,
            output=output,
        )
        assert sorted(row.change_seq for row in sink_df.collect()) == [1, 1, 2][:count]
    with pytest.raises(ValueError, match="other options"):
        cdc_file_sink_rotation(spark, str(tmp_path), landing="elsewhere", output=output)


def test_append_deduplicates_redeliveries_and_keeps_existing_files(
    spark, inbox, target
):
    history = Table(spark, target, inbox.stream.schema, partition_by=["row_key"])
    file_sets = []
    for batch in (
        [change(1, "a", 1), change(1, "a", 1, arrived=2)],
        [change(1, "a", 1, arrived=30), change(2, "a", 1)],
    ):
        inbox.send(*batch)
        start_deduplicated_append(
            inbox.stream, history, "change_seq", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
        file_sets.append(set(history.read().inputFiles()))
    assert sorted(to_tuples(history.read().select("change_seq"))) == [(1,), (2,)]
    assert file_sets[0] < file_sets[1]


def test_backfill_runs_once_and_omits_excluded_data(spark, sample_dir, target):
    def list_data_files():
        return sorted(map(str, Path(target).glob("replica/rows/*/*.parquet")))

    first_rows = to_tuples(
        cdc_backfill_then_stream(spark, sample_dir, batches=1, output=target)
    )
    files = list_data_files()
    assert_same_rows(
        cdc_backfill_then_stream(spark, sample_dir, batches=1, output=target),
        first_rows,
    )
    assert list_data_files() == files
    has_private_column = "table_name = 'accounts' AND payload RLIKE 'tel_(home|work)'"
    is_excluded = (
        f"table_name = 'scratch' OR db_name = 'sandbox' OR {has_private_column}"
    )
    assert spark.read.parquet(*files).filter(is_excluded).isEmpty()
    states_df = Replica(spark, f"{target}/replica").backfill_states.read()
    assert set(
        to_tuples(
            states_df.select(
                F.col("table_name") == "sessions", "state", F.col("backfilled_rows") > 0
            )
        )
    ) == {
        (True, "NOT_STARTED", False),
        (False, "COMPLETED", True),
    }


def test_files_rotate_by_size_and_restart_writes_no_duplicates(inbox, target):
    rng = random.Random(1)
    sink = RotatingFileSink(
        inbox.stream, target, ["table_name"], "source_ts", rotation_mb=0.25
    )
    sizes = [10_000] * 100 + [10] * 500 + [100_000, 100_000, 200_000]
    inbox.send(
        *[
            (*change(1, "a", 1)[:-1], rng.randbytes(size).hex())
            for size in rng.sample(sizes, len(sizes))
        ]
    )
    for _ in range(2):
        sink.start(AVAILABLE_NOW_TRIGGER).awaitTermination()
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(target).glob("*/*=t/by_day=2024-03-01/*.json.gz")
    ]
    assert [content.count(b"\n") for content in contents if len(content) > 2**18] == [1]
    assert (
        len(contents) < 18 and json.loads(contents[0].splitlines()[0])["row_key"] == "a"
    )
    assert to_tuples(sink.read().select("folder")) == [("t/2024-03-01",)] * len(sizes)


def test_files_rotate_once_per_interval_with_landing_folder_source(
    spark, inbox, target, tmp_path, monkeypatch
):
    def play_with_later_arrivals(source, query):
        query.processAllAvailable()
        inbox.send(change(2, "a", 1))
        play(source, query)
        trigger_times.extend(
            at(progress.timestamp)
            for progress in query.recentProgress
            if progress.numInputRows
        )

    trigger_times = []
    monkeypatch.setattr(sinks, "MIN_ROTATION_SECONDS", 4)
    monkeypatch.setattr("rollbook.plans.streams.changes.play", play_with_later_arrivals)
    inbox.send(change(1, "a", 1))
    sink_df = cdc_file_sink_rotation(
        spark, "unused", rotation_seconds=4, landing=f"{tmp_path}/inbox", output=target
    )
    assert (
        sink_df.count() == len(trigger_times) == 2
        and trigger_times[1].timestamp() % 4 < 0.2
    )


@pytest.mark.parametrize("seconds", [14, 61])
def test_rotation_interval_is_bounded(inbox, target, seconds):
    with pytest.raises(ValueError, match="15 to 60"):
        RotatingFileSink(inbox.stream, target, [], "source_ts", seconds)


def test_rows_expire_as_time_advances_and_late_change_retracts_expiry(
    spark, inbox_of, target, fail_once
):
    inbox = inbox_of(SCHEMAS["row_changes"] + ", expired_at timestamp")
    row_expiry = RowExpiry(spark, target)

    def run_expiry_stream():
        row_expiry.start(inbox.stream, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
        return [
            sorted(row.change_seq for row in df.collect())
            for df in (row_expiry.held_rows(), row_expiry.expiries())
        ]

    inbox.send((*change(1, "a", 1), day(5)), (*change(2, "b", 1), day(20)))
    assert run_expiry_stream() == [[1, 2], []]

    inbox.send((*change(4, "c", 6), None))
    fail_once(Table, "append")
    with pytest.raises(StreamingQueryException):
        run_expiry_stream()
    assert run_expiry_stream() == [[2, 4], [1]]

    inbox.send(
        (*change(3, "a", 5, "DELETE", arrived=7), None),
        (*change(1, "a", 1, arrived=7), day(5)),
    )
    assert run_expiry_stream() == [[2, 4], []]
    row_expiry.advance(day(20))
    assert run_expiry_stream() == [[4], [2]]


def test_small_batch_does_not_rewrite_live_rows(spark, inbox_of, target):
    inbox = inbox_of(SCHEMAS["row_changes"] + ", expired_at timestamp")
    row_expiry = RowExpiry(spark, target)
    for seqs in (range(2000), [2000]):
        inbox.send(*[(*change(seq, f"key {seq}", 1), day(20)) for seq in seqs])
        row_expiry.start(inbox.stream, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
    rows_per_commit = [
        spark.read.parquet(str(commit)).count()
        for commit in sorted(Path(target).glob("*/commit=*"))
    ]
    assert rows_per_commit == [2000, 1] and row_expiry.held_rows().count() == 2001


def test_stateful_operator_receives_change_as_single_column(
    spark, inbox_of, target, state_inputs
):
    inbox = inbox_of(SCHEMAS["row_changes"] + ", expired_at timestamp")
    inbox.send((*change(1, "a", 1), day(5)))
    query = RowExpiry(spark, target).start(inbox.stream, trigger=AVAILABLE_NOW_TRIGGER)
    assert state_inputs(query) == ["db_name", "row_key", "change", "tick"]


def test_row_expiry_handles_null_fields_and_duplicate_changes(spark, inbox_of, target):
    inbox = inbox_of(SCHEMAS["row_changes"] + ", expired_at timestamp")
    row_expiry = RowExpiry(spark, target)
    null_key = (*change(1, None, 1), day(5))
    null_payload = (*change(2, "", 1)[:-1], None, day(20))
    null_timestamp = (*change(3, "", None, arrived=6), None)
    large_seq = (*change(2**60 + 1, "b", 6), None)
    for batch in (
        [null_key, null_key, null_payload],
        [null_key, null_timestamp, large_seq],
    ):
        inbox.send(*batch)
        row_expiry.start(inbox.stream, trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()
    live_df = row_expiry.held_rows().select("change_seq", "row_key", "payload")
    assert_same_rows(live_df, [(2, "", None), (2**60 + 1, "b", f"payload {2**60 + 1}")])
    assert_same_rows(
        row_expiry.expiries().select("change_seq", "row_key", "expired_at"),
        [(1, None, day(5))],
    )
