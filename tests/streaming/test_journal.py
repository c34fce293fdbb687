"""Tests for run states as another process reads them from the journal: running, finished and killed."""

import shutil
import time
from datetime import timedelta
from pathlib import Path
from threading import Event

from rollbook.plans.streams.changes import stream_state_report
from rollbook.sources.tables import read_published
from rollbook.streaming import journal
from rollbook.streaming.batches import start_foreach_batch
from rollbook.streaming.journal import (
    get_batch_progress,
    journalled,
    read_journals,
    get_run_states,
)
from tests.support import at, to_tuples, write_table


def test_heartbeats_continue_during_long_batch_and_killed_run_is_failed(
    spark, inbox_of, target, tmp_path, monkeypatch
):
    def read_states(output, checked_at=None):
        runs_df = get_run_states(read_journals(spark, [output]), checked_at).orderBy(
            "started_at"
        )
        return to_tuples(runs_df.select("state", "batches", "input_rows", "error"))

    def count_events(event):
        return sum(
            f'"{event}"' in path.read_text()
            for path in Path(target).glob("journal/*.json")
        )

    monkeypatch.setattr(journal, "HEARTBEAT_SECONDS", 1)
    inbox = inbox_of("id bigint")
    can_finish = Event()
    killed_dir = f"{tmp_path}/killed"
    inbox.send((1,), (2,))
    with journalled(spark, "slow", target):
        query = start_foreach_batch(
            inbox.stream,
            lambda df, _: len(df.collect()) > 1 or can_finish.wait(60),
            target,
        )
        query.processAllAvailable()
        inbox.send((3,))
        initial_heartbeats = count_events("heartbeat")
        while (
            count_events("heartbeat")
            <= initial_heartbeats + journal.MAX_MISSED_HEARTBEATS
        ):
            time.sleep(0.1)
        # Snapshot the journal to simulate a crash: killing the process now would leave only these files.
        shutil.copytree(f"{target}/journal", f"{killed_dir}/journal")
        can_finish.set()
        query.processAllAvailable()
        query.stop()

    ((last_seen_at,),) = to_tuples(
        get_run_states(read_journals(spark, [killed_dir])).select("last_heard")
    )
    assert read_states(killed_dir, last_seen_at + timedelta(seconds=3)) == [
        ("RUNNING", 1, 2, None)
    ]
    assert read_states(killed_dir, last_seen_at + timedelta(seconds=4)) == [
        ("FAILED", 1, 2, "its heartbeat stopped")
    ]
    assert read_states(target, last_seen_at + timedelta(days=1)) == [
        ("PAUSED", 2, 3, None)
    ]
    progress_df = get_batch_progress(read_journals(spark, [target])).select(
        "batch_id", "input_rows", "rows_so_far"
    )
    assert sorted(to_tuples(progress_df)) == [(0, 2, 2), (1, 1, 3)]


def test_state_report_is_point_in_time_and_starts_no_query(
    spark, tmp_path, monkeypatch
):
    def report_as_of(day):
        report_df = stream_state_report(
            spark,
            str(tmp_path),
            now=day_ts(day),
            job_outputs=["/none"],
            output=f"{tmp_path}/out",
        )
        return to_tuples(report_df.drop("stream_name", "db_name"))

    def day_ts(day):
        return at(f"2024-03-{day:02}")

    monkeypatch.delattr("pyspark.sql.streaming.DataStreamWriter.start")
    actions = ["create", "pause", "start", "start", "drain", "PAUSE", "fail", "pause"]
    events = [
        {"event_id": day, "event_time": day_ts(day), "action": action}
        for day, action in enumerate(actions, 1)
    ]
    write_table(
        tmp_path,
        "stream_events",
        [event | {"stream_name": "s", "db_name": "db"} for event in events],
    )
    changes = [
        {"change_seq": day, "source_ts": day_ts(day - 1), "received_at": day_ts(day)}
        for day in (2, 5, 5, 6)
    ]
    write_table(
        tmp_path, "row_changes", [change | {"db_name": "db"} for change in changes]
    )
    assert report_as_of(2) == [("NOT_STARTED", None, 0, 1, 86_400)]
    assert report_as_of(4) == [("RUNNING", day_ts(3), 1, 1, 0)]
    assert report_as_of(9) == [("FAILED", day_ts(7), 2, 1, 4 * 86_400)]
    assert read_published(spark, f"{tmp_path}/out/runs").isEmpty()
