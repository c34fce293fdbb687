"""Tests for the freshness SLA: breaches caused by source lag, and the stream's own processing latency."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.plans.streams.changes import cdc_freshness_breaches
from rollbook.sources.inputs import SCHEMAS
from rollbook.sources.replay import LiveSource
from rollbook.sources.tables import Table
from rollbook.streaming import pacing
from rollbook.streaming.batches import start_foreach_batch
from rollbook.streaming.pacing import Batch, BatchSizeController, next_limit
from tests.support import at, to_tuples


def minute(minutes, micros=0):
    return at("2024-03-01") + timedelta(minutes=minutes, microseconds=micros)


def change(seq, source_minute, arrived, change_type="UPDATE"):
    return seq, "db", "t", "key", change_type, minute(source_minute), arrived, None


def test_late_change_merges_previously_separate_breaches(
    spark, inbox_of, tmp_path, target
):
    def run_breach_report():
        report_df = cdc_freshness_breaches(
            spark, "", freshness_seconds=600, landing=f"{tmp_path}/inbox", output=target
        )
        return sorted(to_tuples(report_df.drop("db_name", "table_name")))

    inbox = inbox_of(SCHEMAS["row_changes"])
    first_change = change(1, 0, minute(20))
    on_time = change(3, 90, minute(100))
    barely_late = change(4, 200, minute(210, 1))
    inbox.send(
        first_change,
        change(2, 30, minute(50)),
        on_time,
        barely_late,
        change(5, 0, minute(999), "SNAPSHOT"),
    )
    last_breach = (minute(210), minute(210, 1), 1, 600_000)
    assert run_breach_report() == [
        (minute(10), minute(20), 1, 1_200_000),
        (minute(40), minute(50), 1, 1_200_000),
        last_breach,
    ]
    inbox.send(first_change, change(6, 10, minute(40)))
    assert run_breach_report() == [(minute(10), minute(50), 3, 1_800_000), last_breach]
    assert [
        pq.read_table(commit).num_rows
        for commit in sorted(Path(target).glob("breaches/rows/*"))
    ] == [3, 3]


@pytest.mark.parametrize("limit", [2**20, 2**36])
def test_batch_size_converges_within_sla_from_any_initial_limit(limit):
    limits = []
    for batch_id in range(12):
        seconds = 5 + limit / 10**7
        limits.append(
            limit := next_limit(limit, Batch(batch_id, limit, seconds, seconds), 900)
        )
    assert len(set(limits[-4:])) == 1 and 900 / 8 <= seconds <= 900 / 2


def test_underfilled_batch_leaves_limit_unchanged():
    assert (
        next_limit(2**30, Batch(0, 2**20, 1, 5000), 900)
        == next_limit(2**30, Batch(0, 2**20, 1, 2), 900)
        == 2**30
    )


@pytest.mark.parametrize(
    ("age_seconds", "bound_seconds", "first_files", "trend"),
    [(3600, 600, 1, "grows"), (-3600, 2, 8, "shrinks")],
)
def test_batch_size_adapts_to_measured_latency(
    spark, tmp_path, monkeypatch, age_seconds, bound_seconds, first_files, trend
):
    (tmp_path / "in").mkdir()
    for i in range(20):
        pq.write_table(
            pa.table({"id": [i + 1]}),
            path := tmp_path / f"in/{i}.parquet",
            compression="none",
        )
        os.utime(path, (0, time.time() - age_seconds + i / 100))
    monkeypatch.setattr(pacing, "MIN_BATCH_BYTES", 1)
    monkeypatch.setattr(pacing, "FIRST_BATCH_BYTES", first_files * path.stat().st_size)
    sink_table = Table(spark, f"{tmp_path}/out/rows", "id bigint")
    output = f"{tmp_path}/out"

    def write_batch(batch_df, tag):
        sink_table.append(batch_df, tag)
        time.sleep(2 if (trend, tag) == ("shrinks", "batch-0") else 0)

    controller = BatchSizeController(spark, output, bound_seconds)
    source = LiveSource(spark, f"{tmp_path}/in", "id bigint", lambda df: df)
    controller.play(
        source,
        lambda df, trigger: start_foreach_batch(
            df, write_batch, sink_table.path, trigger
        ),
    )
    assert sorted(to_tuples(sink_table.read())) == [(i + 1,) for i in range(20)]
    batches = sorted(controller.batches().collect())
    file_counts = [batch.size // path.stat().st_size for batch in batches]
    assert file_counts[0] == first_files and sum(file_counts) == 20
    assert max(file_counts) >= 4 if trend == "grows" else file_counts[-1] <= 2
    assert len(list(tmp_path.glob("out/pace/missed/*"))) == len(batches) * (
        trend == "grows"
    )
    assert BatchSizeController(spark, output, bound_seconds).limit == controller.limit
