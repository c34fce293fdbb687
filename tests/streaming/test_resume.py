"""A job that dies after writing a batch, before Spark has noted it as done, resumes to the right result."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.plans.catalog import get_expected_sql
from rollbook.plans.streams import changes, messages
from rollbook.sources.tables import Table, read_published
from rollbook.workspace import run_concurrently
from tests.support import assert_matches_sql, to_tuples

JOBS = [
    changes.cdc_merge_replica,
    changes.cdc_freshness_breaches,
    changes.cdc_append_history,
    changes.cdc_backfill_then_stream,
    changes.cdc_file_sink_rotation,
    changes.stream_row_ttl,
    messages.stream_log_route,
    messages.stream_drain_log_counts,
    messages.stream_metric_align,
    messages.stream_seek_replay,
    messages.stream_asset_feed,
]


def test_a_repeated_batch_loses_and_doubles_nothing_and_every_run_is_reported(
    spark, awkward_dir, tmp_path, monkeypatch
):
    commit = Table._commit
    doomed = {job.__name__ for job in JOBS}

    def commit_then_die(table, rows, kind, tag, *more):
        written = commit(table, rows, kind, tag, *more)
        name = table.path.removeprefix(f"{tmp_path}/").partition("/")[0]
        if tag.startswith("batch-1") and name in doomed:
            doomed.discard(name)
            raise OSError("lost")
        return written

    def die_and_resume(job):
        run = partial(job, spark, awkward_dir, output=f"{tmp_path}/{job.__name__}")
        with pytest.raises(StreamingQueryException, match="lost"):
            run()
        assert_matches_sql(run(), get_expected_sql(job), awkward_dir)

    monkeypatch.setattr(Table, "_commit", commit_then_die)
    run_concurrently(spark, *[partial(die_and_resume, job) for job in JOBS])
    assert not spark.streams.active

    report = f"{tmp_path}/report"
    changes.stream_state_report(
        spark, awkward_dir, job_outputs=[*map(str, tmp_path.iterdir())], output=report
    )
    runs, batches = (
        read_published(spark, f"{report}/{name}") for name in ("runs", "batches")
    )
    assert sorted(
        to_tuples(runs.selectExpr("job", "state", "batches > 0", "error LIKE '%lost%'"))
    ) == sorted(
        (job.__name__, *run)
        for job in JOBS
        for run in [("FAILED", True, True), ("PAUSED", True, None)]
    )
    for _, _, numbers in to_tuples(
        batches.groupBy("job", "stream").agg({"batch_id": "collect_list"})
    ):
        assert sorted(numbers) == list(range(len(numbers)))
    assert {
        job for (job,) in to_tuples(batches.filter("state_rows > 0").select("job"))
    } == {
        "cdc_freshness_breaches",
        "stream_row_ttl",
        "stream_drain_log_counts",
        "stream_metric_align",
        "stream_asset_feed",
    }
