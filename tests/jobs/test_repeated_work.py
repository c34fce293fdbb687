"""Tests that jobs avoid redundant work: incremental sync, early scan termination and redaction without rescans."""

import time

import pytest
from pyspark.sql import functions as F

from rollbook.functions.detectors import redacted
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans.objects import sync
from rollbook.plans.objects.inventory import object_source_check
from rollbook.plans.objects.sync import update_stored_listing, plan_sync_actions
from rollbook.plans.sensitive.scans import sensitive_text_scan
from rollbook.sources.inputs import load
from tests.support import assert_same_rows, get_executed_plan, to_tuples, write_table


def test_incremental_sync_shuffles_only_new_revisions_and_matches_full_sync(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def count_files_per_commit():
        return [
            len(list(commit.glob("*.parquet")))
            for commit in sorted(state_dir.glob("*/commit=*"))
        ]

    monkeypatch.setattr(sync, "MAX_KEPT_RUNS", 2)
    state_dir = tmp_path / "it's 100% kept"
    for max_revision, num_buckets, file_counts in [
        (150, 3, [3]),
        (300, 8, [3, 3]),
        (300, None, [3, 3]),
        (400, None, [3] * 4),
    ]:
        listing_df = load(spark.newSession(), awkward_dir, "storage_objects").filter(
            F.col("revision") <= max_revision
        )
        actions_df = plan_sync_actions(
            update_stored_listing(listing_df, str(state_dir), num_buckets)
        )
        assert_same_rows(actions_df, to_tuples(plan_sync_actions(listing_df)))
        assert (
            "Exchange" not in get_executed_plan(actions_df)
            and count_files_per_commit() == file_counts
        )
    assert not spark.sql("SHOW TABLES LIKE 'rollbook*'").collect()


def test_source_check_stops_reading_once_every_source_matches_twice(spark, tmp_path):
    listing_dir = tmp_path / "data/storage_objects.parquet"
    listing_dir.mkdir(parents=True)
    for i in range(30):
        paths = [f"logs/{i // 3}", "repeated", *["last"] * (i == 29)]
        write_table(
            tmp_path,
            "storage_objects",
            [{"site": "source", "bucket_name": "b", "object_path": p} for p in paths],
        )
        (listing_dir / f"{i:02}.parquet").write_bytes(
            (tmp_path / "storage_objects.parquet").read_bytes()
        )

    def check_sources(*sources):
        return to_tuples(
            object_source_check(spark, str(listing_dir.parent), sources=sources).drop(
                "source"
            )
        )

    assert check_sources("b/rep*", "b/last", "c/*") == [
        ("one", "b/repeated"),
        ("one", "b/last"),
        ("none", None),
    ]
    # Corrupt the later files so that any attempt to read them fails.
    for i in range(5, 30):
        (listing_dir / f"{i:02}.parquet").write_text("not a table")
    assert check_sources("b/logs/*", "b/**") == [("many", None)] * 2
    with pytest.raises(Exception, match="(?i)parquet"):
        check_sources("b/logs/*", "b/rep*")


def test_redaction_time_scales_linearly_with_findings(spark):
    def time_redaction(num_texts, findings_per_text):
        # The email address is synthetic.
        df = spark.range(num_texts, numPartitions=1).select(
            F.repeat(F.expr("'é a' || id || '@b.c '"), findings_per_text).alias("v")
        )
        start_time = time.perf_counter()
        redacted_rows = to_tuples(
            with_pushdown_barrier(df, copy=redacted("v")).select(
                "copy.text", "copy.stretches"
            )
        )
        assert (
            redacted_rows
            == [("é [EMAIL_ADDRESS] " * findings_per_text, findings_per_text)]
            * num_texts
        )
        return time.perf_counter() - start_time

    assert 4 * time_redaction(50, 2_000) > time_redaction(1, 100_000)


def test_max_findings_returns_first_findings_per_document(spark, awkward_dir):
    findings = sorted(
        to_tuples(sensitive_text_scan(spark, awkward_dir)),
        key=lambda row: (row[0], row[2], row[1]),
    )
    first_two_per_doc = [
        row for i, row in enumerate(findings) if i < 2 or findings[i - 2][0] != row[0]
    ]
    assert len(first_two_per_doc) < len(findings)
    assert_same_rows(
        sensitive_text_scan(spark, awkward_dir, max_findings=2), first_two_per_doc
    )
