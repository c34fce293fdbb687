"""Tests that approximate jobs stay within their documented error bounds."""

import json
from collections import Counter, defaultdict
from math import isfinite

import pytest

from rollbook.plans.logs.measures import (
    log_profile_approx,
    request_latency_percentiles_approx,
)
from rollbook.plans.registry.sectors import text_category_classify
from rollbook.sources.tables import read_published
from tests.support import at, read_table_rows, to_tuples, write_table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for entry in read_table_rows(data_dir, "log_entries"):
        latency = (entry["http_request"] or {}).get("latency_ms")
        if entry["service"] is not None and latency is not None and isfinite(latency):
            for period in (str(entry["logged_at"].date()), "all"):
                groups[entry["service"], period].append(latency)

    actual = {
        row[:2]: row[2:]
        for row in to_tuples(request_latency_percentiles_approx(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, latencies in groups.items():
        n, *estimates = actual[group]
        assert n == len(latencies) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in latencies
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.005) * n - 1
            )


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    entries = [
        entry | (entry["http_request"] or {})
        for entry in read_table_rows(data_dir, "log_entries")
    ]
    profile = to_tuples(log_profile_approx(spark, data_dir))
    assert len(profile) == 7
    for field, non_null_count, null_count, distinct_count, frequent_values in profile:
        counts = Counter(
            entry[field] for entry in entries if entry.get(field) is not None
        )
        assert (non_null_count, null_count) == (
            counts.total(),
            len(entries) - counts.total(),
        )
        assert abs(distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
        assert frequent_values == sorted(set(frequent_values))
        assert {
            value for value, n in counts.items() if n > 0.02 * non_null_count
        } <= set(frequent_values)
        assert all(counts[value] >= 0.01 * non_null_count for value in frequent_values)


def test_profile_of_empty_log_includes_every_field(spark, tmp_path):
    profile = to_tuples(
        log_profile_approx(spark, write_table(tmp_path, "log_entries", []))
    )
    assert [row[1:] for row in profile] == [(0, 0, 0, [])] * 7


def test_classifier_meets_holdout_accuracy_threshold(spark, sample_dir, tmp_path):
    predictions = text_category_classify(
        spark, sample_dir, output=str(tmp_path)
    ).collect()
    holdout_rows = [row for row in predictions if row.role == "holdout"]
    correct_count = sum(row.sector == row.predicted_sector for row in holdout_rows)
    assert correct_count >= 0.7 * len(holdout_rows) > 0
    assert {row.predicted_sector for row in predictions} <= {
        row.sector for row in predictions if row.role == "train"
    }
    assert (
        sum(
            row.true_pos
            for row in read_published(spark, f"{tmp_path}/scores").collect()
        )
        == correct_count
    )


def businesses(data_dir, rows):
    records = [
        {
            "record_no": record_no,
            "fetched_at": at("2024-03-01"),
            "body": json.dumps({"business_name": name, "naic_code": code}),
        }
        for record_no, name, code in rows
    ]
    return write_table(data_dir, "registry_records", records)


def test_classifier_ignores_case_and_whitespace_and_excludes_holdout_from_training(
    spark, tmp_path
):
    rows = [
        *[(record_no, "Ash Media", "5112") for record_no in (1, 2, 3, 4)],
        *[(record_no, "Elm Grocery", 44) for record_no in (6, 7, 8)],
        (5, "  ELM gROCERY ", "99"),
        (9, "never seen", "x1"),
        (11, "", None),
        (12, 12, "51"),
        (13, None, "51"),
    ]
    actual = {
        row[0]: row[1:]
        for row in to_tuples(text_category_classify(spark, businesses(tmp_path, rows)))
    }
    assert actual[6] == ("44", "train", "44")
    assert actual[5] == ("99", "holdout", "44")
    assert actual[9] == actual[11] == (None, "unlabelled", "51")
    assert not {12, 13} & actual.keys()


def test_classifier_predicts_null_without_training_rows(spark, tmp_path):
    predictions = text_category_classify(
        spark, businesses(tmp_path, [(5, "Ash", "51")])
    )
    assert to_tuples(predictions) == [(5, "51", "holdout", None)]
