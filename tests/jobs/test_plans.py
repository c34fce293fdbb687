"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from rollbook.plans.catalog import get_all_jobs
from rollbook.session import overriding
from tests.support import get_executed_plan

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark, sample_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda name: get_executed_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("asset_snapshot_as_of", "LessThanOrEqual(update_time,"),
        ("metric_align_series", "GreaterThanOrEqual(point_time,"),
        ("store_subset_view", "StringStartsWith(row_key,"),
        ("network_profile_rules", "EqualTo(kind,networkProfiles)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_certificate_chain_split_prunes_unused_columns(plan_of):
    assert re.findall(
        r"FileScan parquet \[(.*?)\]",
        re.sub(r"#\d+L?", "", plan_of("certificate_chain_split")),
    ) == ["list_pos,name,kind,content"]


def test_resource_list_report_prunes_unused_columns(plan_of):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        re.sub(r"#\d+L?", "", plan_of("resource_list_report")),
    )
    assert scanned_columns == "list_pos,name,kind,state,deprecated,soft_deleted,machine"


def test_service_versions_attach_does_not_rescan_inventory(plan_of):
    assert not re.search("FileScan|max_by", plan_of("service_versions_attach"))


def test_version_cleanup_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("version_cleanup_policy"))


@pytest.mark.parametrize(
    "name",
    [
        "store_subset_view",
        "sensitive_text_scan",
        "asset_version_diff",
        "asset_flatten_paths",
        "asset_sql_query",
    ],
)
def test_typical_records_need_no_python_udfs(plan_of, name):
    assert "Python" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("resource_filter_terms", 0),
        ("flag_tokenize", 0),
        ("operation_status_report", 1),
        ("listing_crawl_report", 1),
        ("asset_version_diff", 1),
        ("login_keys_listing", 1),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


@pytest.mark.parametrize("name", ["resource_lookup_alt_keys", "login_key_lookup"])
def test_substring_lookups_avoid_cross_joins_and_substring_join_conditions(
    plan_of, name
):
    assert not re.search(
        "NestedLoop|Cartesian|Join .*(EndsWith|Contains)", plan_of(name)
    )
