"""Check each job's output schema and compare exact results with a SQL or pure Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rollbook.plans.catalog import get_all_jobs, get_expected_sql
from rollbook.workspace import run_concurrently
from tests import by_hand
from tests.support import assert_matches_sql, assert_same_rows

JOBS = get_all_jobs()
# These jobs have no exact expected result. test_estimates.py checks their guarantees.
APPROXIMATE_JOBS = {
    "log_profile_approx",
    "request_latency_percentiles_approx",
    "text_category_classify",
}
RESULT_EXPECTATIONS = ConfigParser()
RESULT_EXPECTATIONS.read(Path(__file__).with_name("result_columns.ini"))


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    expected_sql = get_expected_sql(JOBS[name])
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_EXPECTATIONS["columns"][name]).simpleString()
    )
    if expected_sql:
        assert_matches_sql(result_df, expected_sql, data_dir)
    elif name not in APPROXIMATE_JOBS:
        assert_same_rows(result_df, getattr(by_hand, name)(data_dir))


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected checks, run concurrently because query planning dominates on tiny tables."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (p["name"], p["tables"]): pool.submit(
            check, spark, p["name"], data_dirs[p["tables"]]
        )
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


def test_results_are_unchanged_when_groups_span_partitions(
    spark, awkward_dir, many_partitions
):
    job_names = """
        asset_history_window asset_version_diff country_numeric_profile firewall_rule_order metric_counter_rates
        metric_incidents_snoozed request_latency_percentiles rows_apply_mutations share_clients_remove_once
        store_split_points stream_state_report
    """
    run_concurrently(
        spark, *[partial(check, spark, name, awkward_dir) for name in job_names.split()]
    )
