"""Small test cases with hand-computed expected results. All names, addresses and numbers are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.functions import registry
from rollbook.plans.catalog import get_all_jobs
from rollbook.sources.tables import read_published
from tests.support import assert_same_rows, at, to_tuples, write_table

JOBS = get_all_jobs()
INSTANCE = "projects/p/zones/z/instances/i"


def minute(offset):
    return at(f"2024-03-05T{offset // 60:02}:{offset % 60:02}")


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **options: JOBS[name](spark, str(tmp_path), **options)


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes an input table with default column values and a sequential ID column."""
    return lambda table, id_column, defaults, *rows: write_table(
        tmp_path, table, [defaults | {id_column: i} | row for i, row in enumerate(rows)]
    )


@pytest.fixture
def series(given):
    def write(kind, readings):
        defaults = {
            "resource_name": INSTANCE,
            "metric_type": "cpu/utilization",
            "metric_kind": kind,
        }
        given(
            "metric_points",
            "point_id",
            defaults,
            *[{"point_time": minute(m), "reading": r} for m, r in readings],
        )

    return write


@pytest.fixture
def store(given):
    def write(table, *payloads):
        defaults = {
            "db_name": "d",
            "table_name": table,
            "change_type": "INSERT",
            "source_ts": minute(0),
        }
        rows = [
            {"row_key": f"store1#{i}", "payload": payload}
            for i, payload in enumerate(payloads)
        ]
        given("row_changes", "change_seq", defaults, *rows)

    return write


def test_counter_rates_handle_resets_and_bucket_deltas_by_end_time(run, series):
    series(
        "CUMULATIVE",
        [(0, 10.0), (30, 999.0), (30, 40.0), (50, 5.0), (55, float("nan")), (70, 65.0)],
    )
    rates_df = run("metric_counter_rates").select(
        "period_start", "increase", "seconds", "rate"
    )
    assert_same_rows(
        rates_df,
        [(minute(0), 35.0, 3000.0, 35 / 3000), (minute(60), 60.0, 1200.0, 0.05)],
    )


def test_incidents_end_at_threshold_or_gap_and_require_min_duration(run, series):
    series(
        "GAUGE",
        [
            (0, 0.95),
            (5, 0.99),
            (6, 0.9),
            (7, 1.0),
            (11, 1.0),
            (17, 0.91),
            (20, None),
            (22, 0.92),
        ],
    )
    incidents_df = run("metric_threshold_incidents").drop("resource_name")
    assert_same_rows(
        incidents_df,
        [(minute(0), minute(5), 2, 0.99), (minute(17), minute(22), 2, 0.92)],
    )


def test_snoozes_use_latest_revision_and_apply_only_to_matching_resources(
    run, series, given
):
    def make_snooze(name, start, end, **filters):
        return {
            "snooze_name": name,
            "start_time": minute(start),
            "end_time": minute(end),
            "resource_filter": filters,
        }

    series("GAUGE", [(offset, 1.0) for offset in range(10, 61, 5)])
    given(
        "alert_snoozes",
        "revision",
        {"policies": ["projects/p/alertPolicies/cpu-high"]},
        *[
            make_snooze("a", 0, 99),
            make_snooze("a", 0, 12),
            make_snooze("b", 20, 25, zone="z"),
            make_snooze("c", 25, 30, instance_id="i"),
        ],
        *[
            make_snooze("d", 22, 23),
            make_snooze("e", 30, 50, zone="other"),
            make_snooze("f", 45, 40),
            make_snooze("g", 60, 70),
        ],
    )
    alerts_df = run("metric_incidents_snoozed").select("alert_from", "alert_to")
    assert_same_rows(alerts_df, [(minute(12), minute(20)), (minute(30), minute(60))])


def test_log_rollup_deduplicates_entries_and_aggregates_to_all_ancestors(run, given):
    parents = {
        "organizations/o": None,
        "folders/a": "organizations/o",
        "folders/b": "folders/a",
        "folders/c": None,
    }
    parents |= {"projects/p": "folders/b", "projects/q": "organizations/o"}
    nodes = [
        {"name": name, "kind": name.split("/")[0], "parent": parent}
        for name, parent in parents.items()
    ]
    given("cloud_resources", "list_pos", {}, *nodes)
    entries = [{"severity": "ERROR", "entry_id": 0}] * 2 + [
        {},
        {"project_id": "q"},
        {"project_id": "x"},
    ]
    given("log_entries", "entry_id", {"project_id": "p"}, *entries)
    assert_same_rows(
        run("hierarchy_log_rollup").drop("kind"),
        [
            ("organizations/o", 2, 3, 1),
            ("folders/a", 1, 2, 1),
            ("folders/b", 1, 2, 1),
            ("folders/c", 0, 0, 0),
        ],
    )


def test_log_metrics_deduplicate_entries_and_count_by_hour(run, given):
    entries = [{"logged_at": minute(offset)} for offset in (0, 59, 60)] + [
        {"logged_at": minute(0), "entry_id": 0}
    ]
    given("log_entries", "entry_id", {"project_id": "p", "severity": "ERROR"}, *entries)
    counts_df = run(
        "log_metric_counts", metrics={"errors": "severity = 'ERROR'", "never": "false"}
    )
    assert [row[-2:] for row in sorted(to_tuples(counts_df))] == [
        (minute(0), 2),
        (minute(60), 1),
    ]


def test_five_keys_split_into_ranges_of_three_and_two(run, store):
    store("t", *["{}"] * 5)
    assert_same_rows(
        run("store_split_points", ranges=2),
        [("d", "t", "store1#0", 3), ("d", "t", "store1#3", 2)],
    )


def test_initial_balance_is_validated_as_raw_json_literal(run, store, given):
    store(
        "accounts",
        *[f'{{"balance": {literal}}}' for literal in ("12345678.90", "1.500", "1e2")],
    )
    given("api_requests", "request_id", {})
    accounts = sorted(run("rows_apply_mutations").collect())
    assert [row.balance for row in accounts] == [Decimal("12345678.90"), None, None]


def test_registry_extract_filters_and_preserves_raw_numeric_literals(run, given):
    body = '{{"naic_code": {}, "location_id": 12345678.50, "location_start_date": "2020-01-01T00:00:00"}}'
    given(
        "registry_records",
        "record_no",
        {},
        *[{"body": body.format(code)} for code in ("51000000.5", "5.1e1")],
    )
    assert to_tuples(run("registry_extract").select("location_id", "naic_code")) == [
        ("12345678.50", "51000000.5")
    ]


@pytest.mark.parametrize("depth", [1_200, 20_000])
def test_asset_jobs_handle_deeply_nested_json(run, given, depth):
    def make_body(leaf):
        return '{"odd":1,"spec":{"stages":{"profiles":[80.0,80,%s]}}}' % (
            "[" * depth + leaf + "]" * depth
        )

    defaults = {
        "asset_name": "a",
        "asset_type": "t",
        "update_time": minute(0),
        "deleted": False,
    }
    given(
        "asset_versions",
        "version_id",
        defaults,
        {"body": make_body("1")},
        {"body": make_body('"\\""')},
    )
    path = "spec.stages.profiles[2]" + "[0]" * depth
    assert to_tuples(run("asset_config_export")) == [("a", make_body('"\\""'))]
    assert sorted(to_tuples(run("asset_unknown_fields"))) == [(0, "odd"), (1, "odd")]
    assert ("a", path, "string", '"') in to_tuples(run("asset_flatten_paths"))
    assert sorted(to_tuples(run("asset_version_diff"))) == [
        (1, path, "+", "a", '"\\""'),
        (1, path, "-", "a", "1"),
    ]
    (row,) = run("asset_path_collect", paths=["spec.stages.profiles"]).collect()
    assert row.found == ["80", "80.0", "[" * depth + '"\\""' + "]" * depth]


def test_deeply_nested_field_does_not_affect_other_fields(run, given):
    extra_fields = ['"extra":' + "[" * depth + "]" * depth for depth in (1, 1_200)]
    body_template = '{"naic_code":"51","location_start_date":"2020-01-01T00:00:00",%s}'
    given(
        "registry_records",
        "record_no",
        {},
        *[{"body": body_template % field} for field in extra_fields],
    )
    assert sorted(row.record_no for row in run("registry_extract").collect()) == [0, 1]

    defaults = {
        "db_name": "d",
        "table_name": "sessions",
        "change_type": "INSERT",
        "source_ts": minute(0),
    }
    payloads = [
        '{"expires_at":"2024-03-01T00:00:00Z",%s}' % field for field in extra_fields
    ]
    given(
        "row_changes",
        "change_seq",
        defaults,
        *[
            {"row_key": f"store1#{len(payload)}", "payload": payload}
            for payload in payloads
        ],
    )
    assert run("store_ttl_purge").isEmpty()
    view_rows = run("store_subset_view", columns=["extra"]).collect()
    assert sorted(f'"extra":{row.cell}' for row in view_rows) == sorted(extra_fields)


def test_redaction_merges_overlapping_spans_and_leaves_no_findings(run, given):
    text = f"é {'a' * 32}@b.example(200) 555-0100, 1.2.3.4"
    given("documents", "doc_id", {}, {"text": text})
    (row,) = run("sensitive_text_redact").collect()
    assert tuple(row) == (0, "é [EMAIL_ADDRESS][PHONE_NUMBER], [IP_ADDRESS]", 3, 63)
    assert run("sensitive_text_redact", info_types=["IP_ADDRESS"]).first()[
        1
    ] == text.replace("1.2.3.4", "[IP_ADDRESS]")
    given("documents", "doc_id", {}, {"text": row.redacted_text})
    assert run("sensitive_text_scan").isEmpty()


def test_deidentify_removes_sensitive_data_and_stores_annotations_separately(
    spark, run, store, tmp_path
):
    store(
        "t",
        '{"TEL": "(200) 555-0100", "n": [1.50, "x", "to\\na@b.example"]}',
        '{"holder": "Cut Off',
    )
    dest_dir = f"{tmp_path}/copy"
    annotations_dir = f"{tmp_path}/notes"
    assert run("sensitive_store_scan", output=f"{tmp_path}/scan").count() == 2
    findings_df = read_published(spark, f"{tmp_path}/scan/findings").select(
        "row_key", "column_name", "quote"
    )
    assert sorted(to_tuples(findings_df)) == [
        ("store1#0", "TEL", None),
        ("store1#0", "n", None),
    ]
    with pytest.raises(FileNotFoundError):
        run("store_deidentify", destination=dest_dir)
    (tmp_path / "copy").mkdir()
    with pytest.raises(ValueError, match="within the destination"):
        run(
            "store_deidentify",
            destination=dest_dir,
            annotation_store=f"{dest_dir}/notes",
        )

    run("store_deidentify", destination=dest_dir, annotation_store=annotations_dir)
    (payload,) = [
        row.payload for row in read_published(spark, f"{dest_dir}/rows").collect()
    ]
    assert payload == '{"TEL":"[PHONE_NUMBER]","n":[1.50,"x","to\\n[EMAIL_ADDRESS]"]}'
    assert to_tuples(read_published(spark, f"{dest_dir}/withheld")) == [
        ("d", "t", "store1#1", 1)
    ]
    assert [
        row[3:] for row in sorted(to_tuples(read_published(spark, annotations_dir)))
    ] == [
        ("TEL", 0, 0, "PHONE_NUMBER", "(200) 555-0100"),
        ("n", 1, 3, "EMAIL_ADDRESS", "a@b.example"),
    ]
    store("t", payload)
    assert run("sensitive_store_scan").isEmpty()


def test_cleanup_writes_retained_versions_unless_dry_run(spark, run, given, tmp_path):
    old_version = {"kind": "versions", "parent": "s", "create_time": at("2020-01-01")}
    given(
        "cloud_resources",
        "list_pos",
        old_version,
        {"name": "a"},
        {"name": "b", "labels": [("env", "prod")]},
        {"name": "c"},
    )
    for dry_run in (True, False):
        outcomes_df = run(
            "version_cleanup_policy",
            keep_newest=1,
            dry_run=dry_run,
            output=f"{tmp_path}/out",
        )
        assert [row.outcome for row in sorted(outcomes_df.collect())] == [
            "keep_newest",
            "keep_labelled",
            "delete",
        ]
        assert (tmp_path / "out").exists() != dry_run
    assert sorted(
        row.name for row in read_published(spark, f"{tmp_path}/out/versions").collect()
    ) == ["a", "b"]


def test_listing_supports_custom_transforms(run, given, monkeypatch):
    monkeypatch.setattr(registry, "_TRANSFORMS", dict(registry._TRANSFORMS))

    @registry.transform
    def owner_and_type(key):
        return F.concat(key["parent"], F.lit(" "), key["key_type"])

    @registry.transform
    def shouted(text):
        return F.upper(text)

    keys = [
        {
            "name": "k/1",
            "parent": "users/u",
            "content": " rsa AAAA",
            "expire_usec": 2**63 - 1,
        },
        {"name": "k/"},
    ]
    given("cloud_resources", "list_pos", {"kind": "sshPublicKeys"}, *keys)
    listing_df = run(
        "login_keys_listing",
        columns={"own": {"steps": ["owner_and_type", "shouted"], "undefined": "?"}},
    )
    assert sorted(to_tuples(listing_df)) == [
        ("k/", "-", "-", None, "-", "?"),
        ("k/1", "u", "1", "rsa", "-", "USERS/U RSA"),
    ]
    with pytest.raises(ValueError, match="unknown transform"):
        run("login_keys_listing", columns={"own": {"steps": ["whispered"]}})


@pytest.mark.parametrize("limit", [1_000, 1_001, None])
def test_row_number_is_int_regardless_of_limit(run, given, limit):
    given("cloud_resources", "list_pos", {"kind": "instances"}, {"name": "i"})
    assert run("resource_list_report", limit=limit).dtypes[0] == ("row_no", "int")
