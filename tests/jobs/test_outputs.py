"""Tests for job side outputs, log messages and options."""

import csv
import json
import logging
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollbook.plans.catalog import get_all_jobs
from rollbook.sources.tables import read_published
from tests.support import assert_same_rows, at, read_table_rows, to_tuples, write_table

JOBS = get_all_jobs()


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, out):
    return lambda name, data_dir, **options: to_tuples(
        JOBS[name](spark, str(data_dir), output=f"{out}/", **options)
    )


@pytest.fixture
def written(spark, out):
    return lambda name, *columns: sorted(
        to_tuples(read_published(spark, f"{out}/{name}").select(*columns))
    )


def resources(data_dir, *rows):
    return write_table(
        data_dir,
        "cloud_resources",
        [{"list_pos": i, "feed": "v1"} | row for i, row in enumerate(rows)],
    )


def requests(data_dir, *rows):
    return write_table(
        data_dir,
        "api_requests",
        [{"request_id": i} | row for i, row in enumerate(rows)],
    )


def objects(data_dir, *rows):
    defaults = {"site": "source", "bucket_name": "b", "size_bytes": 1}
    return write_table(
        data_dir,
        "storage_objects",
        [defaults | {"revision": i} | row for i, row in enumerate(rows)],
    )


def read_csv_rows(output_dir):
    files = sorted(output_dir.glob("*/*.csv"))
    return [
        row
        for path in files
        for row in csv.reader(path.read_bytes().decode().splitlines(keepends=True))
    ]


def test_registry_jobs_write_outputs_quarantine_invalid_records_and_log_counts(
    spark, tmp_path, run, written, out, caplog
):
    valid_body = {
        "naic_code": "4410",
        "location_start_date": "2011-01-01T00:00:00",
        "business_name": ' a,"b"\n',
    }
    bodies = [
        valid_body,
        valid_body | {"location_start_date": "soon"},
        [],
        valid_body | {"location_start_date": "2010-06-01T00:00:00", "zip": "1"},
    ]
    write_table(
        tmp_path,
        "registry_records",
        [{"record_no": i, "body": json.dumps(b)} for i, b in enumerate(bodies)],
    )
    options = {"sector_prefix": "44", "opened_after": "2010-01-01"}
    with caplog.at_level(logging.INFO, "rollbook"):
        for name in ("registry_extract", "registry_profile", "registry_starts_by_year"):
            run(name, tmp_path, **options)

    header, first_row, _ = read_csv_rows(out / "locations")
    assert header[0] == "record_no" and first_row[2] == valid_body["business_name"]
    assert written("quarantine", "record_no", "reason") == [
        (1, "invalid_start_date"),
        (2, "unreadable_body"),
    ]
    assert written("missing_values", "field", "missing") == [("zip", 1)]
    assert read_csv_rows(out / "starts_by_year") == [
        ["start_year", "businesses"],
        ["2010", "1"],
        ["2011", "1"],
    ]
    assert caplog.messages == [
        "Retrieved 2 records and quarantined 2",
        "1 dates could not be converted",
    ]


def test_card_extraction_accepts_selectors_and_reports_skipped_pages(
    spark, tmp_path, run, written
):
    pages = [
        (200, "<li><b>x</b></li><li></li>"),
        (503, "<li></li>"),
        (None, None),
        (200, None),
    ]
    write_table(
        tmp_path,
        "listing_pages",
        [
            {"fetch_id": i, "status_code": s, "html": h}
            for i, (s, h) in enumerate(pages)
        ],
    )
    cards = run(
        "listing_cards_extract", tmp_path, card_selector="li", name_selector="b"
    )
    assert sorted(cards) == [(0, 1, None, None, "x"), (0, 2, None, None, None)]
    assert written("skipped_pages", "fetch_id", "error") == [
        (1, "error status"),
        (2, "request broke off"),
        (3, "no content"),
    ]


def test_country_csv_load_accepts_glob_and_custom_null_marker(tmp_path, run, written):
    (tmp_path / "a.csv").write_bytes(b"header\r\nNA,?,2007,1,2,3\r\nshort\r\n")
    (tmp_path / "b.csv").write_bytes(b"header\nB,C,x,1,2,3")
    loaded = sorted(
        run("country_csv_load", "unused", csv_path=f"{tmp_path}/*.csv", null_marker="?")
    )
    assert [row[2:6] for row in loaded] == [
        ("ok", "NA", None, 2007),
        ("malformed", *[None] * 3),
        ("bad_value", "B", "C", None),
    ]
    assert written("quarantine", "line") == [("B,C,x,1,2,3",), ("short\r",)]


def test_unknown_measure_raises(spark, sample_dir):
    with pytest.raises(ValueError, match="choose measures"):
        JOBS["continent_chart"](spark, sample_dir, measure="year")


def test_empty_selection_exports_all_tables_idempotently(sample_dir, run, out):
    first_export = run("store_export_snapshot", sample_dir, databases=(), tables=())
    assert (
        len(list(out.glob("*/by_db_name=*/by_table_name=*")))
        == len({row[:2] for row in first_export})
        > 4
    )
    assert_same_rows(
        run("store_export_snapshot", sample_dir, databases=(), tables=()), first_export
    )


@pytest.mark.parametrize(
    "name", ["store_import_restore", "rows_append_json", "log_copy_window"]
)
def test_job_is_idempotent(awkward_dir, run, name):
    assert_same_rows(run(name, awkward_dir), run(name, awkward_dir))


def test_bulk_delete_leaves_all_other_rows_unchanged(spark, awkward_dir, run, out):
    run("store_bulk_delete", awkward_dir, databases=["shop_eu"], tables=[])
    before_df = JOBS["store_export_snapshot"](
        spark, awkward_dir, snapshot_time="2100-01-01", databases=(), tables=()
    )
    assert_same_rows(
        read_published(spark, f"{out}/store"),
        to_tuples(before_df.filter("db_name <> 'shop_eu'")),
    )
    with pytest.raises(ValueError, match="name the databases"):
        run("store_bulk_delete", awkward_dir, databases=[], tables=[])


def test_name_cache_is_sorted_by_table(awkward_dir, run, out):
    run("name_cache_refresh", awkward_dir)
    files = sorted(out.glob("*/*.parquet"))
    table_names = [
        table
        for path in files
        for table in pq.ParquetFile(path).read()["cache_table"].to_pylist()
    ]
    assert table_names == sorted(table_names) and len(set(table_names)) > 1


def test_export_accepts_csv_options_and_writes_list_format(spark, tmp_path, run, out):
    resources(tmp_path, {"kind": "k", "name": "n", "description": "d"})
    run(
        "resource_export_formats",
        tmp_path,
        separator="|",
        null_marker="NULL",
        header=False,
    )
    assert next(out.glob("csv/*/*.csv")).read_text() == "0|n|NULL|d|NULL\n"
    assert (
        next(out.glob("list/*/*.txt")).read_text()
        == " - description: d\n   list_pos: 0\n   name: n\n"
    )


def test_unfiltered_log_copy_backfills_partial_copy(awkward_dir, run):
    run("log_copy_window", awkward_dir)
    copied = run("log_copy_window", awkward_dir, start=None, end=None, severities=())
    assert sorted(row[0] for row in copied) == sorted(
        {row["entry_id"] for row in read_table_rows(awkward_dir, "log_entries")}
    )


def test_result_table_write_dispositions(awkward_dir, run):
    scores = run("annotation_evaluate", awkward_dir)
    with pytest.raises(FileExistsError):
        run("annotation_evaluate", awkward_dir)
    assert_same_rows(
        run("annotation_evaluate", awkward_dir, disposition="WRITE_APPEND"), scores * 2
    )
    assert_same_rows(
        run("annotation_evaluate", awkward_dir, disposition="WRITE_TRUNCATE"), scores
    )


def test_every_message_is_either_conforming_or_quarantined(awkward_dir, run, written):
    invalid_seqs = {row[0] for row in run("change_schema_conformance", awkward_dir)}
    checked_seqs = {
        row["change_seq"]
        for row in read_table_rows(awkward_dir, "row_changes")
        if row["change_type"] != "DELETE"
    }
    expected = [
        (seq, "quarantined" if seq in invalid_seqs else "conforming")
        for seq in sorted(checked_seqs)
    ]
    assert written("messages", "change_seq", "verdict") == expected


def test_failed_mutations_are_reported_with_reason(spark, tmp_path, run, written):
    base_request = {
        "row_ref": {"db_name": "d", "table_name": "accounts", "row_key": "k"}
    }
    mutations = [
        ("update_row", {}),
        ("insert_row", {"balance": "x"}),
        ("insert_row", {"tier": "A"}),
        ("insert_row", {}),
    ]
    write_table(tmp_path, "row_changes", [])
    requests(
        tmp_path,
        *[base_request | {"verb": verb, "row_data": data} for verb, data in mutations],
    )
    assert run("rows_apply_mutations", tmp_path) == [("d", "k", None, "A", None, None)]
    assert written("failed_requests", "request_id", "reason") == [
        (0, "not_found"),
        (1, "unfit_value"),
        (3, "already_exists"),
    ]


def test_sync_reports_removed_objects_and_unsafe_paths(spark, tmp_path, run, written):
    objects(
        tmp_path,
        {"object_path": "a/../b"},
        {"object_path": "new"},
        {"object_path": "old", "site": "replica"},
    )
    assert run("object_sync_apply", tmp_path) == [("b", "new", 1, None, None, "copied")]
    assert written("removed", "object_path") == [("old",)]
    assert written("unsafe_paths", "object_path") == [("a/../b",)]


def test_sync_is_idempotent(awkward_dir, tmp_path, run):
    synced_rows = [row[:5] for row in run("object_sync_apply", awkward_dir)]
    source_rows = [
        row
        for row in read_table_rows(awkward_dir, "storage_objects")
        if row["site"] == "source"
    ]
    columns = ("bucket_name", "object_path", "size_bytes", "md5_hex", "mtime")
    objects(
        tmp_path,
        *source_rows,
        *[dict(zip(columns, row), site="replica") for row in synced_rows],
    )
    assert_same_rows(
        [row[:5] for row in run("object_sync_apply", tmp_path)], synced_rows
    )


def test_manifest_job_deletes_objects_and_quarantines_malformed_lines(
    spark, tmp_path, run, written
):
    manifest = {"object_path": "manifests/1", "content": "bucket,name\nb,a\nb,*\nb\n"}
    objects(tmp_path, {"object_path": "a"}, {"object_path": "c"}, manifest)
    assert sorted(run("object_delete_by_manifest", tmp_path)) == [
        ("b", "*", 1, "not_found", None),
        ("b", "a", 1, "deleted", 1),
    ]
    assert written("listing", "object_path") == [("c",), ("manifests/1",)]
    assert written("quarantine", "line_no", "line") == [(4, "b")]


def test_copy_flags_overwrites_and_unsafe_paths(spark, tmp_path, run):
    objects(
        tmp_path,
        *[{"object_path": path} for path in ("a/new", "a/old", "a/../x", "to/a/old")],
    )
    copy_plan = run(
        "object_copy_matching", tmp_path, pattern="a/**", destination="to//"
    )
    expected_outcomes = {
        "to/a/new": "created",
        "to/a/old": "overwritten",
        "to/a/../x": "unsafe",
    }
    assert {row[2]: row[4] for row in copy_plan} == expected_outcomes


def test_log_delete_preserves_other_logs_projects_and_unnamed_entries(
    spark, tmp_path, run, written
):
    logs = [
        ("p", "projects/p/logs/a%2Fb"),
        ("p", "projects/p/logs/a"),
        ("q", "projects/q/logs/a%2Fb"),
        ("p", None),
    ]
    entries = [
        {"entry_id": i, "project_id": project, "log_name": name}
        for i, (project, name) in enumerate(logs)
    ]
    write_table(tmp_path, "log_entries", [entries[0], *entries])
    assert run("log_delete", tmp_path, log_id="a/b", projects=["p"]) == [("p", 1)]
    assert written("", "entry_id") == [(1,), (2,), (3,)]


def test_metadata_job_leaves_other_objects_unchanged(spark, tmp_path, run, written):
    objects(
        tmp_path,
        *[
            {"object_path": path, "metadata": {"x-meta-a": "1"}}
            for path in ("images/a", "other")
        ],
    )
    run("object_put_metadata", tmp_path, settings={"k": "v"})
    assert written("", "object_path", "metadata") == [
        ("images/a", {"k": "v"}),
        ("other", {"x-meta-a": "1"}),
    ]


def test_config_export_writes_json_lines_partitioned_by_type_and_round_trips(
    awkward_dir, tmp_path, run, written, out
):
    configs = run("asset_config_export", awkward_dir)
    files = list(out.glob("configs/*/by_asset_type=*/*.txt"))
    lines = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert {line["asset_name"]: line["config"] for line in lines} == {
        name: json.loads(text) for name, text in configs
    }
    assert written("unreadable", "asset_name")

    version = {
        "asset_type": "t",
        "deleted": False,
        "version_id": 1,
        "update_time": at("2024-03-01"),
    }
    write_table(
        tmp_path,
        "asset_versions",
        [version | {"asset_name": name, "body": text} for name, text in configs],
    )
    assert_same_rows(run("asset_config_export", tmp_path), configs)


def test_asset_jobs_write_undelete_outcomes_and_validation_verdicts(
    spark, tmp_path, run, written
):
    history = [
        ("kept", '{"kind": 1}'),
        ("gone", '{"odd_key": 1}'),
        ("gone", None),
        ("never", None),
        ("cut", "{"),
    ]
    versions = [
        {
            "version_id": i,
            "asset_name": name,
            "update_time": at("2024-03-01"),
            "deleted": body is None,
            "body": body,
        }
        for i, (name, body) in enumerate(history)
    ]
    write_table(tmp_path, "asset_versions", versions)
    run("asset_undelete", tmp_path)
    expected_outcomes = {
        "kept": "current",
        "cut": "current",
        "gone": "restored",
        "never": "nothing_to_restore",
    }
    assert dict(written("", "asset_name", "outcome")) == expected_outcomes
    assert run("asset_unknown_fields", tmp_path) == [(1, "oddKey")]
    assert written("", "version_id", "verdict") == [
        (0, "accepted"),
        (1, "rejected"),
        (4, "unreadable"),
    ]


def test_sql_query_binds_named_parameters(spark, sample_dir):
    statement = """
        SELECT DISTINCT resource:kind::string FROM current_assets WHERE asset_type = :wanted AND tier IS NOT NULL
    """
    result_df = JOBS["asset_sql_query"](
        spark,
        sample_dir,
        statement=statement,
        parameters={"wanted": "apps.cloud.example/Job"},
    )
    assert to_tuples(result_df) == [("Job",)]


def test_table_scan_counts_findings_per_type(awkward_dir, run, written):
    counts_by_type = Counter(row[4] for row in run("sensitive_table_scan", awkward_dir))
    assert written("findings_per_type", "info_type", "findings") == sorted(
        counts_by_type.items()
    )


def test_text_scan_can_omit_quotes(spark, awkward_dir):
    options = {
        "info_types": ["IP_ADDRESS"],
        "min_likelihood": "UNLIKELY",
        "include_quote": False,
    }
    findings_df = JOBS["sensitive_text_scan"](spark, awkward_dir, **options).select(
        "info_type", "likelihood", "quote"
    )
    assert set(to_tuples(findings_df)) == {
        ("IP_ADDRESS", "POSSIBLE", None),
        ("IP_ADDRESS", "UNLIKELY", None),
    }


def test_resource_list_report_options(spark, tmp_path):
    resources(
        tmp_path,
        *[
            {"kind": "instances", "name": f"i/{n}", "soft_deleted": n == 2}
            for n in range(3)
        ],
    )
    options = {"where": "", "sort_by": ["-name"], "limit": None}
    basic_df = JOBS["resource_list_report"](
        spark, str(tmp_path), view="basic", **options
    )
    assert sorted(to_tuples(basic_df)) == [(1, "i/1", "1", None), (2, "i/0", "0", None)]
    custom_df = JOBS["resource_list_report"](
        spark, str(tmp_path), show_deleted=True, columns=["soft_deleted"], **options
    )
    assert sorted(to_tuples(custom_df)) == [(1, True), (2, False), (3, False)]


def test_zone_fan_out_filters_by_region_and_location_class(spark, tmp_path):
    zones = {
        region: [{"zone_id": f"{region}-a"}, {"zone_id": region}]
        for region in ("x-1", "x-10")
    }
    resources(
        tmp_path,
        *[
            {"kind": "locations", "name": f"l/{region}", "zones": zones[region]}
            for region in zones
        ],
    )
    zones_df = JOBS["region_zone_fan_out"](
        spark, str(tmp_path), region="x-1", location_classes=["zone"]
    )
    assert to_tuples(zones_df.select("zone_id")) == [("x-1-a",)]


def test_empty_optional_columns_are_omitted_per_kind(spark, tmp_path, run, out):
    rows = [("a", "", "x"), ("a", "", ""), ("b", "on", "")]
    resources(
        tmp_path,
        *[{"name": "n", "kind": k, "state": s, "description": d} for k, s, d in rows],
    )
    run("resource_optional_columns", tmp_path)
    for kind, populated_column in (("a", "description"), ("b", "state")):
        lines = [
            line
            for path in out.glob(f"*/by_kind={kind}/*.json")
            for line in path.read_text().splitlines()
        ]
        assert {tuple(json.loads(line)) for line in lines} == {
            ("list_pos", "name", "kind", "feed", populated_column)
        }


def test_duplicate_functions_and_images_without_packages_are_reported(
    spark, tmp_path, run, written, caplog
):
    resources(
        tmp_path,
        *[{"kind": "functions", "name": "f"}] * 3,
        {"kind": "images", "name": "i", "packages": [None]},
    )
    run("function_feeds_decorate", tmp_path)
    assert written("errors", "name", "rows") == [("f", 3)]
    assert run("image_package_versions", tmp_path) == []
    assert written("errors", "image") == [("i",)]
    assert [record.levelname for record in caplog.records] == ["ERROR", "ERROR"]


def test_alignment_accepts_period_interval_filter_and_aligner(spark, tmp_path):
    readings = [
        ("a", "00:00", 1.0),
        ("a", "00:59", 3.0),
        ("a", "02:00", 9.0),
        ("b", "00:00", 7.0),
    ]
    points = [
        {
            "point_id": i,
            "resource_name": name,
            "point_time": at(f"2024-03-01T00:{time}"),
            "reading": reading,
        }
        for i, (name, time, reading) in enumerate(readings)
    ]
    options = {
        "period_seconds": 60,
        "start": None,
        "end": "2024-03-01T00:02",
        "where": "resource_name = 'a'",
    }
    data_dir = write_table(tmp_path, "metric_points", points)
    aligned_df = JOBS["metric_align_series"](
        spark, data_dir, aligners=["max"], **options
    )
    assert to_tuples(aligned_df) == [("a", None, at("2024-03-01"), 3.0)]


def test_missing_metric_sources_warn_without_failing(spark, tmp_path, caplog):
    resources(
        tmp_path, {"kind": "instances", "name": "i", "labels": {"monitored": "true"}}
    )
    write_table(tmp_path, "metric_points", [])
    assert to_tuples(JOBS["metric_missing_sources"](spark, str(tmp_path))) == [
        (None, 1, 0, 0, ["i"])
    ]
    assert "1 monitored instances sent nothing" in caplog.text


def test_invalid_requests_are_reported(spark, tmp_path, run, written):
    known_client = {"network": "n", "cidr": "c"}
    unknown_client = {"network": "n", "cidr": None}
    resources(
        tmp_path,
        {"kind": "clusters", "name": "c"},
        {"kind": "nfsShares", "name": "s", "allowed_clients": [known_client]},
    )
    requests(
        tmp_path,
        {"verb": "update", "target": "gone"},
        {"verb": "add_endpoints", "target": "c", "endpoints": [{"connections": ["a"]}]},
        {
            "verb": "remove_clients",
            "target": "s",
            "client_keys": [known_client, unknown_client],
        },
    )
    run("resource_labels_edit", tmp_path)
    assert written("unknown_targets", "request_id", "name") == [(0, "gone")]
    run("cluster_endpoints_edit", tmp_path)
    assert written("rejected", "request_id", "reason") == [
        (1, "each endpoint needs exactly 2 connections")
    ]
    run("share_clients_remove_once", tmp_path)
    assert written("rejected", "request_id", "missing_keys") == [(2, [unknown_client])]
