import re
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.plans.catalog import get_all_jobs
from rollbook.sources.tables import read_published


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser(get_all_jobs())


def test_help_lists_every_job(parser):
    assert all(name in parser.format_help() for name in get_all_jobs())


def test_documented_jobs_match_catalog():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == list(get_all_jobs())


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "asset_snapshot_as_of d --snapshot-time 1710460800000",
            {"snapshot_time": 1710460800000},
        ),
        (
            "asset_snapshot_as_of d --snapshot-time 2024-03-15",
            {"snapshot_time": "2024-03-15"},
        ),
        (
            "store_export_snapshot d --databases --tables a b",
            {"databases": [], "tables": ["a", "b"]},
        ),
        (
            "resource_list_report d --limit 5 --show-deleted --where x=1",
            {"limit": 5, "show_deleted": True, "where": "x=1"},
        ),
        (
            "sensitive_text_scan d --no-include-quote",
            {"include_quote": False, "min_likelihood": "POSSIBLE"},
        ),
        ('asset_sql_query d --parameters {"n":1}', {"parameters": {"n": 1}}),
        ("log_copy_window d --start= --end=", {"start": None, "end": None}),
        ("metric_threshold_incidents d --threshold 0.5", {"threshold": 0.5}),
    ],
)
def test_options_are_parsed_by_type(parser, arguments, expected):
    options = vars(parser.parse_args(arguments.split()))
    assert {name: options[name] for name in expected} == expected


def test_main_runs_job_and_writes_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)
    cli.main(
        ["continent_chart", sample_dir, "--measure", "pop", "--result", str(tmp_path)]
    )
    assert {row.measure for row in read_published(spark, str(tmp_path)).collect()} == {
        "pop"
    }
