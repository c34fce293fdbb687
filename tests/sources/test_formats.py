import pytest

from rollbook.session import overriding
from rollbook.sources.csv_files import read_csv
from rollbook.sources.files import read_json_records, read_lines
from rollbook.sources.formats import (
    PARQUET,
    CsvFormat,
    format_as_raw_values,
    format_as_field_list,
    json_lines,
)
from rollbook.sources.tables import publish
from tests.awkward import TEXTS
from tests.support import assert_same_rows, at, to_tuples


@pytest.mark.parametrize(
    "file_format",
    [
        CsvFormat(),
        CsvFormat(";", r"\N"),
        CsvFormat("\t", "NA", header=False),
        json_lines("gzip"),
        PARQUET,
    ],
    ids=["csv", "csv-marker", "tsv-headerless", "json-gzip", "parquet"],
)
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        *TEXTS,
        "NA",
        r"\NA",
        r"\\N",
        '"',
        '""',
        '" ',
        "#x",
        "\x00",
        "\r",
        "\t",
        "\n\n",
    ]
    rows = [(text, at("1500-03-10T02:30:00.000001"), text) for text in texts] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, time timestamp, last string")
    assert_same_rows(publish(df, str(tmp_path), file_format).read(), rows)


def test_formats_rows_as_field_list_and_raw_values(spark):
    df = spark.createDataFrame([("x", None, 1)], "c string, b string, a int")
    assert to_tuples(format_as_field_list(df)) == [(" - a: 1\n   c: x",)]
    assert to_tuples(format_as_raw_values(df)) == [("x\t\t1",)]


def test_malformed_csv_lines_are_isolated(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,size\n"a,""b""",1\nNA,NA\nc,many\n')
    df = read_csv(spark, str(tmp_path), "name string, size int", null_marker="NA")
    assert to_tuples(df) == [
        ('a,"b"', 1, None),
        (None, None, None),
        ("c", None, "c,many"),
    ]


def test_json_records_are_filtered_before_limit(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"code":"44"}\n{"code":"51"}\n{"code":\n{"code":"512"}\n'
    )
    schema = "code string, absent int"
    assert to_tuples(
        read_json_records(spark, str(tmp_path), schema, "code LIKE '51%'", limit=1)
    ) == [("51", None, None)]
    assert (None, None, '{"code":') in to_tuples(
        read_json_records(spark, str(tmp_path), schema)
    )


def test_line_order_is_preserved_across_splits(spark, tmp_path):
    for name in "ba":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 301))
        )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = sorted(to_tuples(read_lines(spark, str(tmp_path)).drop("file_name")))
    assert lines == [
        (300 * i + n, n, f"{name}{n}")
        for i, name in enumerate("ab")
        for n in range(1, 301)
    ]
