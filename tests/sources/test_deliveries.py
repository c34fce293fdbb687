"""Test ingestion of delivered files. All input files, including the malformed ones, are synthetic."""

import csv
import json
import random

from rollbook.session import overriding
from rollbook.sources.deliveries import load_json_arrays, paginate_csv_objects
from rollbook.sources.formats import CsvFormat
from rollbook.sources.json_files import read_json_arrays
from rollbook.sources.tables import read_published
from tests.awkward import NUMBERS, TEXTS
from tests.by_hand import _as_text, _parse_json_object
from tests.operators.test_trees import generate_json
from tests.support import assert_same_rows, to_tuples


def test_json_load_creates_column_per_key_and_reports_malformed_files(spark, tmp_path):
    files = {
        "a.json": '﻿[{"k": 1.50, "K": " 007\\r\\n"}, {}, {"delivery": "", "": {"z": [null], "a": true}}]'.encode(),
        "b.json": b'[{"never": null}]',
        "empty.json": b"[]",
        "cut.json": b'[{"k": 1}',
        "scalars.json": b"[1]",
        "latin.json": b'[{"k": "\xe9"}]',
        "brace +1.json": b'[{"k": 1}]}',
        "comma.json": b'[{"k": 1} {"k": 2}]',
        "mixed.json": b'[{"k": 1}, 2]',
        "quote.json": b'[{"k": 1}, {"k: 2}]',
        "twice.json": b'[{"k": 1}][{"k": 2}]',
        "object.json": b'{"k": {"k": 2}}',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    result = load_json_arrays(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (result.fields, result.records) == (["", "K", "delivery", "k", "never"], 4)
    expected_cells = [
        (1, "k", "1.50"),
        (1, "K", " 007\r\n"),
        (3, "delivery", ""),
        (3, "", '{"z":[null],"a":true}'),
    ]
    assert_same_rows(result.cells(), [("a", *cell) for cell in expected_cells])
    part_contents = [path.read_text() for path in tmp_path.glob("out/records/*/*.csv")]
    headers = [next(csv.reader(part.splitlines())) for part in part_contents if part]
    assert headers and all(
        header == ["delivery", "record_pos", *result.fields] for header in headers
    )
    malformed_files = {
        path.rpartition("/")[2]
        for (path,) in to_tuples(read_published(spark, f"{tmp_path}/out/unreadable"))
    }
    assert malformed_files == files.keys() - {"a.json", "b.json", "empty.json"}


def test_reads_single_json_file_across_splits(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    bodies = [generate_json(rng, rng.randint(1, 5), "o") for _ in range(300)]
    bodies[100:100] = [
        json.dumps({"k": '},{"k":"}]\\' * 300}),
        '{"k":' + "[" * 1200 + "{}" + "]" * 1200 + "}",
    ]
    (tmp_path / "all.json").write_text("\n[ " + " ,\r\n".join(bodies) + "]\n")
    with overriding(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df, malformed_df = read_json_arrays(spark, str(tmp_path))
    actual = [
        fields
        for _, fields in sorted(to_tuples(records_df.select("record_pos", "fields")))
    ]
    assert actual.pop(101) == {"k": bodies.pop(101)[5:-1]} and malformed_df.isEmpty()
    assert actual == [
        {key: _as_text(value, list) for key, value in _parse_json_object(body).items()}
        for body in bodies
    ]


def test_json_load_handles_empty_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        load_json_arrays(spark, f"{tmp_path}/in", f"{tmp_path}/out").cells().isEmpty()
    )


def test_paginate_csv_objects_preserves_values(spark, tmp_path):
    schema = "id bigint, text string, number double"
    values = zip([*TEXTS, "\r"], [*NUMBERS, 5e-324, 0.1, 1 / 3, 1e300])
    rows = [(i, *pair) for i, pair in enumerate(values)]
    CsvFormat().write(
        spark.createDataFrame(rows, schema).repartition(3), f"{tmp_path}/bucket/parts"
    )
    paginated_df = paginate_csv_objects(
        spark, f"{tmp_path}/bucket/", "parts/*.csv", schema, "id", page_size=4
    )
    assert_same_rows(paginated_df, [(*row, None, row[0] // 4 + 1) for row in rows])
