import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from rollbook.plans.countries.indicators import csv_inferred_load
from rollbook.session import overriding
from rollbook.sources.csv_files import read_csv, read_records
from rollbook.sources.inferred import (
    deduplicate_column_names,
    load_with_inferred_schema,
)
from rollbook.sources.tables import read_published
from tests.support import assert_same_rows, get_executed_plan, to_tuples


@pytest.fixture
def small_splits(spark):
    with overriding(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def test_multiline_csv_file_is_read_in_parallel(
    spark, tmp_path, small_splits, many_partitions
):
    rng = random.Random(1)
    tokens = ["\n", "\n\n", "\r\n", '"', '""', ",", '","', "é🙂", "1,plain", " "]
    rows = [
        (i, "x" + "".join(rng.choices(tokens, k=rng.randrange(9)))) for i in range(1500)
    ]
    rows[700] = (700, "a record,that spans several splits\n" * 400)
    (tmp_path / "large.csv").write_bytes(to_csv_bytes([("id", "note"), *rows]))
    df = read_csv(spark, f"{tmp_path}/large.csv", "id int, note string").withColumn(
        "task", F.spark_partition_id()
    )
    actual = to_tuples(df)
    assert_same_rows([row[:3] for row in actual], [(*row, None) for row in rows])
    assert len({row[3] for row in actual}) > 10


def test_records_match_sequential_reader_despite_stray_quotes(spark, tmp_path):
    rng, expected = random.Random(2), []
    fields = [
        '5" disk',
        'a""b',
        '"two\nlines"',
        '"\n"',
        '""',
        '",\n"""',
        "plain",
        "",
        '"closed"late"',
        '"""\n,"',
    ]
    for name in "abc":
        text = "".join(",".join(rng.choices(fields, k=3)) + "\n" for _ in range(150))
        (tmp_path / name).write_text(text)
        lines = text.split("\n")
        reader = csv.reader(io.StringIO(text))
        start = 0
        for _ in reader:
            expected.append(
                (name, start + 1, "\n".join(lines[start : reader.line_num]))
            )
            start = reader.line_num
    records_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        records_df.withColumn("file_name", F.right("file_name", F.lit(1))), expected
    )


def test_unclosed_quote_does_not_consume_later_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n2,"open\n3,c\n\n4,d\n')
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'ID,"note"\r\n5,"open\n6,f\n7,g"\n')
    )
    assert_same_rows(
        read_csv(
            spark, str(tmp_path), "id int, note string", max_record_lines=2
        ).select("id", "unreadable"),
        [
            (1, None),
            (2, '2,"open'),
            (3, None),
            (4, None),
            (5, '5,"open'),
            (6, None),
            (7, None),
        ],
    )
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), "id int, remark string")


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"a, b"\n2,"c ""d"""\n')
    assert "ShuffleQueryStage" not in get_executed_plan(
        read_csv(spark, str(tmp_path), "id int, note string")
    )


def test_type_mismatch_in_last_row_widens_inferred_type(spark, tmp_path, small_splits):
    rows = [(i, i, "True", "two\nlines", i) for i in range(1200)] + [
        (1, "2.5", "no", "x", " 7 ")
    ]
    (tmp_path / "large.csv").write_bytes(
        to_csv_bytes([("id", "price", "flag", "note", "stock"), *rows])
    )
    result_df = csv_inferred_load(
        spark, "", csv_path=f"{tmp_path}/large.csv", output=f"{tmp_path}/out"
    )
    assert sorted(to_tuples(result_df.drop("file_name", "missing"))) == [
        (1, "id", "bigint", 1201, None, None),
        (2, "price", "double", 1201, "2.5", None),
        (3, "flag", "string", 1201, "True", "True"),
        (4, "note", "string", 1201, "two\nlines", "two\nlines"),
        (5, "stock", "bigint", 1201, None, None),
    ]
    flag_profile = (
        read_published(spark, f"{tmp_path}/out/columns")
        .filter("column_name = 'flag'")
        .first()
    )
    assert (flag_profile.first_non_boolean, flag_profile.first_non_boolean_line) == (
        "no",
        2402,
    )


def test_infers_schema_per_file_and_quarantines_malformed_lines(spark, tmp_path):
    files = {
        "a": [
            "n,N,,x.`y`\r",
            '9223372036854775807,1e3,TRUE,"NA"',
            "",
            "-0007,.5,false",
            "1,2,3,4,5",
            '"2,x\r',
        ],
        "b": ["n,N,,x.`y`", "9223372036854775808,1 2, true,n/a"],
        "header only": ["n"],
        "no header": ['"n', "1"],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    result = load_with_inferred_schema(
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        str(tmp_path),
    )
    first_df, second_df, empty_df = (
        result.rows_of(name).drop("_file_name") for name in ("a", "b", "header only")
    )
    assert first_df.dtypes[1:] == [
        ("n", "bigint"),
        ("N_2", "double"),
        ("column_3", "boolean"),
        ("x.`y`", "string"),
    ]
    assert_same_rows(
        first_df, [(2, 2**63 - 1, 1000.0, True, None), (4, -7, 0.5, False, None)]
    )
    assert_same_rows(second_df, [(2, 2.0**63, "1 2", " true", None)])
    assert (empty_df.dtypes[1:], empty_df.count()) == ([("n", "string")], 0)
    assert sorted(to_tuples(result.quarantine)) == [
        ("a", 5, "too_many_fields", "1,2,3,4,5"),
        ("a", 6, "broken_quotes", '"2,x\r'),
        ("no header", 1, "broken_quotes", '"n'),
        ("no header", 2, "broken_header", "1"),
    ]


def test_deduplicates_column_names():
    assert deduplicate_column_names(["a", "a_3", "A", "", "_line_no"]) == [
        "a",
        "a_3",
        "A_3_3",
        "column_4",
        "_line_no_5",
    ]
