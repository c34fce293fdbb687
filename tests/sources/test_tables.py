import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.session import overriding
from rollbook.sources.tables import KeyedTable, Table, publish, read_published
from tests.support import to_tuples


def ids(table):
    return sorted(row.id for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table/", "id bigint")


@pytest.mark.parametrize(
    ("disposition", "over_filled"),
    [("WRITE_EMPTY", [0]), ("WRITE_TRUNCATE", [5]), ("WRITE_APPEND", [0, 5])],
)
@pytest.mark.parametrize("size", [None, 0, 1], ids=["absent", "empty", "filled"])
def test_write_dispositions(spark, table, disposition, over_filled, size):
    if size is not None:
        table.replace(spark.range(size))
    was_written = table.write(spark.range(5, 6), disposition)
    assert ids(table) == (over_filled if size else [5])
    assert was_written == (5 in ids(table))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).withColumn(
                "id", F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stop"))
            ),
            "t",
        )
    assert ids(table) == [0, 1] and not table.has("t")
    assert table.replace(table.read().filter("id = 1"), "t") and ids(table) == [1]


def test_uncommitted_files_are_never_read(spark, table):
    uncommitted_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/commit=0000000001-append-0123abcd")
    assert ids(table) == []
    with pytest.raises(FileNotFoundError):
        read_published(spark, table.path)
    table.append(spark.range(1))
    assert ids(table) == [0]


def test_append_is_idempotent_per_tag(spark, table):
    assert [
        table.append(spark.range(1), tag) for tag in ("batch-1", "batch-1", "batch-10")
    ] == [True, False, True]
    assert ids(table) == [0, 0]


def test_reader_sees_new_writes_even_after_old_commits_are_deleted(
    spark, table, tmp_path
):
    reader = Table(spark, table.path, table.schema)
    table.append(spark.range(1))
    assert ids(reader) == [0]
    table.append(spark.range(1, 2))
    table.append(spark.range(2, 3))
    assert ids(reader) == [0, 1, 2]
    table.append(spark.range(3, 4))
    table.replace(spark.range(9, 10))
    for old_commit_dir in sorted(tmp_path.glob("*/commit=*"))[:-1]:
        shutil.rmtree(old_commit_dir)
    assert ids(reader) == [9]


def test_only_new_ids_are_appended(spark, table):
    for batch_df in (
        spark.range(3),
        spark.range(0),
        spark.range(1, 5).union(spark.range(1, 5)),
    ):
        table.append_new(batch_df, "id")
    assert ids(table) == [0, 1, 2, 3, 4]


def test_append_new_deduplicates_ids_per_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint, sink string", partition_by=["sink"])
    for sink in ("a", "b", None, "a", None):
        table.append_new(
            spark.range(1).withColumn("sink", F.lit(sink).cast("string")), "id"
        )
    assert sorted(to_tuples(table.read()), key=repr) == [(0, "a"), (0, "b"), (0, None)]


@pytest.mark.parametrize("name", ["out[1]", "{a,b}*?", "back\\slash"])
def test_path_is_not_interpreted_as_glob(spark, tmp_path, name):
    assert ids(publish(spark.range(2), f"{tmp_path}/{name}")) == [0, 1]
    assert read_published(spark, f"{tmp_path}/{name}").count() == 2


def test_writes_are_readable_when_session_disables_success_markers(spark, table):
    with overriding(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        assert table.append(spark.range(2)) and ids(table) == [0, 1]


def test_raises_when_commit_is_not_found_after_write(spark, table, monkeypatch):
    monkeypatch.setattr("rollbook.sources.folders.matching", lambda *_: [])
    with pytest.raises(OSError, match="finished write"):
        table.append(spark.range(2))


def test_append_new_skips_commits_with_disjoint_id_ranges(spark, table, tmp_path):
    table.append_new(spark.range(-5, 0, numPartitions=1), "id")
    # Deliberately corrupt the file so that reading this commit would fail.
    next(tmp_path.glob("*/*/*.parquet")).write_bytes(b"damaged")
    assert table.append_new(spark.range(3), "id") and table.append_new(
        spark.range(5), "id"
    )


def test_supports_arbitrary_partition_values_and_partition_pruning(spark, tmp_path):
    values = ["007", "", None, "a/b=%", "🙂" * 200, "🙂" * 201, "other"]
    table = publish(
        spark.createDataFrame([(value,) for value in values], "k string"),
        str(tmp_path),
        partition_by=["k"],
    )
    assert {row.k for row in table.read().collect()} == set(values)
    assert len(list(tmp_path.glob("*/by_k=🙂*"))) == 2
    # Deliberately corrupt the file so that reading this partition would fail.
    next(tmp_path.glob("*/by_k=other/*.parquet")).write_bytes(b"damaged")
    assert sorted(to_tuples(table.read(k=["007", "", "🙂" * 200]))) == [
        ("",),
        ("007",),
        ("🙂" * 200,),
    ]


def test_upserts_are_compacted_once_they_reach_base_table_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "version", F.lit(version)
            )
        )
    assert sorted(to_tuples(table.read())) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert [commit.kind for commit in table.current_commits()] == ["replace", "append"]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for size in (50_000, 1, 1, 1):
        table.upsert(spark.range(size))
    assert {commit.kind for commit in table.commits()} == {"append"}
