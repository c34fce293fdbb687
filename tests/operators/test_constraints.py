import pytest

from rollbook.operators.constraints import ForeignKey, Keys, check_constraints
from rollbook.plans.store.migration import ORDER_BOOK_KEYS, database_migrate, migrate
from rollbook.sources.tables import read_published
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_table_rows,
    to_tuples,
)

NAN = float("nan")
TABLE_KEYS = {
    "bookings": Keys(["key"], [ForeignKey(["site", "room.no"], "rooms")]),
    "rooms": Keys(["site", "number"]),
}


@pytest.fixture
def hotel(spark):
    rooms = [
        ("é", 1, NAN),
        ("é", 1, NAN),
        ("é", 2, 1.0),
        ("é", 2, None),
        ("", 1, -0.0),
        (None, 1, 2.0),
    ]
    bookings = [
        (1, 1, "é"),
        (2, 2, "é"),
        (3, 9, "é"),
        (3, 9, "é"),
        (4, 1, None),
        (5, 1, ""),
    ]
    return {
        "rooms": spark.createDataFrame(rooms, "site string, number int, row double"),
        "bookings": spark.createDataFrame(
            bookings, "key int, `room.no` bigint, site string"
        ),
    }


def test_every_source_row_is_migrated_or_quarantined(spark, hotel, tmp_path):
    report_df = migrate(hotel, TABLE_KEYS, str(tmp_path))
    assert_same_rows(
        report_df.filter("table_name = 'bookings'").drop("table_name"),
        [
            (["1"], 1, "migrated", None),
            (["2"], 1, "orphan", "room.no"),
            (["3"], 2, "orphan", "room.no"),
            (["4"], 1, "null_key", "site"),
            (["5"], 1, "migrated", None),
        ],
    )
    assert (
        repr(sorted(to_tuples(read_published(spark, f"{tmp_path}/target/rooms"))))
        == "[('', 1, -0.0), ('é', 1, nan)]"
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/target/bookings"), [(1, 1, "é"), (5, 1, "")]
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantine/rooms").select(
            "row.*", "outcome", "failed_column"
        ),
        [
            ("é", 2, 1.0, "conflict", None),
            ("é", 2, None, "conflict", None),
            (None, 1, 2.0, "null_key", "site"),
        ],
    )
    assert read_published(spark, f"{tmp_path}/quarantine/bookings").count() == 4
    (_, rooms_ddl), (_, bookings_ddl) = sorted(
        to_tuples(read_published(spark, f"{tmp_path}/schema"))
    )
    assert rooms_ddl.endswith(
        "`rooms` (`site` string NOT NULL, `number` int NOT NULL, `row` double, PRIMARY KEY (`site`, `number`))"
    )
    assert bookings_ddl.endswith(
        "FOREIGN KEY (`site`, `room.no`) REFERENCES `rooms` (`site`, `number`))"
    )


def test_rejections_cascade_through_self_referencing_foreign_key(spark):
    staff_rows = [(1, None), (2, 1), (3, 99), (4, 3), (5, 4), (6, 7), (7, 6)]
    tables = {"staff": spark.createDataFrame(staff_rows, "id int, boss int")}
    validated_df = check_constraints(
        tables, {"staff": Keys(["id"], [ForeignKey(["boss"], "staff", optional=True)])}
    )["staff"]
    assert sorted(
        to_tuples(validated_df.filter("outcome = 'orphan'").select("key.id"))
    ) == [(3,), (4,), (5,)]
    assert validated_df.filter("outcome = 'migrated'").count() == 4


@pytest.mark.parametrize(
    ("bookings", "expected"),
    [
        ([], []),
        (
            [
                (1, 1, "é"),
                (1, 1, "é"),
                (2, 1, None),
                (None, 1, ""),
                (3, 1, ""),
                (3, 9, ""),
            ],
            [
                (1, 2, "migrated", None),
                (2, 1, "null_key", "site"),
                (None, 1, "null_key", "key"),
                (3, 2, "conflict", None),
            ],
        ),
    ],
)
def test_skips_join_when_table_has_no_orphans(spark, hotel, bookings, expected):
    tables = hotel | {
        "bookings": spark.createDataFrame(bookings, hotel["bookings"].schema)
    }
    validated_df = check_constraints(tables, TABLE_KEYS)["bookings"]
    assert_same_rows(
        validated_df.select("key.key", "source_rows", "outcome", "failed_column"),
        expected,
    )
    plan = get_executed_plan(validated_df.filter("outcome != 'migrated'"))
    assert "Join" not in plan
    assert "Not(EqualTo(outcome,migrated))" in plan


def test_dry_run_without_foreign_keys_does_not_write_target(
    spark, awkward_dir, tmp_path
):
    options = {
        "declared_keys": {"orders": ORDER_BOOK_KEYS["orders"]},
        "skip_foreign_keys": True,
        "dry_run": True,
    }
    report = database_migrate(
        spark, awkward_dir, output=str(tmp_path), **options
    ).collect()
    assert {(row.outcome, row.failed_column) for row in report} <= {
        ("migrated", None),
        ("conflict", None),
        ("null_key", "o_orderkey"),
    }
    assert sum(row.source_rows for row in report) == len(
        read_table_rows(awkward_dir, "orders")
    )
    assert {path.name for path in tmp_path.iterdir()} == {"report", "quarantine"}


@pytest.mark.parametrize(
    "keys", [Keys([]), Keys(["id"]), Keys(["key"], [ForeignKey(["site"], "rooms")])]
)
def test_rejects_invalid_key_definitions(hotel, keys):
    with pytest.raises(ValueError, match="primary key"):
        check_constraints(hotel, TABLE_KEYS | {"bookings": keys})
