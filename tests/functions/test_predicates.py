"""Tests for filter predicates, which return false on null input so that negating them keeps the row."""

import pytest
from pyspark.sql.types import DataType

from rollbook.functions import predicates as terms
from tests.support import at, evaluate_expression


@pytest.mark.parametrize(
    ("term", "arguments", "passing", "failing"),
    [
        (terms.equals, ["a"], ["a"], ["A"]),
        (terms.compares, [":", "a"], ["a"], ["b"]),
        (terms.compares, ["<", "b"], ["a"], ["b"]),
        (terms.one_of, [["a", "b"]], ["b"], ["c"]),
        (terms.one_of, [[]], [], ["a"]),
        (terms.contains, ["a.c"], ["xa.c"], ["abc"]),
        (terms.starts_with_any, [["51", "4_"]], ["5112", "4_"], [" 51", "44"]),
        (terms.matches, ["us.w"], ["z/us-west", "us\rw"], ["US-w", "us\nw"]),
        (terms.starts_with_match, [["a|b", "c$"], 2], ["xxb1", "xxc"], ["b", "xx1b"]),
        (terms.matches_wildcard, ["a*.?"], ["a/b.🙂", "a.c"], ["abc", "a.cd", "a.c\n"]),
        (
            terms.matches_glob,
            ["a/*/[é]**"],
            ["a//[é]", "a/b/[é]/c"],
            ["a/b/c/[é]", "a/b/é"],
        ),
        (
            terms.has_word,
            ["cloud"],
            ["a CLOUDY day", "a_cloud", "écloud"],
            ["multicloud", "9cloud"],
        ),
    ],
)
def test_string_predicates(spark, term, arguments, passing, failing):
    results = evaluate_expression(
        spark, term("v", *arguments), [*passing, *failing, None]
    )
    assert results == [True] * len(passing) + [False] * (len(failing) + 1)


def test_negated_predicates_keep_nulls(spark):
    values = ["a", "", None]
    assert evaluate_expression(spark, terms.compares("v", "!=", "a"), values) == [
        False,
        True,
        True,
    ]
    assert evaluate_expression(spark, terms.is_empty("v"), values) == [
        False,
        True,
        True,
    ]
    assert evaluate_expression(spark, ~terms.one_of("v", ["a", "b"]), values) == [
        False,
        True,
        True,
    ]


def test_time_predicates_compare_in_utc(spark):
    timestamps = [at("2024-03-04T23:59:59"), at("2024-03-05"), None]
    predicate = terms.compare_time(
        "v", ">=", "2024-03-05T02:00:01+02:00", plus_seconds=-1
    )
    assert evaluate_expression(spark, predicate, timestamps, "timestamp") == [
        False,
        True,
        False,
    ]
    assert evaluate_expression(
        spark,
        terms.in_time_range("v", None, "2024-03-05", include_end=False),
        timestamps,
        "timestamp",
    ) == [True, False, False]
    with pytest.raises(ValueError, match="unsupported comparison"):
        terms.compare_time("v", "~", "2024-03-05")


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("string", [" ", ""]),
        ("int", [0, None]),
        ("boolean", [False, None]),
        ("array<int>", [[None], []]),
    ],
)
def test_has_value_depends_on_data_type(spark, data_type, values):
    has_value = terms.has_value("v", DataType.fromDDL(data_type))
    assert evaluate_expression(spark, has_value, [*values, None], data_type) == [
        True,
        False,
        False,
    ]
