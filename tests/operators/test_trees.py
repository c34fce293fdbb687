"""Test nested JSON operations against the standard library. All records, including email addresses, are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.functions.deidentify import deidentified, replacements
from rollbook.functions.json_text import json_members
from rollbook.functions.json_trees import canonical_json
from rollbook.operators import trees
from tests.by_hand import (
    _EMAIL_PATTERN,
    _parse_json_object,
    _serialize_json,
    _iter_leaves,
)
from tests.support import assert_same_rows, evaluate_expression, get_executed_plan

KEYS = ["a", "A", "b_1", "", "x.y", "it's", 'q"', "🙂", "Ａ", "k@l.example"]
STRINGS = [
    "",
    "[]",
    "{",
    "null",
    "1.50",
    "é🙂\x1f",
    '\\"',
    "\\u0041",
    "to:\na@b.example,c@d.e_f@g.h",
    "a@b",
]
SCALARS = ["null", "true", "0", "-0", "-7", "1.50", "1E3", "9" * 30, "[]", "{ }"]


def generate_json(rng, depth, kind=None):
    """Generate random JSON text with varied whitespace, escaping and key order."""
    kind = kind or rng.choice("sn" if depth == 0 else "snoool")
    if kind == "o":
        keys = [
            json.dumps(key, ensure_ascii=rng.random() < 0.5)
            for key in rng.sample(KEYS, rng.randrange(4))
        ]
        return (
            "{"
            + " ,".join(f"{key}\n: {generate_json(rng, depth - 1)}" for key in keys)
            + "}"
        )
    if kind == "l":
        return (
            "[ "
            + ",".join(generate_json(rng, depth - 1) for _ in range(rng.randrange(4)))
            + "]"
        )
    return (
        rng.choice(SCALARS)
        if kind == "n"
        else json.dumps(rng.choice(STRINGS), ensure_ascii=depth % 2 == 0)
    )


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(1)
    return [generate_json(rng, depth, "o") for depth in range(1, 13) for _ in range(15)]


def reference_leaves(body):
    return {
        (path, _serialize_json(leaf))
        for path, leaf in _iter_leaves(_parse_json_object(body))
    }


@pytest.mark.parametrize("levels", [1, trees.OPENED_LEVELS])
def test_leaves_and_diffs_are_independent_of_expansion_depth(
    spark, monkeypatch, bodies, levels
):
    monkeypatch.setattr(trees, "OPENED_LEVELS", levels)
    edited_bodies = [
        _serialize_json(_parse_json_object(body))
        .replace("1.50", "1.5")
        .replace("true", "[{}]")
        for body in bodies
    ]
    pairs = [*zip(bodies, edited_bodies), *zip(bodies, bodies[1:])]
    invalid_rows = [(-1, bodies[20], None), (-2, "{", bodies[20]), (-3, "[1]", "[2]")]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)] + invalid_rows,
        "n int, a string, b string",
    )
    expected = [
        (n, path, sign, leaf)
        for n, (a, b) in enumerate(pairs)
        for sign, left, right in (("-", a, b), ("+", b, a))
        for path, leaf in reference_leaves(left) - reference_leaves(right)
    ]
    assert_same_rows(trees.diff_leaves(df, ["n"], "a", "b"), expected)
    leaves_df = trees.leaves(df.filter("n != -1"), ["n"], "a")
    assert_same_rows(
        leaves_df,
        [(n, *leaf) for n, (a, _) in enumerate(pairs) for leaf in reference_leaves(a)],
    )
    assert not re.search("Python|Exchange", get_executed_plan(leaves_df))


def test_lone_surrogate_stays_escaped(spark):
    df = spark.createDataFrame(
        [(r'{"a b": {"k": "\uD83D", "z": [1.50]}}',)], "body string"
    )
    assert_same_rows(
        trees.leaves(df, [], "body"),
        [("['a b'].k", r'"\ud83d"'), ("['a b'].z[0]", "1.50")],
    )


def test_canonical_json_sorts_keys_and_drops_excluded_paths(spark, bodies):
    def prune_and_serialize(tree):
        tree.pop("A", None)
        if isinstance(tree.get("a"), dict):
            tree["a"].pop("x.y", None)
        return _serialize_json(tree)

    actual = evaluate_expression(
        spark, canonical_json("v", [["A"], ["a", "x.y"]]), bodies
    )
    assert actual == [prune_and_serialize(_parse_json_object(body)) for body in bodies]


def test_redacts_pii_fields_and_emails_at_any_depth(spark, bodies):
    def redact_emails(node, visited_strings):
        if isinstance(node, dict):
            return {
                key: redact_emails(child, visited_strings)
                for key, child in node.items()
            }
        if isinstance(node, list):
            return [redact_emails(child, visited_strings) for child in node]
        if type(node) is str:
            visited_strings.append(node)
            return re.sub(_EMAIL_PATTERN, "[EMAIL_ADDRESS]", node)
        return node

    def reference_deidentify(tree):
        findings = []
        for key, value in tree.items():
            if key == "b_1" and value is not None:
                tree[key] = "[CODE]"
                findings.append(
                    (
                        key,
                        0,
                        0,
                        "CODE",
                        value if type(value) is str else _serialize_json(value, list),
                    )
                )
            else:
                tree[key] = redact_emails(value, strings := [])
                matches = [
                    (n, match)
                    for n, text in enumerate(strings)
                    for match in re.finditer(_EMAIL_PATTERN, text)
                ]
                findings += [
                    (key, n, match.start(), "EMAIL_ADDRESS", match[0])
                    for n, match in matches
                ]
        return (
            _serialize_json(tree, list),
            list(dict.fromkeys(finding[0] for finding in findings)),
            findings,
        )

    transforms = {"copy": deidentified, "notes": replacements}
    result_col = F.struct(
        *[
            func(json_members("v"), {"B_1": "CODE"}).alias(name)
            for name, func in transforms.items()
        ]
    )
    actual = evaluate_expression(spark, result_col, bodies)
    actual = [
        (*row["copy"].values(), [tuple(finding.values()) for finding in row["notes"]])
        for row in actual
    ]
    assert actual == [reference_deidentify(_parse_json_object(body)) for body in bodies]
