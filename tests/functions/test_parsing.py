"""Tests for JSON, HTML and certificate parsing and sensitive data detection. All input data is synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook.functions import json_text, json_trees
from rollbook.functions.certificates import split_pem_chain
from rollbook.functions.csv_text import csv_fields
from rollbook.functions.detectors import findings
from rollbook.functions.html_cards import extract_cards
from rollbook.functions.log_text import sanitize_traceback
from rollbook.functions.text import tokens
from tests.awkward import MALFORMED_JSON, STACK_FRAME_TEMPLATE, PEM_TEMPLATE
from tests.support import evaluate_expression


@pytest.mark.parametrize(
    "read",
    [
        json_text.object_fields,
        json_text.typed_fields,
        json_text.object_tree,
        lambda column: json_text.declared_fields(column, ["a"]),
        json_text.json_members,
        lambda column: json_text.add_record_markers(F.col(column)),
        json_trees.canonical_json,
    ],
)
def test_returns_null_unless_input_is_single_valid_json_object(spark, read):
    malformed = [
        *MALFORMED_JSON,
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":[1',
        '{"a":1},{"a":2}',
        '{"a":1}]',
    ]
    nested = '{"a":[1.50,"]\\"",' * 600 + "{}" + "]}" * 600
    bad_fragments = ("", "{,}", "[1,]", "[1 2]", '{"k" 1}', "{1:1}", "[}", "NaN", '"')
    malformed += [
        '{"a":[1 2]}',
        nested[:-1],
        f"{nested}]",
        *[nested.replace("{}", fragment) for fragment in bad_fragments],
    ]
    assert (
        evaluate_expression(spark, read("v").isNull(), [*malformed, " {}\n", nested])
        == [True] * len(malformed) + [False] * 2
    )


@pytest.mark.parametrize(
    "read",
    [json_text.object_fields, lambda column: json_text.object_tree(column, True)],
)
def test_rejects_injected_markers_and_malformed_numbers(spark, read):
    bad_numbers = [
        f'{{"a":1.5,"b":{number}}}' for number in ("01.5", "1.", ".5", "1e", "1.2.3")
    ]
    malformed = ['{"a":"x"},{"~end~":0}', '{"a":1.5,2.5:1}', *bad_numbers]
    assert evaluate_expression(spark, read("v").isNull(), malformed) == [True] * len(
        malformed
    )


def test_fields_preserve_number_formatting(spark):
    numbers = [
        "12345678.90",
        "1.500",
        "1e2",
        "5.1E+1",
        "-0",
        "-0.0",
        "80",
        "-7",
        "9" * 19,
        "1" * 1200,
    ]
    bodies = [
        f'{{"s": "\\" [1.50", "n": {number}, "deep": [0, {{"k": {number} }}]}}'
        for number in numbers
    ]
    expected = [
        {"s": '" [1.50', "n": number, "deep": f'[0,{{"k":{number}}}]'}
        for number in numbers
    ]
    assert evaluate_expression(spark, json_text.object_fields("v"), bodies) == expected
    assert (
        evaluate_expression(
            spark, json_text.declared_fields("v", ["s", "n", "deep"]), bodies
        )
        == expected
    )
    assert evaluate_expression(
        spark, json_text.drop_json_keys("v", ["s", "deep"]), bodies
    ) == [f'{{"n":{n}}}' for n in numbers]


def test_json_beyond_parser_depth_limits_round_trips(spark):
    depths = (3, 497, 498, 499, 500, 10_000)
    compact = [
        '{"z":[1.50,"]\\"é",' * depth + '{"b":[]}' + '],"a":0}' * depth
        for depth in depths
    ]
    spaced = [text.replace("é", "\\u00e9").replace(",", " ,\n") for text in compact]
    bodies = [f' {{"wide": [{"[1]," * 1100} 0], "k": {text}}}\n' for text in spaced]
    columns = [
        json_text.object_fields("v")["k"],
        json_text.declared_fields("v", ["k"])["k"],
    ]
    columns += [
        json_text.typed_fields("v")["k"]["text"],
        json_text.json_members("v")[1]["json"],
    ]
    assert evaluate_expression(spark, F.array(*columns), bodies) == [
        [text] * len(columns) for text in compact
    ]


def test_results_are_independent_of_bracket_count(spark):
    nested = '{"k":' * 200 + '{"z":1,"a":2}' + "}" * 200
    bodies = [
        f'{{"other":[{"[[]]," * array_count}0],"k":{nested}}}'
        for array_count in (0, 600, 3000)
    ]
    innermost = json_text.get_integer_at(json_text.object_tree("v"), f"${'.k' * 201}.z")
    extracted = F.struct(innermost, json_text.object_fields("v")["k"])
    assert [
        tuple(row.values()) for row in evaluate_expression(spark, extracted, bodies)
    ] == [(1, nested)] * 3


def test_nested_values_use_minimal_escaping(spark):
    body = r'{"a": ["\ud83d\ude42🙂\u001F\/\u0022\\u00E9\ud83d"], "b": "[\"\\u00E9\"]"}'
    expected = {"a": r'["🙂🙂\u001f/\"\\u00E9\ud83d"]', "b": r'["\u00E9"]'}
    assert evaluate_expression(spark, json_text.object_fields("v"), [body]) == [
        expected
    ]


def test_typed_fields_distinguish_strings_from_other_types(spark):
    (fields,) = evaluate_expression(
        spark, json_text.typed_fields("v"), ['{"a": "1", "A": 1, "b": [true, "é"]}']
    )
    assert {key: tuple(value.values()) for key, value in fields.items()} == {
        "a": ("1", True),
        "A": ("1", False),
        "b": ('[true,"é"]', False),
    }


def test_get_values_at_path_flattens_arrays(spark):
    bodies = [
        '{"A":{"B":[{"C":{"D":1}},{"C":{"D":2}}]}}',
        '{"A":{"b":1}}',
        '{"A":{"B":[{"C":1}]}}',
    ]
    path_values = json_text.get_values_at_path(json_text.object_tree("v"), list("ABCD"))
    assert evaluate_expression(spark, path_values, bodies) == [["1", "2"], [], None]


def test_canonical_json_preserves_number_formatting(spark):
    body = '{"z": [1.50, -0, 1E3], "a b": {"k": "\\u00e9\\ud83d", "drop": 1}, "e": {}}'
    assert evaluate_expression(
        spark, json_trees.canonical_json("v", [["a b", "drop"], ["z", "x"]]), [body]
    ) == ['{"a b":{"k":"é\\ud83d"},"e":{},"z":[1.50,-0,1E3]}']


def test_canonical_json_sorts_keys_by_code_point_recursively(spark):
    bodies = [
        '{"🙂":' * depth + '{"b":"\\\\","a":1.0}' + ',"Ａ":null}' * depth
        for depth in (1, 1_200, 2_500)
    ]
    expected = [
        '{"Ａ":null,"🙂":' * depth + '{"a":1.0,"b":"\\\\"}' + "}" * depth
        for depth in (1, 1_200, 2_500)
    ]
    assert (
        evaluate_expression(spark, json_trees.canonical_json("v"), bodies + expected)
        == expected * 2
    )


def test_extract_cards_handles_nested_cards_and_unclosed_elements(spark):
    page = (
        '<div class="c"><div class="c"><h4> A<!-- x -->&amp;<b>B</b>&nbsp;</h4><p>1</div><h4>2</h4></div>'
        "<div class=c><h4>cut"
    )
    (cards,) = evaluate_expression(
        spark, extract_cards("v", ".c", {"name": "h4", "pitch": "p"}), [page]
    )
    assert [tuple(card.values()) for card in cards] == [
        ("A&B", "1"),
        ("A&B", "1"),
        ("cut", None),
    ]


def test_extract_cards_returns_all_cards_from_malformed_html(spark):
    overlong_entity = "&#" + "9" * 5000 + ";"
    page = (
        f"<li><b>x</b></li>{overlong_entity}<![?]><li></li><li><b>{overlong_entity}&#0065;</b></li><li"
        + " <a" * 50_000
    )
    (cards,) = evaluate_expression(
        spark, extract_cards("v", "li", {"name": "b"}), [page]
    )
    assert cards == [{"name": "x"}, {"name": None}, {"name": "\ufffdA"}]


def test_invalid_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="selector"):
        extract_cards("v", "div > p", {})
    with pytest.raises(ValueError, match="info types"):
        findings("v", ["NAME"])
    with pytest.raises(ValueError, match="likelihood"):
        findings("v", min_likelihood="SURE")


def test_split_pem_chain_round_trips(spark):
    chain = (PEM_TEMPLATE.format("QQ==\r\nQg==\n") + "\n") * 2
    assert evaluate_expression(
        spark, F.array_join(split_pem_chain(F.col("v")), ""), [chain, " " + chain]
    ) == [chain, None]


def test_long_inputs_are_not_truncated(spark):
    n = 50_000
    text = "🙂" + "x" * n + " " + "1." * n + " " + "a@b.c " * n
    (start_positions,) = evaluate_expression(spark, findings("v")["start_pos"], [text])
    assert start_positions == [3 * n + 3 + 6 * i for i in range(n)]
    assert evaluate_expression(spark, F.size(tokens("v")), ["a\\b:" * n]) == [2 * n + 1]
    assert evaluate_expression(
        spark, F.length(csv_fields("v", 2)[0]), ['"' + 'a""' * n + '",b']
    ) == [2 * n]
    assert evaluate_expression(
        spark,
        F.size(split_pem_chain(F.col("v"))),
        [PEM_TEMPLATE.format("QUJD\n" * n) * 2],
    ) == [2]
    traceback = (
        "Traceback (most recent call last):\n"
        + STACK_FRAME_TEMPLATE.format("/home/sdk/a.py") * n
        + "Error: secret"
    )
    assert evaluate_expression(
        spark, sanitize_traceback(F.col("v"), "sdk"), [traceback]
    ) == [traceback.replace("/home/", "").replace(": secret", "\n")]
