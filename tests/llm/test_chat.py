"""Tests for chat templating and reply expansion. All conversations are synthetic."""

import random
import re

from pyspark.sql import functions as F

from rollbook.llm.chat import (
    EXAMPLES_PER_PAGE,
    ChatTemplate,
    expand_replies,
    extract_target_text,
)
from tests.llm.corpus import with_extra_columns
from tests.support import evaluate_expression, get_executed_plan, to_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = ["</s>", "<s>", "[INST]", "[/INST]", "<|role|>", "<|text|>"]
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_TOKENS,
    "&#",
    "&#60;/s>",
    "&#38;#",
    "&",
    "<",
    "/s>",
    "🙂\n",
]


def parse_examples(examples_df):
    """Map (conversation ID, example index) to the example's parsed turns and loss target text."""
    parsed_df = examples_df.select(
        "conv_id", "example", ChatTemplate().turns(F.col("text")), extract_target_text()
    )
    return {
        (conv_id, n): ([tuple(turn.values()) for turn in turns], target)
        for conv_id, n, turns, target in to_tuples(parsed_df)
    }


def test_expand_replies_renders_template_and_loss_span(spark):
    turns = [(7, 1, "assistant", "é</s>"), (7, 0, "user", "hi"), (7, 2, "user", "bye")]
    assert to_tuples(expand_replies(spark.createDataFrame(turns, TURNS_SCHEMA))) == [
        (
            7,
            0,
            True,
            "<s><|role|>user<|text|>hi</s><|role|>assistant<|text|>é&#60;/s></s>",
            54,
            63,
        )
    ]


def test_each_reply_yields_one_example_with_all_preceding_turns(spark, many_partitions):
    rng = random.Random(1)
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", "</s>"]),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=num_turns % 5)),
            )
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([*range(1, 25), 8 * EXAMPLES_PER_PAGE + 2])
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    expected = {}
    for conv_id, turns in conversations.items():
        reply_positions = [
            position for position, (role, _) in enumerate(turns) if role == "assistant"
        ]
        expected |= {
            (conv_id, n): (turns[: position + 1], turns[position][1])
            for n, position in enumerate(reply_positions)
        }
    examples_df = expand_replies(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert parse_examples(examples_df) == expected
    assert (
        examples_df.where("conv_id = 24")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    rng, template = random.Random(2), ChatTemplate()
    texts = ["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=6)) for _ in range(500)]
    escaped = evaluate_expression(spark, template.escaped(F.col("v")), texts)
    assert not any(token in text for text in escaped for token in CONTROL_TOKENS)
    assert evaluate_expression(spark, template.unescaped(F.col("v")), escaped) == texts


def test_expand_replies_handles_edge_cases(spark):
    long_text = "é" * 300_000
    rows = [
        *[
            (1, None, "user", "late"),
            (1, 0, "user", "b"),
            (1, 0, None, "a"),
            *[(1, 1, "assistant", None)] * 2,
        ],
        *[(None, 0, "assistant", long_text), (2, 0, "user", "")],
    ]
    turns_df = with_extra_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "end spans first example span"
    )
    prompt_turns = [("", "a"), ("user", "b")]
    reply = ("assistant", "")
    answered = {
        (1, 0): ([*prompt_turns, reply], ""),
        (1, 1): ([*prompt_turns, reply, reply], ""),
    }
    answered[None, 0] = ([("assistant", long_text)], long_text)
    assert parse_examples(expand_replies(turns_df)) == answered
    unanswered = {
        (1, 2): ([*prompt_turns, reply, reply, ("user", "late")], ""),
        (2, 0): ([("user", "")], ""),
    }
    assert (
        parse_examples(expand_replies(turns_df, keep_unanswered=True))
        == answered | unanswered
    )


def test_expand_replies_handles_empty_input_and_uses_no_python_udfs(spark):
    assert expand_replies(
        spark.createDataFrame([], TURNS_SCHEMA), keep_unanswered=True
    ).isEmpty()
    turns_df = spark.range(4).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'assistant' AS role", "'x' AS text"
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(expand_replies(turns_df))
    )
