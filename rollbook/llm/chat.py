"""Convert conversations into one training example per assistant turn, using only built-in DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import record

# Conversations with more replies than this are split into pages and expanded across multiple tasks.
EXAMPLES_PER_PAGE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other special tokens of the model, which must not appear unescaped in content.

    Within a role or text, a special token is escaped by replacing its first character with a numeric
    character reference. The ``&`` of any existing ``&#`` is escaped too, which makes this reversible.
    """

    begin: str = "<s>"
    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def escaped(self, text: Column) -> Column:
        """Escape all special tokens in the text."""
        for token, escaped_token in self._references():
            text = F.replace(text, F.lit(token), F.lit(escaped_token))
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse :meth:`escaped`, restoring the original text."""
        for token, escaped_token in reversed(self._references()):
            text = F.replace(text, F.lit(escaped_token), F.lit(token))
        return text

    def turns(self, example: Column) -> Column:
        """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(formatted_turn, self.text_start, 1),
                self.role_start,
                -1,
            )
            text = F.substring_index(formatted_turn, self.text_start, -1)
            return record(role=self.unescaped(role), text=self.unescaped(text))

        return F.transform(
            F.array_remove(F.split(example, re.escape(self.turn_end)), ""), parse_turn
        )

    def _references(self) -> list[tuple[str, str]]:
        special_tokens = [
            "&#",
            self.begin,
            self.role_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        ]
        return [
            (token, f"&#{ord(token[0])};{token[1:]}")
            for token in special_tokens
            if token
        ]


def expand_replies(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply, with all preceding turns as context and the loss on the reply text only.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``example`` (zero-based), ``is_last``,
    the formatted ``text``, and the loss span from ``loss_start`` to ``loss_end`` (exclusive) in code points.
    With ``keep_unanswered``, a conversation that doesn't end in a reply gets a final example containing
    the full conversation, with an empty loss span.

    Rows are not deduplicated. Turns are ordered by ``turn`` (nulls last), then by role and text. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation. The
    last example contains the entire conversation, so each conversation must fit in one row.
    """
    conversations_df = _format_conversations(turns_df, template, trained_role)
    if keep_unanswered:
        last_turn_end = F.length("text").cast("long") - len(template.turn_end)
        is_answered = F.try_element_at("spans", F.lit(-1))["end"] == last_turn_end
        padded_spans = F.array_append(
            "spans", record(start=last_turn_end, end=last_turn_end)
        )
        conversations_df = conversations_df.withColumn(
            "spans", F.when(is_answered, F.col("spans")).otherwise(padded_spans)
        )

    page_offsets = F.sequence(F.lit(0), F.size("spans") - 1, F.lit(EXAMPLES_PER_PAGE))
    pages_df = (
        conversations_df.filter(F.size("spans") > 0)
        .select(
            "*",
            F.size("spans").alias("examples"),
            F.explode(page_offsets).alias("first"),
        )
        .withColumn("spans", F.slice("spans", F.col("first") + 1, EXAMPLES_PER_PAGE))
    )
    is_multi_page = F.col("examples") > EXAMPLES_PER_PAGE
    pages_df = pages_df.filter(~is_multi_page).unionByName(
        pages_df.filter(is_multi_page).repartition("conv_id", "first")
    )
    example_index = F.col("first") + F.col("on_page")
    return pages_df.select("*", F.posexplode("spans").alias("on_page", "span")).select(
        "conv_id",
        example_index.alias("example"),
        (example_index == F.col("examples") - 1).alias("is_last"),
        F.left("text", (F.col("span.end") + len(template.turn_end)).cast("int")).alias(
            "text"
        ),
        F.col("span.start").alias("loss_start"),
        F.col("span.end").alias("loss_end"),
    )


def extract_target_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped reply text in an example's loss span."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return template.unescaped(F.substring("text", start + 1, end - start))


def _format_conversations(
    turns_df: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Format each conversation as one string with its reply spans. The window and aggregation share a shuffle."""
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    body = template.escaped(F.col("text"))
    header = F.concat(
        F.lit(template.role_start),
        template.escaped(F.col("role")),
        F.lit(template.text_start),
    )
    formatted_turn = F.concat(header, body, F.lit(template.turn_end))
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    text_end = (
        len(template.begin)
        + F.sum(F.length(formatted_turn)).over(cumulative_window)
        - len(template.turn_end)
    )
    span = record(start=F.col("end") - F.length(body), end=F.col("end"))
    sorted_turns = F.sort_array(
        F.collect_list(record(end=F.col("end"), marked=formatted_turn))
    )
    return (
        normalized_df.withColumn("end", text_end)
        .groupBy("conv_id")
        .agg(
            F.concat_ws("", F.lit(template.begin), sorted_turns["marked"]).alias(
                "text"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("spans"),
        )
    )
