"""Fill-in-the-middle (FIM) examples: split a text at two line boundaries and move the middle segment to the end.

Texts are compressed once into seekable frames, which can be persisted and re-split with a new seed for each epoch.
Building an example decompresses only the frames that contain a split point; the rest are copied unchanged. Rows
are processed independently and sampling depends only on id and seed, so there is no shuffle and retries are
deterministic.
"""

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions.expressions import ColumnOrName, first_matching_label
from rollbook.llm.batches import make_text_udf
from rollbook.llm.frames import (
    FRAME_BYTES,
    FRAMES_TYPE,
    Frame,
    FrameCodec,
    char_count,
    make_frame_udf,
    joined,
)

PLAIN_MODE = "plain"
# Segment order for each FIM mode.
PART_ORDER = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_STORED_TEXT_TYPE = pa.struct(
    {"frames": FRAMES_TYPE, "lines": pa.int64(), "has_sentinel": pa.bool_()}
)
_EXAMPLE_TYPE = pa.struct(
    {"prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": FRAMES_TYPE}
)


@dataclass(frozen=True)
class FillInMiddleConfig:
    """FIM settings: the percentage of texts to transform, the percentage of those in SPM mode, and the sentinels.

    A line ends at a line feed or at the end of the text. Split points and mode are derived from the SHA-256 of
    ``seed:doc_id``.
    """

    seed: int = 7
    fim_percent: int = 100
    spm_percent: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        sentinels = self._sentinels()
        for (part, sentinel), (other_part, other_sentinel) in product(
            sentinels.items(), repeat=2
        ):
            overlaps = any(
                other_sentinel.startswith(sentinel[start:])
                for start in range(1, len(sentinel))
            )
            if overlaps or (part != other_part and sentinel in other_sentinel):
                raise ValueError(
                    "examples can't be read back if one sentinel holds or overlaps another"
                )

    def compress(
        self, documents_df: DataFrame, frame_bytes: int = FRAME_BYTES
    ) -> DataFrame:
        """Replace ``text`` with ``frames``, a ``lines`` count and a ``has_sentinel`` flag. Null is treated as empty."""
        sentinels = list(self._sentinels().values())

        def compress_batch(texts: pa.Array) -> pa.Array:
            codec, rows = FrameCodec(), []
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
                frames = codec.framed(text, frame_bytes)
                line_count = (
                    frames[-1].line_breaks + (not text.endswith(b"\n")) if frames else 0
                )
                rows.append(
                    (
                        frames,
                        line_count,
                        any(sentinel in text for sentinel in sentinels),
                    )
                )
            return pa.array(rows, _STORED_TEXT_TYPE)

        compressed_df = documents_df.withColumn(
            "text",
            make_text_udf(compress_batch, from_arrow_type(_STORED_TEXT_TYPE))("text"),
        )
        return compressed_df.withColumns(
            {name: F.col("text")[name] for name in _STORED_TEXT_TYPE.names}
        ).drop("text")

    def examples(self, compressed_df: DataFrame) -> DataFrame:
        """Add ``form``, ``prefix_chars``, ``middle_chars`` and the framed ``output`` to compressed texts.

        A text that is empty, contains a sentinel or isn't sampled stays ``plain``: it is output unchanged, with
        null lengths. Equal split points produce an empty middle. A null id is hashed as an empty string, and rows
        with the same id get the same random values. No rows are dropped.
        """
        digest = F.sha2(
            F.concat(
                F.lit(f"{self.seed}:"),
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            ),
            256,
        )
        random_values = [
            F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)
        ]
        split_points = [value % (F.col("lines") + 1) for value in random_values[:2]]
        mode_conditions = {
            PLAIN_MODE: (F.col("lines") == 0)
            | F.col("has_sentinel")
            | (random_values[2] % 100 >= self.fim_percent),
            "spm": random_values[3] % 100 < self.spm_percent,
        }
        example = make_frame_udf(self._rearranged, _EXAMPLE_TYPE)(
            "frames", "form", F.least(*split_points), F.greatest(*split_points)
        )
        examples_df = compressed_df.withColumn(
            "form", first_matching_label(mode_conditions, "psm")
        ).withColumn("output", example)
        return examples_df.withColumns(
            {name: F.col("output")[name] for name in _EXAMPLE_TYPE.names}
        )

    def restored(self, output: ColumnOrName, mode: ColumnOrName) -> Column:
        """Reconstruct an example's original framed text, using only the sentinels in its output to find the segments."""
        return make_frame_udf(self._in_reading_order, FRAMES_TYPE)(output, mode)

    def _sentinels(self) -> dict[str, bytes]:
        return {
            "prefix": self.prefix.encode(),
            "suffix": self.suffix.encode(),
            "middle": self.middle.encode(),
        }

    def _rearranged(
        self,
        codec: FrameCodec,
        frames: list[Frame],
        mode: str,
        prefix_lines: int,
        lines_before_suffix: int,
    ) -> tuple[int | None, int | None, list[Frame]]:
        if mode == PLAIN_MODE:
            return None, None, frames
        middle_start = codec.after_line(frames, prefix_lines)
        middle_end = codec.after_line(frames, lines_before_suffix)
        parts = {
            "prefix": codec.between(frames, end=middle_start),
            "middle": codec.between(frames, middle_start, middle_end),
            "suffix": codec.between(frames, middle_end),
        }
        sentinels = self._sentinels()
        output = joined(
            *[
                segment
                for part in PART_ORDER[mode]
                for segment in (codec.framed(sentinels[part]), parts[part])
            ]
        )
        return char_count(parts["prefix"]), char_count(parts["middle"]), output

    def _in_reading_order(
        self, codec: FrameCodec, output: list[Frame], mode: str
    ) -> list[Frame]:
        if mode == PLAIN_MODE:
            return output
        sentinels = self._sentinels()
        sentinel_spans = [
            codec.find(output, sentinels[part]) for part in PART_ORDER[mode]
        ]
        if None in sentinel_spans or sentinel_spans != sorted(sentinel_spans):
            raise ValueError(f"an output lacks the sentinels of the form {mode}")
        part_ends = [start for start, _ in sentinel_spans[1:]] + [None]
        parts = {
            part: codec.between(output, start, end)
            for part, (_, start), end in zip(
                PART_ORDER[mode], sentinel_spans, part_ends
            )
        }
        return joined(parts["prefix"], parts["middle"], parts["suffix"])
