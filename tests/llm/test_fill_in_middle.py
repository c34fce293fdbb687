import hashlib
import io
import random
import re

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.fill_in_middle import FillInMiddleConfig
from rollbook.llm.frames import FrameCodec, decode_frames
from rollbook.llm.queries import fill_in_middle_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_table_rows,
    to_tuples,
)

LINE_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")


def reference_example(doc_id, text, seed=7, fim_percent=100):
    """Return the expected line count, form, prefix length, middle length, output and restored text."""
    text = text or ""
    lines = LINE_PATTERN.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode())
    draws = [
        int(digest.hexdigest()[start : start + 8], 16) for start in range(0, 32, 8)
    ]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return len(lines), "plain", None, None, text, text
    middle_start, middle_end = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (lines[:middle_start], lines[middle_start:middle_end], lines[middle_end:]),
    )
    if draws[3] % 100 < 50:
        return (
            len(lines),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            text,
        )
    return (
        len(lines),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        text,
    )


def decode_examples(config, compressed_df):
    restored = decode_frames(config.restored("output", "form"))
    return config.examples(compressed_df).select(
        "doc_id",
        "lines",
        "form",
        "prefix_chars",
        "middle_chars",
        decode_frames("output"),
        restored,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("a\né🙂<", max_size=30), st.integers(1, 9), st.data())
def test_slicing_any_line_range_yields_valid_frames(text, frame_bytes, data):
    codec = FrameCodec()
    lines = LINE_PATTERN.findall(text)
    start, end = sorted(data.draw(st.integers(0, len(lines))) for _ in range(2))
    frames = codec.framed(text.encode(), frame_bytes)
    sliced_frames = codec.between(
        frames, codec.after_line(frames, start), codec.after_line(frames, end)
    )
    decoded = ""
    for frame, chunk in zip(sliced_frames, codec.streamed(sliced_frames)):
        decoded += chunk.decode()
        assert (frame.line_breaks, frame.chars) == (decoded.count("\n"), len(decoded))
    assert decoded == "".join(lines[start:end])


def test_decompresses_only_frames_at_split_points():
    codec, decompressed_frames = FrameCodec(), set()
    frames = codec.framed("".join(f"line {i}\n" for i in range(50_000)).encode(), 1000)
    decompress, codec._decompress = (
        codec._decompress,
        lambda content: decompressed_frames.add(content) or decompress(content),
    )
    *_, output = FillInMiddleConfig()._rearranged(codec, frames, "psm", 12_345, 43_210)
    assert len(frames) > 500 and len(decompressed_frames) == 2
    assert {frame.content for frame in frames} - {
        frame.content for frame in output
    } == decompressed_frames

    stream = io.BytesIO(b"".join(frame.content for frame in output))
    output_bytes = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert b"line 12344\n<S>line 43210\n" in output_bytes and output_bytes.endswith(
        b"line 43209\n"
    )


@pytest.mark.parametrize("frame_bytes", [1, 7, 2**14])
def test_examples_match_uncompressed_reference(spark, frame_bytes):
    rng = random.Random(1)
    config = FillInMiddleConfig()
    fragments = ["\n", "\n", "\r\n", "word ", "é🙂", "<", "<M", "S>", ">"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    expected = [
        (doc_id, *reference_example(doc_id, text)) for doc_id, text in enumerate(texts)
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(
        decode_examples(config, config.compress(documents(spark, texts), frame_bytes)),
        expected,
    )


def test_restores_output_regardless_of_frame_size(spark):
    config = FillInMiddleConfig()
    output = "<S>end<<P>stärt\n<M>mid\n"
    for frame_bytes in (1, 2, 5):
        compressed_df = config.compress(documents(spark, [output]), frame_bytes)
        assert to_tuples(
            compressed_df.select(decode_frames(config.restored("frames", F.lit("spm"))))
        ) == [("stärt\nmid\nend<",)]


def test_resplits_stored_frames_for_new_epoch_without_shuffle(spark, tmp_path):
    texts = [f"first\nsecond\nthird {i}" for i in range(100)]
    FillInMiddleConfig().compress(documents(spark, texts), 8).write.parquet(
        f"{tmp_path}/frames"
    )
    examples_df = decode_examples(
        FillInMiddleConfig(seed=8, fim_percent=50),
        spark.read.parquet(f"{tmp_path}/frames"),
    )
    assert_same_rows(
        examples_df,
        [
            (doc_id, *reference_example(doc_id, text, 8, 50))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert "Exchange" not in get_executed_plan(examples_df)


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        *metadata, output, text = reference_example(row["doc_id"], row["text"])
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in (output, text)
        ]
        expected.append((row["doc_id"], *metadata, *digests))
    assert_same_rows(fill_in_middle_examples(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\n" * 100_000,
        "x\ny\nz",
        "x\ny\nz",
        "x\ny\nz",
        "a\n<M>\n",
    ]
    config = FillInMiddleConfig()
    ids = [*range(len(EDGE_CASE_TEXTS)), -(2**63), 21, 21, None, 22]
    docs_df = with_extra_columns(
        documents(spark, texts, ids),
        "frames lines form output has_sentinel middle_chars",
    )
    expected = [
        (doc_id, *reference_example(doc_id, text)) for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(decode_examples(config, config.compress(docs_df)), expected)
    assert (
        to_tuples(decode_examples(config, config.compress(documents(spark, [])))) == []
    )


@pytest.mark.parametrize(
    "sentinels",
    [{"prefix": ""}, {"suffix": "<P>"}, {"middle": "<P>!"}, {"prefix": "|P|"}],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="read back"):
        FillInMiddleConfig(**sentinels)
