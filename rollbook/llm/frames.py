"""Texts as independent zstandard frames with an index, so that a line can be reached without reading those before it.

A text is a list of frames. Each has its compressed ``content``, and the ``line_breaks`` and ``chars`` (code points)
of the text up to its end. The contents laid end to end are an ordinary zstandard stream.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.functions.expressions import ColumnOrName

FRAME_BYTES = 2**14
FRAMES_TYPE = pa.list_(
    pa.struct({"content": pa.binary(), "line_breaks": pa.int64(), "chars": pa.int64()})
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Frame(NamedTuple):
    """A compressed piece of a text, and the text's counts through that piece."""

    content: bytes
    line_breaks: int
    chars: int


# A frame's number, and a number of bytes into its text.
Position = tuple[int, int]

_EMPTY_FRAME = Frame(b"", 0, 0)


class FrameCodec:
    """Writes, seeks in and cuts framed texts. No more than one frame is ever decompressed at a time."""

    def __init__(self):
        self._compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def framed(self, text: bytes, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
        """A text in frames of about equal size. A long line spans several, but no character does."""
        starts = []
        for start in range(0, len(text), frame_bytes):
            while 0 < start < len(text) and text[start] in _CONTINUATION_BYTES:
                start += 1
            starts.append(start)
        return self._packed(
            text[start:end] for start, end in pairwise([*starts, len(text)])
        )

    def streamed(self, frames: Iterable[Frame]) -> Iterator[bytes]:
        """The text, frame by frame."""
        return (self._decompress(frame.content) for frame in frames)

    def after_line(self, frames: Sequence[Frame], lines: int) -> Position:
        """Where the first so many lines end. The index names the one frame that has to be opened."""
        number = bisect_left(frames, lines, key=lambda frame: frame.line_breaks)
        if lines == 0 or number == len(frames):
            return number, 0
        text = self._decompress(frames[number].content)
        return number, len(text) - len(
            text.split(b"\n", lines - _before(frames, number).line_breaks)[-1]
        )

    def find(
        self, frames: Sequence[Frame], wanted: bytes
    ) -> tuple[Position, Position] | None:
        """The start and end of the first occurrence of some bytes, also if it spans frames."""
        sizes, window = [], b""
        for number, text in enumerate(self.streamed(frames)):
            window = window[-len(wanted) :] + text
            if (found := window.find(wanted)) >= 0:
                first = number
                start = found - (len(window) - len(text))
                end = start + len(wanted)
                while start < 0:
                    first, start = first - 1, start + sizes.pop()
                return (first, start), (number, end)
            sizes.append(len(text))
        return None

    def between(
        self,
        frames: Sequence[Frame],
        start: Position = (0, 0),
        end: Position | None = None,
    ) -> list[Frame]:
        """A part of a text as a text of its own. Only the frames that are cut are compressed anew."""
        (first, skipped), (last, taken) = start, end or (len(frames), 0)

        def cut(number: int, begin: int, stop: int | None) -> list[Frame]:
            return (
                []
                if begin == stop
                else self._packed(
                    [self._decompress(frames[number].content)[begin:stop]]
                )
            )

        if first == last:
            return cut(first, skipped, taken)
        whole = first + (skipped > 0)
        _, line_breaks, chars = _before(frames, whole)
        untouched = _shift_frame_counts(frames[whole:last], -line_breaks, -chars)
        return joined(
            cut(first, skipped, None) if skipped else [], untouched, cut(last, 0, taken)
        )

    def _packed(self, pieces: Iterable[bytes]) -> list[Frame]:
        frames, line_breaks, chars = [], 0, 0
        for piece in filter(None, pieces):
            line_breaks += piece.count(b"\n")
            chars += len(piece.translate(None, _CONTINUATION_BYTES))
            frames.append(Frame(self._compress(piece), line_breaks, chars))
        return frames


def joined(*texts: Sequence[Frame]) -> list[Frame]:
    """Framed texts end to end. Only the index changes."""
    frames = []
    for text in texts:
        _, line_breaks, chars = _before(frames, len(frames))
        frames += _shift_frame_counts(text, line_breaks, chars)
    return frames


def char_count(frames: Sequence[Frame]) -> int:
    """The length of a framed text in code points."""
    return _before(frames, len(frames)).chars


def make_frame_udf(
    function: Callable, result_type: pa.DataType
) -> Callable[..., Column]:
    """A column function that calls ``function`` with a codec, a row's frames and its other arguments.

    Null frames are the empty text. It is declared nondeterministic only so that Spark never runs it twice.
    """

    def on_rows(*columns: pa.Array) -> pa.Array:
        codec, (texts, *others) = FrameCodec(), columns
        frames = map(Frame, *[field.to_pylist() for field in texts.flatten().flatten()])
        framed = (
            [next(frames) for _ in range(count or 0)]
            for count in texts.value_lengths().to_pylist()
        )
        rows = zip(framed, *[column.to_pylist() for column in others])
        return pa.array([function(codec, *row) for row in rows], result_type)

    on_rows.__name__ = function.__name__
    return F.arrow_udf(on_rows, from_arrow_type(result_type)).asNondeterministic()


def framed_sha256(frames: ColumnOrName) -> Column:
    """The digest of a framed text in lower-case hex, computed without ever holding the text."""

    def digest(codec: FrameCodec, text: list[Frame]) -> str:
        state = hashlib.sha256()
        for piece in codec.streamed(text):
            state.update(piece)
        return state.hexdigest()

    return make_frame_udf(digest, pa.string())(frames)


def decode_frames(frames: ColumnOrName) -> Column:
    """A framed text as an ordinary string."""

    def decompressed(codec: FrameCodec, text: list[Frame]) -> bytes:
        return b"".join(codec.streamed(text))

    return make_frame_udf(decompressed, pa.binary())(frames).cast("string")


def _before(frames: Sequence[Frame], number: int) -> Frame:
    return frames[number - 1] if number else _EMPTY_FRAME


def _shift_frame_counts(
    frames: Iterable[Frame], line_breaks: int, chars: int
) -> list[Frame]:
    return [
        Frame(frame.content, frame.line_breaks + line_breaks, frame.chars + chars)
        for frame in frames
    ]
