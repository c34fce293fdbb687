"""Running numpy code over Arrow batches, in memory that depends on the longest text and not on the batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The intermediate arrays of this much text still fit a processor's cache.
SLICE_BYTES = 2**19
BATCH_BYTES = 2**21
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Have the rows' session hand texts to Python a few megabytes at a time, unless it has a limit of its own.

    Spark's default of 64 MB leaves hundreds of megabytes of buffers in each executor, outside its heap.
    """
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)
    return rows


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut rows into runs of about ``max_bytes`` of text. No text is cut, and there is at least one run."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def make_text_udf(
    kernel: Callable[..., pa.Array],
    result_type: DataType | str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """A column function that applies ``kernel`` to slices of its arguments, the first of which is a text.

    It is declared nondeterministic only so that Spark never copies it into a filter and runs it twice.
    """

    def sliced(*columns: pa.Array) -> pa.Array:
        parts = slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [kernel(*[column[part] for column in columns]) for part in parts]
        )

    sliced.__name__ = kernel.__name__
    return F.arrow_udf(sliced, result_type).asNondeterministic()


def to_python_strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings. Null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    contents = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [content.decode(errors="replace") if content else "" for content in contents]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values end to end, and the bounds of each value. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each run of values between neighbouring bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the run it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal integer keys. For many tiny groups this is far cheaper than a grouped UDF."""
    pending, pending_key = [], None
    for batch in batches:
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise(
            [0, *cuts.tolist(), len(batch)] if len(batch) else []
        ):
            key = values[start].tolist()
            if pending and key != pending_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)
