"""Helpers for stateful streaming queries that use Spark's state store."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.streaming.batches import CONTINUOUS_TRIGGER, Trigger, start_foreach_batch
from rollbook.workspace import checkpoint_df


def start_stateful_updates(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    folder: str,
    trigger: Trigger = CONTINUOUS_TRIGGER,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` in update mode, passing each micro-batch's new or updated rows to ``process_batch``.

    State only advances when a batch is evaluated. Checkpointing evaluates it exactly once, even if ``process_batch``
    reads it several times or skips it on a retry because it was already committed.
    """
    return start_foreach_batch(
        stream,
        lambda batch_df, tag: process_batch(checkpoint_df(batch_df), tag),
        folder,
        trigger,
        "update",
    )


def prereduce_to_latest(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep only the latest row per key within each Arrow batch (a few thousand rows).

    Keyed state has no partial aggregation, so a hot key's rows would otherwise all go to one task.
    """

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in order_by])
            indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
                "_place", [np.arange(len(sorted_batch))]
            )
            yield sorted_batch.take(
                indexed_keys.group_by(list(keys))
                .aggregate([("_place", "max")])["_place_max"]
                .to_numpy()
            )

    return stream.mapInArrow(keep_latest_per_key, stream.schema)


def collect_struct_tuples(pdf_iter: Iterable[pd.DataFrame], column: str) -> list[tuple]:
    """Collect a struct column from a state function's input as tuples, matching the state's representation.

    Spark converts each column to pandas separately for every key, and this overhead dominates for small groups.
    A state function's input values should therefore be packed into a single struct.
    """
    return [tuple(fields.values()) for pdf in pdf_iter for fields in pdf[column]]


def nulls_first(values: Iterable) -> list[tuple]:
    """Return a sort key that matches Spark's struct ordering, with nulls first."""
    return [(value is not None, value) for value in values]
