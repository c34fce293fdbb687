"""Apply keyed inserts, partial updates and deletes in request order without replaying them sequentially."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    aliased,
    any_of,
    first_matching_label,
    null_as_false,
    record,
)
from rollbook.functions.predicates import has_key
from rollbook.operators.ordering import preceding_max, apply_sliced_window
from rollbook.operators.reshape import union_by_name

INSERT = "insert_row"
UPDATE = "update_row"
DELETE = "delete_row"


class MutationResult(NamedTuple):
    """The updated table, and the failed requests with their ``reason``."""

    table: DataFrame
    failed: DataFrame


def apply_mutations(
    target_df: DataFrame,
    requests_df: DataFrame,
    keys: Sequence[str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> MutationResult:
    """Apply requests, each with the key columns, ``request_id``, ``verb`` and a string map, ``row_data``.

    ``parsers`` convert each column's string to its type, returning null for an invalid value. An insert fails
    if the row exists, an update fails if it doesn't, and both fail on an invalid value. An update sets only the
    columns in its ``row_data``, including explicit nulls. Deleting a missing row is a no-op.

    A row exists after any valid insert and is absent after any delete, whether or not the request
    changed anything. Each request's outcome therefore follows from the latest preceding valid insert or
    delete, and each column's value from the latest successful request that sets it.
    """
    verb, row_data = F.col("verb"), F.col("row_data")
    parsed_values = {name: parse(row_data[name]) for name, parse in parsers.items()}
    is_invalid = (verb != DELETE) & any_of(
        row_data[name].isNotNull() & value.isNull()
        for name, value in parsed_values.items()
    )
    update_mask = record(**{name: has_key(row_data, name) for name in parsers})
    parsed_df = requests_df.select(
        *keys,
        "request_id",
        "verb",
        *aliased({**parsed_values, "_unfit": is_invalid, "_named": update_mask})
    )

    # Treat each existing row as an insert that precedes all requests. Rows with no requests pass through unchanged.
    affected_keys_df = requests_df.select(*keys).distinct()
    existing_df = target_df.join(affected_keys_df, list(keys), "left_semi").withColumns(
        {"verb": F.lit(INSERT), "_unfit": F.lit(False)}
    )
    existence_state = F.when(
        (verb != UPDATE) & ~F.col("_unfit"),
        record(at=F.col("request_id"), exists=verb == INSERT),
    )
    events_df = apply_sliced_window(
        union_by_name([existing_df, parsed_df]),
        keys,
        ["request_id"],
        _before=preceding_max(existence_state),
    )

    row_existed = null_as_false(F.col("_before.exists"))
    failure_reasons = {
        "unfit_value": F.col("_unfit"),
        "already_exists": (verb == INSERT) & row_existed,
        "not_found": (verb == UPDATE) & ~row_existed,
    }
    events_df = events_df.withColumn("reason", first_matching_label(failure_reasons))

    order_key = F.struct("request_id")
    latest_values = {
        name: F.max_by(
            name, F.when((verb == INSERT) | F.col("_named")[name], order_key)
        )
        for name in parsers
    }
    merged_df = (
        events_df.filter(F.col("reason").isNull())
        .groupBy(*keys)
        .agg(
            *aliased(latest_values),
            F.max_by(verb != DELETE, order_key).alias("_exists")
        )
        .filter("_exists")
        .drop("_exists")
    )
    return MutationResult(
        table=target_df.join(affected_keys_df, list(keys), "left_anti").unionByName(
            merged_df
        ),
        failed=events_df.filter(F.col("reason").isNotNull()).select(
            "request_id", *keys, "verb", "reason"
        ),
    )
