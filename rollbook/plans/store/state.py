"""Reconstruction of the store's state from its change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind
from rollbook.functions.json_text import declared_fields
from rollbook.functions.times import Instant, parse_zulu
from rollbook.operators.versions import get_snapshot_as_of
from rollbook.sources.inputs import CHANGE_ORDER, ROW_KEY


def get_live_rows(changes: DataFrame, as_of: Instant | None = None) -> DataFrame:
    """Return the latest version of each non-deleted row at ``as_of``, or after all changes by default."""
    versions = changes.drop("received_at")
    return get_snapshot_as_of(
        versions, ROW_KEY, CHANGE_ORDER, F.col("change_type") == "DELETE", as_of
    ).drop("change_type")


def parse_expiry_time(payload: str, expiry_field: str) -> Column:
    """Parse the timestamp in a payload's expiry field. Rows without a valid timestamp never expire."""
    return bind(
        declared_fields(payload, [expiry_field]),
        lambda fields: parse_zulu(fields[expiry_field]),
    )
