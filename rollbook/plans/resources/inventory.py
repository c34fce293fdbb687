"""Loaders for the cloud resource inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.expressions import ColumnOrName
from rollbook.functions.predicates import matches_include_list
from rollbook.operators.versions import get_latest_by_key
from rollbook.sources.inputs import load


def load_resource_listings(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = ()
) -> DataFrame:
    """Load all listing records for the given resource kinds, or for every kind if ``kinds`` is empty."""
    return load(spark, data_dir, "cloud_resources").filter(
        matches_include_list("kind", kinds)
    )


def load_current_resources(
    spark: SparkSession, data_dir: str, kinds: Sequence[str], *columns: ColumnOrName
) -> DataFrame:
    """Load the latest record per resource of the given kinds, selecting ``name``, ``list_pos`` and ``columns``."""
    listings = load_resource_listings(spark, data_dir, kinds).select(
        "name", "list_pos", *columns
    )
    return get_latest_by_key(listings, ["name"], ["list_pos"])
