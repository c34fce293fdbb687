"""Run user-supplied SQL against the resource inventory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import as_condition, record
from rollbook.functions.maps import to_pairs
from rollbook.functions.registry import transform
from rollbook.functions.sql_transforms import register_sql_transforms, run_statement
from rollbook.operators.generators import apply_row_generator
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_resource_listings

MISSING_LABELS_FILTER = "segment(name, 2) IN ('zones', 'locations') AND lacks_any(map_keys(labels), 'env', 'team')"
LABEL_REPORT_SQL = """
    SELECT name, coalesce(label_no, 0) AS label_no, label_key, label_value,
           non_empty(segment(name, 1), undefined => '-') AS project_id,
           non_empty(segment(name, 3), undefined => '-') AS location,
           non_empty(basename(name), undefined => '-') AS resource_id,
           yes_no(description, 'YES', 'NO') AS described,
           yes_no(ttl_seconds, 'YES', 'NO') AS has_ttl,
           yes_no(soft_deleted, 'YES', 'NO') AS deleted,
           yes_no(members, 'YES', 'NO') AS has_members
    FROM resource_records
"""


@transform
def label_records(labels: Column) -> Column:
    """Return one struct per label with a non-null value, numbered from 1 in key order."""
    pairs = to_pairs(F.map_filter(labels, lambda _, value: value.isNotNull()))
    return F.transform(
        pairs,
        lambda pair, i: record(
            label_no=i + 1, label_key=pair["key"], label_value=pair["value"]
        ),
    )


@job
def resource_sql_transforms(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = LABEL_REPORT_SQL,
    parameters: Mapping[str, object] | None = None,
    where: str | None = MISSING_LABELS_FILTER,
    generator: str = "label_records",
    generator_input: str = "labels",
    keep_empty: bool = True,
) -> DataFrame:
    """Run SQL that can call any named transform; by default, list the labels of resources missing a required label.

    The ``current_resources`` view contains the latest record of each resource, filtered by the SQL predicate ``where``.
    ``resource_records`` joins each resource to the records that the registered ``generator`` yields for the
    ``generator_input`` expression; ``keep_empty`` controls whether resources with no records are retained.
    Only the columns that the statement needs are read.
    """
    register_sql_transforms(spark)
    listings = load_resource_listings(spark, data_dir)
    latest_values = [
        F.max_by(name, "list_pos").alias(name)
        for name in listings.columns
        if name != "name"
    ]
    resources = listings.groupBy("name").agg(*latest_values).filter(as_condition(where))
    records = apply_row_generator(
        resources, generator, F.expr(generator_input), keep_empty=keep_empty
    )
    return run_statement(
        statement, parameters, current_resources=resources, resource_records=records
    )
