"""Validation of JSON records against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rollbook.functions.arrays import or_empty
from rollbook.functions.expressions import (
    bind,
    first_matching_label,
    full_match,
    record,
)
from rollbook.functions.json_text import elements, members, typed_fields
from rollbook.functions.names import camel_case
from rollbook.functions.times import parse_zulu
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.reshape import with_pushdown_barrier

# The expected keys of a JSON object. Each key maps to the shape of a nested object, a list holding
# the shape of an array's elements, or None if the key's value isn't validated.
Shape = Mapping[str, "Shape | list[Shape] | None"]

_SPARK_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}
DEFAULT_DECIMAL_TYPE = DecimalType(38, 18)


def with_violations(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each message's ``payload`` against the catalog's columns for its ``table_name``.

    Adds the payload's parsed ``fields`` and its ``violations``, each with a ``column_name`` and a ``problem``.
    The rules are joined in as data by table name, so any number of tables is validated in a single pass.
    """
    rule_struct = F.struct(
        "column_name",
        "data_type",
        "is_nullable",
        "max_length",
        "num_precision",
        "num_scale",
        "enum_values",
    )
    table_rules = catalog.groupBy("table_name").agg(
        F.collect_list(rule_struct).alias("_rules")
    )
    rules, fields = F.col("_rules"), F.col("fields")

    def make_violation(column_name: Column | str, problem: Column | str) -> Column:
        return record(column_name=F.lit(column_name), problem=F.lit(problem))

    unknown_columns = F.array_except(F.map_keys(fields), rules["column_name"])
    values = F.transform(rules, lambda rule: fields[rule["column_name"]])
    column_checks = F.concat(
        F.transform(unknown_columns, lambda key: make_violation(key, "unknown_column")),
        F.zip_with(
            values,
            rules,
            lambda value, rule: make_violation(
                rule["column_name"], _check_value(value, rule)
            ),
        ),
    )
    violations = (
        F.when(rules.isNull(), F.array(make_violation("", "unknown_table")))
        .when(fields.isNull(), F.array(make_violation("", "unreadable")))
        .otherwise(F.filter(column_checks, lambda check: check["problem"].isNotNull()))
    )
    parsed = with_pushdown_barrier(
        join_skewed_lookup(messages, table_rules, ["table_name"]),
        fields=typed_fields("payload"),
    )
    return with_pushdown_barrier(parsed, violations=violations).drop("_rules")


def get_declared_schema(catalog: DataFrame, table_name: str) -> StructType:
    """Return the Spark schema that the catalog declares for a source table."""
    columns = catalog.filter(F.col("table_name") == table_name).collect()
    if not columns:
        raise ValueError(f"the catalog declares no table {table_name!r}")
    sorted_columns = sorted(columns, key=lambda column: column.ordinal_position)
    return StructType(
        [
            StructField(c.column_name, _to_spark_type(c), c.is_nullable)
            for c in sorted_columns
        ]
    )


def find_unknown_paths(node: Column, shape: Shape, prefix: Column | str = "") -> Column:
    """Return the paths of a variant's keys that aren't in the shape, after converting snake case to camel case.

    Values whose JSON type doesn't match the shape are skipped.
    """

    def check_nested(
        path: Column, value: Column, child_shape: Shape | list[Shape]
    ) -> Column:
        if not isinstance(child_shape, list):
            return find_unknown_paths(value, child_shape, F.concat(path, F.lit(".")))

        def check_element(element: Column, index: Column) -> Column:
            return find_unknown_paths(
                element, child_shape[0], F.concat(path, F.lit("["), index, F.lit("]."))
            )

        return or_empty(F.flatten(F.transform(elements(value), check_element)))

    def check_key(key: Column, value: Column) -> Column:
        path = F.concat(F.lit(prefix), key)
        unknown_paths = F.when(~key.isin(*shape), F.array(path))
        for known_key, child_shape in shape.items():
            if child_shape is not None:
                unknown_paths = unknown_paths.when(
                    key == known_key, check_nested(path, value, child_shape)
                )
        return unknown_paths.otherwise(F.array())

    def check_entry(entry: Column) -> Column:
        return bind(
            camel_case(entry["key"]), lambda key: check_key(key, entry["value"])
        )

    return or_empty(F.flatten(F.transform(F.map_entries(members(node)), check_entry)))


def _check_value(value: Column, rule: Column) -> Column:
    """Return a value's violation type, or null if it is valid. Constraints that are null in the catalog are ignored."""
    text = value["text"]
    is_quoted = value["quoted"]
    data_type = rule["data_type"]
    has_valid_type = (
        F.when(data_type == "bigint", ~is_quoted & full_match(text, r"-?[0-9]+"))
        .when(data_type == "boolean", ~is_quoted & text.isin("true", "false"))
        .otherwise(is_quoted)
    )
    violates_constraints = (
        F.when(data_type == "varchar", F.length(text) > rule["max_length"])
        .when(data_type == "enum", F.array_position(rule["enum_values"], text) == 0)
        .when(data_type == "bigint", text.try_cast("long").isNull())
        .when(data_type == "timestamp", parse_zulu(text).isNull())
        .when(
            data_type == "decimal",
            _violates_decimal_type(text, rule["num_precision"], rule["num_scale"]),
        )
    )
    return F.when(
        text.isNull(), first_matching_label({"missing": ~rule["is_nullable"]})
    ).otherwise(
        first_matching_label(
            {"wrong_type": ~has_valid_type, "bad_value": violates_constraints}
        )
    )


def _violates_decimal_type(text: Column, precision: Column, scale: Column) -> Column:
    integer_part_length = F.length(F.substring_index(text, ".", 1))
    integer_digits = integer_part_length - text.startswith("-").cast("int")
    fraction_digits = F.length(text) - integer_part_length - 1
    is_number = full_match(text, r"-?[0-9]+(?:\.[0-9]+)?")
    return ~is_number | (integer_digits > precision - scale) | (fraction_digits > scale)


def _to_spark_type(column: Row) -> DataType:
    if column.data_type != "decimal":
        return _SPARK_TYPES.get(column.data_type, StringType())
    if column.num_scale is None:
        return DEFAULT_DECIMAL_TYPE
    return DecimalType(
        column.num_precision or DEFAULT_DECIMAL_TYPE.precision, column.num_scale
    )
