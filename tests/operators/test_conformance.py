"""Tests for validation rules and schemas derived from the column catalog. The invalid payloads are synthetic."""

import json

import pytest

from rollbook.operators.conformance import get_declared_schema, with_violations
from rollbook.sources.inputs import load
from tests.support import to_tuples


@pytest.fixture
def catalog(spark, awkward_dir):
    return load(spark, awkward_dir, "column_catalog")


def test_validates_types_and_boundary_values(spark, catalog):
    cases = {
        '"parcels": 9223372036854775807': None,
        '"parcels": 9223372036854775808': "bad_value",
        '"parcels": 1.0': "wrong_type",
        '"parcels": 1e2': "wrong_type",
        '"parcels": "1"': "wrong_type",
        '"weight_kg": "-99999.999"': None,
        '"weight_kg": "100000"': "bad_value",
        '"weight_kg": ".5"': "bad_value",
        '"weight_kg": 1.5': "wrong_type",
        '"insured": "true"': "wrong_type",
        f'"tel": {json.dumps("🙂")}': None,
        '"tel": "12"': "bad_value",
        '"Tel": null': "unknown_column",
    }
    rows = [(case, "shipments", '{"id": "a", ' + case + "}") for case in cases]
    messages_df = spark.createDataFrame(
        rows, "member string, table_name string, payload string"
    )
    violations_by_case = dict(
        to_tuples(
            with_violations(messages_df, catalog).select("member", "violations.problem")
        )
    )
    assert violations_by_case == {
        case: [problem] if problem else [] for case, problem in cases.items()
    }


def test_decimal_without_declared_precision_defaults_to_max_precision(catalog):
    assert get_declared_schema(catalog, "accounts").simpleString() == (
        "struct<holder:string,tier:string,balance:decimal(38,2),active:boolean,tel_home:string>"
    )
    with pytest.raises(ValueError, match="declares no table"):
        get_declared_schema(catalog, "scratch")
