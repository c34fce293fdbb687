import pytest
from pyspark.sql import functions as F

from rollbook.functions import registry
from rollbook.functions.registry import apply_transform, transform, list_transform_names
from rollbook.functions.sql_transforms import register_sql_transforms, run_statement
from rollbook.functions.text import yes_no
from rollbook.operators.generators import apply_row_generator, register_row_generator
from rollbook.plans.catalog import get_all_jobs
from tests.support import assert_same_rows, get_executed_plan, to_tuples

JOBS = get_all_jobs()
SAMPLE_ARGUMENTS = {
    "path": "'https://host/projects/p/locations/us-east1-b/diskTypes/a_b:c,d'",
    "word": "'2024-03-01T10:00:00.123456Z'",
    "time": "TIMESTAMP '2024-03-10 02:30:00Z'",
    "number": "93784L",
    "labels": "map('env', 'prod', 'x-a', NULL, 'b', '')",
    "texts": "array('b', NULL, 'a', 'b')",
    "numbers": "array(3, 1, 2)",
    "records": "array(named_struct('n', 2, 'on', false), named_struct('n', 1, 'on', true))",
    "ip": "'2001:db8::1'",
    "address": "named_struct('width', 128, 'high', -1L, 'low', -1L)",
    "resource": "named_struct('expire_usec', 1711843200000000L)",
}
# Each entry holds space-separated transform names, the input column, and any extra arguments as (SQL, Python) pairs.
CALLS = [
    (
        "basename folder dirname enclosing_folders project_suffix project_id location regional_name scope",
        "path",
    ),
    (
        "location_class zone_region image_name is_unsafe non_empty is_truthy ascii_lower with_trailing_dot",
        "path",
    ),
    (
        "tokens singular plural spoken article constant_name camel_case csv_fields without_final_cr",
        "path",
    ),
    (
        "ends_inside_quotes parse_zoneless parse_zulu parse_rfc3339 millis_display",
        "word",
    ),
    ("segment truncated segments byte_range csv_fields", "path", ("1 + 1", 2)),
    ("segments byte_range", "path", ("-3", -3), ("NULL", None)),
    ("scope", "path", ("'none'", "none"), ("'locations'", "locations")),
    ("full_name tokens spoken captured", "path", ("'(s)/'", "(s)/")),
    ("joined_path first_of yes_no", "path", ("word", F.col)),
    ("utc_date time_text", "time"),
    ("time_text", "time", ("'%H:%M'", "%H:%M"), ("'Asia/Tokyo'", "Asia/Tokyo")),
    ("shifted period_start", "time", ("3600", 3600)),
    ("micros_until", "time", ("time", F.col)),
    ("is_expired", "time", ("'2024-03-31T00:00:00Z'", "2024-03-31T00:00:00Z")),
    (
        "from_epoch_millis from_epoch_micros size_text mib_as_gib elapsed_text lifetime_text coarse_text",
        "number",
    ),
    ("whole_units counted", "number", ("'KiB'", "KiB")),
    ("usage_text", "number", ("number", F.col)),
    ("to_pairs entry_texts label_records", "labels"),
    ("overlaid", "labels", ("labels", F.col)),
    (
        "keep_keys drop_keys",
        "labels",
        ("array('env')", ["env"]),
        ("array('x-')", ["x-"]),
    ),
    ("or_empty count_of sorted_set list_text", "texts"),
    ("lacks_any", "texts", ("'a'", "a"), ("'c'", "c")),
    ("running_sums sorted_set", "numbers"),
    ("sublist lacks_any", "numbers", ("1", 1)),
    ("set_difference", "numbers", ("numbers", F.col)),
    ("sorted_by", "records", ("'n'", lambda element: element["n"])),
    ("first_where", "records", ("'on'", lambda element: element["on"])),
    ("ip_address ip_networks", "ip"),
    ("ip_network", "address", ("70", F.expr)),
    ("expiry", "resource"),
]


@pytest.fixture
def own_registry(monkeypatch):
    monkeypatch.setattr(registry, "_TRANSFORMS", registry.get_transforms())


def test_sql_and_column_api_results_match_for_all_transforms(spark):
    samples_df = spark.range(2).selectExpr(
        *[
            f"if(id = 0, {value}, NULL) AS {name}"
            for name, value in SAMPLE_ARGUMENTS.items()
        ]
    )
    calls = [(name, *call) for names, *call in CALLS for name in names.split()]
    assert sorted({name for name, *_ in calls}) == list_transform_names()
    sql_exprs, columns = [], []
    for name, input_col, *extra_args in calls:
        sql_exprs.append(
            f"{name}({', '.join([input_col, *[sql_arg for sql_arg, _ in extra_args]])}) AS c{len(sql_exprs)}"
        )
        python_args = [
            value(sql_arg) if value in (F.col, F.expr) else value
            for sql_arg, value in extra_args
        ]
        columns.append(
            apply_transform(name, input_col, *python_args).alias(f"c{len(columns)}")
        )
    sql_df = run_statement(
        f"SELECT {', '.join(sql_exprs)} FROM samples", None, samples=samples_df
    )
    assert sql_df.collect() == samples_df.select(*columns).collect()
    assert "Python" not in get_executed_plan(sql_df)


def test_transforms_do_not_shadow_spark_builtins(spark):
    builtin_names = {
        name for (name,) in spark.newSession().sql("SHOW SYSTEM FUNCTIONS").collect()
    }
    assert "substring" in builtin_names and not builtin_names & set(
        list_transform_names()
    )


def test_transforms_work_in_all_clauses_and_accept_query_parameters(spark):
    names_df = spark.createDataFrame(
        [("a/z/2",), ("b/y/1",), ("c/y/3",), ("d",)], "name string"
    )
    statement = """
        SELECT segment(name, :place, undefined => '-') AS zone, list_text(sort_array(collect_list(part)), '+') AS parts
        FROM names LATERAL VIEW explode(transform(array(name), each -> basename(each))) AS part
        WHERE basename(name) != '2' GROUP BY ALL ORDER BY ascii_lower(zone) DESC
    """
    assert to_tuples(run_statement(statement, {"place": 1}, names=names_df)) == [
        ("y", "1+3"),
        ("-", "d"),
    ]
    with pytest.raises(Exception, match="index of segment must be a constant"):
        run_statement(
            "SELECT segment(name, length(name)) FROM names", None, names=names_df
        )


def test_list_report_filters_with_custom_transform(spark, sample_dir, own_registry):
    register_sql_transforms(spark)

    @transform
    def last_digit(name):
        return F.regexp_substr(name, F.lit(r"\d$"))

    list_report_job = JOBS["resource_list_report"]
    sql_df = list_report_job(
        spark,
        sample_dir,
        where="last_digit(basename(name), undefined => '7') = '7'",
        limit=None,
    )
    column_api_df = list_report_job(
        spark, sample_dir, where=last_digit("name", undefined="7") == "7", limit=None
    )
    assert sorted(to_tuples(sql_df)) == sorted(to_tuples(column_api_df)) != []


def test_default_report_avoids_python_udfs_and_prunes_columns(spark, sample_dir):
    report_df = JOBS["resource_sql_transforms"](spark, sample_dir)
    plan = get_executed_plan(report_df)
    assert (
        "Python" not in plan
        and "quotas" not in plan
        and plan.count("ShuffleQueryStage") == 1
    )
    labelled_rows = to_tuples(report_df.filter("label_no > 0"))
    assert 0 < len(labelled_rows) < report_df.count()
    assert_same_rows(
        JOBS["resource_sql_transforms"](spark, sample_dir, keep_empty=False),
        labelled_rows,
    )


def test_custom_row_generator_yields_zero_or_more_rows(spark, own_registry):
    @register_row_generator("port int, protocol string")
    def open_ports(ranges, protocol):
        for start_port, end_port in (ranges or {}).items():
            yield from ((port, protocol) for port in range(start_port, end_port + 1))

    rules = [("none", None), ("empty", {}), ("one", {22: 22}), ("many", {1: 5000})]
    rules_df = spark.createDataFrame(rules, "rule string, ranges map<int, int>")
    inner_rows = [
        ("one", 22, "tcp"),
        *[("many", port, "tcp") for port in range(1, 5001)],
    ]
    for outer_keyword, expected in {
        "": inner_rows,
        "OUTER": [*inner_rows, ("none", None, None), ("empty", None, None)],
    }.items():
        statement = f"SELECT rule, port, protocol FROM rules LATERAL VIEW {outer_keyword} inline(open_ports(ranges, 'tcp')) ports"
        assert_same_rows(run_statement(statement, None, rules=rules_df), expected)
        exploded_df = apply_row_generator(
            rules_df,
            "open_ports",
            "ranges",
            F.lit("tcp"),
            keep_empty=bool(outer_keyword),
        )
        assert_same_rows(exploded_df.drop("ranges"), expected)


def test_yes_no_accepts_any_data_type(spark):
    falsy_exprs = "NULL; ''; 0; -0.0D; 0.000000000; false; array(); map(); CAST(NULL AS ARRAY<INT>); X''".split(
        ";"
    )
    truthy_exprs = "'0'; 'false'; '[]'; ' '; -1; 0.01; double('NaN'); true; array(''); array(NULL); map('', NULL)".split(
        ";"
    )
    (actual,) = (
        spark.range(1)
        .select(
            F.array(
                *[yes_no(F.expr(sql_expr)) for sql_expr in falsy_exprs + truthy_exprs]
            )
        )
        .first()
    )
    assert actual == ["no"] * len(falsy_exprs) + ["yes"] * len(truthy_exprs)
