"""Validation checks for cloud resources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import count_of, first_where
from rollbook.functions.certificates import split_pem_chain
from rollbook.functions.durations import lifetime_text
from rollbook.functions.expressions import (
    aliased,
    all_of,
    first_matching_label,
    null_as_false,
    full_match,
)
from rollbook.functions.paths import basename
from rollbook.functions.predicates import exists
from rollbook.functions.times import (
    Instant,
    from_epoch_micros,
    timestamp_literal,
    is_expired,
    shifted,
    time_text,
)
from rollbook.operators.firewall import DEFAULT_PRIORITY
from rollbook.operators.ordering import numbered, running_sum, apply_sliced_window
from rollbook.plans import NOW
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import (
    load_current_resources,
    load_resource_listings,
)

# Patterns that the resource ID must fully match, per kind, in evaluation order.
ID_RULES = {
    "projects": {"project_format": r"[a-z0-9-]+"},
    "folders": {"digits_only": r"[0-9]+"},
    "organizations": {"digits_only": r"[0-9]+"},
    "workflows": {
        "length": r"(?s).{1,64}",
        "first_character": r"(?s)[a-zA-Z].*",
        "last_character": r"(?s).*[a-zA-Z0-9]",
        "characters": r"[a-zA-Z0-9_-]*",
    },
}
LIST_METHOD_CHECKS = ("resource_arg", "flattened", "pageable", "page_size")


@job
def firewall_rule_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate firewall priorities and number each project's valid rules in evaluation order."""
    raw_priority = F.col("priority")
    priority_text = F.when(raw_priority == "default", str(DEFAULT_PRIORITY)).otherwise(
        raw_priority
    )
    error_conditions = {
        "not_a_number": ~null_as_false(full_match(priority_text, r" *[+-]?[0-9]+ *")),
        "out_of_range": ~null_as_false(priority_text.try_cast("int") >= 1),
    }
    is_valid = F.col("verdict") == "ok"
    rules = (
        load_current_resources(
            spark, data_dir, ["ingressRules"], "parent", "firewall.priority"
        )
        .withColumn("verdict", first_matching_label(error_conditions, "ok"))
        .select(
            "name",
            "parent",
            "verdict",
            F.when(is_valid, priority_text.try_cast("int")).alias("priority"),
        )
    )
    ordered = apply_sliced_window(
        rules,
        ["parent"],
        ["priority", "name"],
        eval_order=running_sum(is_valid.cast("int")),
    )
    return ordered.withColumn(
        "eval_order", F.when(is_valid, F.col("eval_order").cast("int"))
    )


@job
def resource_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List resources whose ID violates a format rule for their kind, with the first rule violated."""

    def get_first_violation(kind: str) -> Column:
        violations = {
            rule: ~full_match(F.col("resource_id"), pattern)
            for rule, pattern in ID_RULES[kind].items()
        }
        return F.when(F.col("kind") == kind, first_matching_label(violations))

    resources = load_resource_listings(spark, data_dir, list(ID_RULES))
    ids = resources.select("kind", "name", basename("name").alias("resource_id"))
    return (
        ids.withColumn("broken_rule", F.coalesce(*map(get_first_violation, ID_RULES)))
        .dropna()
        .distinct()
    )


@job
def api_list_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API collections whose list method is missing or fails a check, most severe first."""
    collections = load_current_resources(
        spark, data_dir, ["apiCollections"], "methods"
    ).filter(count_of("methods") > 0)
    list_method = first_where("methods", lambda method: method["is_list"])
    flags = {"has_list": exists(list_method)} | {
        check: F.when(exists(list_method), null_as_false(list_method[check]))
        for check in LIST_METHOD_CHECKS
    }
    failing = collections.select("name", *aliased(flags)).filter(
        ~all_of(map(F.col, flags))
    )
    return numbered(failing, [*flags, "name"], "row_no").select(
        "name", "row_no", *flags
    )


@job
def resource_expiry_report(
    spark: SparkSession, data_dir: str, *, now: Instant = NOW
) -> DataFrame:
    """Report each resource's expiry time, whether it has expired, and its new expiry if renewed now."""
    resources = load_current_resources(
        spark, data_dir, [], "expire_usec", "ttl_seconds"
    )
    expiry = from_epoch_micros("expire_usec")
    ttl = F.col("ttl_seconds")
    timestamp_cols = {
        "expiry": expiry,
        "renewed": F.when(ttl >= 0, shifted(timestamp_literal(now), ttl)),
    }
    return (
        resources.filter(exists("expire_usec") | exists("ttl_seconds"))
        .withColumns(timestamp_cols)
        .select(
            "name",
            time_text("expiry").alias("expires_text"),
            is_expired("expiry", now).alias("expired"),
            time_text("renewed").alias("renewed_text"),
            lifetime_text(ttl, undefined="").alias("ttl_text"),
        )
    )


@job
def certificate_chain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid PEM chains into one row per certificate. An invalid chain yields one row with ``block_no`` 0."""
    chains = load_current_resources(spark, data_dir, ["certificates"], "content")
    blocks = chains.select(
        "name",
        F.posexplode_outer(split_pem_chain(F.col("content"))).alias("position", "pem"),
    )
    return blocks.select(
        "name", F.zeroifnull(F.col("position") + 1).alias("block_no"), "pem"
    )
