"""Evaluate client IP addresses against each project's firewall rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.firewall import match_firewall_rules, matching_rules
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.sources.inputs import load

_PROJECT_PREFIX = "projects/"


def load_project_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record of each project ingress rule, with the project ID as ``scope``."""
    rules = load_current_resources(
        spark, data_dir, ["ingressRules"], "parent", "firewall.*"
    )
    return rules.filter(F.col("parent").startswith(_PROJECT_PREFIX)).select(
        F.substr("parent", F.lit(len(_PROJECT_PREFIX) + 1)).alias("scope"),
        F.col("name").alias("rule_name"),
        "priority",
        "source_range",
        F.col("effect").alias("action"),
    )


def resolve_client_actions(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the effective rule and request count (distinct ``entry_id``) per ``project_id`` and ``client_ip``."""
    clients = requests.groupBy(F.col("project_id").alias("scope"), "client_ip")
    return match_firewall_rules(
        clients.agg(F.count_distinct("entry_id").alias("requests")), rules
    ).select(
        F.col("scope").alias("project_id"),
        "client_ip",
        "requests",
        "matching_rules",
        "rule_name",
        "priority",
        "action",
    )


@job
def firewall_ip_test(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Evaluate each client IP in the request logs against its project's firewall and return the effective action.

    To test other rules, set ``rules_path`` to a Parquet table with columns ``scope`` (the project ID), ``rule_name``,
    ``priority``, ``source_range`` and ``action``. Addresses and ranges may be IPv4 or IPv6.
    """
    client_ip = F.col("http_request.remote_ip")
    requests = (
        load(spark, data_dir, "log_entries")
        .filter(client_ip.isNotNull())
        .withColumn("client_ip", client_ip)
    )
    return resolve_client_actions(
        requests,
        (
            spark.read.parquet(rules_path)
            if rules_path
            else load_project_rules(spark, data_dir)
        ),
    )


@job
def firewall_address_rules(
    spark: SparkSession, data_dir: str, *, address: str = "10.20.30.40"
) -> DataFrame:
    """List each project's rules whose source range contains ``address``, in evaluation order."""
    rules = load_project_rules(spark, data_dir)
    clients = rules.select("scope", F.lit(address).alias("client_ip")).distinct()
    return matching_rules(clients, rules).select(
        F.col("scope").alias("project_id"),
        "eval_order",
        "rule_name",
        "priority",
        "source_range",
        "action",
    )
