"""Match IP addresses against firewall rules without cross joining the addresses and rules of a scope.

Two CIDR ranges of equal prefix length are either identical or disjoint. An address therefore belongs to exactly one
network per prefix length, and can be matched with an equi-join on the prefix lengths used in its scope. That takes at
most 33 (IPv4) or 129 (IPv6) lookups, and distributes a hot scope across its networks.

Rules have a raw ``scope``, ``rule_name``, ``priority``, ``source_range`` and ``action``. Invalid addresses and rules
with an invalid priority or range never match. The lowest priority number wins, with ties broken by rule name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.addresses import ip_address, ip_network, ip_networks
from rollbook.functions.expressions import full_match, sum_or_zero
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.operators.ordering import row_number, apply_sliced_window
from rollbook.operators.reshape import with_pushdown_barrier

# The priority of a firewall's default rule, which has the lowest possible precedence.
DEFAULT_PRIORITY = 2**31 - 1

_RULE_COLUMNS = ("priority", "rule_name", "action")


def parse_rule_priority(raw_priority: Column) -> Column:
    """Parse ``default`` or an integer with an optional sign and surrounding spaces. Null if invalid or below 1."""
    priority = F.when(
        full_match(raw_priority, r" *[+-]?[0-9]+ *"), raw_priority.try_cast("int")
    )
    return F.when(raw_priority == "default", DEFAULT_PRIORITY).when(
        priority >= 1, priority
    )


def match_firewall_rules(clients_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the ``matching_rules`` count and the winning rule to distinct rows with a ``scope`` and a ``client_ip``.

    ``priority``, ``rule_name`` and ``action`` are null if no rule matches. Rules are pre-aggregated to a count and
    a winner per network, so the number of rules on a network does not affect the cost of the join.
    """
    aggregations = [
        F.count("*").alias("_rules"),
        F.min(F.struct(*_RULE_COLUMNS)).alias("_winner"),
    ]
    networks_df = measured(
        _explode_rule_networks(rules_df).groupBy("scope", "_network").agg(*aggregations)
    )
    matches_by_client = join_skewed_lookup(
        _explode_client_networks(clients_df, networks_df),
        networks_df,
        ["scope", "_network"],
    ).groupBy(*clients_df.columns)
    result_df = matches_by_client.agg(
        sum_or_zero("_rules").alias("matching_rules"), F.min("_winner").alias("_winner")
    )
    return result_df.select(*clients_df.columns, "matching_rules", "_winner.*")


def matching_rules(clients_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per client and matching rule, with the rule's columns and its 1-based ``eval_order``."""
    networks_df = measured(_explode_rule_networks(rules_df))
    matches_df = join_skewed_lookup(
        _explode_client_networks(clients_df, networks_df),
        networks_df,
        ["scope", "_network"],
        "inner",
    ).drop("_network")
    return apply_sliced_window(
        matches_df,
        ["scope", "client_ip"],
        ["priority", "rule_name"],
        eval_order=row_number(),
    )


def _explode_rule_networks(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.withColumn(
        "priority", parse_rule_priority(F.col("priority").cast("string"))
    ).dropna(subset="priority")
    return valid_df.select(
        "scope",
        *_RULE_COLUMNS,
        "source_range",
        F.explode(ip_networks("source_range")).alias("_network")
    )


def _explode_client_networks(
    clients_df: DataFrame, networks_df: DataFrame
) -> DataFrame:
    """Return each client's network for every prefix length in its scope's rules, or one row if there are none."""
    networks_by_width = networks_df.groupBy(
        "scope", F.col("_network.width").alias("_width")
    )
    prefix_lengths_df = measured(
        networks_by_width.agg(F.collect_set("_network.length").alias("_lengths"))
    )
    parsed_df = with_pushdown_barrier(
        clients_df, _address=ip_address("client_ip")
    ).withColumn("_width", F.col("_address.width"))
    exploded_df = join_skewed_lookup(
        parsed_df, prefix_lengths_df, ["scope", "_width"]
    ).withColumn("_length", F.explode_outer("_lengths"))
    return exploded_df.select(
        *clients_df.columns, ip_network("_address", F.col("_length")).alias("_network")
    )
