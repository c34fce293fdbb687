import ipaddress
import random

from pyspark.sql import functions as F

from rollbook.functions.addresses import ip_address
from rollbook.operators import firewall
from rollbook.operators.firewall import match_firewall_rules, matching_rules
from tests.support import assert_same_rows, evaluate_expression, to_tuples

RULES_SCHEMA = "scope string, rule_name string, priority string, source_range string, action string"
CLIENTS_SCHEMA = "scope string, client_ip string"
MALFORMED_ADDRESSES = [
    *[
        None,
        "",
        "*",
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "256.1.1.1",
        "1.2.3.4\n",
        " 1.2.3.4",
        "١.2.3.4",
        ":",
        ":::",
    ],
    *[
        "1::2::3",
        "1:2:3:4:5:6:7",
        "1:2:3:4:5:6:7:8:9",
        "1:2:3:4::5:6:7:8",
        "12345::",
        "g::",
        ":1::",
        "::1.2.3.04",
    ],
]


def random_address(rng):
    """Return a random IP address clustered around a few base addresses, so CIDR ranges of any prefix length get matches."""
    address_cls, width = rng.choice(
        [(ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)]
    )
    base_address = rng.choice([0, 2**width - 1, 10 << (width - 8)])
    return address_cls(
        base_address
        ^ rng.getrandbits(rng.choice([1, 3, width // 2, width // 2 + 1, width]))
    )


def test_ip_address_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    texts = [
        formatter(random_address(rng))
        for formatter in (str, lambda address: address.exploded.upper()) * 100
    ]
    texts += [
        "::",
        "1::",
        "1:2:3:4:5:6:7::",
        "::ffff:10.0.255.1",
        "1:2:3:4:5:6:1.2.3.4",
    ]
    for text, actual in zip(texts, evaluate_expression(spark, ip_address("v"), texts)):
        expected = ipaddress.ip_address(text)
        bits = (actual["high"] % 2**64 << 64 | actual["low"] % 2**64) >> (
            128 - actual["width"]
        )
        assert (actual["width"], bits) == (expected.max_prefixlen, int(expected))
    assert all(
        evaluate_expression(spark, ip_address("v").isNull(), MALFORMED_ADDRESSES)
    )


def test_network_lookup_matches_brute_force_rule_evaluation(spark, many_partitions):
    rng = random.Random(2)
    priorities = {"1": 1, " +07 ": 7, "7": 7, "900": 900, "default": 2**31 - 1}
    valid_rules = [
        ("a", "all", "default", "*", "ALLOW"),
        ("b", "host", "1", "255.255.255.255", None),
    ]
    for i in range(120):
        address = random_address(rng)
        source_range = f"{address}/{rng.choice([1, 8, 31, 32, *[63, 64, 65, 127, 128] * (address.version == 6)])}"
        valid_rules.append(
            (
                rng.choice("ab"),
                f"r{i}",
                rng.choice(list(priorities)),
                source_range,
                "DENY",
            )
        )
    invalid_priority_rules = [
        ("a", "bad", priority, "*", "DENY")
        for priority in (None, "0", "-1", "2147483648", "1.0", "Default")
    ]
    invalid_ranges = [
        None,
        "",
        "0.0.0.0/33",
        "::/129",
        "0.0.0.0/",
        "0.0.0.0/-0",
        "0.0.0.0/0/0",
        "/0",
        "00.0.0.0/0",
        " *",
    ]
    rules_df = spark.createDataFrame(
        valid_rules
        + invalid_priority_rules
        + [("a", "bad", "1", text, "DENY") for text in invalid_ranges],
        RULES_SCHEMA,
    )
    clients = {(rng.choice("abc"), str(random_address(rng))) for _ in range(400)} | {
        ("a", "junk"),
        ("a", None),
    }

    def range_contains(source_range, client_ip):
        return client_ip not in ("junk", None) and (
            source_range == "*"
            or ipaddress.ip_address(client_ip)
            in ipaddress.ip_network(source_range, strict=False)
        )

    expected_decisions, expected_matches = [], []
    for scope, client_ip in clients:
        scope_rules = [rule[1:] for rule in valid_rules if rule[0] == scope]
        matches = sorted(
            (priorities[priority], name, action)
            for name, priority, source_range, action in scope_rules
            if range_contains(source_range, client_ip)
        )
        expected_decisions.append(
            (scope, client_ip, len(matches), *(matches[0] if matches else [None] * 3))
        )
        expected_matches += [
            (scope, client_ip, *rule, rank) for rank, rule in enumerate(matches, 1)
        ]
    clients_df = spark.createDataFrame(list(clients), CLIENTS_SCHEMA)
    assert_same_rows(match_firewall_rules(clients_df, rules_df), expected_decisions)
    assert_same_rows(
        matching_rules(clients_df, rules_df).drop("source_range"), expected_matches
    )


def test_skewed_scope_needs_one_lookup_per_prefix_length_not_per_rule(spark):
    address = F.expr("concat_ws('.', 10, id div 256, id % 256, 1)")
    clients_df = spark.range(30_000).select(
        F.lit("hot").alias("scope"), address.alias("client_ip")
    )
    source_ranges = F.explode(F.array(F.concat(address, F.lit("/24")), F.lit("*")))
    rules_df = spark.range(30_000).select(
        F.lit("hot"),
        F.col("id").cast("string"),
        F.col("id") + 1,
        source_ranges,
        F.lit("DENY"),
    )
    rules_df = rules_df.toDF("scope", "rule_name", "priority", "source_range", "action")
    assert (
        firewall._explode_client_networks(
            clients_df, firewall._explode_rule_networks(rules_df)
        ).count()
        == 60_000
    )
    assert to_tuples(
        match_firewall_rules(clients_df, rules_df)
        .groupBy("matching_rules", "priority")
        .count()
    ) == [(30_001, 1, 30_000)]
