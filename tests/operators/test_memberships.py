import random

from rollbook.operators.memberships import is_member, get_transitive_members
from tests.support import assert_same_rows


def member_type(name):
    return "group" if name.startswith("g") else "user"


def reference_transitive_memberships(groups_by_member):
    """Yield each member's direct and indirect groups, with their distances, using breadth-first search."""
    for member in groups_by_member:
        distances, queue = {member: 0}, [member]
        for node in queue:
            for group in groups_by_member.get(node, set()) - distances.keys():
                distances[group] = distances[node] + 1
                queue.append(group)
                yield group, member, member_type(member), distances[group]


def test_transitive_membership_handles_chains_shortcuts_and_cycles(spark):
    rng = random.Random(1)
    groups_by_member = {f"g{n}": {f"g{n + 1}"} for n in range(40)} | {
        "g5": {"g6", "g9", "g5"},
        "g40": {"g30"},
    }
    groups_by_member |= {
        f"u{n}": {f"g{rng.randrange(45)}" for _ in range(2)} for n in range(20)
    } | {"u0": {"g20"}}
    rows = [
        (group, member, member_type(member))
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    rows += [*rows[:5], (None, "u1", "user"), ("g1", None, "user")]
    memberships_df = spark.createDataFrame(
        rows, "group_name string, member_name string, member_type string"
    )
    expected = list(reference_transitive_memberships(groups_by_member))
    assert_same_rows(get_transitive_members(memberships_df), expected)
    assert_same_rows(
        get_transitive_members(memberships_df, "u0"),
        [row for row in expected if row[1] == "u0"],
    )
    subset_df = memberships_df.filter("member_name IN ('u0', 'g20')")
    assert [is_member(subset_df, "u0", group) for group in ("g21", "g19")] == [
        True,
        False,
    ]
