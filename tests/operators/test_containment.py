import random

from pyspark.sql import functions as F

from rollbook.operators import containment
from rollbook.operators.containment import first_containing
from tests.support import assert_same_rows, to_tuples

WANTED = "scope string, fragment string"
CANDIDATES = "scope string, text string, match int"


def test_tiling_skewed_scope_preserves_all_matches(spark, many_partitions, monkeypatch):
    for name, value in {
        "BLOCK_BYTES": 400,
        "SLICE_BYTES": 600,
        "ENDING_CHARS": 3,
    }.items():
        monkeypatch.setattr(containment, name, value)
    rng = random.Random(1)
    scopes = ["hot"] * 8 + ["quiet", None]

    def generate_text(max_length):
        return "".join(rng.choices("ab\x00🙂", k=rng.randint(1, max_length)))

    fragments = [(rng.choice(scopes), generate_text(8)) for _ in range(400)]
    candidates = [
        (rng.choice(scopes), generate_text(30), match_id) for match_id in range(150)
    ]
    expected = [
        (
            scope,
            fragment,
            min(
                (
                    match_id
                    for candidate_scope, text, match_id in candidates
                    if candidate_scope == scope and fragment in text
                ),
                default=None,
            ),
        )
        for scope, fragment in fragments
    ]
    result_df = first_containing(
        spark.createDataFrame(fragments, WANTED),
        spark.createDataFrame(candidates, CANDIDATES),
    )
    assert_same_rows(result_df, expected)


def test_large_scope_avoids_cross_join_of_fragments_and_texts(spark):
    keys_df = spark.range(50_000).select(
        F.lit("hot").alias("scope"),
        "id",
        F.md5(F.col("id").cast("string")).alias("key"),
    )
    candidates_df = keys_df.select(
        "scope",
        F.concat(F.lit("ssh "), "key").alias("text"),
        F.col("id").alias("match"),
    )
    result_df = first_containing(
        keys_df.withColumnRenamed("key", "fragment"), candidates_df
    )
    assert result_df.filter("id = match").count() == 50_000


def test_long_fragment_requires_full_match_not_just_suffix(spark):
    suffix = random.Random(2).randbytes(200_000).hex()
    fragments_df = spark.createDataFrame(
        [("s", f"x{suffix}"), ("s", f"y{suffix}")], WANTED
    )
    result_df = first_containing(
        fragments_df, spark.createDataFrame([("s", f"ssh x{suffix} me", 1)], CANDIDATES)
    )
    assert sorted(
        to_tuples(result_df.select(F.left("fragment", F.lit(1)), "match"))
    ) == [("x", 1), ("y", None)]
