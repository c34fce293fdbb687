from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook.session import overriding
from rollbook.workspace import (
    checkpoint_df,
    checkpoint_with_metrics,
    run_concurrently,
    resolve_output_folder,
    get_shared_folder,
)


def make_fake_session(master, settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=settings.get))


def test_output_folder_defaults_to_cluster_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert resolve_output_folder(cluster_session, None).startswith(
        "hdfs:///shared/job-"
    )
    assert resolve_output_folder(cluster_session, "hdfs:///mine/") == "hdfs:///mine"


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_local_mode_reuses_same_temp_folder():
    local_session = make_fake_session("local[2]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


@pytest.mark.parametrize("size", [0, 5])
def test_checkpoint_writes_to_shared_folder_and_returns_metrics(spark, size):
    df, metrics = checkpoint_with_metrics(spark.range(size), n=F.count("*"))
    assert metrics == {"n": size} and df.count() == size
    assert list(Path(get_shared_folder(spark)).glob("*/rdd-*"))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_overridden_settings_are_restored(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with overriding(
        spark, {"spark.sql.shuffle.partitions": "11", "rollbook.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("rollbook.unset", None) is None


def test_checkpoint_uses_session_folder_instead_of_stale_context_dir(spark, tmp_path):
    context = spark.sparkContext
    context.setCheckpointDir(str(tmp_path))
    first_df = checkpoint_df(spark.range(2))
    checkpoint_dir = context.getCheckpointDir()
    assert checkpoint_dir.startswith(f"file:{get_shared_folder(spark)}/") and not list(
        tmp_path.glob("*/rdd-*")
    )
    assert (
        checkpoint_df(first_df.union(first_df)).count() == 4
        and context.getCheckpointDir() == checkpoint_dir
    )
