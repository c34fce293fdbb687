"""Helpers for keeping intermediate job results on shared storage, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.sources.folders import literal, make_dirs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset; it gets a temporary folder that lasts
    until the process ends.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    # The config can't be changed on a running session, so store the folder on the SparkContext.
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` without trailing slashes, or a unique path under the shared folder if it is unset."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = make_dirs(spark, get_shared_folder(spark))
    # The SparkContext is shared across sessions and may still point to an earlier session's checkpoint directory.
    if not f"{sc.getCheckpointDir()}/".startswith(f"{folder}/"):
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_df`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return checkpoint_df(observed_df), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in the shared folder. Unlike a checkpoint, this allows column pruning."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, None)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(literal(folder))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
