"""Output folder and source setup for streaming jobs."""

import hashlib
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import folders
from rollbook.sources.inputs import SCHEMAS, load
from rollbook.sources.replay import LiveSource, ReplaySource, Source
from rollbook.streaming.journal import journalled
from rollbook.workspace import resolve_output_folder


@contextmanager
def streaming_run(
    spark: SparkSession, job: str, output: str | None, *options: object
) -> Iterator[str]:
    """Journal a job run and yield its output folder. Runs sharing a folder must use the same result-affecting options."""
    folder = resolve_output_folder(spark, output)
    options_json = json.dumps([job, *options], default=str, sort_keys=True)
    file_name = (
        f"_options-{hashlib.sha256(options_json.encode()).hexdigest()[:16]}.json"
    )
    existing_files = folders.matching(
        spark, f"{folders.literal(folder)}/_options-*.json"
    )
    if not existing_files:
        folders.write_text(spark, f"{folder}/{file_name}", options_json)
    elif not existing_files[0].endswith(file_name):
        raise ValueError(
            f"this output was built with other options than {options_json}; see {existing_files[0]}"
        )
    with journalled(spark, job, folder):
        yield folder


def open_source(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing: str | None,
    batches: int,
    output: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Source:
    """Open a table as a live or replay source, applying a row-wise ``transform`` that also keeps replays small."""
    if landing:
        return LiveSource(spark, landing, SCHEMAS[table], transform)
    return ReplaySource(
        transform(load(spark, data_dir, table)), f"{output}/source", batches
    )
