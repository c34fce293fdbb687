"""Read and write binary files on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources import folders
from rollbook.workspace import materialize

_TEMP_FILE_INFIX = "-draft-of-"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of all non-empty, non-hidden files, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders.literal(directory))
    )
    return files.select("path", F.col("length").alias("size"))


def create_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified path for use in tasks."""
    if folders.exists(spark, directory):
        raise FileExistsError(f"{directory} exists already")
    return folders.make_dirs(spark, directory)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads from within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def make_temp_file_name(final_name: str) -> str:
    """Return a hidden temporary name, unique to the task attempt, for a file to be committed as ``final_name``."""
    return f".{uuid.uuid4().hex}{_TEMP_FILE_INFIX}{final_name}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing from within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def commit_temp_files(manifest: DataFrame, directory: str) -> DataFrame:
    """Run the write tasks, then rename each temporary file (``draft``) to its final name (returned as ``file``).

    Spark keeps the rows of only one attempt per task, so files from failed or speculative attempts stay hidden.
    """

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = _resolve_filesystem(directory)
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{fs_path}/{row['draft']}"
                final_path = f"{fs_path}/{row['file']}"
                if not filesystem.get_file_info(final_path).is_file:
                    filesystem.move(temp_path, final_path)
            yield batch

    manifest = materialize(manifest).withColumn(
        "file", F.substring_index("draft", _TEMP_FILE_INFIX, -1)
    )
    renames = manifest.select("draft", "file").distinct()
    renames.mapInArrow(rename_files, renames.schema).write.format("noop").mode(
        "append"
    ).save()
    return manifest.drop("draft")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path, which is not URL-encoded and uses ``s3a:`` for S3, to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
