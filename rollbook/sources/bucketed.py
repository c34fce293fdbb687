"""Parquet tables bucketed by key, so that grouping or joining on that key needs no further shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.expressions import quoted
from rollbook.sources import folders
from rollbook.sources.formats import SUCCESS_MARKER_OPTIONS, FileFormat


class BucketedTable(FileFormat):
    """Bucketed Parquet format. Each write creates one sorted file per bucket; one task reads all files of a bucket.

    Spark only supports bucketing through its catalog. The files are registered as an external table just for the
    duration of each read or write call, so any later session can read them, with or without a metastore.
    """

    def __init__(self, keys: Sequence[str], buckets: int):
        super().__init__("parquet")
        self.keys, self.buckets = keys, buckets

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        if folders.literal(path) != path:
            raise ValueError(
                f"Spark's catalog can't write to {path}, which it would take for a glob"
            )
        with self._in_catalog(
            df.sparkSession, folders.make_dirs(df.sparkSession, path), df.schema
        ) as table_name:
            df.repartition(self.buckets, *self.keys).write.insertInto(table_name)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str,
    ) -> DataFrame:
        (parent,) = {path.rpartition("/")[0] for path in paths}
        folder_names = ",".join(path.rpartition("/")[2] for path in paths)
        with self._in_catalog(
            spark, f"{parent}/{{{folder_names}}}", schema
        ) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _in_catalog(
        self, spark: SparkSession, location: str, schema: StructType
    ) -> Iterator[str]:
        table_name = f"rollbook_bucketed_{uuid.uuid4().hex}"
        keys = ", ".join(map(quoted, self.keys))
        options = ", ".join(
            f"{key!r} = {value!r}" for key, value in SUCCESS_MARKER_OPTIONS.items()
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING {self.source} OPTIONS ({options}) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION {location!r}"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
