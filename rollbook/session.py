"""Spark sessions for the jobs. The settings only affect performance; any session produces the same results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default of 64 MB leaves hundreds of megabytes of off-heap buffers in each executor.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
}

CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Without Hadoop's native library, every local file spawns a subprocess, so skip checksum sidecar files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A megabyte of compressed JSON takes about a second to process, so even small partitions are worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
# Favor GC throughput over short pauses, and leave room for the generated code of many distinct queries.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


def cluster_session(app_name: str = "rollbook") -> SparkSession:
    """Get or create the session for a job run by ``spark-submit``, which supplies master, memory and parallelism."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=COMMON_SETTINGS | CLUSTER_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int = 8,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
    java_options: Sequence[str] = (),
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join([*LOCAL_JAVA_OPTIONS, *java_options]),
    }
    builder = SparkSession.builder.appName("rollbook").master(f"local[{cores}]")
    return builder.config(
        map=COMMON_SETTINGS | LOCAL_SETTINGS | resource_settings | dict(settings or {})
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
