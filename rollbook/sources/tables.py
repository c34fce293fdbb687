"""Commit-based output tables that are safe to write to again after an interruption.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a job is
retried. Here every write goes to a new ``commit=...`` directory under the table path and becomes
visible only once Spark has written its ``_SUCCESS`` marker. The current snapshot is the latest replace
commit plus all later appends. Nothing is ever deleted, and a table supports one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.expressions import as_condition, quoted
from rollbook.operators.joins import join_skewed_lookup
from rollbook.operators.versions import get_latest_by_key
from rollbook.sources import folders
from rollbook.sources.formats import PARQUET, FileFormat

WRITE_DISPOSITIONS = ("WRITE_EMPTY", "WRITE_TRUNCATE", "WRITE_APPEND")

# Example with a tag and an ID range: commit=0000000007-append-3fa85f64-batch-6.100.250
_COMMIT_PATH_PATTERN = re.compile(
    r".*/commit=(?P<number>\d+)-(?P<kind>append|replace)-\w{8}-?(?P<tag>[\w-]*)"
    r"(?:\.(?P<lowest>-?\d+)\.(?P<highest>-?\d+))?"
)
# File systems limit names to 255 bytes, so longer partition values are truncated and suffixed with a hash of the full value.
_FOLDER_NAME_LENGTH, _HASH_LENGTH = 56, 24

IdRange = tuple[int, int]


class Commit(NamedTuple):
    """One finished write."""

    number: int
    kind: str
    tag: str
    ids: IdRange | None
    folder: str

    def may_hold(self, min_id: int, max_id: int) -> bool:
        """Return whether the commit may contain an ID in the given inclusive range."""
        return self.ids is None or (self.ids[0] <= max_id and min_id <= self.ids[1])


class Table:
    """A directory of commits that share a schema, optionally partitioned by column.

    A write may carry a ``tag``, such as a batch ID. Each tag is committed at most once, which makes
    retries idempotent. Write methods return whether a commit was made.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._folder_of = {column: f"by_{column}" for column in partition_by}
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """All finished writes, oldest first. After the first call only newer ones are looked for."""
        known_commits = self._known
        if known_commits and folders.exists(self.spark, known_commits[-1].folder):
            while new_commits := self._finished(f"{known_commits[-1].number + 1:010d}"):
                known_commits = known_commits + new_commits
        else:
            known_commits = self._finished("*")
        self._known = known_commits
        return list(known_commits)

    def current_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Other commit directories may be deleted, oldest first."""
        commits = self.commits()
        base_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        return commits[base_index:]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(commit.tag == tag for commit in self.commits())

    def read(self, **partition_filters: Sequence[str]) -> DataFrame:
        """Read the current snapshot, pruning partitions if partition column values are given."""
        return self._stored(self.current_commits(), **partition_filters).select(
            *self.schema.names
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows written by the commit with this tag."""
        return self._stored(
            [commit for commit in self.commits() if commit.tag == tag]
        ).select(*self.schema.names)

    def append(self, rows: DataFrame, tag: str = "") -> bool:
        """Append rows without modifying existing files."""
        return self._commit(rows, "append", tag)

    def append_new(self, rows: DataFrame, id_column: str, tag: str = "") -> bool:
        """Append rows whose integer ID is not already in the table, deduplicating by ID within each partition.

        The commit name records its ID range, and only commits that overlap the incoming range are
        scanned. If IDs increase over time, the cost is therefore independent of the table size.
        """
        min_id, max_id = rows.agg(
            F.zeroifnull(F.min(id_column)), F.zeroifnull(F.max(id_column))
        ).first()
        dedup_keys = [id_column, *self._folder_of]
        new_df = rows.dropDuplicates(dedup_keys)
        if overlapping_commits := [
            commit
            for commit in self.current_commits()
            if commit.may_hold(min_id, max_id)
        ]:
            existing_keys_df = (
                self._stored(overlapping_commits)
                .select(*dedup_keys)
                .filter(F.col(id_column).between(min_id, max_id))
            )
            new_df = join_skewed_lookup(
                new_df, existing_keys_df, dedup_keys, "left_anti"
            )
        return self._commit(new_df, "append", tag, (min_id, max_id))

    def replace(self, rows: DataFrame, tag: str = "") -> bool:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._commit(rows, "replace", tag)

    def write(self, rows: DataFrame, disposition: str) -> bool:
        """Overwrite, append, or write only if empty, according to ``disposition``. A missing table is created."""
        if disposition not in WRITE_DISPOSITIONS:
            raise ValueError(
                f"unknown disposition {disposition!r}; choose from {list(WRITE_DISPOSITIONS)}"
            )
        if (
            disposition == "WRITE_EMPTY"
            and self.commits()
            and not self.read().isEmpty()
        ):
            return False
        return (
            self.append(rows) if disposition == "WRITE_APPEND" else self.replace(rows)
        )

    def _finished(self, number_pattern: str) -> list[Commit]:
        commits = []
        marker_glob = f"{folders.literal(self.path)}/commit={number_pattern}-*/_SUCCESS"
        for marker_path in folders.matching(self.spark, marker_glob):
            if match := _COMMIT_PATH_PATTERN.fullmatch(
                marker_path.removesuffix("/_SUCCESS")
            ):
                id_range = (
                    (int(match["lowest"]), int(match["highest"]))
                    if match["lowest"]
                    else None
                )
                commits.append(
                    Commit(
                        int(match["number"]),
                        match["kind"],
                        match["tag"],
                        id_range,
                        folder=match[0],
                    )
                )
        return commits

    def _commit(
        self, rows: DataFrame, kind: str, tag: str, id_range: IdRange | None = None
    ) -> bool:
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"a tag holds letters, digits, hyphens and underscores, not {tag!r}"
            )
        commits = self.commits()
        if tag and any(commit.tag == tag for commit in commits):
            return False
        commit_number = commits[-1].number + 1 if commits else 1
        commit_dir = f"commit={commit_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        commit_dir += (f"-{tag}" if tag else "") + (
            f".{id_range[0]:d}.{id_range[1]:d}" if id_range else ""
        )
        partition_columns = [
            get_partition_dir_column(column).alias(alias)
            for column, alias in self._folder_of.items()
        ]
        data_columns = [
            F.col(quoted(field.name)).cast(field.dataType) for field in self.schema
        ]
        self.file_format.write(
            rows.select(*data_columns, *partition_columns),
            f"{self.path}/{commit_dir}",
            [*self._folder_of.values()],
        )
        if not any(commit.folder.endswith(commit_dir) for commit in self.commits()):
            raise OSError(
                f"{self.path}/{commit_dir} was written, but can't be found as a finished write"
            )
        return True

    def _stored(
        self, commits: Sequence[Commit], **partition_filters: Sequence[str]
    ) -> DataFrame:
        partition_fields = [
            StructField(name, StringType())
            for name in ("commit", *self._folder_of.values())
        ]
        schema = StructType([*self.schema, *partition_fields])
        if not commits:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        df = self.file_format.read(
            self.spark,
            [commit.folder for commit in commits],
            schema,
            basePath=self.path,
        )
        for column, values in partition_filters.items():
            if values:
                partition_dir = F.coalesce(self._folder_of[column], F.lit(""))
                in_partitions = partition_dir.isin(
                    *map(_get_partition_dir_name, values)
                )
                df = df.filter(in_partitions & F.col(column).isin(*values))
        return df


class KeyedTable(Table):
    """A merge-on-read table with one row per key: the latest by ``order``, with ties going to the latest commit.

    Rewriting a large table for every small batch would cause heavy write amplification, so upserts are stored
    as delta commits and merged on read. The table is compacted only once the deltas are as large as the base
    commit or their count reaches ``MAX_PENDING_UPSERTS``. Compaction sorts each file by ``sorted_by``, so
    filters on those columns can skip most of the data.
    """

    MAX_PENDING_UPSERTS = 256

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.order = order
        self.sorted_by = sorted_by

    def read(self, **partition_filters: Sequence[str]) -> DataFrame:
        commits = self.current_commits()
        df = self._stored(commits, **partition_filters)
        return (self._resolved(df) if len(commits) > 1 else df).select(
            *self.schema.names
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read rows with ``condition`` pushed down to the scan. It may only use columns that are immutable per key."""
        return self._resolved(
            self._stored(self.current_commits()).filter(condition)
        ).select(*self.schema.names)

    def read_matching(
        self, lookup_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Read the rows that match a row of ``lookup_df`` and satisfy ``where``, filtering before deduplication.

        Both may only use columns that are immutable per key.
        """
        stored_df = self._stored(self.current_commits()).filter(as_condition(where))
        return self._resolved(
            join_skewed_lookup(
                stored_df, lookup_df.distinct(), lookup_df.columns, "left_semi"
            )
        ).select(*self.schema.names)

    def upsert(self, rows: DataFrame, tag: str = "") -> bool:
        """Insert or update rows by key. If the table has no ``order``, keys must be unique within ``rows``."""
        commits = self.current_commits()
        if self._is_due_for_rewrite(commits):
            # Commit names start with digits, so "new" sorts after all of them.
            updates_df = rows.select(*self.schema.names, F.lit("new").alias("commit"))
            merged_df = self._resolved(self._stored(commits).unionByName(updates_df))
            return self.replace(
                (
                    merged_df.sortWithinPartitions(*self.sorted_by)
                    if self.sorted_by
                    else merged_df
                ),
                tag,
            )
        return self.append(
            get_latest_by_key(rows, self.keys, self.order) if self.order else rows, tag
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return get_latest_by_key(rows, self.keys, [*self.order, "commit"])

    def _is_due_for_rewrite(self, commits: Sequence[Commit]) -> bool:
        if len(commits) < 3:
            return False
        base_size, *delta_sizes = [
            folders.get_size_in_bytes(self.spark, commit.folder) for commit in commits
        ]
        return (
            sum(delta_sizes) >= base_size
            or len(delta_sizes) >= self.MAX_PENDING_UPSERTS
        )


def get_partition_dir_column(column: str) -> Column:
    """Return an expression for the partition directory name of each value in ``column``."""
    value = F.col(column).cast("string")
    prefix = F.substring(value, 1, _FOLDER_NAME_LENGTH - _HASH_LENGTH)
    digest = F.sha2(value, 256)
    truncated = F.concat_ws("~", prefix, F.substring(digest, 1, _HASH_LENGTH))
    return F.when(F.length(value) > _FOLDER_NAME_LENGTH, truncated).otherwise(value)


def _get_partition_dir_name(value: str) -> str:
    prefix = value[: _FOLDER_NAME_LENGTH - _HASH_LENGTH]
    digest = hashlib.sha256(value.encode()).hexdigest()
    return (
        f"{prefix}~{digest[:_HASH_LENGTH]}"
        if len(value) > _FOLDER_NAME_LENGTH
        else value
    )


def publish(
    rows: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> Table:
    """Create or overwrite the table at ``path`` with ``rows``."""
    table = Table(rows.sparkSession, path, rows.schema, file_format, partition_by)
    table.replace(rows)
    return table


def write_result(rows: DataFrame, path: str, disposition: str) -> Table:
    """Write to the Parquet table at ``path``, raising ``FileExistsError`` if ``disposition`` prevents the write."""
    table = Table(rows.sparkSession, path, rows.schema)
    if not table.write(rows, disposition):
        raise FileExistsError(
            f"the table at {path} has rows, and the disposition is {disposition}"
        )
    return table


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a job's Parquet output table, inferring the schema from its files.

    This does not deduplicate by key, so a :class:`KeyedTable` must be read through its own class.
    """
    commit_paths = [
        folders.literal(commit.folder)
        for commit in Table(spark, path, StructType()).current_commits()
    ]
    if not commit_paths:
        raise FileNotFoundError(f"no finished write under {path}")
    return spark.read.option("recursiveFileLookup", True).parquet(*commit_paths)
