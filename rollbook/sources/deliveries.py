"""Load delivered files into tables: JSON responses with no declared schema, and CSV with a declared schema."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.listing import paginate
from rollbook.operators.ordering import position_in_partition
from rollbook.sources.csv_files import read_csv
from rollbook.sources.files import CORRUPT_RECORD_COLUMN
from rollbook.sources.folders import literal
from rollbook.sources.formats import CsvFormat, FileFormat
from rollbook.sources.json_files import read_json_arrays
from rollbook.sources.tables import Table, publish

log = logging.getLogger(__name__)

FILE_STEM_PATTERN = r"([^/]*?)(?:\.json)?\z"


class LoadedRecords(NamedTuple):
    """The discovered ``fields``, the number of ``records``, and the CSV ``table`` with one column per field."""

    fields: list[str]
    records: int
    table: Table

    def cells(self) -> DataFrame:
        """Read the CSV table and unpivot its non-null values to ``delivery``, ``record_pos``, ``field`` and ``cell``."""
        folders = [commit.folder for commit in self.table.current_commits()]
        delivery_col, position_col, *value_cols = self.table.schema.names
        df = CsvFormat().read(
            self.table.spark,
            folders,
            self.table.schema,
            maxColumns=str(len(value_cols) + 2),
        )
        cells = F.map_from_arrays(
            _texts(self.fields),
            F.expr(f"array({', '.join(value_cols)})").cast("array<string>"),
        )
        id_cols = [
            F.col(delivery_col).alias("delivery"),
            F.col(position_col).cast("long").alias("record_pos"),
        ]
        non_null_cells = F.map_filter(cells, lambda _, cell: cell.isNotNull())
        return df.select(*id_cols, F.explode(non_null_cells).alias("field", "cell"))


def load_json_arrays(
    spark: SparkSession,
    folder: str,
    output: str,
    delivery_pattern: str = FILE_STEM_PATTERN,
) -> LoadedRecords:
    """Load the files under a folder, each a JSON array of objects, into ``output/records`` as CSV with a header.

    The columns are ``delivery`` (extracted from the file path with ``delivery_pattern``), ``record_pos`` (the 1-based
    position in the file), and every top-level key found in any record, with no limit on their number. Files that
    cannot be parsed are listed in ``output/unreadable``.
    """
    records_df, unreadable_df = read_json_arrays(spark, literal(folder))
    decoded_path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    publish(unreadable_df.select(decoded_path.alias("path")), f"{output}/unreadable")
    # JSON keys are never null, so appending a null key to every record gives the record count in the same aggregation.
    keys_df = records_df.select(
        F.explode(F.array_append(F.map_keys("fields"), None)).alias("key")
    )
    key_counts = dict(keys_df.groupBy("key").count().collect())
    record_count = key_counts.pop(None, 0)
    fields = sorted(key_counts)

    # JSON keys are case-sensitive but Spark column names are not, so the header is written as a data row.
    header = _texts(["delivery", "record_pos", *fields])
    aligned_fields = F.map_zip_with(
        F.map_from_arrays(_texts(fields), _texts(fields)),
        "fields",
        lambda key, _, cell: cell,
    )
    id_values = F.array(
        F.regexp_extract(decoded_path, delivery_pattern, 1),
        F.col("record_pos").cast("string"),
    )
    row_values = F.concat(id_values, F.map_values(aligned_fields))
    lines_df = records_df.select(
        row_values.alias("line"), (position_in_partition() == 0).alias("is_first")
    )
    lines_df = lines_df.select(
        F.explode(
            F.when(F.col("is_first"), F.array(header, "line")).otherwise(
                F.array("line")
            )
        )
    )
    wide_df = lines_df.selectExpr(
        [f"col[{index}] AS column_{index}" for index in range(len(fields) + 2)]
    )
    file_per_task_format = FileFormat(
        "csv", {**CsvFormat(header=False).options, "maxRecordsPerFile": "0"}
    )
    table = publish(wide_df, f"{output}/records", file_per_task_format)
    log.info(
        "Retrieved %d records; %d files were unreadable",
        record_count,
        unreadable_df.count(),
    )
    return LoadedRecords(fields, record_count, table)


def paginate_csv_objects(
    spark: SparkSession,
    bucket: str,
    object_name: str,
    schema: str,
    sort_key: str,
    page_size: int,
) -> DataFrame:
    """Read CSV files with headers from a bucket and assign each record a ``page_no``, ordered by ``sort_key``.

    ``object_name`` may be a folder or a glob. Records that don't match the schema are returned with their raw text.
    """
    records_df = read_csv(spark, f"{literal(bucket.rstrip('/'))}/{object_name}", schema)
    # Break ties on the remaining columns so pages are deterministic however the records are distributed across files.
    tiebreakers = [
        name for name in StructType.fromDDL(schema).names if name != sort_key
    ]
    return paginate(
        records_df, [sort_key, *tiebreakers, CORRUPT_RECORD_COLUMN], page_size
    ).drop("slot")


def _texts(values: list[str]) -> Column:
    """Build a string array column from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")
