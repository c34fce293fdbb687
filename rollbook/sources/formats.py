"""File formats configured for lossless write/read round trips."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources.folders import literal

# By default Spark writes timestamps with only millisecond precision, in the session time zone.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# With this sentinel as the null marker, Spark reads only unquoted empty CSV fields as null.
NO_NULL_MARKER = "\x00no marker\x00"
# Readers rely on the _SUCCESS marker, so enable it even if the session has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    options: Mapping[str, str | bool] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write to a folder that must not already exist, and add a ``_SUCCESS`` marker."""
        df.write.format(self.source).options(
            **self.options, **SUCCESS_MARKER_OPTIONS
        ).partitionBy(*partition_by).save(path)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str,
    ) -> DataFrame:
        """Read folders written by :meth:`write`."""
        reader = spark.read.format(self.source).schema(schema)
        return reader.load(
            [literal(path) for path in paths], **{**self.options, **options}
        )


class CsvFormat(FileFormat):
    """Standard CSV that preserves whitespace and line breaks, and distinguishes null from the empty string.

    Null is written as ``null_marker``. A string equal to the marker is escaped with a leading
    backslash, because Spark would read it as null even when quoted.
    """

    def __init__(
        self, separator: str = ",", null_marker: str = "", header: bool = True
    ):
        options = {
            "sep": separator,
            "nullValue": null_marker,
            "header": header,
            "escape": '"',
            "lineSep": "\n",
            "multiLine": True,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        super().__init__("csv", options | TIMESTAMP_OPTIONS)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        escaped_df = self._rewrite_lookalikes(
            df, lambda col: F.concat(F.lit("\\"), col)
        )
        super().write(escaped_df, path, partition_by)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str,
    ) -> DataFrame:
        df = super().read(
            spark,
            paths,
            schema,
            nullValue=self.options["nullValue"] or NO_NULL_MARKER,
            **options,
        )
        return self._rewrite_lookalikes(df, lambda col: F.substr(col, F.lit(2)))

    def _rewrite_lookalikes(
        self, df: DataFrame, rewrite: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.options["nullValue"]:
            return df
        null_marker_pattern = rf"\A\\*{re.escape(self.options['nullValue'])}\z"
        string_cols = {name: df[name] for name, dtype in df.dtypes if dtype == "string"}
        return df.withColumns(
            {
                name: F.when(col.rlike(null_marker_pattern), rewrite(col)).otherwise(
                    col
                )
                for name, col in string_cols.items()
            }
        )


def json_lines(compression: str = "none") -> FileFormat:
    """Return the JSON Lines format, optionally with a compression codec such as ``gzip``."""
    return FileFormat("json", {"compression": compression} | TIMESTAMP_OPTIONS)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text", {"lineSep": "\n"})


def format_as_field_list(df: DataFrame) -> DataFrame:
    """Format each record as a human-readable list item: ``name: value`` per non-null field, sorted by name."""
    lines = [
        F.concat(F.lit(f"{name}: "), df[name].cast("string"))
        for name in sorted(df.columns)
    ]
    return df.select(
        F.concat(F.lit(" - "), F.concat_ws("\n   ", *lines)).alias("value")
    )


def format_as_raw_values(df: DataFrame, separator: str = "\t") -> DataFrame:
    """Format each record as delimited, unquoted values for shell scripts. Nulls become empty strings."""
    values = [F.coalesce(df[name].cast("string"), F.lit("")) for name in df.columns]
    return df.select(F.concat_ws(separator, *values).alias("value"))
