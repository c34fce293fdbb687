"""Shared logic for list commands: filtering, sorting, limiting, pagination and column selection."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    all_of,
    as_condition,
    first_matching_label,
    floor_div,
    record,
    all_matching_labels,
)
from rollbook.functions.predicates import has_value, mentions
from rollbook.functions.registry import apply_transform
from rollbook.functions.sql_transforms import register_sql_transforms
from rollbook.operators.ordering import get_top_rows, numbered, with_bisect_right
from rollbook.operators.reshape import union_by_name, unpivot_columns
from rollbook.operators.versions import get_latest_by_key

# A transformation applied to a listing's records before they are displayed.
Hook = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DisplayColumn:
    """An output column of a listing: a field, or the whole record, with registered transforms applied in order.

    Each step is a transform name, or a sequence of the name and its arguments. ``undefined`` replaces null values.
    """

    field: str | None = None
    steps: Sequence[str | Sequence] = ()
    undefined: object = None

    def column(self) -> Column:
        """The column's value. An unknown transform raises here, before any data is read."""
        value = F.struct("*") if self.field is None else F.col(self.field)
        for step in self.steps:
            name, *args = [step] if isinstance(step, str) else step
            value = apply_transform(name, value, *args)
        return (
            value
            if self.undefined is None
            else F.coalesce(value, F.lit(self.undefined))
        )


def run_listing(
    df: DataFrame, hooks: Sequence[Hook], columns: Mapping[str, DisplayColumn]
) -> DataFrame:
    """Apply the hooks in order, then select the display columns, aliased by label."""
    transformed_df = reduce(lambda acc, hook: hook(acc), hooks, df)
    return transformed_df.select(
        *[display_col.column().alias(label) for label, display_col in columns.items()]
    )


def parse_sort_keys(keys: Sequence[str]) -> list[Column]:
    """Parse sort keys, which may be nested fields. A leading ``~`` or ``-`` means descending; nulls sort last."""
    return [
        (
            F.desc_nulls_last(key.lstrip("~-"))
            if key.startswith(("~", "-"))
            else F.asc_nulls_last(key)
        )
        for key in keys
    ]


def list_records(
    df: DataFrame,
    columns: Mapping[str, Column],
    sort_by: Sequence[str],
    filters: Sequence[Column | str | None] = (),
    limit: int | None = None,
    versions: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the labelled columns of the rows that match all filters, with their sort position in ``row_no``.

    The limit is applied after filtering. If ``versions`` gives a key column and an ordering column, only the latest
    row per key is listed. Deduplication runs after the projection, so no other columns are read or shuffled.
    """
    if not sort_by:
        raise ValueError("a listing needs at least one sort key")
    register_sql_transforms(df.sparkSession)
    required_cols = sorted(
        {key.lstrip("~-").split(".")[0] for key in sort_by}.union(versions or ())
    )
    predicate = all_of(map(as_condition, filters))
    projected_df = df.select(
        *required_cols, predicate.alias("_passes"), record(**columns).alias("_shown")
    )
    filtered_df = (
        get_latest_by_key(projected_df, versions[:1], versions[1:])
        if versions
        else projected_df
    ).filter("_passes")
    return get_top_rows(filtered_df, parse_sort_keys(sort_by), limit, "row_no").select(
        "row_no", "_shown.*"
    )


def paginate(df: DataFrame, order_by: Sequence[str], page_size: int) -> DataFrame:
    """Paginate a whole table by adding ``page_no`` and ``slot`` (the position on the page), both 1-based."""
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    index = F.col("_index")
    page_cols = {
        "page_no": floor_div(index, page_size) + 1,
        "slot": (index % page_size + 1).cast("int"),
    }
    return (
        numbered(df, order_by, "_index", start=0).withColumns(page_cols).drop("_index")
    )


class Pager:
    """Offset-based pagination over a table in time order, deduplicated by id.

    ``OFFSET n`` would pull the first n rows through a single task, and numbering all rows would sort
    the table. Instead, ids are counted per time bucket, which identifies the few buckets that contain a page
    and the number of rows preceding them. Only those buckets are re-read and sorted. Bucket boundaries are
    approximate quantiles, so the buckets are similar in size even when the timestamps are skewed.
    """

    SPANS = 1_000

    def __init__(self, df: DataFrame, time_column: str, id_column: str):
        self._rows = df
        self._order = [time_column, id_column]
        micros_df = df.select(id_column, F.unix_micros(time_column).alias("_micros"))
        probabilities = [bucket / self.SPANS for bucket in range(1, self.SPANS)]
        boundaries = sorted(
            {
                int(quantile)
                for quantile in micros_df.approxQuantile(
                    "_micros", probabilities, 1 / self.SPANS
                )
            }
        )
        with_boundaries_df = micros_df.withColumn(
            "_cuts", F.from_json(F.lit(str(boundaries)), "array<bigint>")
        )
        bucketed_df = with_bisect_right(
            with_boundaries_df, "_span", "_cuts", F.col("_micros"), len(boundaries)
        )
        bucket_sizes = dict(
            bucketed_df.groupBy("_span").agg(F.count_distinct(id_column)).collect()
        )
        self._edges = [-(2**62), *boundaries, 2**62]
        self._rows_before = list(
            accumulate(
                (bucket_sizes.get(bucket, 0) for bucket in range(len(boundaries) + 1)),
                initial=0,
            )
        )

    def row_count(self) -> int:
        """Return the number of distinct rows in the table."""
        return self._rows_before[-1]

    def pages(self, offsets: Mapping[str, int], limit: int = 100) -> DataFrame:
        """Return up to ``limit`` rows from each named offset, with the ``page`` name and a 0-based ``row_index``."""
        if limit < 0 or any(offset < 0 for offset in offsets.values()):
            raise ValueError("start and limit must not be negative")
        return union_by_name(
            self._page(offset, limit).withColumn("page", F.lit(name))
            for name, offset in offsets.items()
        )

    def _page(self, offset: int, limit: int) -> DataFrame:
        start_bucket = bisect_right(self._rows_before, offset) - 1
        end_bucket = bisect_left(
            self._rows_before, min(offset + limit, self.row_count())
        )
        start_time, end_time = (
            F.timestamp_micros(F.lit(self._edges[bucket]))
            for bucket in (start_bucket, end_bucket)
        )
        time_col = F.col(self._order[0])
        skipped_rows = self._rows_before[start_bucket]
        candidates_df = self._rows.filter(
            (time_col >= start_time) & (time_col < end_time)
        ).dropDuplicates(self._order)
        ranked_df = get_top_rows(
            candidates_df, self._order, offset + limit - skipped_rows, "_rank"
        )
        indexed_df = ranked_df.withColumn(
            "row_index", F.col("_rank") - 1 + skipped_rows
        ).drop("_rank")
        return indexed_df.filter(F.col("row_index") >= offset)


def plurality(count: Column) -> Column:
    """Classify a count as ``none``, ``one`` or ``many``."""
    return first_matching_label({"none": count == 0, "one": count == 1}, "many")


def find_populated_columns(
    df: DataFrame, group_by: Sequence[str], optional_cols: Sequence[str]
) -> DataFrame:
    """Return each group's row count (``listed``) and sorted optional columns with any value (``shown_columns``)."""
    schema = df.schema
    is_populated = {
        name: F.bool_or(has_value(name, schema[name].dataType))
        for name in sorted(optional_cols)
    }
    return df.groupBy(*group_by).agg(
        F.count("*").alias("listed"),
        all_matching_labels(is_populated).alias("shown_columns"),
    )


def search_words(df: DataFrame, key: str, terms: Sequence[str]) -> DataFrame:
    """Return one row per ``term`` and record containing it at any nesting depth, with sorted ``matched_columns``."""
    data_types = {
        field.name: field.dataType for field in df.schema if field.name != key
    }
    matches_by_term = {
        term: all_matching_labels(
            {
                name: mentions(name, data_types[name], term)
                for name in sorted(data_types)
            }
        )
        for term in terms
    }
    matches_df = unpivot_columns(
        df, [key], "term", "matched_columns", matches_by_term
    ).filter(F.size("matched_columns") > 0)
    return matches_df.select("term", key, "matched_columns")
