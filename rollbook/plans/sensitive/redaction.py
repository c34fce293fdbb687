"""Create redacted copies of documents and de-identified copies of the row store."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.deidentify import deidentified, replacements
from rollbook.functions.detectors import redacted
from rollbook.functions.json_text import json_members, object_fields
from rollbook.operators.reshape import with_pushdown_barrier
from rollbook.plans.catalog import job
from rollbook.plans.store.state import get_live_rows
from rollbook.sources import folders
from rollbook.sources.inputs import ROW_KEY, load, spread
from rollbook.sources.tables import publish
from rollbook.workspace import checkpoint_df, run_concurrently, resolve_output_folder

# Columns that contain only PII, mapped to their info type.
PII_COLUMNS = {
    "holder": "PERSON_NAME",
    "address": "STREET_ADDRESS",
    "tel": "PHONE_NUMBER",
    "tel_home": "PHONE_NUMBER",
    "tel_work": "PHONE_NUMBER",
}


@job
def sensitive_text_redact(
    spark: SparkSession,
    data_dir: str,
    *,
    info_types: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write the documents with each sensitive value replaced by its info type name, omitting the original text.

    If ``info_types`` is empty, all types are redacted. Overlapping findings are merged into one span.
    """
    documents = spread(load(spark, data_dir, "documents"))
    redacted_docs = with_pushdown_barrier(
        documents, copy=redacted("text", info_types)
    ).select(
        "doc_id",
        F.col("copy.text").alias("redacted_text"),
        "copy.stretches",
        "copy.removed_chars",
    )
    return publish(redacted_docs, resolve_output_folder(spark, output)).read()


@job
def store_deidentify(
    spark: SparkSession,
    data_dir: str,
    *,
    destination: str | None = None,
    annotation_store: str | None = None,
    personal_columns: Mapping[str, str] = PII_COLUMNS,
) -> DataFrame:
    """Write a de-identified copy of the store's live rows and return one row per cell of the copy.

    Redacts names, street addresses, phone numbers and email addresses. ``destination`` must exist; if omitted,
    a new shared folder is used. De-identified rows are written to ``rows``, and the keys of unparseable rows to
    ``withheld``. Original values are written only to ``annotation_store``, if given.
    """
    if destination and not folders.exists(spark, destination):
        raise FileNotFoundError(f"the destination store {destination} doesn't exist")
    destination = resolve_output_folder(spark, destination)
    if annotation_store and f"{annotation_store}/".startswith(f"{destination}/"):
        raise ValueError(
            "the annotation store holds the original values, so it can't lie within the destination"
        )

    source = with_pushdown_barrier(
        get_live_rows(load(spark, data_dir, "row_changes")),
        members=json_members("payload"),
    )
    rows = with_pushdown_barrier(
        source, copy=deidentified(F.col("members"), personal_columns)
    )
    annotation_cols = (
        [replacements(F.col("members"), personal_columns).alias("replacements")]
        if annotation_store
        else []
    )
    rows = checkpoint_df(
        rows.select(*ROW_KEY, "change_seq", "copy.*", *annotation_cols)
    )
    has_payload = F.col("payload").isNotNull()
    tables = {
        f"{destination}/rows": rows.filter(has_payload).drop("replacements"),
        f"{destination}/withheld": rows.filter(~has_payload).select(
            *ROW_KEY, "change_seq"
        ),
    }
    if annotation_store:
        tables[annotation_store] = rows.select(*ROW_KEY, F.inline("replacements"))
    rows_table, *_ = run_concurrently(
        spark, *[partial(publish, df, path) for path, df in tables.items()]
    )

    cells = rows_table.read().select(
        "*", F.explode(object_fields("payload")).alias("column_name", "cell")
    )
    is_redacted = F.array_contains("redacted_columns", F.col("column_name"))
    return cells.select(*ROW_KEY, "column_name", "cell", is_redacted.alias("redacted"))
