"""Scans for contact data, card numbers and tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.detectors import DETECTORS, findings
from rollbook.functions.expressions import any_of, record
from rollbook.functions.json_trees import extract_strings_by_key
from rollbook.functions.predicates import in_time_range, matches_include_list
from rollbook.functions.times import Instant
from rollbook.operators.classify import compute_precision_recall
from rollbook.plans.catalog import job
from rollbook.plans.resources.inventory import load_current_resources
from rollbook.plans.store.state import get_live_rows
from rollbook.sources.inputs import ROW_KEY, load, spread
from rollbook.sources.tables import publish, write_result
from rollbook.workspace import checkpoint_df, resolve_output_folder


@job
def sensitive_text_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    info_types: Sequence[str] = (),
    excluded_types: Sequence[str] = (),
    min_likelihood: str = "POSSIBLE",
    include_quote: bool = True,
    max_findings: int | None = None,
) -> DataFrame:
    """Find email addresses, phone numbers, IP addresses, card numbers and tokens in documents.

    If ``info_types`` is empty, all types are scanned. With ``include_quote=False``, the result contains no
    sensitive values. ``max_findings`` limits each document to its first findings; by default there is no limit.
    """
    text_findings = findings("text", info_types, min_likelihood, excluded_types)
    if max_findings is not None:
        text_findings = F.slice(text_findings, 1, max_findings)
    quote = F.when(F.lit(include_quote), F.col("quote")).alias("quote")
    findings_df = spread(load(spark, data_dir, "documents")).select(
        "doc_id", F.inline(text_findings)
    )
    return findings_df.select("doc_id", "info_type", "start_pos", "likelihood", quote)


@job
def sensitive_table_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant | None = "2024-03-01T12:00:00Z",
    end: Instant | None = "2024-03-30T12:00:00Z",
    columns: Sequence[str] = ("text_payload", "http_request.request_url"),
    info_types: Sequence[str] = ("EMAIL_ADDRESS", "PHONE_NUMBER"),
    min_likelihood: str = "VERY_LIKELY",
    max_per_entry: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Scan text columns of the log entries in a time range, reporting each entry's first ``max_per_entry`` findings.

    Writes the ``findings`` with their entry identifiers, and the counts in ``findings_per_type``.
    """

    def scan_column(path: str) -> Column:
        name = F.lit(path.rpartition(".")[2])
        return F.transform(
            findings(path, info_types, min_likelihood),
            lambda x: x.withField("column_name", name),
        )

    output = resolve_output_folder(spark, output)
    first_findings = F.slice(F.concat(*map(scan_column, columns)), 1, max_per_entry)
    finding_cols = [
        f"finding.{name}" for name in ("column_name", "info_type", "start_pos", "quote")
    ]
    # Deduplicate redelivered entries after the scan, since there are far fewer findings than entries.
    findings_df = (
        load(spark, data_dir, "log_entries")
        .filter(in_time_range("logged_at", start, end))
        .select(
            "entry_id",
            "project_id",
            F.posexplode(first_findings).alias("position", "finding"),
        )
        .select(
            "entry_id",
            (F.col("position") + 1).alias("finding_no"),
            "project_id",
            *finding_cols,
        )
        .distinct()
    )
    published = publish(findings_df, f"{output}/findings").read()
    publish(
        published.groupBy("info_type").agg(F.count("*").alias("findings")),
        f"{output}/findings_per_type",
    )
    return published


@job
def sensitive_store_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (),
    start: Instant | None = None,
    end: Instant | None = None,
    info_types: Sequence[str] = ("EMAIL_ADDRESS", "PHONE_NUMBER"),
    min_likelihood: str = "POSSIBLE",
    include_quote: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Scan all string values of the live rows last written in a time range, and count the findings per field.

    A payload that is not a JSON object is scanned as a single field with an empty name. Writes the
    ``findings``, each with its row key and field name.
    """
    text_findings = findings("text", info_types, min_likelihood)
    rows = get_live_rows(
        load(spark, data_dir, "row_changes").filter(
            matches_include_list("table_name", tables)
        )
    )
    # Prefilter: only parse payloads that contain a detector's marker substring or a Unicode escape that could encode one.
    markers = {"\\u", *[DETECTORS[name].clue for name in info_types or DETECTORS]}
    candidates = rows.filter(
        in_time_range("source_ts", start, end)
        & any_of(map(F.col("payload").contains, sorted(markers)))
    )
    string_fields = F.coalesce(
        extract_strings_by_key("payload"),
        F.array(record(key=F.lit(""), text=F.col("payload"))),
    )
    cells = candidates.select(
        *ROW_KEY, F.inline(string_fields).alias("column_name", "text")
    )
    findings_df = checkpoint_df(
        cells.select(*ROW_KEY, "column_name", F.inline(text_findings))
    )
    quote = F.when(F.lit(include_quote), F.col("quote"))
    publish(
        findings_df.withColumn("quote", quote),
        f"{resolve_output_folder(spark, output)}/findings",
    )
    return findings_df.groupBy(
        "db_name", "table_name", "column_name", "info_type", "likelihood"
    ).agg(
        F.count("*").alias("findings"),
        F.count_distinct("row_key").alias("rows_affected"),
        F.count_distinct("quote").alias("distinct_quotes"),
    )


@job
def annotation_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    golden_store: str = "golden",
    eval_store: str = "eval",
    disposition: str = "WRITE_EMPTY",
    output: str | None = None,
) -> DataFrame:
    """Evaluate one store's findings against a ground-truth store, and write precision and recall per info type."""
    annotations = load_current_resources(
        spark, data_dir, ["annotations"], "annotation"
    ).select("annotation.*")
    store = F.col("store")
    finding_key = ["record_name", "info_type", "start_pos", "end_pos"]
    labelled_findings = (
        annotations.filter(store.isin(golden_store, eval_store))
        .select("store", "record_name", F.inline("findings"))
        .dropna()
        .groupBy(*finding_key)
        .agg(
            F.bool_or(store == golden_store).alias("in_truth"),
            F.bool_or(store == eval_store).alias("predicted"),
        )
    )
    scores = compute_precision_recall(
        labelled_findings, "info_type", F.col("in_truth"), F.col("predicted")
    )
    return write_result(
        scores, resolve_output_folder(spark, output), disposition
    ).read()
