"""Queries that apply the operators to full input tables and include digests for auditing the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import limit_arrow_batch_size
from rollbook.llm.decontamination import find_contamination
from rollbook.llm.fill_in_middle import FillInMiddleConfig
from rollbook.llm.frames import framed_sha256
from rollbook.llm.near_duplicates import MinHash, find_near_duplicate_groups
from rollbook.llm.packing import pack_pieces, tokenize_into_pieces
from rollbook.llm.periodic_runs import find_periodic_runs
from rollbook.llm.quality import fit_quality_model, score_quality
from rollbook.llm.secret_scan import PATTERN_KINDS, find_secrets
from rollbook.llm.sharding import shuffle_into_shards
from rollbook.llm.tokens import get_tokenizer_path
from rollbook.llm.toxicity import fit_toxicity_model, score_toxicity
from rollbook.llm.warc import (
    parse_page_id,
    quarantine_gaps,
    read_archives,
    write_archives,
)
from rollbook.llm.warc_records import RecordLimits
from rollbook.operators.joins import join_skewed_lookup, measured
from rollbook.sources.folders import literal
from rollbook.sources.inputs import spread
from rollbook.workspace import resolve_output_folder, materialize

NUM_SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
# Size of the length field stored with each text in a shard.
RECORD_OVERHEAD_BYTES = 8
# Fixed capture time, because pages have no timestamp and jobs never read the system clock.
CAPTURED_AT = "2024-03-01T00:00:00Z"

# Equivalent DuckDB SQL for archived_pages (excluding the digest) and near_duplicate_documents.
ARCHIVED_PAGES_SQL = """
    WITH captures AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
        FROM pages
    )
    SELECT page_id, payload_bytes, if(page_id = response_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM captures
"""
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return limit_arrow_batch_size(
        spark.read.parquet(literal(f"{data_dir.rstrip('/')}/{table_name}.parquet"))
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for expensive per-row processing."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised quality classifier and flag whether it is kept."""
    documents = load_documents(spark, data_dir)
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality_score", "kept"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to ``output/archives`` and read the records back. Unreadable ranges go to ``output/quarantine``."""
    output_dir = resolve_output_folder(spark, output)
    archive_files = write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        f"{output_dir}/archives",
        CAPTURED_AT,
    )
    max_record_bytes = archive_files.agg(F.max("largest_record")).first()[0] or 0
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = F.regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("bigint")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    records = read_archives(
        spark,
        f"{output_dir}/archives",
        RecordLimits(max_record_bytes, max_record_bytes),
    ).select(
        parse_page_id(fields["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("payload_sha1"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
        "path",
        "start",
        "end",
        "problem",
    )
    return quarantine_gaps(records, f"{output_dir}/quarantine").drop(
        "path", "start", "end"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings.

    Pattern spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(load_documents(spark, data_dir), whole_assignments=True).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(
            _format_spans(filter_by_kind(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
        F.size(filter_by_kind("private_key", "signed_token"))
        .cast("long")
        .alias("n_confirmed"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts and return each document's position, size and checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        NUM_SHARDS,
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80 percent."""
    return find_near_duplicate_groups(
        load_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain an exact or edited copy of a benchmark item, with one row per matched item."""
    return find_contamination(
        load_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, minimizing the sequence count on a best-effort basis."""
    return build_packing_plan(load_documents(spark, data_dir))


def document_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text."""
    return summarize_periodic_runs(load_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity and locate their offending sentences. A third of the labels is held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = load_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
        _format_spans("offending", "start", "end").alias("offending_spans"),
    )


def fill_in_middle_examples(
    spark: SparkSession, data_dir: str, *, seed: int = 7
) -> DataFrame:
    """Convert each document to a fill-in-the-middle example, with digests of the example and the restored text."""
    config = FillInMiddleConfig(seed)
    return config.examples(config.compress(load_documents(spark, data_dir))).select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        framed_sha256("output").alias("output_sha256"),
        framed_sha256(config.restored("output", "form")).alias("restored_sha256"),
    )


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Summarize each document's runs. Ties for the longest run are broken by smallest start, then smallest period."""
    runs, longest = F.col("runs"), F.col("longest")
    run_lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    first_longest = F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )
    return (
        find_periodic_runs(documents)
        .withColumn("longest", first_longest)
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            *[longest[name].alias(name) for name in ("start", "length", "period")],
            F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
                "exponent_milli"
            ),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each piece's placement and token ``ids``. Only lengths are packed; the materialized ids are joined back."""
    pieces = tokenize_into_pieces(
        documents,
        get_tokenizer_path(),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
    )
    pieces = materialize(
        pieces.withColumns(
            {"ids_crc32": F.crc32("ids"), "piece_id": F.monotonically_increasing_id()}
        )
    )
    placements = pack_pieces(
        pieces.select("piece_id", "length"), capacity=SEQUENCE_TOKENS
    ).drop("length")
    return join_skewed_lookup(pieces, measured(placements), ["piece_id"], "inner").drop(
        "piece_id"
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each piece's placement. A checksum replaces the token ids, so no tokens are stored or shuffled."""
    path = tokenizer_path or get_tokenizer_path()
    pieces = tokenize_into_pieces(
        documents, path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
