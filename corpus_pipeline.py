"""Pipeline from raw documents to packed training sequences. Each stage writes Parquet that the next stage reads.

Every stage accepts full texts of any length and returns no rows for empty input. All stages except the last
pass through their input columns, regardless of name, and depend only on ``doc_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import limit_arrow_batch_size
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.packing import assemble_sequences
from rollbook.llm.quality import drop_low_quality, fit_quality_model
from rollbook.llm.queries import load_documents, read_corpus_table, pack_documents
from rollbook.llm.secret_scan import redact_secrets
from rollbook.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weak-label quality classifier on the documents and drop those it rejects.

    Texts that are null or have no words are rejected. Identical texts get the same result, regardless of id.
    """
    return drop_low_quality(docs, fit_quality_model(limit_arrow_batch_size(docs)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster linked by 80% overlap in five-word shingles.

    Texts with no words and rows with a null id are always kept, as are exact duplicates of a kept row.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(
        limit_arrow_batch_size(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``, if present, by the change in length. Preserves all rows and nulls."""
    if "n_chars" not in docs.columns:
        return redact_secrets(limit_arrow_batch_size(docs))
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted_df = redact_secrets(
        limit_arrow_batch_size(docs).withColumn("n_chars", n_chars - text_length)
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its token ``ids``, a position in a training sequence.

    Every row is packed, even if its id is duplicated or null. A null or empty text yields only the end token.
    """
    return pack_documents(limit_arrow_batch_size(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and assemble the packed chunks into one row per sequence.

    Each row has a ``sequence_id``, the token ``ids`` as little-endian 32-bit values, and its chunks' ``doc_ids`` and
    ``lengths``. The sequences and each stage's output are materialized under ``spark.checkpoint.dir``.
    """
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(assemble_sequences(docs))
