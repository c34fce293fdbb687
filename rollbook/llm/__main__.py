"""Command-line entry point for the training corpus jobs: ``python -m rollbook.llm JOB DATA_DIR``."""

from rollbook.cli import main
from rollbook.llm import queries

JOBS = (
    queries.document_quality,
    queries.archived_pages,
    queries.document_secrets,
    queries.document_shards,
    queries.near_duplicate_documents,
    queries.contaminated_documents,
    queries.packed_documents,
    queries.document_loops,
    queries.document_toxicity,
    queries.fill_in_middle_examples,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
