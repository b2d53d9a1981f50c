"""Command-line entry point for the corpus reports."""

from tallylight.cli import main
from tallylight.llm import queries

REPORTS = (
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.secret_scan,
    queries.languages,
    queries.toxicity_scores,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.whitened_embeddings,
    queries.licences,
    queries.collocations,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS}, program="tallylight.llm")
