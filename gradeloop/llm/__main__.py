"""Command-line entry point for the training-data jobs."""

from gradeloop.cli import main
from gradeloop.llm import jobs

COMMANDS = (
    jobs.page_texts,
    jobs.rule_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.simhash_groups,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.word_piece_counts,
    jobs.byte_pair_digests,
)

if __name__ == "__main__":
    main(commands={job.__name__: job for job in COMMANDS})
