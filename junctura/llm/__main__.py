"""Run a corpus job from the command line: ``python -m junctura.llm <job> <input folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from junctura.cli import run_job
from junctura.llm import jobs

JOBS = (
    jobs.amend_seal,
    jobs.audit_corpus,
    jobs.benchmark_contamination,
    jobs.exact_dedup,
    jobs.fill_in_middle,
    jobs.jaccard_join,
    jobs.license_scan,
    jobs.merkle_manifest,
    jobs.minhash_dedup,
    jobs.personal_data_spans,
    jobs.piece_encoding,
    jobs.seal_corpus,
    jobs.secret_spans,
    jobs.substring_dedup,
    jobs.token_counts,
    jobs.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m junctura.llm", description="Jobs on a text corpus, on Spark."
    )
    run_job(parser, {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
