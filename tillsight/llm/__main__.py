"""CLI for running a corpus job on a data directory and saving its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillsight.llm import queries
from tillsight.session import build_session
from tillsight.sources.files import save_table

JOBS = (
    queries.language_id,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.document_fingerprints,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.licence_scan,
    queries.archive_round_trip,
    queries.token_alignment,
    queries.vocabulary_mapping,
    queries.dataset_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write it to ``<output>/<job>.parquet`` and show the first rows."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="tillsight.llm", description="Run a corpus job."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder to save to")
    options = parser.parse_args(argv)
    result = jobs_by_name[options.job](build_session(), options.data_dir)
    save_table(result, options.output, options.job, "parquet").show()


if __name__ == "__main__":
    main()
