"""CLI for the corpus operators: ``python -m bindery.llm <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from bindery.jobs import writes_tables
from bindery.llm import queries
from bindery.session import build_session

JOBS = (
    queries.language_predictions,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.suffix_tree_scores,
    queries.secret_spans,
    queries.license_labels,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_shard_index,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bindery.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the corpus tables"
        )
        job_parser.add_argument(
            "--output", help="a new folder for the result (default: a preview)"
        )
        if writes_tables(job):
            job_parser.add_argument(
                "--target", required=True, help="a new folder for the shards"
            )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(build_session(f"bindery {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
