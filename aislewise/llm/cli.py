"""Command-line interface for corpus jobs. Run ``python -m aislewise.llm --help`` to list them."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from aislewise.llm import queries
from aislewise.session import build_session

_JOBS = (
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.likelihood_scores,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.texts_without_repeats,
    queries.source_mix,
    queries.packed_pieces,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="aislewise.llm", description="Corpus jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--save", required=True, help="new Parquet folder for the result"
        )
        command.set_defaults(job=job)

    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.save)
