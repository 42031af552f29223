"""Run a corpus query on a data folder, and save its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session

COMMANDS = (
    queries.document_quality,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.license_findings,
    queries.bpe_round_trip,
    queries.token_file_contents,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data", help="folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
