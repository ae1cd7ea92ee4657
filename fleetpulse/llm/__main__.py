"""CLI for running a corpus query on a data directory: ``python -m fleetpulse.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from fleetpulse.cli.options import key_value_option, path_option
from fleetpulse.llm import queries
from fleetpulse.session import build_session

QUERIES = (
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.token_file_index,
    queries.similar_documents,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.license_notices,
    queries.url_verdicts,
)

_OPTIONS = (
    path_option("--data", "the folder with the tables"),
    path_option("--result", "a new Parquet folder for the result"),
    key_value_option("--conf", "a Spark setting"),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line in a dedicated Spark session."""
    parser = ArgumentParser(
        prog="fleetpulse.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        for add_option in _OPTIONS:
            add_option(subparser)
    args = parser.parse_args(argv)
    with build_session(
        f"fleetpulse {args.query.__name__}", dict(args.conf or ())
    ) as spark:
        args.query(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
