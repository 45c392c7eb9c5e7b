"""Run one corpus operator on a directory of tables: `python -m quotemill.llm --help`."""

import argparse

from quotemill.llm import queries
from quotemill.session import build_session

QUERIES = (
    queries.languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_labels,
    queries.periodic_runs,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.benchmark_neighbours,
    queries.token_counts,
    queries.packed_pieces,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "quotemill.llm", description="Operators on a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        command.add_argument("--data", required=True, help="folder of <table>.parquet")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(), args.data).write.parquet(args.output)
