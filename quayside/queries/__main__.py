"""``python -m quayside.queries``: list the built-in queries, or run one on a snapshot."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quayside import build_session
from quayside.queries import all_queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quayside.queries", description="Run a query on a snapshot."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "snapshot", help="the folder that holds the snapshot's Parquet tables"
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result here instead of showing rows",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result = args.query(build_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
