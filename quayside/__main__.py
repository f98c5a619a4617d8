"""``python -m quayside``: run one load from the command line."""

from __future__ import annotations

import argparse
import json
import logging
import sys
import time
from collections.abc import Sequence
from dataclasses import asdict

from quayside import (
    CatalogWarehouse,
    FileStore,
    FolderWarehouse,
    Loader,
    LoadError,
    build_session,
    ingest,
)
from quayside.operators.requests import DEFAULT_TABLE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load landed JSON files into a bronze table."
    )
    parser.add_argument(
        "root", help="the landing zone, such as s3a://bucket or /mnt/landing"
    )
    parser.add_argument(
        "mode", choices=["prefix", "manifest"], help="how the files are chosen"
    )
    parser.add_argument("source", help="the prefix, or the key of the manifest")
    parser.add_argument(
        "--table",
        default=DEFAULT_TABLE,
        help="catalog.namespace.table (default: %(default)s)",
    )
    parser.add_argument(
        "--multiline", action="store_true", help="each file is one JSON document"
    )
    parser.add_argument(
        "--strict-types",
        action="store_true",
        help="refuse fields that do not fit their column",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="verify and count, but change no table"
    )
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--warehouse", metavar="FOLDER", help="keep Parquet tables under this folder"
    )
    sink_group.add_argument(
        "--provider",
        metavar="FORMAT",
        help="keep tables of this format in the session's catalogs",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a load. Print the audit result as JSON and return 0, or print the ``LoadError`` and return 1."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.warehouse:
        warehouse = FolderWarehouse(spark, args.warehouse)
    else:
        warehouse = CatalogWarehouse(spark, args.provider)
    loader = Loader(FileStore(args.root), warehouse, strict_types=args.strict_types)
    source_kwargs = {
        "manifest_key" if args.mode == "manifest" else "prefix": args.source
    }
    try:
        result = ingest(
            loader,
            args.table,
            multiline=args.multiline,
            dry_run=args.dry_run,
            **source_kwargs,
        )
    except LoadError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(asdict(result)))
    return 0


if __name__ == "__main__":
    logging.Formatter.converter = time.gmtime
    # Match the audit log format: UTC timestamp, level, message.
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    sys.exit(main())
