"""Entry points for schedulers. Each call runs one load and returns a result or raises an exception."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from quayside.errors import IncompatibleSchema, LoadError, SourceNotFound
from quayside.operators.audit import AUDIT_FIELDS, AUDIT_MESSAGE
from quayside.operators.manifests import OK
from quayside.operators.requests import DEFAULT_TABLE, build_single_request
from quayside.plans.loader import Loader
from quayside.plans.outcomes import INCOMPATIBLE, LOADED
from quayside.scratch import Scratch
from quayside.sinks.warehouse import Warehouse
from quayside.sources.store import LandingStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The audit result of a load. ``outcome`` is ``LOADED``, ``NO_NEW_FILES`` or ``ALREADY_LOADED``."""

    outcome: str
    target_table: str
    batch_id: str
    source_files: int
    source_rows: int
    written_rows: int


def ingest_prefix(
    store: LandingStore,
    warehouse: Warehouse,
    prefix: str,
    table: str = DEFAULT_TABLE,
    *,
    multiline: bool = False,
) -> LoadResult:
    """Append every JSON file under ``prefix`` that has not yet been loaded into ``table``."""
    return ingest(Loader(store, warehouse), table, prefix=prefix, multiline=multiline)


def ingest_manifest(
    store: LandingStore,
    warehouse: Warehouse,
    manifest_key: str,
    table: str = DEFAULT_TABLE,
    *,
    multiline: bool = False,
) -> LoadResult:
    """Verify and atomically append exactly the files listed in a manifest. Idempotent per batch id."""
    return ingest(
        Loader(store, warehouse), table, manifest_key=manifest_key, multiline=multiline
    )


def ingest(
    loader: Loader,
    table: str = DEFAULT_TABLE,
    *,
    manifest_key: str | None = None,
    prefix: str | None = None,
    multiline: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Run one request with exactly one source. A rejected load raises and makes no changes.

    A ``dry_run`` performs verification and counting, and reports what a real run would do now.
    """
    request_df = build_single_request(
        loader.warehouse.spark,
        table,
        manifest_key=manifest_key,
        prefix=prefix,
        multiline=multiline,
    )
    with Scratch(loader.warehouse.spark) as results:
        run = loader.run(request_df, dry_run=dry_run, results=results).first()

    error_context = f"{run.failed_key or manifest_key or prefix!r} for table {table!r}"
    if run.code in ("NOT_FOUND", "MISSING_OBJECT"):
        raise SourceNotFound(run.code, error_context)
    if run.code != OK:
        raise LoadError(
            run.code, f"{error_context}: {run.detail}" if run.detail else error_context
        )
    if run.outcome == INCOMPATIBLE:
        raise IncompatibleSchema(run.clashes)
    if run.outcome == "NO_RECORDS":
        raise LoadError(run.outcome, error_context)
    if run.outcome == LOADED and not dry_run:
        log.info(AUDIT_MESSAGE, *(run[name] for name in AUDIT_FIELDS))
    return LoadResult(**{field.name: run[field.name] for field in fields(LoadResult)})
