"""First phase of a load: resolve requests to batch ids and files, without parsing any records.

Runs that read the same files in the same way share a *file set*, so a manifest or a prefix that is
requested many times is verified or listed only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, expr, lit, when

from quayside.operators.batches import mark_loaded_batches, mark_loaded_files
from quayside.operators.integrity import verify_manifests
from quayside.operators.joins import join_skewed, disable_broadcast
from quayside.operators.manifests import explode_entries, parse_manifests
from quayside.operators.prefixes import (
    PREFIX_ID_START,
    fingerprint_at_cutoffs,
    materialize_and_fingerprint,
    prefix_batch_id,
)
from quayside.operators.requests import validate_requests
from quayside.scratch import Scratch
from quayside.sinks.batches import FILE_READ_COLUMNS
from quayside.sources.store import LandingStore

_MEMBER_COLUMNS = ["file_set", *FILE_READ_COLUMNS, "size_bytes", "visible_at"]
_OPTIONAL_COLUMN_DEFAULTS = {
    "manifest_key": "string(NULL)",
    "prefix": "string(NULL)",
    "multiline": "false",
    "turn": "0",
    "as_of": "timestamp(NULL)",
}


@dataclass(frozen=True)
class RequestQueue:
    """Validated requests, with summary metadata about the valid ones.

    Each run has a ``run_id`` and a ``place``, a sort key that orders runs even when they tie on ``turn``.
    A file is visible to a run if its ``visible_at`` is at or before the run's ``cutoff``.
    """

    runs: DataFrame
    tables: list[str]
    modes: list[str]
    common_prefix: str
    has_one_run_per_table: bool
    has_cutoffs: bool

    @classmethod
    def of(cls, requests: DataFrame, scratch: Scratch) -> RequestQueue:
        default_exprs = [
            f"{default} AS {name}"
            for name, default in _OPTIONAL_COLUMN_DEFAULTS.items()
            if name not in requests.columns
        ]
        runs = validate_requests(
            requests.selectExpr(
                "*", *default_exprs, "monotonically_increasing_id() AS run_id"
            )
        )
        runs, metrics = scratch.keep_and_measure(
            runs.selectExpr(
                "*",
                "struct(turn, run_id) AS place",
                f"{_to_microseconds('as_of')} AS cutoff",
            ),
            tables=expr("collect_set(if(code = 'OK', target_table, NULL))"),
            modes=collect_set("load_mode"),
            n_runs=count("load_mode"),
            n_cutoffs=count("as_of"),
            first_prefix=expr(
                "coalesce(min(if(load_mode = 'prefix', prefix, NULL)), '')"
            ),
            last_prefix=expr(
                "coalesce(max(if(load_mode = 'prefix', prefix, NULL)), '')"
            ),
        )
        common_prefix = commonprefix([metrics["first_prefix"], metrics["last_prefix"]])
        has_one_run_per_table = metrics["n_runs"] == len(metrics["tables"])
        return cls(
            runs,
            metrics["tables"],
            metrics["modes"],
            common_prefix,
            has_one_run_per_table,
            metrics["n_cutoffs"] > 0,
        )

    def runs_by(self, mode: str) -> DataFrame:
        """Return the runs of one load mode without ``code``, which is recomputed from the source."""
        return self.runs.filter(col("load_mode") == mode).drop("code")

    @property
    def files_are_contested(self) -> bool:
        """Whether a run could load a file that a later prefix run on the same table also lists."""
        return "prefix" in self.modes and not self.has_one_run_per_table


class Resolution(NamedTuple):
    """Resolved runs and the files they would read.

    ``runs``
        Each run with ``code``, ``failed_key`` and ``detail`` and, if that code is ``OK``, its ``batch_id``,
        ``already_loaded`` and ``file_set``. A manifest run also has ``n_entries``.
    ``members``
        The files of each ``file_set`` that could still be loaded.
    """

    runs: DataFrame
    members: DataFrame

    def union(self, other: Resolution) -> Resolution:
        runs = self.runs.unionByName(other.runs, allowMissingColumns=True).select(
            *self.runs.columns
        )
        return Resolution(runs, self.members.union(other.members))


@dataclass(frozen=True)
class Resolver:
    """Resolves queued requests to batch ids and files.

    ``lineage`` is the load state before the first run. ``manifests``, if given, overrides the store's manifests.

    The lineage is filtered to the range of batch ids and URIs that the runs can touch. The filter
    is pushed down to the file scan, so a small load skips most of a large table.
    """

    store: LandingStore
    lineage: DataFrame
    scratch: Scratch
    manifests: DataFrame | None = None

    def resolve(self, queue: RequestQueue) -> Resolution:
        resolution = _resolve_bad_requests(queue.runs.filter("load_mode IS NULL"))
        if "manifest" in queue.modes:
            resolution = resolution.union(self._by_manifest(queue.runs_by("manifest")))
        if "prefix" in queue.modes:
            resolution = resolution.union(self._by_prefix(queue))
        return resolution

    def _by_manifest(self, runs: DataFrame) -> Resolution:
        """Resolve manifest runs. A batch contains all files in the manifest, provided they all pass verification."""
        manifests = (
            self.store.read_manifests(runs)
            if self.manifests is None
            else self.manifests
        )
        manifests, batch_id_range = self.scratch.keep_and_measure(
            parse_manifests(manifests), first=F.min("batch_id"), last=F.max("batch_id")
        )
        verification_results = verify_manifests(manifests, self.store, self.scratch)
        verification_results = verification_results.selectExpr(
            "manifest_key", "struct(*) AS verdict"
        )
        runs_with_status = join_skewed(
            runs, disable_broadcast(verification_results), ["manifest_key"], "left"
        ).selectExpr(
            "* EXCEPT (verdict)",
            """CASE
                WHEN verdict IS NULL OR verdict.last_modified > as_of THEN 'NOT_FOUND'
                WHEN verdict.code = 'OK' AND verdict.complete_at > as_of THEN 'MISSING_OBJECT'
                ELSE verdict.code
            END AS code""",
            "if(code = verdict.code, verdict.object_key, NULL) AS failed_key",
            "if(code = verdict.code, verdict.detail, NULL) AS detail",
            "if(code = 'OK', verdict.batch_id, NULL) AS batch_id",
            "if(code = 'OK', verdict.n_entries, NULL) AS n_entries",
            "if(code = 'OK', concat_ws(' ', load_mode, target_table, multiline, manifest_key), NULL) AS file_set",
        )
        batch_lineage = self.lineage.filter(
            col("_batch_id").between(batch_id_range["first"], batch_id_range["last"])
        )
        resolved = self.scratch.keep(
            mark_loaded_batches(disable_broadcast(runs_with_status), batch_lineage)
        )

        pending = resolved.filter("code = 'OK' AND NOT already_loaded")
        file_sets = pending.select(
            "file_set", "target_table", "multiline", "manifest_key"
        ).distinct()
        entries = explode_entries(
            disable_broadcast(file_sets).join(manifests, "manifest_key")
        )
        members = entries.withColumn("visible_at", lit(-(2**63)))
        return Resolution(resolved, self.scratch.keep(members.select(*_MEMBER_COLUMNS)))

    def _by_prefix(self, queue: RequestQueue) -> Resolution:
        """Resolve prefix runs. A batch contains the files not yet loaded, but its id is derived from the full listing."""
        runs = queue.runs_by("prefix").withColumn("file_set", _prefix_file_set(queue))
        file_sets = runs.select(
            "file_set", "target_table", "multiline", "prefix", "cutoff"
        )
        if not queue.has_one_run_per_table:
            file_sets = file_sets.groupBy(*file_sets.columns[:-1]).agg(
                F.max("cutoff").alias("cutoff")
            )
        listed = (
            file_sets.join(
                self.store.list_files(runs.select("prefix").distinct(), self.scratch),
                "prefix",
            )
            .withColumn("visible_at", expr(_to_microseconds("last_modified")))
            .filter("visible_at <= cutoff")
            .select(*_MEMBER_COLUMNS, self.store.uri().alias("_source_file"))
        )
        common_uri = self.store.uri(lit(queue.common_prefix.lstrip("/")))
        file_lineage = self.lineage.filter(col("_source_file").startswith(common_uri))
        listed = mark_loaded_files(listed, file_lineage).drop("_source_file")
        if queue.has_cutoffs and not queue.has_one_run_per_table:
            listed = self.scratch.keep(listed)
            join_keys = ["file_set", "cutoff"]
            fingerprints = fingerprint_at_cutoffs(
                listed, runs.select(*join_keys), "file_set"
            )
        else:
            (listed, fingerprints), join_keys = materialize_and_fingerprint(
                listed, "file_set", self.scratch
            ), ["file_set"]

        runs_with_batch_id = runs.join(fingerprints, join_keys, "left").withColumns(
            {
                "code": expr("if(fingerprint IS NULL, 'NOT_FOUND', 'OK')"),
                "batch_id": prefix_batch_id("prefix", "fingerprint"),
            }
        )
        batch_lineage = self.lineage.filter(
            col("_batch_id").startswith(PREFIX_ID_START + queue.common_prefix)
        )
        resolved = mark_loaded_batches(
            runs_with_batch_id.drop("n_files", "fingerprint"), batch_lineage
        )
        return Resolution(
            resolved, listed.filter("NOT is_loaded").select(*_MEMBER_COLUMNS)
        )


def _prefix_file_set(queue: RequestQueue) -> Column:
    """Build the file set key for prefix runs.

    Runs on the same source share a file set, but a run with a lower cutoff than a preceding run gets its own.
    """
    source_key = ["load_mode", "target_table", "multiline", "prefix"]
    if not queue.has_cutoffs:
        return concat_ws(" ", *source_key)
    has_earlier_cutoff = col("cutoff") < F.max("cutoff").over(
        Window.partitionBy(*source_key).orderBy("place")
    )
    return when(has_earlier_cutoff, col("run_id").cast("string")).otherwise(
        concat_ws(" ", *source_key)
    )


def _to_microseconds(column: str) -> str:
    """Return SQL that converts a timestamp to epoch microseconds. Null maps to the maximum bigint."""
    return f"coalesce(unix_micros(timestamp({column})), {2**63 - 1})"


def _resolve_bad_requests(bad_requests: DataFrame) -> Resolution:
    runs = bad_requests.selectExpr(
        "*",
        *(
            f"string(NULL) AS {name}"
            for name in ("failed_key", "detail", "batch_id", "file_set")
        ),
        "bigint(NULL) AS n_entries",
        "false AS already_loaded",
    )
    empty_members = runs.filter("false").selectExpr(
        "*", "'' AS object_key", "0L AS size_bytes", "0L AS visible_at"
    )
    return Resolution(runs, empty_members.select(*_MEMBER_COLUMNS))
