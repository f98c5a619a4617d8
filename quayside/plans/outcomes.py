"""Compute the outcome of each run as if the runs were executed sequentially.

Input runs have a ``clashes`` column: the fields that fail strict type checking for their batch, or null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    when,
    zeroifnull,
)

from quayside.operators.joins import join_skewed, disable_broadcast
from quayside.operators.records import record_count_aggregates
from quayside.plans.resolution import RequestQueue, Resolution
from quayside.scratch import Scratch
from quayside.sinks.batches import FILE_READ_COLUMNS

LOADED = "LOADED"
INCOMPATIBLE = "INCOMPATIBLE_SCHEMA"
IS_LOADED = f"outcome = '{LOADED}'"
# Matches runs that attempt an append, so their batch schema is needed.
IS_APPEND_ATTEMPTED = f"outcome IN ('{LOADED}', '{INCOMPATIBLE}')"

_BATCH_KEY = ["target_table", "batch_id"]
_FILE_KEY = ["target_table", "object_key"]
_OUTCOME = f"""
    CASE
        WHEN load_mode IS NULL THEN 'BAD_REQUEST'
        WHEN code = 'NOT_FOUND' THEN 'NOT_FOUND'
        WHEN code != 'OK' THEN 'REJECTED'
        WHEN source_files = 0 THEN 'NO_NEW_FILES'
        WHEN already_loaded OR loading_place < place THEN 'ALREADY_LOADED'
        WHEN has_sound THEN if(clashes IS NULL, '{LOADED}', '{INCOMPATIBLE}')
        ELSE 'NO_RECORDS'
    END"""


def compute_independent_outcomes(runs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute outcomes when there is one run per table. ``runs`` must include ``has_sound`` and ``n_records``."""
    runs_with_counts = runs.join(
        members.groupBy("file_set").agg(count("*").alias("n_files")), "file_set", "left"
    )
    return _compute_outcomes(runs_with_counts.withColumn("loading_place", col("place")))


def resolve_outcomes(
    resolution: Resolution, staged: DataFrame, queue: RequestQueue, scratch: Scratch
) -> Resolution:
    """Return the runs with outcomes and counts, plus the ``place`` and files of each run that attempts an append.

    ``staged`` contains the records of the member files. A run affects later runs in two ways. First,
    a batch id can only be loaded once, which is resolved with a single aggregation. Second, loaded
    files are skipped by later prefix runs on the same table, which may then load nothing and leave
    their remaining files to subsequent runs. This is resolved by iterating over the tables whose file
    assignments are still changing. A run depends only on earlier runs, so the iteration always
    converges to the sequential result.
    """
    runs, members = resolution
    member_counts = join_skewed(
        members,
        disable_broadcast(
            staged.groupBy(*FILE_READ_COLUMNS).agg(*record_count_aggregates())
        ),
        FILE_READ_COLUMNS,
    )
    if queue.files_are_contested:
        runs = scratch.keep(runs)
        return _assign_files_to_runs(
            runs,
            scratch.keep(_with_first_visible_run(member_counts, runs, "first_place")),
            scratch,
        )
    totals = disable_broadcast(
        member_counts.groupBy("file_set").agg(
            count("*").alias("n_files"), *record_count_aggregates()
        )
    )
    outcomes = _compute_outcomes(
        _with_loading_run(scratch.keep(join_skewed(runs, totals, ["file_set"], "left")))
    )
    attempted_files = disable_broadcast(members).join(
        outcomes.filter(IS_APPEND_ATTEMPTED).select("file_set", "place"), "file_set"
    )
    return Resolution(outcomes, attempted_files.select("place", *FILE_READ_COLUMNS))


def _assign_files_to_runs(
    runs: DataFrame, members: DataFrame, scratch: Scratch
) -> Resolution:
    unassigned = members.withColumn(
        "taken_at", lit(None).cast(runs.schema["place"].dataType)
    )
    outcomes = scratch.keep(
        _compute_outcomes(_with_loading_run(_with_running_totals(runs, unassigned)))
    )
    converged = []
    while True:
        assignments = scratch.keep(_with_claiming_run(members, outcomes))
        previous_outcomes = outcomes.select(
            *runs.columns, expr(f"{IS_LOADED} AS was_loaded")
        )
        outcomes, changed = scratch.keep_and_measure(
            _compute_outcomes(
                _with_loading_run(_with_running_totals(previous_outcomes, assignments))
            ),
            tables=expr(
                f"collect_set(if(n_records > 0 AND was_loaded != ({IS_LOADED}), target_table, NULL))"
            ),
        )
        is_pending = col("target_table").isin(list(changed["tables"]))
        converged.append(
            (
                outcomes.filter(~is_pending).drop("was_loaded"),
                assignments.filter(~is_pending),
            )
        )
        if not changed["tables"]:
            outcomes, assignments = (
                reduce(DataFrame.union, parts) for parts in zip(*converged)
            )
            return Resolution(outcomes, _get_attempted_files(assignments, outcomes))
        outcomes = outcomes.filter(is_pending)
        members = members.filter(is_pending)


def _with_first_visible_run(
    members: DataFrame, runs: DataFrame, output_column: str
) -> DataFrame:
    """Add the ``place`` of the first run in the same file set to which each member file is visible.

    This is an as-of join, implemented with a union and a window to avoid building every file-run pair.
    """
    run_cutoffs = runs.selectExpr(
        "file_set", "cutoff AS visible_at", f"place AS {output_column}"
    ).filter("file_set IS NOT NULL")
    at_or_after_window = Window.partitionBy("file_set").orderBy(desc("visible_at"))
    timeline = members.unionByName(run_cutoffs, allowMissingColumns=True)
    return timeline.withColumn(
        output_column, F.min(output_column).over(at_or_after_window)
    ).filter("object_key IS NOT NULL")


def _with_claiming_run(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the ``place`` of the load after which prefix runs skip each file. Manifest batches never skip files."""
    appended = _with_first_visible_run(
        members.filter("n_records > 0"), outcomes.filter(IS_LOADED), "place"
    )
    first_loads = appended.groupBy(*_FILE_KEY).agg(F.min("place").alias("taken_at"))
    taken_at = when(~col("file_set").startswith("manifest"), col("taken_at"))
    return join_skewed(members, first_loads, _FILE_KEY, "left").withColumn(
        "taken_at", taken_at
    )


def _with_running_totals(runs: DataFrame, members: DataFrame) -> DataFrame:
    """Add each run's totals as running sums. A file counts for the runs from its ``first_place`` to its ``taken_at``."""
    eligible_files = members.filter("coalesce(taken_at >= first_place, true)")
    deltas = (
        eligible_files.selectExpr(
            "*", "stack(2, first_place, 1, taken_at, -1) AS (place, sign)"
        )
        .filter("place IS NOT NULL")
        .groupBy("file_set", "place", "sign")
        .agg(
            expr("sum(sign) AS n_files"),
            expr("sum(sign * int(has_sound)) AS n_sound"),
            expr("sum(sign * n_records) AS n_records"),
        )
    )
    # A run without a file set gets its own window partition.
    running_window = Window.partitionBy(
        coalesce("file_set", col("run_id").cast("string"))
    ).orderBy("place", desc("sign"))
    totals = {
        name: zeroifnull(F.sum(name).over(running_window))
        for name in ("n_files", "n_sound", "n_records")
    }
    timeline = (
        runs.withColumn("sign", lit(0))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumns(totals)
    )
    return timeline.filter("sign = 0").selectExpr(
        "* EXCEPT (sign, n_sound)", "n_sound > 0 AS has_sound"
    )


def _get_attempted_files(members: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the files of each run that attempts an append.

    A file belongs to the first successful load it is visible to. Runs with an incompatible schema
    do not consume files, so a file can appear in several of them.
    """
    members = members.filter("n_records > 0")
    loaded = _with_first_visible_run(members, outcomes.filter(IS_LOADED), "place")
    incompatible = members.join(
        outcomes.filter(col("outcome") == INCOMPATIBLE).select("file_set", "place"),
        "file_set",
    )
    attempted = loaded.unionByName(incompatible).filter(
        "place BETWEEN first_place AND coalesce(taken_at, place)"
    )
    return attempted.select("place", *FILE_READ_COLUMNS)


def _with_loading_run(runs: DataFrame) -> DataFrame:
    """Add the ``place`` of the first run that loads each run's batch id."""
    loadable = runs.filter("has_sound AND clashes IS NULL")
    first_loads = loadable.groupBy(*_BATCH_KEY).agg(
        F.min("place").alias("loading_place")
    )
    return join_skewed(runs, disable_broadcast(first_loads), _BATCH_KEY, "left")


def _compute_outcomes(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "* EXCEPT (loading_place)",
        "coalesce(n_entries, n_files, 0) AS source_files",
        f"{_OUTCOME} AS outcome",
        f"if({IS_LOADED}, n_records, 0) AS source_rows",
    )
