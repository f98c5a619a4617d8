"""Replay a stored table as a stream to backfill a streaming job incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64

from quayside.scratch import Scratch
from quayside.streaming.job import StreamingJob

INCREMENTS = 3


class Replay:
    """Expose ``rows`` as ``stream``, emitting each row once in the zero-based increment given by ``increment_col``."""

    def __init__(
        self, rows: DataFrame, increment_col: Column, n_increments: int
    ) -> None:
        self.n_increments = n_increments
        self._scratch = Scratch(rows.sparkSession)
        self._waiting, self._inbox = self._scratch / "waiting", self._scratch / "inbox"
        rows.withColumn("increment", increment_col).write.partitionBy(
            "increment"
        ).parquet(self._waiting.uri)
        self._inbox.make_folder()
        reader = rows.sparkSession.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.uri)

    @classmethod
    def shuffled(
        cls, rows: DataFrame, key_cols: Sequence[str], n_increments: int = INCREMENTS
    ) -> Replay:
        """Assign rows to increments by key hash, ignoring event time, so that most rows arrive late."""
        return cls(rows, pmod(xxhash64(*key_cols), lit(n_increments)), n_increments)

    @classmethod
    def in_time_order(
        cls, rows: DataFrame, time_col: str, n_increments: int = INCREMENTS
    ) -> Replay:
        """Split rows into roughly equal increments with ascending, non-overlapping event-time ranges."""
        micros = unix_micros(time_col)
        quantiles = [index / n_increments for index in range(1, n_increments + 1)]
        upper_bounds = rows.agg(percentile_approx(micros, quantiles)).first()[0] or []
        return cls(
            rows,
            sum(((micros > bound).cast("int") for bound in upper_bounds), lit(0)),
            n_increments,
        )

    def deliver(self, index: int) -> None:
        if (partition_dir := self._waiting / f"increment={index}").exists():
            partition_dir.move_to(self._inbox / str(index))

    def close(self) -> None:
        self._scratch.remove()


def backfill(job: StreamingJob, *replays: Replay) -> None:
    """Run the job over the replays, stopping after each increment and resuming from its checkpoint."""
    try:
        for index in range(max(replay.n_increments for replay in replays)):
            for replay in replays:
                replay.deliver(index)
            job.catch_up()
    finally:
        for replay in replays:
            replay.close()
