"""Mix sources by target weight into shards that each resemble a sample from a global shuffle.

Each document has a *sample hash*, and each source is split into blocks of equal hash ranges, with an
exact quota of blocks to draw. A binary tree over the shards splits the quotas using multivariate
hypergeometric draws, so each shard can compute its allocation from the seed alone. See Sanders et
al., "Efficient Parallel Random Sampling" (TOMS 2018). The texts are shuffled once and never sorted globally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from quayside.llm.frames import keep_for_join, unique_column_name, with_struct_fields
from quayside.scratch import Scratch
from quayside.session import create_local_df

# Capped because sources are weighted individually on the driver and one row per source is broadcast.
MAX_SOURCES = 100_000
MIN_SHARDS = 16
BLOCKS_PER_SHARD = 256

_SAMPLE_HASH_BITS = 60
_BITS_PER_PASS = 10
_QUOTA_SCHEMA = "source string, source_size long, target double, epochs int, cut long, n_blocks long"

type Weigher = Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class SourceQuota:
    """Sampling quota for a source: ``epochs`` full passes, plus the documents whose sample hash is below ``cut``."""

    source: str | None
    source_size: int
    target: float
    epochs: int
    cut: int
    n_blocks: int

    @property
    def n_draws(self) -> int:
        """Total number of blocks to draw, including repeats and the partial block at the cutoff."""
        hashes_per_block = (1 << _SAMPLE_HASH_BITS) // self.n_blocks + 1
        return self.epochs * self.n_blocks - (-self.cut // hashes_per_block)


@dataclass(frozen=True)
class MixPlan:
    quotas: tuple[SourceQuota, ...]
    n_shards: int
    seed: int

    def sources(self, spark: SparkSession) -> DataFrame:
        """Return the quotas as a DataFrame with one row per source."""
        return create_local_df(
            spark, [astuple(quota) for quota in self.quotas], _QUOTA_SCHEMA
        )


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null counts as 0."""
    return zeroifnull(regexp_count("text", lit(r"\S+"))).cast("long")


def cyclic_weights(*weights: float) -> Weigher:
    """Return a weight function that cycles through ``weights`` across the sources."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def plan_mix(
    docs: DataFrame,
    weight_fn: Weigher,
    share: float = 1,
    max_epochs: int = 3,
    words_per_shard: int = 1 << 21,
    seed: int = 0,
) -> MixPlan:
    """Compute the quota of each ``source`` for a mix of ``share`` times the corpus word count.

    ``weight_fn`` receives the sources in code point order, with null last as a separate source, and returns
    their weights. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to
    the others by weight. Documents are sampled whole, so a source's word count is within half a document
    of its target, counting rows with the same ``doc_id`` and ``text`` as one document. Sources with no
    words or zero weight are not sampled.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = scratch.keep(
            docs.select(
                _source().alias("source"),
                _sample_hash(seed).alias("lot"),
                word_count().alias("size"),
            )
        )
        sizes = dict(
            doc_stats.groupBy("source")
            .agg(F.sum("size"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them before mixing"
            )
        sources = sorted(sizes, key=lambda source: (source is None, source))
        caps = [max_epochs * sizes[source] for source in sources]
        targets = dict(
            zip(
                sources,
                allocate_by_weight(
                    Fraction(share) * sum(sizes.values()), weight_fn(sources), caps
                ),
            )
        )
        cutoffs = _find_hash_cutoffs(
            doc_stats,
            {
                source: float(targets[source] % sizes[source])
                for source in sources
                if sizes[source]
            },
        )

    n_shards = max(math.ceil(sum(targets.values()) / words_per_shard), MIN_SHARDS)
    words_per_block = max(sum(targets.values()) / (n_shards * BLOCKS_PER_SHARD), 1)
    quotas = [
        SourceQuota(
            source=source,
            source_size=sizes[source],
            target=float(targets[source]),
            epochs=targets[source] // max(sizes[source], 1),
            cut=cutoffs.get(source, 0),
            n_blocks=max(round(sizes[source] / words_per_block), 1),
        )
        for source in sources
    ]
    return MixPlan(tuple(quotas), n_shards, seed)


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus: one row each time a document is sampled, with its zero-based ``epoch`` and its ``shard``.

    Each shard is one partition, in shuffled order. Documents with null or empty text are sampled like any other.
    """
    spark = docs.sparkSession
    quota_col, draw_col, sort_col = (
        unique_column_name(docs, base_name) for base_name in ("quota", "draw", "order")
    )
    quotas = plan.sources(spark).select(struct("*").alias(quota_col))
    draws = spark.range(plan.n_shards).mapInArrow(
        partial(_draw_blocks, plan), "source string, block long, epoch int, shard int"
    )
    draws = keep_for_join(Scratch(spark), draws).select(struct("*").alias(draw_col))

    quota = col(quota_col)
    draw = col(draw_col)
    sample_hash = _sample_hash(plan.seed)
    block = call_function(
        "div",
        sample_hash,
        call_function("div", lit(1 << _SAMPLE_HASH_BITS), quota["n_blocks"]) + 1,
    )
    sampled = (
        docs.join(broadcast(quotas), _source().eqNullSafe(quota["source"]))
        .join(draws, _source().eqNullSafe(draw["source"]) & (block == draw["block"]))
        .filter((draw["epoch"] < quota["epochs"]) | (sample_hash < quota["cut"]))
    )
    # Compute the sort key before the exchange so that text is pruned from the shuffle when it is not selected.
    sampled = sampled.withColumn(sort_col, xxhash64(sample_hash, draw["epoch"]))
    sharded = with_struct_fields(sampled, draw.dropFields("source", "block")).drop(
        quota_col, draw_col
    )
    return (
        sharded.repartitionById(plan.n_shards, "shard")
        .sortWithinPartitions("shard", sort_col)
        .drop(sort_col)
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, subject to ``caps``, in ascending order of cap-to-weight ratio."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("give one weight of at least 0 for each source")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    allocations = [Fraction(0)] * len(caps)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        allocations[i] = min(
            total * positive_weights[i] / remaining_weight, Fraction(caps[i])
        )
        total = total - allocations[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return allocations


def shard_quotas(
    n_draws: Sequence[int], n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's draw offset and draw count for each source. Shard totals differ by at most one.

    Only the path from the root to this shard's leaf is computed. Each tree node has its own seed, so
    all shards under it compute the same split.
    """
    counts = np.array(n_draws, np.int64)
    total = sum(n_draws)
    offsets = np.zeros_like(counts)
    low = 0
    high = n_shards
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _draw_blocks(
    plan: MixPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each shard's draws to block IDs, using a permutation to sample without replacement within an epoch."""
    n_draws = [quota.n_draws for quota in plan.quotas]
    schema = pa.schema(
        {
            "source": pa.string(),
            "block": pa.int64(),
            "epoch": pa.int32(),
            "shard": pa.int32(),
        }
    )
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, counts = shard_quotas(n_draws, plan.n_shards, shard, plan.seed)
        rows = []
        for source_idx in np.flatnonzero(counts).tolist():
            quota = plan.quotas[source_idx]
            epochs, positions = np.divmod(
                offsets[source_idx] + np.arange(counts[source_idx]), quota.n_blocks
            )
            for epoch in np.unique(epochs).tolist():
                epoch_size = min(
                    quota.n_blocks, n_draws[source_idx] - epoch * quota.n_blocks
                )
                blocks = _permute(
                    positions[epochs == epoch],
                    epoch_size,
                    np.random.default_rng([plan.seed, source_idx, epoch, 1]),
                )
                rows += [
                    {
                        "source": quota.source,
                        "block": block,
                        "epoch": epoch,
                        "shard": shard,
                    }
                    for block in blocks
                ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _permute(values: np.ndarray, size: int, rng: np.random.Generator) -> list[int]:
    """Apply an affine permutation of ``0 .. size - 1``. It needs no lookup table, and blocks are already random."""
    multiplier, offset = rng.integers(size, size=2).tolist()
    while math.gcd(multiplier, size) != 1:
        multiplier += 1
    return ((values * multiplier + offset) % size).tolist()


def _find_hash_cutoffs(
    doc_stats: DataFrame, target_words: dict[str | None, float]
) -> dict[str | None, int]:
    """Find each source's hash cutoff such that the word count below it is closest to ``target_words``.

    Each pass sums word counts over a bounded number of hash ranges, then narrows the search to the
    range where the cumulative sum reaches the target, until that range contains a single hash.
    """
    pending = [
        (source, 0, n_words) for source, n_words in target_words.items() if n_words
    ]
    cutoffs: dict[str | None, int] = {}
    remaining_bits = _SAMPLE_HASH_BITS
    while pending:
        search_state = create_local_df(
            doc_stats.sparkSession,
            pending,
            "searched string, prefix long, wanted double",
        )
        in_range = col("source").eqNullSafe(col("searched")) & (
            shiftright("lot", remaining_bits) == col("prefix")
        )
        remaining_bits -= _BITS_PER_PASS
        cutoff_ranges = (
            doc_stats.join(broadcast(search_state), in_range)
            .filter("size > 0")
            .groupBy(
                "source", "wanted", shiftright("lot", remaining_bits).alias("range")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("lot").alias("first"),
                F.max("lot").alias("last"),
            )
            .withColumn(
                "up_to",
                F.sum("words").over(Window.partitionBy("source").orderBy("range")),
            )
            .withColumn("lacking", expr("wanted - (up_to - words)"))
            .filter("lacking > 0 AND lacking <= words")
            .collect()
        )
        cutoffs |= {
            row.source: row.first + (2 * row.lacking >= row.words)
            for row in cutoff_ranges
            if row.first == row.last
        }
        pending = [
            (row.source, row.range, row.lacking)
            for row in cutoff_ranges
            if row.first != row.last
        ]
    return cutoffs


def _source() -> Column:
    return col("source").cast("string")


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
