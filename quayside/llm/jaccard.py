"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

Shingles are ordered globally by ascending frequency. If two sets share ``a`` shingles, their first
``m`` common shingles fall within the first ``size - a + m`` of each set. A document's *prefix* therefore
finds all of its matches, and a prefix extended by ``m - 1`` must overlap in ``m`` tokens, which leaves
fewer candidates to verify. ``m`` is chosen per document by estimated cost. See Wang, Li and Feng, "Can We
Beat the Prefix Filtering?" (SIGMOD 2012).

Only the connected components are needed, so documents already known to be connected are never paired.
This keeps the work linear in the size of a large near-duplicate cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.arrays import aggregate_to_array, to_list_column
from quayside.llm.frames import (
    keep_for_join,
    apply_text_udf,
    unique_column_name,
    text_bytes,
)
from quayside.llm.tokens import distinct, shingles, tokenize_whitespace, text_chunks
from quayside.operators.components import connected_components
from quayside.operators.joins import join_skewed
from quayside.scratch import Scratch

# Number of hash buckets for counting shingles. Counts only set the token order, so they affect speed, not results.
N_FREQUENCY_COUNTERS = 1 << 21
# A token in at least this many prefixes is hot. Its documents are first compared with a few representatives.
HOT_TOKEN_THRESHOLD = 12

_ROWS_PER_BLOCK = 64
_RARITY_BITS = 8
# A document's maximum prefix overlap is divided by these to get its candidate values of m. The last gives m = 1.
_MATCH_DIVISORS = (1, 2, 4, 8, 2**31)


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``width`` words has
    one shingle; a text with no words has none and never matches. Shingles are compared by 64-bit hash.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "give a width of at least 1, and a Fraction above 0 and at most 1"
            )

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return [
            distinct(hashes)
            for hashes in shingles(tokenize_whitespace(texts), self.width)
        ]

    def spare[Size: (int, Column)](self, size: Size) -> Size:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return _int_div(size * (denominator - numerator), denominator)

    def most_matches[Size: (int, Column)](self, size: Size) -> Size:
        """Return the maximum prefix extension. It grows with size because longer prefixes match more often by chance."""
        return 8 + _int_div(self.spare(size), 4)

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return _int_div(
            (size + other_size) * numerator + (numerator + denominator - 1),
            numerator + denominator,
        )

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` given ``overlap`` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return _int_div(overlap * (numerator + denominator), numerator) - size


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, where ``component_id`` is the component's lowest ``doc_id``.

    Rows are compared on ``text`` only: duplicate rows match like any other copies, and sharing an ID
    is not a match. ``component_id`` is null only if every ``doc_id`` in the component is null.
    """
    all_rows, assignments = _assign_components(docs, similarity, hot_token_threshold)
    labelled = join_skewed(
        all_rows, assignments.select("row", "component_id"), ["row"], "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per component: the one with the lowest ``doc_id``, nulls last.

    Rows with no words never match, so all of them are kept.
    """
    _, assignments = _assign_components(docs, similarity, HOT_TOKEN_THRESHOLD)
    duplicates = (
        assignments.groupBy("doc_id", "row_hash", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    temp_col = unique_column_name(docs, "verdict")
    duplicates = keep_for_join(Scratch(docs.sparkSession), duplicates).select(
        struct("*").alias(temp_col)
    )
    duplicate = col(temp_col)
    join_condition = (_row_hash() == duplicate["row_hash"]) & col("doc_id").eqNullSafe(
        duplicate["doc_id"]
    )
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    canonical_duplicates = duplicates.filter(duplicate["is_first"])
    if canonical_duplicates.isEmpty():
        return unique_docs
    canonical_copies = docs.join(
        canonical_duplicates, join_condition, "left_semi"
    ).withColumn(temp_col, _row_hash())
    return unique_docs.union(
        canonical_copies.dropDuplicates([temp_col, "doc_id"]).drop(temp_col)
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, hot_token_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a unique row ID, and the candidate duplicates with ``component_id`` and ``is_first``."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", _row_hash().alias("row_hash"))
    output_scratch = Scratch(spark)
    log_frequencies_bc = spark.sparkContext.broadcast(
        _estimate_log_frequencies(texts, similarity)
    )
    with Scratch(spark) as scratch:
        profiles = texts.select(
            "doc_id",
            "row_hash",
            inline(array(_shingle_profile(similarity, log_frequencies_bc))),
        )
        profiles = scratch.keep(
            profiles.withColumn("row", monotonically_increasing_id())
        )
        all_rows = output_scratch.keep(
            profiles.select("row", "doc_id", col("size").alias("n_shingles"))
        )
        candidates = scratch.keep(_filter_candidate_rows(profiles, similarity))

        # Collapse rows with identical shingle sets into a single node.
        nodes = keep_for_join(
            scratch, candidates.groupBy("set_key").agg(F.min("row").alias("node"))
        )
        prefixes = (
            profiles.withColumnRenamed("row", "node")
            .join(nodes, "node", "left_semi")
            .drop("doc_id")
        )
        roots = _find_components(
            prefixes, texts, similarity, hot_token_threshold, scratch
        )

        members = join_skewed(
            candidates.join(nodes, "set_key"), roots, ["node"], "left"
        )
        sort_key = struct(isnull("doc_id"), "doc_id", "row_hash")
        root = coalesce("parent", "node")
        members = scratch.keep(
            members.select("row", root.alias("root"), sort_key.alias("own"))
        )
        assignments = join_skewed(
            members, members.groupBy("root").agg(F.min("own").alias("first")), ["root"]
        )
        columns = [
            "row",
            "own.doc_id",
            "own.row_hash",
            "first.doc_id AS component_id",
            "own = first AS is_first",
        ]
        return all_rows, output_scratch.keep(assignments.selectExpr(*columns))


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _estimate_log_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Estimate the log document frequency of each shingle hash bucket, quantized to one byte."""

    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, chunk in text_chunks(batch["text"]):
            np.add.at(
                counts, _counter_indices(np.concatenate(similarity.sets(chunk))), 1
            )

    counts = aggregate_to_array(
        texts.select(text_bytes().alias("text")), N_FREQUENCY_COUNTERS, add_batch
    )
    return np.minimum(
        8 * np.log2(1 + counts - counts.min()), (1 << _RARITY_BITS) - 1
    ).astype(np.uint8)


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (N_FREQUENCY_COUNTERS - 1)


def _int_div[Number: (int, Column)](dividend: Number, divisor: int) -> Number:
    return (
        call_function("div", dividend, lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )


def _set_key(hashes: np.ndarray) -> bytes:
    return hashlib.sha256(hashes).digest()[:16]


def _shingle_profile(similarity: Similarity, log_frequencies_bc: Broadcast) -> Column:
    """Return the ``size``, fingerprint (``set_key``) and fully extended ``prefix`` of each text's shingle set."""

    def build_prefix(hashes: np.ndarray) -> np.ndarray:
        tokens = (
            log_frequencies_bc.value.take(_counter_indices(hashes)).astype(np.uint64)
            << (64 - _RARITY_BITS)
            | hashes >> _RARITY_BITS
        )
        tokens.sort()
        return tokens[
            : similarity.spare(len(hashes)) + similarity.most_matches(len(hashes))
        ].view(np.int64)

    def compute_profiles(texts: Sequence[bytes]) -> dict[str, Sequence]:
        shingle_sets = similarity.sets(texts)
        return {
            "size": [len(hashes) for hashes in shingle_sets],
            "set_key": [_set_key(hashes) for hashes in shingle_sets],
            "prefix": to_list_column([build_prefix(hashes) for hashes in shingle_sets]),
        }

    return apply_text_udf(
        compute_profiles, "size long, set_key binary, prefix array<long>"
    )


def _filter_candidate_rows(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep rows with enough shared prefix tokens to match. This prunes most rows by aggregation, without pairing."""
    postings = profiles.select("row", explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), F.min("row").alias("row")
    )
    singleton_counts = token_stats.filter("holders = 1").groupBy("row").count()
    prefix_lengths = (
        profiles.withColumn("length", F.size("prefix"))
        .drop("prefix")
        .filter("size > 0")
    )
    min_match_size = col("size") - similarity.spare(col("size"))
    required_matches = least(similarity.most_matches(min_match_size), min_match_size)
    candidates = prefix_lengths.join(singleton_counts, "row", "left").filter(
        col("length") - zeroifnull("count") >= required_matches
    )
    return candidates.select("row", "doc_id", "row_hash", "set_key")


def _find_components(
    prefixes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    hot_token_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Map each matched ``node`` to its ``parent``, the lowest node ID in its connected component."""
    postings = prefixes.select(
        "node", "size", posexplode("prefix").alias("place", "token")
    )
    # Represent each token by the node with the fewest rarer shingles, as it is closest to what its nodes all share.
    representative_rank = shiftleft(col("place").cast("long"), 32) + F.hash("node")
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), min_by("node", representative_rank).alias("centre")
    )
    postings = scratch.keep(
        join_skewed(postings, token_stats.filter("holders > 1"), ["token"])
    )
    prefixes = scratch.keep(
        prefixes.join(_choose_min_overlap(postings, similarity), "node")
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        pairs = pairs.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS parent"
        ).distinct()
        candidates = scratch.keep(
            _filter_by_prefix_overlap(pairs, prefixes, similarity)
        )
        return _verify_pairs(
            candidates,
            _build_shingle_sets(candidates, texts, similarity, scratch),
            similarity,
        )

    roots = connected_components(
        find_edges(_hot_token_pairs(postings, hot_token_threshold)), scratch=scratch
    )
    cross_component_edges = find_edges(
        _pairs_across_components(postings, roots, similarity, scratch)
    )
    return connected_components(roots.union(cross_component_edges), scratch=scratch)


def _choose_min_overlap(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Choose the required prefix overlap (``matches``) with the lowest estimated cost for each node.

    If a candidate must appear in ``m`` of a prefix's posting lists, at most ``1 / m`` of the entries
    in those lists need verification, each at the cost of a full set comparison. The trade-off is
    comparing ``m - 1`` extra tokens for every candidate generated by the shortest prefix.
    """
    size = col("size")
    max_missing = similarity.spare(size)

    def count_postings(matches: Column | int) -> Column:
        return F.sum(
            when(col("place") < max_missing + matches, col("holders") - 1.0).otherwise(
                0
            )
        )

    def estimate_cost(matches: Column) -> Column:
        return (
            count_postings(1) * (max_missing + matches)
            + least(count_postings(1), count_postings(matches) / matches) * size
        )

    choices = (
        ceil(similarity.most_matches(size) / divisor) for divisor in _MATCH_DIVISORS
    )
    cheapest = least(
        *(
            struct(estimate_cost(matches).alias("cost"), matches.alias("matches"))
            for matches in choices
        )
    )
    return (
        postings.groupBy("node", "size")
        .agg(cheapest["matches"].alias("matches"))
        .drop("size")
    )


def _hot_token_pairs(postings: DataFrame, hot_token_threshold: int) -> DataFrame:
    """Pair each node with the representatives of the first, most frequent and last hot tokens in its prefix."""
    representatives = array(
        min_by("centre", "place"),
        max_by("centre", "holders"),
        max_by("centre", "place"),
    )
    hot_postings = postings.filter(
        (col("holders") >= hot_token_threshold) & (col("centre") != col("node"))
    )
    return (
        hot_postings.groupBy("node")
        .agg(representatives.alias("centres"))
        .select("node", explode("centres").alias("other"))
    )


def _pairs_across_components(
    postings: DataFrame, roots: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Generate all pairs of nodes in different components that share a token passing the positional filter.

    Each token's postings are bucketed by set size and component. Nodes are joined to buckets first, so a
    node skips its own component in one step. Large buckets are salted into blocks to spread them across tasks.
    """
    size = col("size")
    probes = join_skewed(
        postings.filter(col("place") <= similarity.spare(size)), roots, ["node"], "left"
    ).select(
        "token",
        "node",
        "size",
        coalesce("parent", "node").alias("root"),
        similarity.largest_partner(size, overlap=size - col("place")).alias("largest"),
    )
    probes = scratch.keep(probes)
    # Index the smaller set of each pair and probe with the larger.
    index = probes.filter("largest >= size").toDF(
        "token", "other", "other_size", "other_root", "other_largest"
    )
    bucket_keys = ["token", "other_size", "other_root"]
    n_blocks = ceil(count("*") / _ROWS_PER_BLOCK).alias("n_blocks")
    buckets = scratch.keep(
        index.groupBy(*bucket_keys).agg(
            n_blocks, F.max("other_largest").alias("other_largest")
        )
    )

    bucket_filter = "root != other_root AND other_size <= least(size, largest) AND size <= other_largest"
    bucket_probes = (
        probes.join(buckets, "token").filter(bucket_filter).drop("other_largest")
    )
    bucket_probes = bucket_probes.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    salted_index = index.join(buckets.drop("other_largest"), bucket_keys).withColumn(
        "block", pmod(F.hash("other"), "n_blocks")
    )
    return bucket_probes.join(salted_index, [*bucket_keys, "block"]).filter(
        "size <= other_largest AND (other_size < size OR other < node)"
    )


def _filter_by_prefix_overlap(
    pairs: DataFrame, prefixes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs whose extended prefixes meet the larger of the two nodes' required prefix overlaps."""
    min_overlap = similarity.least_overlap(col("size"), col("parent_size"))
    min_size = least("size", "parent_size")
    required_matches = least(
        greatest("matches", "parent_matches"),
        similarity.most_matches(min_size),
        min_overlap,
    )

    def get_extended_prefix(side: str) -> Column:
        return F.slice(
            f"{side}prefix",
            1,
            greatest(col(f"{side}size") - min_overlap + required_matches, lit(0)).cast(
                "int"
            ),
        )

    n_matches = F.size(
        array_intersect(get_extended_prefix(""), get_extended_prefix("parent_"))
    )
    candidates = _join_pair_nodes(pairs, prefixes).filter(
        (min_overlap <= min_size) & (n_matches >= required_matches)
    )
    return candidates.drop("prefix", "parent_prefix")


def _build_shingle_sets(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Materialize ``shingles`` only for nodes in a candidate pair, because the sets are as large as the texts."""

    def compute_shingles(chunk: Sequence[bytes]) -> dict[str, Sequence]:
        shingle_sets = similarity.sets(chunk)
        return {
            "found_key": [*map(_set_key, shingle_sets)],
            "shingles": [hashes.tobytes() for hashes in shingle_sets],
        }

    unpivot_expr = "stack(2, node, row_hash, set_key, parent, parent_row_hash, parent_set_key) AS (node, row_hash, set_key)"
    candidate_texts = texts.join(
        keep_for_join(scratch, candidates.selectExpr(unpivot_expr).distinct()),
        "row_hash",
    )
    shingle_sets = candidate_texts.select(
        "node",
        "set_key",
        inline(
            array(apply_text_udf(compute_shingles, "found_key binary, shingles binary"))
        ),
    )
    return scratch.keep(
        shingle_sets.filter("found_key = set_key")
        .select("node", "shingles")
        .dropDuplicates(["node"])
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    def meets_threshold(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        results = []
        for left, right in zip(left_sets, right_sets):
            combined = np.frombuffer(left.as_py() + right.as_py(), np.uint64)
            union_size = len(distinct(combined))
            results.append(
                len(combined) - union_size >= similarity.threshold * union_size
            )
        return pa.array(results, pa.bool_())

    joined = _join_pair_nodes(pairs.select("node", "parent"), shingle_sets)
    return joined.filter(
        arrow_udf(meets_threshold, "boolean")("shingles", "parent_shingles")
    ).select("node", "parent")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both sides of each pair, prefixing the parent's columns with ``parent_``."""
    parents = nodes.toDF(
        *("parent" if name == "node" else f"parent_{name}" for name in nodes.columns)
    )
    return pairs.join(nodes, "node").join(parents, "parent")
