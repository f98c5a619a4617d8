"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from quayside.llm.cascade import (
    BloomCascade,
    build_cascade,
    digests_to_pairs,
    key_digest,
)
from quayside.llm.frames import (
    iter_hash_blocks,
    broadcast_model,
    unique_column_name,
    stored,
    with_struct_fields,
)
from quayside.llm.tokens import counts_to_offsets

ALLOW, BLOCK = "allow", "block"
# Each rule takes 3 to 5 bytes, so this limits a cascade to about 100 MB.
RULES_PER_CASCADE = 20_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_SCHEMA = "struct<length: int, verdict: string, rule: string>"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each ``url`` without shuffling ``pages``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest match takes precedence, and
    ``block`` wins ties. Unmatched URLs get a null ``rule`` and the ``default`` verdict. This includes URLs
    that are null or lack ``://``, whose host and path are empty. A null rule path is treated as empty.
    Rules that can never match, have no host or have an invalid verdict are ignored.

    The cascade is built over every lookup key these pages can generate, so there are no false
    positives. Rule sets larger than ``rules_per_cascade`` are applied in multiple passes.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        col("verdict").isin(ALLOW, BLOCK)
        & expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    )

    url_parts = struct(
        url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    result = parsed_pages = with_struct_fields(pages, url_parts)
    match_col = unique_column_name(result, "match")
    digests_col = unique_column_name(result, "digests")
    result = result.withColumn(match_col, lit(None).cast(_MATCH_SCHEMA))
    for block_idx, rule_block in enumerate(
        iter_hash_blocks(rules, lit(1), rules_per_cascade)
    ):
        # Materialize between passes so that a task holds only one cascade at a time.
        result = stored(result) if block_idx else result
        candidates, cascade = _index_rules(rule_block, parsed_pages)
        result = result.withColumn(digests_col, explode(array(_digests(candidates))))
        matches = zip_with(
            _probe_cascade(pages.sparkSession, cascade, digests_col), candidates, when
        )
        result = result.withColumn(
            match_col, greatest(match_col, array_max(matches))
        ).drop(digests_col)
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return with_struct_fields(
        result, struct(col(match_col)["rule"].alias("rule"), verdict.alias("verdict"))
    ).drop(match_col)


def _index_rules(
    rules: DataFrame, parsed_pages: DataFrame
) -> tuple[Column, BloomCascade]:
    """Return a column of candidate matches and a cascade that is exact for all ``parsed_pages``."""
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    length_aggs = [
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ]
    host_depths, path_lengths = rules.agg(*length_aggs).first()
    candidates = _candidate_matches(host_depths, path_lengths)
    return candidates, build_cascade(
        members=rules.select(
            _digest(col("verdict"), concat("host", "path")).alias("digest")
        ),
        universe=parsed_pages.select(explode(_digests(candidates)).alias("digest")),
        universe_size=2 * len(host_depths) * len(path_lengths) * parsed_pages.count(),
    )


def _candidate_matches(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Generate every rule that could match the row, for the given host label counts and path lengths."""

    def to_distinct_array(parts: list[Column]) -> Column:
        return array_distinct(array(*parts).cast("array<string>"))

    hosts = to_distinct_array(
        [substring_index("host", ".", -depth) for depth in host_depths]
    )
    paths = to_distinct_array([substring("path", 1, length) for length in path_lengths])
    rule_keys = flatten(
        transform(hosts, lambda host: transform(paths, lambda path: concat(host, path)))
    )

    def build_candidates(verdict: str) -> Column:
        return transform(
            rule_keys,
            lambda rule: struct(F.length(rule), lit(verdict), rule).cast(_MATCH_SCHEMA),
        )

    return concat(build_candidates(ALLOW), build_candidates(BLOCK))


def _probe_cascade(
    spark: SparkSession, cascade: BloomCascade, digests_col: str
) -> Column:
    cascade_broadcast = broadcast_model(spark, cascade)

    def look_up(keys: pa.Array) -> pa.Array:
        offsets = pa.array(
            counts_to_offsets(keys.value_lengths().to_numpy()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, cascade_broadcast.value.contains(digests_to_pairs(keys.flatten()))
        )

    return arrow_udf(look_up, "array<boolean>")(digests_col)


def _digests(matches: Column) -> Column:
    return transform(matches, lambda match: _digest(match["verdict"], match["rule"]))


def _digest(verdict: Column, rule: Column) -> Column:
    return key_digest(concat_ws(" ", verdict, rule))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
