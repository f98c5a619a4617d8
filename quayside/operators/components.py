"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path, and no iteration collects a node's adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from quayside.operators.joins import join_skewed
from quayside.scratch import Scratch

# Each task runs path compression on this many edges at a time to bound its memory usage.
EDGES_PER_CHUNK = 200_000

type Node = str | int


def connected_components(
    edges_df: DataFrame,
    links_per_chunk: int = EDGES_PER_CHUNK,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Both ``edges_df`` and the result are ``node, parent`` pairs of strings or longs with ``parent < node``.
    The smallest node of a component has no output row. The result is valid for the lifetime of ``scratch``.
    """
    scratch = scratch or Scratch(edges_df.sparkSession)
    compress = partial(_compress_paths, links_per_chunk=links_per_chunk)
    while True:
        edges_df = edges_df.select("node", "parent").distinct()
        edges_df = scratch.keep(edges_df.mapInArrow(compress, edges_df.schema))
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("has_parent") & (count("*") > 1)).alias("is_tangled")
    )
    return nodes_df.filter("is_tangled").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = join_skewed(edges_df, min_parents_df, ["parent"], "left")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined_df = join_skewed(edges_df, min_parents_df, ["node"])
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _compress_paths(
    batches: Iterator[pa.RecordBatch], links_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Collapse each chunk of edges into equivalent stars using union-find. This eliminates most iterations."""
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    for chunk in batched(edges, links_per_chunk):
        parents: dict[Node, Node] = {}
        for edge in chunk:
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            {"node": nodes, "parent": [_find_root(parents, node) for node in nodes]}
        )


def _find_root(parents: dict[Node, Node], node: Node) -> Node:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
