"""Cluster files by structure and content to detect prefixes that mix datasets."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, col, count, expr, lit

from quayside.functions.dates import utc_week_start
from quayside.models.features import with_word_count_vectors
from quayside.operators.feeds import files_with_feeds
from quayside.operators.joins import join_skewed
from quayside.scratch import Scratch, materialize

# Words that appear in more than this fraction of files are excluded from the features.
MAX_DOCUMENT_FREQUENCY = 0.9
# K-means has converged when no centroid (norm at most 1) moves further than this.
CENTROID_TOLERANCE = 0.02
# Reassignment has converged when the total absolute change in cluster proportions is below this.
SHARE_TOLERANCE = 0.005
# A prefix is mixed if the share of its high-confidence files outside the dominant cluster exceeds the threshold.
CONFIDENCE_THRESHOLD = 0.9
MIXED_PREFIX_THRESHOLD = 0.4

_PREFIX = r"""coalesce(
    array_max(transform(feeds, feed -> trim(LEADING '/' FROM feed.prefix))),
    regexp_extract(object_key, r'\A(?:[^/]*/){0,2}', 0))"""


def cluster_files(
    objects: DataFrame, feeds: DataFrame, n_clusters: int | None = None
) -> DataFrame:
    """Return ``cluster_id``, ``confidence`` and a mixed-prefix flag for each JSON file with a valid record.

    Files are clustered on their field names and words; object keys and feeds are not used as features. The
    default is up to two clusters per feed. A file's prefix is its longest matching feed prefix,
    falling back to its first two directories.

    Schema evolution moves a dataset between clusters over time, whereas mixed datasets arrive
    concurrently. ``mixed_share`` is therefore the fraction of high-confidence files that are outside
    the dominant cluster for their prefix and week.
    """
    files = files_with_feeds(objects, feeds).select(
        "object_key",
        "body",
        utc_week_start("last_modified").alias("week"),
        array_contains("feeds.multiline", True).alias("multiline"),
        expr(_PREFIX).alias("prefix"),
    )
    with Scratch(objects.sparkSession) as scratch:
        clustered = _with_clusters(
            with_word_count_vectors(files),
            n_clusters or 2 * max(1, feeds.count()),
            scratch,
        )
        clustered = materialize(
            clustered.select("object_key", "prefix", "week", "cluster_id", "confidence")
        )

    prefix_stats = (
        clustered.filter(col("confidence") > CONFIDENCE_THRESHOLD)
        .groupBy("prefix", "week", "cluster_id")
        .count()
        .groupBy("prefix", "week")
        .agg(F.sum("count").alias("n_files"), F.max("count").alias("n_in_main"))
        .groupBy("prefix")
        .agg((1 - F.sum("n_in_main") / F.sum("n_files")).alias("mixed_share"))
    )
    return (
        join_skewed(clustered, prefix_stats, ["prefix"], "left")
        .selectExpr(
            "object_key",
            "prefix",
            "cluster_id",
            "confidence",
            "zeroifnull(mixed_share) AS mixed_share",
        )
        .withColumn("is_mixed_prefix", col("mixed_share") > MIXED_PREFIX_THRESHOLD)
    )


def _with_clusters(files: DataFrame, n_clusters: int, scratch: Scratch) -> DataFrame:
    """Initialize clusters with k-means, then reassign files with a naive Bayes model until convergence.

    K-means alone splits a dataset on noise in the values of its smallest files. Reassignment fits
    a mixture of word distributions, which moves those files back to their most likely dataset.
    """
    files, metrics = scratch.keep_and_measure(files, n_files=count("*"))
    feature_idx = (
        _select_informative_features(files, metrics["n_files"])
        if metrics["n_files"]
        else []
    )
    if not feature_idx:
        return files.withColumns({"cluster_id": lit(0), "confidence": lit(1.0)})
    sliced = VectorSlicer(
        inputCol="word_counts", outputCol="features", indices=feature_idx
    ).transform(files)
    files = scratch.keep(sliced.drop("word_counts"))

    normalized = Normalizer(inputCol="features", outputCol="direction").transform(files)
    # Unlike the block solver, the row solver handles having fewer distinct files than clusters.
    kmeans = KMeans(
        k=n_clusters, featuresCol="direction", solver="row", initSteps=1, seed=1
    )
    kmeans = kmeans.setTol(CENTROID_TOLERANCE).setMaxIter(2**31 - 1)
    assigned = kmeans.fit(normalized).transform(normalized)
    priors, converged = np.empty(0), False
    while not converged:
        mixture = NaiveBayes(labelCol="cluster", smoothing=0.3).fit(
            _as_labels(assigned, n_clusters)
        )
        assigned = mixture.transform(files)
        prev_priors = priors
        priors = np.exp(mixture.pi.toArray())
        converged = (
            len(priors) == len(prev_priors)
            and np.abs(priors - prev_priors).sum() < SHARE_TOLERANCE
        )
    confidence = array_max(vector_to_array("probability"))
    return assigned.withColumns(
        {"cluster_id": col("prediction").cast("int"), "confidence": confidence}
    )


def _as_labels(assigned: DataFrame, n_clusters: int) -> DataFrame:
    # Set the number of classes in the column metadata to avoid an extra pass to count them.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_clusters}}
    return assigned.select(
        "features",
        col("prediction").cast("double").alias("cluster", metadata=label_metadata),
    )


def _select_informative_features(files: DataFrame, n_files: int) -> list[int]:
    doc_freq = (
        files.agg(Summarizer.numNonZeros(col("word_counts"))).first()[0].toArray()
    )
    return np.flatnonzero(
        (doc_freq > 0) & (doc_freq <= MAX_DOCUMENT_FREQUENCY * n_files)
    ).tolist()
