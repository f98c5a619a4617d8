"""Predict a target table for files that match no feed, using only their content."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from quayside.models.features import with_word_count_vectors
from quayside.operators.feeds import files_with_feeds
from quayside.scratch import Scratch

# Additive smoothing applies to every feature, so a larger value would dominate the word counts of small feeds.
SMOOTHING = 0.03


def route_files(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return ``predicted_table`` for unmatched files and holdout files, with ``actual_table`` for the latter.

    A multinomial naive Bayes model is trained on the files that match exactly one feed. Of those,
    3/16 are held out for evaluation, selected by a hash of the object key.
    """
    files = (
        files_with_feeds(objects, feeds)
        .filter("array_size(feeds) <= 1")
        .selectExpr(
            "object_key",
            "body",
            "get(feeds, 0).target_table AS actual_table",
            "coalesce(get(feeds, 0).multiline, false) AS multiline",
            "array_size(feeds) = 1 AND left(sha2(object_key, 256), 1) NOT IN ('0', '1', '2') AS is_training",
        )
    )
    vectors, metrics = Scratch(objects.sparkSession).keep_and_measure(
        with_word_count_vectors(files),
        tables=expr("collect_set(if(is_training, actual_table, NULL))"),
    )
    to_route = vectors.filter("NOT is_training")
    if not metrics["tables"]:
        return to_route.selectExpr(
            "object_key", "actual_table", "string(NULL) AS predicted_table"
        )

    tables = lit(sorted(metrics["tables"]))
    training = vectors.filter("is_training").withColumn(
        "label", array_position(tables, col("actual_table")) - 1
    )
    predictions = (
        NaiveBayes(featuresCol="word_counts", smoothing=SMOOTHING)
        .fit(training)
        .transform(to_route)
    )
    predicted_table = tables[col("prediction").cast("int")]
    return predictions.select(
        "object_key", "actual_table", predicted_table.alias("predicted_table")
    )
