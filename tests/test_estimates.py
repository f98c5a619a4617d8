"""Tests that validate sketches, samples and models against exact results or held-out data."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import mean, median

import pytest

from quayside import Snapshot
from quayside.models.shapes import cluster_files
from quayside.queries import batches, monitoring, planning
from quayside.session import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.rules import get_week_start, sha256, filter_valid_records
from tests.support.snapshots import SnapshotBuilder
from tests.support.world import ReferenceModel, group_by


def test_file_size_quantiles_have_small_rank_error(spark, data_dir):
    files_by_table = group_by(ReferenceModel(data_dir).files(), lambda file: file.table)
    rows = monitoring.approx_file_size_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(files_by_table)
    for row in rows:
        sizes = sorted(file.size_bytes for file in files_by_table[row.target_table])
        min_rank = bisect_left(sizes, row.approx_bytes) + 1
        max_rank = bisect_right(sizes, row.approx_bytes)
        tolerance = len(sizes) / 200 + 1
        assert row.n_files == len(sizes)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(sizes) * row.pct / 100 <= max_rank + tolerance
        )


def test_table_profile_is_within_five_percent(spark, data_dir):
    rows_by_table_week, profiled_columns = {}, (
        "record_id",
        "_source_file",
        "_batch_id",
    )
    for table, rows in ReferenceModel(data_dir).tables.items():
        rows_by_table_week[table, "all"] = rows
        rows_by_table_week |= group_by(
            rows,
            lambda row: (row["target_table"], str(get_week_start(row["_ingested_at"]))),
        )
    profile = {
        (table, week): counts
        for table, week, *counts in monitoring.approx_table_profile(
            spark, data_dir
        ).collect()
    }
    assert profile.keys() == rows_by_table_week.keys()
    for table_week, (n_rows, *estimates) in profile.items():
        exact = [
            len({row[name] for row in rows_by_table_week[table_week]} - {None})
            for name in profiled_columns
        ]
        assert n_rows == len(rows_by_table_week[table_week])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_loaded_file_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    is_loaded = {
        (file.table, file.key): bool(file.rows)
        for file in ReferenceModel(data_dir).files()
    }
    predictions = {
        row[:2]: row.maybe_loaded
        for row in batches.approx_loaded_file_filter(spark, data_dir).collect()
    }
    assert predictions.keys() == is_loaded.keys()
    confusion_matrix = Counter(
        (is_loaded[file], maybe_loaded) for file, maybe_loaded in predictions.items()
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= confusion_matrix[False, False] / 100 + 1


def test_row_count_predictions_beat_median_baseline_on_pending_files(spark, sample_dir):
    files = list(ReferenceModel(sample_dir).files())
    actual = {
        (file.table, file.key): len(file.records) for file in files if not file.rows
    }
    baseline = median(len(file.records) for file in files if file.rows)
    predicted = {
        (table, key): n
        for table, key, _, n in planning.predict_file_rows(spark, sample_dir).collect()
    }
    assert predicted.keys() == actual.keys()
    mae = mean(abs(predicted[file] - n_rows) for file, n_rows in actual.items())
    assert mae < 0.4 * mean(abs(baseline - n_rows) for n_rows in actual.values())


def test_held_out_files_are_routed_to_correct_table(spark, sample_dir):
    predictions = planning.route_stray_files(spark, sample_dir).collect()
    assert (
        mean(
            row.predicted_table == row.actual_table
            for row in predictions
            if row.actual_table
        )
        > 0.9
    )


def test_routing_reports_only_unmatched_and_held_out_files(spark, odd_dir):
    reference, expected = ReferenceModel(odd_dir), []
    for key in reference.listing(""):
        feeds = reference.feeds_of(key)
        is_held_out = len(feeds) == 1 and sha256(key.encode())[0] in "012"
        if (is_held_out or not feeds) and filter_valid_records(
            reference.records(key, is_held_out and feeds[0].multiline)
        ):
            expected.append((key, feeds[0].table if feeds else None, True))
    predictions = planning.route_stray_files(spark, odd_dir).collect()
    assert_same_rows(
        [
            (key, actual, predicted is not None)
            for key, actual, predicted in predictions
        ],
        expected,
    )


def test_forecast_beats_weekday_mean_baseline(spark, sample_dir):
    reference = ReferenceModel(sample_dir)
    arrivals = Counter(
        (file.table, file.last_modified.date()) for file in reference.files()
    )
    first_day = min(obj["last_modified"] for obj in reference.objects.values()).date()

    def get_weekday_mean(table, day) -> float:
        return mean(
            arrivals[table, day - timedelta(lag)]
            for lag in range(7, (day - first_day).days + 1, 7)
        )

    rows = planning.forecast_daily_arrivals(spark, sample_dir).collect()
    assert len(rows) == 7 * len(reference.feeds)
    assert all(actual == arrivals[table, day] for table, day, actual, _ in rows)
    total_abs_error = sum(abs(predicted - actual) for *_, actual, predicted in rows)
    assert total_abs_error < sum(
        abs(get_weekday_mean(table, day) - actual) for table, day, actual, _ in rows
    )


def test_forecast_has_no_leakage_from_held_out_week(spark, tmp_path):
    builder = SnapshotBuilder()
    builder.feed("lake.raw.busy", "in/")
    builder.feed("lake.raw.silent", "none/")
    for day in range(35):
        for i in range(day % 7 + 1):
            builder.land(f"in/{day}-{i}.json", "{}", day)
    before_rows = planning.forecast_daily_arrivals(
        spark, builder.write(tmp_path / "before")
    ).collect()
    assert [row.predicted_files for row in before_rows] == pytest.approx(
        [row.actual_files for row in before_rows]
    )

    for i in range(50):
        builder.land(f"in/burst-{i}.json", "{}", 30)
    after_df = planning.forecast_daily_arrivals(
        spark, builder.write(tmp_path / "after")
    ).drop("actual_files")
    assert_same_rows(
        after_df.collect(),
        [(table, day, predicted) for table, day, _, predicted in before_rows],
    )


def test_clustering_detects_prefix_with_mixed_datasets(spark, tmp_path):
    rng, builder = random.Random(1), SnapshotBuilder()
    datasets = {
        "fees": {"payer": "office", "currency": "coin"},
        "trips": {"vessel": "ferry", "berth": "north"},
        "trees": {"species": "oak", "health": "good"},
    }
    for feed, dataset_names in {
        "fees": ["fees"],
        "trips": ["trips"],
        "mixed": list(datasets),
    }.items():
        builder.feed(f"lake.raw.{feed}", f"in/{feed}/")
        for i in range(90):
            dataset_name = dataset_names[i % len(dataset_names)]
            records = [
                {"record_id": i, **datasets[dataset_name]}
                for _ in range(rng.randint(1, 6))
            ]
            builder.land(f"in/{feed}/{i}-{dataset_name}.json", records)

    rows = planning.cluster_file_shapes(spark, builder.write(tmp_path)).collect()
    dataset_clusters = {(row.object_key.split("-")[1], row.cluster_id) for row in rows}
    assert len(rows) == 270
    assert (
        len(dataset_clusters)
        == len({cluster for _, cluster in dataset_clusters})
        == len(datasets)
    )
    assert {row.prefix for row in rows if row.is_mixed_prefix} == {"in/mixed/"}


def test_clustering_detects_small_mixed_prefix_among_large_feeds(spark, sample_dir):
    # Two synthetic datasets that share no tokens with each other or with the sample data.
    datasets = [
        {"vessel": "ferry", "berth": "quayside", "cargo": "timber"},
        {"species": "oak", "bark": "rough", "crown": "wide"},
    ]
    synthetic_files = [
        (f"landing/planted/{i}.json", json.dumps([datasets[i % 2]] * 5).encode())
        for i in range(12)
    ]
    synthetic_files = create_local_df(
        spark, synthetic_files, "object_key string, body binary"
    ).selectExpr("*", "timestamp'2025-04-01' AS last_modified")
    snapshot = Snapshot(spark, sample_dir)
    clusters_df = cluster_files(
        snapshot.objects.unionByName(synthetic_files, allowMissingColumns=True),
        snapshot.feeds,
    )
    assert "landing/planted/" in {
        row.prefix for row in clusters_df.filter("is_mixed_prefix").collect()
    }


def test_unsupervised_clusters_align_with_feeds(spark, sample_dir):
    rows = planning.cluster_file_shapes(spark, sample_dir).collect()
    clusters = group_by(rows, lambda row: row.cluster_id).values()
    assert sum(
        max(Counter(row.prefix for row in members).values()) for members in clusters
    ) > 0.65 * len(rows)


@pytest.mark.parametrize(
    "query",
    [
        planning.predict_file_rows,
        planning.forecast_daily_arrivals,
        planning.cluster_file_shapes,
    ],
)
def test_models_return_valid_non_null_output_for_edge_case_files(spark, odd_dir, query):
    values = [value for row in query(spark, odd_dir).collect() for value in row]
    assert values
    assert None not in values
    assert all(
        0 <= value < float("inf") for value in values if isinstance(value, float)
    )
