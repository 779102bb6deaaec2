"""Tests comparing the nearest-neighbour join with brute force on long-tailed features with ties and one hot point."""

from unittest.mock import patch

import numpy as np
import pytest

from starwake.ml import kdtree
from starwake.ml.neighbours import KnnClassifier, with_neighbours
from starwake.ml.scaling import UNSCALED
from starwake.operators import joins
from starwake.queries.training import approx_neighbours, knn_classify
from starwake.rules import FEATURES, ROW_KEY
from starwake.sources.dataset import read_table
from tests.support import get_data_dir, make_training_df, tuples


def features(num_rows, seed):
    rng = np.random.default_rng(seed)
    return np.floor(rng.pareto(1.5, (num_rows, len(FEATURES)))) * (
        rng.random((num_rows, 1)) > 1 / 3
    )


def compute_pairwise_distances(queries, points):
    return np.array([np.linalg.norm(points - query, axis=1) for query in queries])


def test_kdtree_matches_brute_force():
    points = features(3000, 0)
    queries = features(500, 1) + 0.5
    distances, indices = kdtree.find_nearest(points, queries, 5, np.full(500, np.inf))
    exact_distances = compute_pairwise_distances(queries, points)
    assert distances == pytest.approx(np.sort(exact_distances)[:, :5])
    assert distances == pytest.approx(np.take_along_axis(exact_distances, indices, 1))


def test_kdtree_prunes_distance_computations_on_correlated_features():
    rng = np.random.default_rng(0)
    matrix = rng.pareto(1.5, (8300, 1)) * rng.uniform(0.75, 1.25, (8300, len(FEATURES)))
    points, queries = matrix[300:], matrix[:300]
    queries[:, :5] = 0
    with patch.object(np, "einsum", wraps=np.einsum) as einsum_spy:
        distances, _ = kdtree.find_nearest(points, queries, 5, np.full(300, np.inf))
    num_distances = sum(
        call.args[1][..., 0].size
        for call in einsum_spy.call_args_list
        if call.args[1].ndim == 3
    )
    assert num_distances < len(points) * len(queries) / 3
    assert distances == pytest.approx(
        np.sort(compute_pairwise_distances(queries, points))[:, :5]
    )


@pytest.mark.parametrize(
    ("slack", "block_rows", "broadcast_rows"),
    [(1.0, 100_000, 1000), (1.0, 40, 0), (1.5, 100, 1000)],
    ids=["exact", "exact in small blocks", "with slack"],
)
def test_neighbour_join_matches_brute_force_within_approximation_factor(
    spark, monkeypatch, slack, block_rows, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    points = features(2500, 2)
    queries = features(400, 3)
    queries[:150] += np.random.default_rng(4).random((150, len(FEATURES))) / 10 + 500
    joined_rows = with_neighbours(
        make_training_df(spark, queries),
        make_training_df(spark, points),
        UNSCALED,
        slack=slack,
        block_rows=block_rows,
    ).collect()
    exact_distances = compute_pairwise_distances(queries, points)
    assert sorted(row.repo_id for row in joined_rows) == list(range(400))
    for row in joined_rows:
        distances, ids = zip(
            *((match.distance, match.neighbour.repo_id) for match in row.neighbours)
        )
        assert len(set(ids)) == 5 and list(distances) == sorted(distances)
        assert distances == pytest.approx(exact_distances[row.repo_id, list(ids)])
        assert (
            np.array(distances)
            <= slack * np.sort(exact_distances[row.repo_id])[:5] + 1e-9
        ).all()


def test_knn_handles_few_or_no_training_rows(spark):
    labelled_df = make_training_df(
        spark, np.eye(len(FEATURES))[:3] * [[1], [2], [3]], [1, 1, 0]
    )
    origin_df = make_training_df(spark, np.zeros((1, len(FEATURES))))
    for train_df, expected in (
        (labelled_df, (2 / 3, 3.0)),
        (labelled_df.limit(0), (None, None)),
    ):
        assert tuples(
            KnnClassifier(train_df, "viral", UNSCALED).score(origin_df, "share"),
            "share",
            "radius",
        ) == [expected]
    assert (
        KnnClassifier(labelled_df, "viral", UNSCALED)
        .score(origin_df.limit(0), "share")
        .count()
        == 0
    )


def test_knn_holdout_scores_are_consistent_with_nearest_training_labels(spark):
    data_dir = get_data_dir("sf0.01")
    features_df = read_table(spark, data_dir, "training_rows").select(
        *ROW_KEY, *FEATURES
    )
    scored_pdf = (
        knn_classify(spark, data_dir).join(features_df, list(ROW_KEY)).toPandas()
    )
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(
        scored_pdf
    ) == features_df.count() and scored_pdf.viral_prob.count() == scored_pdf.viral_pred.count() == len(
        test_pdf
    )
    exact_distances = compute_pairwise_distances(
        test_pdf[list(FEATURES)].to_numpy(float),
        train_pdf[list(FEATURES)].to_numpy(float),
    )
    assert test_pdf.radius.to_numpy() == pytest.approx(np.sort(exact_distances)[:, 4])
    for distances, radius, probability in zip(
        exact_distances, test_pdf.radius, test_pdf.viral_prob
    ):
        closer_labels = train_pdf.viral[distances < radius - 1e-9]
        tied_labels = np.sort(train_pdf.viral[abs(distances - radius) <= 1e-9])
        num_remaining = 5 - len(closer_labels)
        assert (
            tied_labels[:num_remaining].sum()
            <= round(5 * probability) - closer_labels.sum()
            <= tied_labels[-num_remaining:].sum()
        )


def test_approx_neighbours_are_within_ten_percent_of_exact_distance(spark):
    data_dir = get_data_dir("sf0.001")
    train_pdf, prediction_pdf = (
        read_table(spark, data_dir, name).toPandas()
        for name in ("training_rows", "prediction_rows")
    )
    points, queries = (
        pdf.sort_values("repo_id")[list(FEATURES)].to_numpy(float)
        for pdf in (train_pdf, prediction_pdf)
    )
    exact_distances = np.sort(
        compute_pairwise_distances(
            queries / np.ptp(points, axis=0), points / np.ptp(points, axis=0)
        )
    )[:, :5].ravel()
    distances = (
        approx_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["repo_id", "rank"])
        .distance.to_numpy()
    )
    assert (
        (exact_distances - 1e-9 <= distances)
        & (distances <= 1.1 * exact_distances + 1e-9)
    ).all()
