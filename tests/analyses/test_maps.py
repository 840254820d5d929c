"""Check that distributed self-organizing map (SOM) training matches the quality of sequential training."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.plans import live, map_fits
from tests.brute_force import (
    FEATURES,
    SnapshotTables,
    train_batch_map,
    map_errors,
    train_sequential_map,
    squared_grid_distances,
    standardize,
    find_two_nearest_units,
)

MINI_BATCH_RATES = [
    (0.1 * np.exp(-epoch / 5), 5 * np.exp(-epoch / 5)) for epoch in range(200)
]


def collect_weights(df):
    return np.stack(df.toPandas().sort_values("unit").weights)


def train_reference_map(points, side, schedule=MINI_BATCH_RATES, batch_size=32):
    initial_weights = np.random.default_rng(42).random((side * side, points.shape[1]))
    return train_sequential_map(points, initial_weights, side, schedule, batch_size)


def mean_neighbor_distance(weights, width):
    left, right = np.nonzero(squared_grid_distances(width, len(weights)) == 1)
    return np.linalg.norm(weights[left] - weights[right], axis=1).mean()


def test_som_initialization(spark, data_dir, tables):
    key_cols = ["codebook", "unit", "grid_x", "grid_y"]
    result = map_fits.som_init(spark, data_dir).toPandas().sort_values(key_cols)
    assert (
        result[key_cols].to_numpy().tolist()
        == tables.read("som_codebooks")
        .sort_values(key_cols)[key_cols]
        .to_numpy()
        .tolist()
    )
    for _, codebook in result.groupby("codebook"):
        weights = np.stack(codebook.weights)
        assert set(codebook.n_weights) == {8} and np.unique(weights).size == 8 * len(
            codebook
        )
        assert 0 <= weights.min() and weights.max() < 1
        if len(codebook) >= 400:
            assert_allclose(
                np.histogram(weights, 4, (0, 1))[0] / weights.size, 0.25, atol=0.05
            )


def test_online_training(spark, data_dir, tables):
    pdf, values = tables.rows()
    points = standardize(values, 1)
    cells = (
        map_fits.som_online_train_and_profile(spark, data_dir)
        .toPandas()
        .sort_values("unit")
    )
    weights = np.stack(cells.weights)
    bmus, _, distances = find_two_nearest_units(points, weights)
    adjacency = np.isin(squared_grid_distances(20, 400), [1, 2])
    weight_distances = np.linalg.norm(weights[:, None] - weights, axis=2)
    assert cells.hits.tolist() == np.bincount(bmus, minlength=400).tolist()
    assert_allclose(
        cells.win_rate, pdf.label.groupby(bmus).mean().reindex(range(400)).fillna(0)
    )
    assert_allclose(
        cells.u_value,
        (weight_distances * adjacency).sum(axis=1) / adjacency.sum(axis=1),
    )

    # At this learning rate, updates decay within hundreds of rows, so the last epochs approximate the full run.
    schedule = [
        (0.1 * np.exp(-epoch / 200), 5 * np.exp(-epoch / 200)) for epoch in (58, 59)
    ]
    expected, _, _ = map_errors(
        points, train_reference_map(points, 20, schedule, 1), 20
    )
    assert distances.mean() == pytest.approx(expected, rel=0.1)

    history = (
        map_fits.som_online_error_history(spark, data_dir)
        .toPandas()
        .sort_values("epoch")
    )
    assert_allclose(
        history[["eta", "sigma"]], np.outer(np.exp(-np.arange(60) / 200), [0.1, 5])
    )
    assert_allclose(history.weights.iloc[-1], weights.ravel())
    for epoch in history.iloc[[0, 1, 10, 59]].itertuples():
        errors = map_errors(points, np.reshape(epoch.weights, (400, 8)), 20)
        assert_allclose(
            [epoch.quantization_error, epoch.topographic_error], errors[::2], rtol=1e-9
        )

    reference_weights = train_reference_map(
        points, 20, history[["eta", "sigma"]].to_numpy()[:10], 1
    )
    for epoch in history.iloc[[10, 11, 20, 30, 45, 59]].itertuples():
        reference_weights = train_sequential_map(
            points,
            reference_weights,
            20,
            [(epoch.eta, epoch.sigma)],
            1,
            seed=epoch.epoch,
        )
        quantization_error, _, topographic_error = map_errors(
            points, reference_weights, 20
        )
        assert epoch.quantization_error == pytest.approx(quantization_error, rel=0.1)
        assert epoch.topographic_error <= topographic_error + 0.15


def test_mini_batch_training(spark, data_dir, tables):
    points = standardize(tables.rows()[1], 1)
    history = (
        map_fits.som_minibatch_train_history(spark, data_dir)
        .toPandas()
        .sort_values("epoch")
    )
    assert history.epoch.tolist() == list(range(200))
    assert_allclose(history[["eta", "sigma"]], MINI_BATCH_RATES)
    for epoch in history.iloc[[0, 1, 10, 30, 60, 199]].itertuples():
        errors = map_errors(points, np.reshape(epoch.weights, (25, 8)), 5)
        assert_allclose(
            [epoch.quantization_error, epoch.topographic_error], errors[1:], rtol=1e-9
        )
    _, mean_squared_distance, topographic_error = map_errors(
        points, train_reference_map(points, 5), 5
    )
    assert history.quantization_error.iloc[-1] <= 1.15 * mean_squared_distance
    assert history.topographic_error.iloc[-1] <= topographic_error + 0.15


def test_grid_size_comparison(spark, data_dir, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(map_fits, "run_folder", lambda spark, purpose: str(tmp_path))
    points = standardize(tables.rows()[1], 1)
    summary = (
        map_fits.som_grid_size_comparison(spark, data_dir).orderBy("side").collect()
    )
    assert [row[:3] for row in summary] == [
        (side, side * side, len(points)) for side in (5, 10, 20)
    ]
    for row in summary:
        quantization_error, _, topographic_error = map_errors(
            points, train_reference_map(points, row.side), row.side
        )
        assert row.quantization_error == pytest.approx(quantization_error, rel=0.1)
        assert row.topographic_error <= topographic_error + 0.15
        bmus, _, _ = find_two_nearest_units(
            points, SnapshotTables(tmp_path).codebook(f"grid_{row.side}x{row.side}")
        )
        assert row.empty_units == row.n_units - len(set(bmus))


def test_single_online_epoch(spark, data_dir, tables):
    points = tables.scale(tables.rows()[1])
    weights = collect_weights(map_fits.som_online_epoch(spark, data_dir))
    expected = train_sequential_map(
        points, tables.codebook("grid_20x20"), 20, [(0.1, 5)], 1
    )
    assert map_errors(points, weights, 20)[0] == pytest.approx(
        map_errors(points, expected, 20)[0], rel=0.1
    )
    assert mean_neighbor_distance(weights, 20) == pytest.approx(
        mean_neighbor_distance(expected, 20), rel=0.2
    )


@pytest.mark.also_on_odd_rows
def test_single_mini_batch_epoch(spark, data_dir, tables):
    points = tables.scale(tables.rows()[1])
    weights = collect_weights(map_fits.som_minibatch_epoch(spark, data_dir))
    expected = train_sequential_map(
        points, tables.codebook("grid_5x5"), 5, MINI_BATCH_RATES[10:11], 32
    )
    assert map_errors(points, weights, 5)[1] == pytest.approx(
        map_errors(points, expected, 5)[1], rel=0.15
    )


@pytest.mark.also_on_odd_rows
def test_full_batch_refit(spark, data_dir, tables):
    sigmas = [sigma for _, sigma in MINI_BATCH_RATES[:10]]
    expected = train_batch_map(
        tables.scale(tables.rows()[1]), tables.codebook("grid_20x20"), 20, sigmas
    )
    result = map_fits.som_fit_resumable(spark, data_dir).toPandas()
    assert_allclose(
        result.pivot(index="unit", columns="feature", values="weight")[FEATURES],
        expected,
        atol=1e-9,
    )


@pytest.mark.also_on_odd_rows
def test_training_on_embeddings(spark, data_dir, tables):
    points = standardize(tables.vectors()[1], 1)
    cells = map_fits.som_fit_embeddings(spark, data_dir).toPandas().sort_values("unit")
    bmus, _, distances = find_two_nearest_units(points, np.stack(cells.weights))
    assert cells.hits.tolist() == np.bincount(bmus, minlength=25).tolist()
    assert (
        np.mean(distances**2)
        <= 1.03 * map_errors(points, train_reference_map(points, 5), 5)[1]
    )


def test_streaming_training_reduces_quantization_error_on_archive(
    spark, data_dir, tables
):
    points = tables.scale(tables.rows()[1])
    result = live.stream_som_training(spark, data_dir)
    assert result.first().n_trained == len(tables.rows(table="snapshot_feed")[0])
    assert (
        map_errors(points, collect_weights(result), 20)[1]
        < map_errors(points, tables.codebook("grid_20x20"), 20)[1]
    )
