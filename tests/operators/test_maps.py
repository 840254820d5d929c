from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal

from neurotab.functions import nearest
from neurotab.functions.columns import vector
from neurotab.functions.nearest import (
    nearest_units,
    nearly_nearest_unit,
    find_nearest_units_pruned,
)
from neurotab.operators import blocks, som_maps, som_training
from neurotab.operators.som import (
    Codebook,
    assign,
    assign_two,
    random_codebooks,
    unit_distances,
)
from neurotab.operators.som_training import (
    MINI_BATCH,
    MapSchedule,
    compute_map_errors,
    train_maps,
    train_one_epoch,
)
from tests import brute_force
from tests.building import NAN, make_feature_df, make_noisy_examples, collect_tuples

# The grid is 3 wide by 2 high to catch swapped axes. Two of the points lie halfway between units.
GRID = Codebook(
    3, np.array([[0, 0], [1, 0], [5, 0], [0, 3], [1, 1], [5, 3]], dtype=float)
)
POINTS = [[0, 0], [0.5, 0], [0, 1], [5, 1], [4, 3]]
LABELS = [1, 0, 1, 0, 1]


@pytest.fixture
def placed(spark):
    df, columns = make_feature_df(spark, POINTS, LABELS)
    return assign(df, GRID, vector(columns))


def train(spark, schedule, partitions=3, **kwargs):
    df, columns = make_feature_df(
        spark, make_noisy_examples(600)[0], partitions=partitions
    )
    return train_maps(
        df, columns, random_codebooks(spark, {"map": (4, 3)}, 3), schedule, **kwargs
    )["map"]


@settings(deadline=None)
@given(
    arrays(int, (20, 3), elements=st.integers(-3, 3)),
    arrays(int, st.tuples(st.integers(2, 40), st.just(3)), elements=st.integers(-3, 3)),
    st.sampled_from([2.0**-80, 1.0, 2.0**62, 2.0**200]),
    st.sampled_from([0, 1000, 2**30]),
)
def test_nearest_units_is_exact_with_ties_at_any_scale(points, weights, scale, offset):
    points = (points + offset) * scale
    weights = (weights + offset) * scale
    best_units, second_units, distances = brute_force.find_two_nearest_units(
        points, weights
    )
    units, squared_distances = nearest_units(points, weights, 2)
    assert_array_equal(units, [best_units, second_units])
    assert_allclose(np.sqrt(squared_distances[0]), distances)


def test_two_nearest_units_are_distinct_when_distances_overflow():
    assert nearest_units(np.array([[1e200, 0.0]]), GRID.weights, 2)[0].tolist() == [
        [0],
        [1],
    ]


@pytest.mark.parametrize("offset", [0, 1e4])
def test_approximate_search_is_accurate_and_consistent_for_duplicate_points(offset):
    weights = make_noisy_examples(500, 8, seed=1)[0].repeat(2, axis=0) + offset
    points = np.tile(
        np.vstack([make_noisy_examples(301, 8)[0] + offset, weights[:30] + 1e-7]),
        (3, 1),
    )
    (units,), (squared_distances,) = nearly_nearest_unit(points, weights)
    best_units, _, distances = brute_force.find_two_nearest_units(points, weights)
    assert_allclose(squared_distances, ((points - weights[units]) ** 2).sum(axis=1))
    assert (np.sqrt(squared_distances) <= 1.1 * distances).all() and np.mean(
        units == best_units
    ) > 0.99
    assert (units.reshape(3, -1) == units[:331]).all()


def test_unit_distances_rejects_maps_above_max_units(spark):
    df, columns = make_feature_df(spark, POINTS)
    with pytest.raises(ValueError, match="every row 6 times"):
        unit_distances(df, GRID, vector(columns), max_units=5)


def test_ties_resolve_to_lowest_unit_and_diagonals_are_not_adjacent(spark):
    df, columns = make_feature_df(spark, [*POINTS, [NAN, 0]])
    assigned_df = assign_two(df, GRID, vector(columns)).select(
        "id", "best_unit", "second_unit", "adjacent"
    )
    assert [row[1:] for row in collect_tuples(assigned_df)] == [
        (0, 1, True),
        (0, 1, True),
        (0, 4, False),
        (2, 5, True),
        (5, 2, True),
        (None, None, None),
    ]


@pytest.mark.parametrize("n_units", [2, 900])
def test_assign_finds_nearest_unit_on_unordered_map(spark, n_units):
    points = 3 * make_noisy_examples(3000, 6)[0]
    weights = make_noisy_examples(n_units, 6, seed=1)[0]
    df, columns = make_feature_df(spark, points)
    result = assign(df, Codebook(2, weights), vector(columns)).orderBy("id").toPandas()
    best_units, _, distances = brute_force.find_two_nearest_units(points, weights)
    assert_array_equal(result.unit, best_units)
    assert_allclose(result.distance, distances)


def test_compute_map_errors(spark):
    assert compute_map_errors(*make_feature_df(spark, POINTS), {"map": GRID})[
        "map"
    ] == pytest.approx((5, 3, 0.7, 0.65, 0.2))


def test_hit_and_label_maps_include_empty_units(placed):
    assert [row[3:] for row in collect_tuples(som_maps.hit_map(placed, GRID))] == [
        (n, n / 5) for n in (3, 0, 1, 0, 0, 1)
    ]
    assert [
        row[-1] for row in collect_tuples(som_maps.label_map(placed, GRID, "label"))
    ] == [2 / 3, 0, 0, 0, 0, 1]
    unfilled_df = som_maps.label_map(placed, GRID, "label", empty_value=None)
    assert [row[-1] for row in collect_tuples(unfilled_df)] == [
        2 / 3,
        None,
        0,
        None,
        None,
        1,
    ]


def test_u_matrix(spark):
    cells = som_maps.u_matrix(GRID.table(spark)).orderBy("unit").toPandas()
    assert cells.n_neighbours.tolist() == [3, 5, 3, 3, 5, 3]
    assert_allclose(
        cells.u_value,
        [1.804738, 2.832456, 3.707702, 2.799449, 2.649105, 4.157379],
        atol=1e-6,
    )


def test_winding_connected_component_forms_one_region(placed):
    weight_grid = np.array(
        [[0, 0, 0, 0], [9, 9, 9, 0], [0, 0, 0, 0], [0, 9, 9, 9], [0, 0, 0, 5]],
        dtype=float,
    )
    regions_df = som_maps.regions(
        placed, Codebook(4, weight_grid.reshape(-1, 1)), "label", max_gap=0.35
    )
    assert collect_tuples(regions_df) == [
        (0, 13, 4, 0.5),
        (4, 3, 1, 1.0),
        (13, 3, 0, 0.0),
        (19, 1, 0, 0.0),
    ]


def test_single_row_update_matches_online_rule(spark):
    df, columns = make_feature_df(spark, [POINTS[2]])
    updated = train_one_epoch(
        df, "id", columns, GRID, MapSchedule(1, batch_size=1, sigma=1.0)
    )
    assert_allclose(
        updated.weights,
        brute_force.train_sequential_map(
            np.array([POINTS[2]]), GRID.weights, 3, [(0.1, 1)], 1
        ),
    )


def test_single_batch_update_matches_mini_batch_rule(spark):
    df, columns = make_feature_df(spark, POINTS)
    updated = train_one_epoch(
        df, "id", columns, GRID, MapSchedule(1, batch_size=32, sigma=1.0), slices=1
    )
    assert_allclose(
        updated.weights,
        brute_force.train_sequential_map(
            np.array(POINTS), GRID.weights, 3, [(0.1, 1)], 32
        ),
    )
    assert_allclose(updated.weights[0], [0.030100, 0.027632], atol=1e-6)


def test_unit_with_no_rows_in_its_neighbourhood_is_unchanged(spark):
    schedule = MapSchedule(1, batch_size=None, sigma=0.0)
    (epoch,) = train_maps(*make_feature_df(spark, POINTS), {"map": GRID}, schedule)[
        "map"
    ]
    assert_allclose(
        epoch.codebook.weights, [[1 / 6, 1 / 3], [1, 0], [5, 1], [0, 3], [1, 1], [4, 3]]
    )


def test_every_epoch_reassigns_all_rows_even_after_small_updates(spark, monkeypatch):
    original_scan, scan_calls = som_training._scan, []

    def spy_scan(data_blocks, codebooks):
        stats = original_scan(data_blocks, codebooks)
        scan_calls.append((codebooks["map"].weights, stats["map"].hits.sum()))
        return stats

    monkeypatch.setattr(som_training, "_scan", spy_scan)
    history = train(
        spark, replace(MINI_BATCH, epochs=12, eta_decay=0.5, sigma_decay=0.5)
    )
    assert [epoch for epoch, _, _ in history] == list(range(12))
    for (_, codebook, errors), (weights, n_rows) in zip(
        history, scan_calls[1:], strict=True
    ):
        assert n_rows == 600 and np.array_equal(weights, codebook.weights)
        assert_allclose(
            errors[2:],
            brute_force.map_errors(make_noisy_examples(600)[0], codebook.weights, 4),
            rtol=1e-12,
        )


def test_resumed_training_matches_uninterrupted_run(spark, tmp_path):
    schedule = replace(MINI_BATCH, epochs=5)
    assert len(train(spark, schedule, progress_dir=str(tmp_path), stop_after=2)) == 2
    resumed = train(spark, schedule, partitions=7, progress_dir=str(tmp_path))
    assert_allclose(
        resumed[-1].codebook.weights,
        train(spark, schedule)[-1].codebook.weights,
        atol=1e-12,
    )
    checkpoint_df = spark.read.parquet(str(tmp_path)).select(
        "epoch", "quantization_error", "topographic_error"
    )
    assert collect_tuples(checkpoint_df) == [
        (epoch, errors.quantization_error, errors.topographic_error)
        for epoch, _, errors in resumed
    ]


def test_codebook_requires_at_least_two_units():
    with pytest.raises(ValueError, match="two units"):
        Codebook(1, np.zeros((1, 2)))


@settings(deadline=None)
@given(
    arrays(int, (20, 3), elements=st.integers(-2, 2)),
    arrays(int, st.tuples(st.integers(2, 70), st.just(3)), elements=st.integers(-9, 9)),
    st.sampled_from([2.0**-80, 2.0**-66, 1.0, 2.0**58, 2.0**62, 2.0**200]),
    st.sampled_from([0, 1000, 2**30]),
)
def test_pruned_search_is_exact_with_ties_at_any_scale(points, weights, scale, offset):
    points = (points + offset) * scale
    weights = (weights + offset) * scale
    assert_array_equal(
        find_nearest_units_pruned(points, weights, 2),
        brute_force.find_two_nearest_units(points, weights)[:2],
    )


def test_pruned_search_scores_only_nearby_units_for_clustered_rows(monkeypatch):
    points = make_noisy_examples(5000, 2)[0]
    weights = make_noisy_examples(400, 2, seed=1)[0]
    points[:1000] = points[0]
    original_lowest_products = nearest._lowest_products
    pair_counts = []

    def spy_lowest_products(basis, augmented, count):
        pair_counts.append(len(basis) * augmented.shape[1])
        return original_lowest_products(basis, augmented, count)

    monkeypatch.setattr(nearest, "_lowest_products", spy_lowest_products)
    monkeypatch.setattr(blocks, "CLUSTER_ROWS", 100)
    monkeypatch.setattr(blocks, "GATHERED_VALUES", 6000)
    clusters = [
        cluster
        for matrix in blocks._rebatch_matrices(np.split(points, 10))
        for cluster in blocks._split_into_clusters(matrix)
    ]
    assert (
        sorted(np.vstack(clusters).tolist()) == sorted(points.tolist())
        and max(map(len, clusters)) <= 100
    )
    for cluster in clusters:
        assert_array_equal(
            find_nearest_units_pruned(cluster, weights, 2),
            brute_force.find_two_nearest_units(cluster, weights)[:2],
        )
    assert sum(pair_counts) < 0.15 * len(points) * len(weights)


@pytest.mark.parametrize("move", [0.0, 0.02, 0.5])
def test_incremental_matcher_stats_match_full_search_for_any_codebook_drift(
    spark, move
):
    points = make_noisy_examples(3000)[0]
    initial = Codebook(4, make_noisy_examples(12, seed=1)[0])
    directions = make_noisy_examples(12, seed=2)[0]
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    previous, updated = (
        Codebook(4, initial.weights + step_size * directions)
        for step_size in (-0.004, move)
    )
    high_error_stats = som_training.MapStats(
        *som_training._compute_stats(initial, points)
    )._replace(distance=1e4)
    with blocks.packed(
        *make_feature_df(spark, points)
    ) as cache, som_training._IncrementalMatcher(cache) as matcher:
        matcher.follow({"map": previous}, {"map": initial}, {"map": high_error_stats})
        stats = som_training._scan(matcher, {"map": updated})["map"]
        assert matcher._noted.table.is_cached
    assert not matcher._noted.table.is_cached
    membership = (
        brute_force.find_two_nearest_units(points, updated.weights)[0]
        == np.arange(12)[:, None]
    )
    assert_array_equal(stats.hits, membership.sum(axis=1))
    assert_allclose(stats.sums, membership @ points, rtol=0, atol=1e-10)
    assert_allclose(
        stats.errors()[2:],
        brute_force.map_errors(points, updated.weights, 4),
        rtol=1e-12,
    )


def test_stable_codebook_requires_search_only_for_boundary_rows():
    points = make_noisy_examples(3000)[0]
    codebook = Codebook(4, make_noisy_examples(12, seed=1)[0])
    match_cache = som_training._build_match_cache(
        {"map": som_training._ReferenceCodebook(codebook, 1e-3)}, points
    )
    _, boundary_rows, (stable_hits, *_) = match_cache["map"]
    assert (
        0 < len(boundary_rows) < 100 and len(boundary_rows) + stable_hits.sum() == 3000
    )
