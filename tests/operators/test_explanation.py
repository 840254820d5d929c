"""Tests that feature contributions are Shapley values: mean marginal contributions over all feature permutations."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.functions.arrays import TILE_ROWS
from neurotab.operators.explanation import (
    MAX_EXPLAINED_FEATURES,
    _explain_tile,
    explain_predictions,
)
from neurotab.operators.network import Network
from neurotab.operators.scaling import Scaler
from neurotab.sources.tables import create_small_df
from tests.brute_force import predict_network, shapley_values
from tests.building import INF, NAN, make_feature_df, collect_tuples


def explain_random_network(spark, inputs, hidden_sizes=(6, 4)):
    """Return the explanations and layers of a random network, standardizing inputs with center 2 and scale 4."""
    df, columns = make_feature_df(spark, inputs)
    initial_network = Network.random(len(columns), hidden_sizes)
    network = Network(initial_network.sizes, 3 * initial_network.parameters)
    result_df = explain_predictions(
        df, Scaler(tuple(columns), (2,) * len(columns), (4,) * len(columns)), network
    )
    layers = [(layer[:, :-1], layer[:, -1]) for layer in network.layers]
    return result_df.orderBy("id").drop(*df.columns).toPandas(), layers


@pytest.mark.parametrize(("width", "hidden_sizes"), [(1, ()), (3, ()), (5, (6, 4))])
def test_contributions_match_brute_force_shapley_values(spark, width, hidden_sizes):
    scaled = np.random.default_rng(0).normal(size=(40, width))
    result, layers = explain_random_network(spark, 4 * scaled + 2, hidden_sizes)
    contributions = result[[f"x{i}_contribution" for i in range(width)]]
    assert_allclose(contributions, shapley_values(layers, scaled), rtol=0, atol=1e-12)
    assert_allclose(result.probability, predict_network(layers, scaled))
    assert_allclose(
        contributions.sum(axis=1),
        result.probability - result.base_probability,
        rtol=0,
        atol=1e-14,
    )


def test_handles_baseline_features_duplicate_rows_and_extreme_values(spark):
    edge_cases = [[NAN, 1, 1], [1, -INF, 1], [1e200, -1e150, 2], [2, 2, 2]]
    result, _ = explain_random_network(spark, [*edge_cases, *[[7.3, 2, -1.9]] * 3000])
    assert result.base_probability.nunique(dropna=False) == 1
    assert result[:2].drop(columns="base_probability").isna().all(axis=None) and result[
        2:
    ].notna().all(axis=None)
    assert result.iloc[3].tolist() == [result.base_probability[0]] * 2 + [0] * 3
    (distinct_row,) = result[4:].drop_duplicates().itertuples()
    assert distinct_row.x1_contribution == 0 != distinct_row.x0_contribution


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [(None, 1.0, 2.0), (1, 1.0, 2.0), (1, 1.0, 2.0), (2, None, 2.0)]
    df = create_small_df(spark, rows, "id long, a double, b double")
    model = Scaler(("a", "b"), (0, 0), (1, 1)), Network.random(2, [5])
    null_id, first, duplicate, incomplete = (
        row[3:] for row in collect_tuples(explain_predictions(df, *model))
    )
    assert null_id == first == duplicate and None not in first
    assert incomplete == (None, first[1], None, None)
    assert explain_predictions(df.limit(0), *model).collect() == []


def test_large_input_that_deactivates_neurons_preserves_precision():
    network = Network(
        (3, 2, 1), np.array([0.3, 0.2, -0.7, 0.1, 0.9, -0.4, 0.0, 0.2, 1.1, -0.6, 0.3])
    )
    scaled = np.array([[0.5, -1.5, 1e12], [1.5, 0.5, 1e200]])
    expected = shapley_values(
        [(layer[:, :-1], layer[:, -1]) for layer in network.layers], scaled
    )
    assert_allclose(
        _explain_tile(network, scaled.T)[:-1].T, expected, rtol=0, atol=1e-15
    )


def test_avoids_full_forward_pass_per_feature_subset(monkeypatch):
    width = 5
    input_widths = []
    original_output = Network.output
    monkeypatch.setattr(
        Network,
        "output",
        lambda network, inputs: input_widths.append(len(inputs))
        or original_output(network, inputs),
    )
    _explain_tile(Network.random(width, [16]), np.ones((width, TILE_ROWS)))
    assert input_widths.count(width) <= 1


def test_tile_peak_memory_stays_below_two_copies_of_coalition_values():
    network = Network.random(10, [16])
    tile = np.ones((10, TILE_ROWS))
    tracemalloc.start()
    try:
        _explain_tile(network, tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * 2 ** len(tile) * tile[0].nbytes


def test_rejects_too_many_features(spark):
    with pytest.raises(ValueError, match="at most"):
        explain_random_network(spark, np.zeros((1, MAX_EXPLAINED_FEATURES + 1)))
