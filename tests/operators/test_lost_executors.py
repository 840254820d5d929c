"""Training produces the same model when cached data is evicted between passes, as happens on executor loss."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.operators import blocks
from neurotab.operators.logistic import fit_logistic
from neurotab.operators.network_training import NetworkSettings, train_networks
from neurotab.operators.selection import select_forward
from neurotab.operators.som import Codebook
from neurotab.operators.som_training import MapSchedule, train_maps
from tests.building import make_feature_df, make_noisy_examples


def logistic_weights(rows, columns):
    return fit_logistic(rows, columns, "label").coefficients


def selection_costs(rows, columns):
    return [step.cost for step in select_forward(rows, columns, "label", 2)]


def network_weights(rows, columns):
    settings = {"net": NetworkSettings(hidden_sizes=(4,), dropout=0.2, epochs=3)}
    return train_networks(rows, "id", columns, "label", settings)["net"][
        -1
    ].network.parameters


def map_weights(rows, columns):
    codebook = Codebook(3, np.random.default_rng(0).random((6, len(columns))))
    return train_maps(
        rows, columns, {"map": codebook}, MapSchedule(epochs=3, batch_size=32)
    )["map"][-1].codebook.weights


@pytest.mark.parametrize(
    "fit", [logistic_weights, selection_costs, network_weights, map_weights]
)
def test_evicted_cache_is_recomputed(spark, monkeypatch, fit):
    monkeypatch.setattr(blocks, "MIN_TASK_VALUES", 100)
    fit_args = make_feature_df(spark, *make_noisy_examples(600), partitions=1)
    expected = fit(*fit_args)
    original_fold = blocks.fold
    evicted_rdds = []

    def fold_and_evict_cache(*args, **kwargs):
        result = original_fold(*args, **kwargs)
        evicted_rdds.extend(
            rdd.unpersist(True)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        )
        return result

    monkeypatch.setattr(blocks, "fold", fold_and_evict_cache)
    assert_allclose(fit(*fit_args), expected, rtol=0, atol=1e-12)
    assert evicted_rdds
