import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from neurotab.functions.coding import CodedMatrix
from neurotab.operators import blocks, network_training
from neurotab.operators.backpropagation import Gradient, split_inputs_and_targets
from neurotab.operators.network import Network, compute_losses, predict
from neurotab.operators.network_training import (
    NetworkSettings,
    TrainingState,
    train_full_batch,
    train_networks,
)
from neurotab.sources.tables import create_small_df
from tests.brute_force import predict_network, train_network_on_batches
from tests.building import NAN, make_feature_df, make_noisy_examples

SMALL_NETWORK_SETTINGS = NetworkSettings(
    hidden_sizes=(5, 3), weight_decay=0.01, epochs=6
)


def to_weights_and_biases(network):
    return [(layer[:, :-1], layer[:, -1]) for layer in network.layers]


def flatten_layers(layers):
    return np.concatenate([np.column_stack(layer).ravel() for layer in layers])


def get_final_parameters(histories, name="net"):
    return histories[name][-1].network.parameters


def train(spark, settings, partitions=3, examples=None, **kwargs):
    df, columns = make_feature_df(
        spark, *(examples or make_noisy_examples(700)), partitions
    )
    return train_networks(df, "id", columns, "label", settings, **kwargs)


def test_initial_weights_span_initialization_range():
    hidden_layer, output_layer = Network.random(16, [400]).layers
    assert (
        0.24 < np.abs(hidden_layer).max() <= 0.25
        and 0.049 < np.abs(output_layer).max() <= 0.05
    )


def test_predicts_zero_at_threshold_and_null_for_invalid_vectors(spark):
    vectors = [[0.0], [1e-9], [1e300], [-1e300], [NAN], [None], [], [1.0, 2.0], None]
    df = create_small_df(spark, enumerate(vectors), "id int, v array<double>").coalesce(
        1
    )
    predictions = (
        predict(df, Network((1, 1), np.array([1.0, 0.0])), F.col("v"))
        .orderBy("id")
        .collect()
    )
    assert [row.predicted for row in predictions] == [
        0,
        1,
        1,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert predictions[0].probability == 0.5


def test_scores_are_independent_of_position_in_batch(spark):
    inputs = F.expr("transform(sequence(1, 47), k -> sin(k * (id % 7)))")
    scored_df = predict(
        spark.range(0, 30_011, 1, 3), Network.random(47, [64, 13]), inputs
    )
    assert scored_df.select("probability").distinct().count() == 7


def test_batch_mean_loss_weights_partial_and_full_batches_equally(spark):
    df, columns = make_feature_df(spark, np.log([[9], [1], [0.25]]), [1, 1, 0])
    (loss,) = compute_losses(
        df,
        "id",
        columns,
        "label",
        [Network((1, 1), np.array([1.0, 0.0]))],
        batch_size=2,
    )
    assert (loss.n_rows, loss.n_batches) == (3, 2)
    assert (loss.batch_mean, loss.row_mean) == pytest.approx((0.085, 0.1))


def test_gradient_matches_finite_differences(spark):
    inputs, labels = make_noisy_examples(1200)
    initial = Network.random(3, [5, 3])
    settings = replace(
        SMALL_NETWORK_SETTINGS, weight_decay=0.0, learning_rate=1.0, epochs=1
    )
    updated = get_final_parameters(
        train_full_batch(
            *make_feature_df(spark, inputs, labels, 2),
            "label",
            {"net": settings},
            {"net": initial},
        )
    )

    def compute_mse(parameters):
        return np.mean(
            (
                predict_network(
                    to_weights_and_biases(Network(initial.sizes, parameters)), inputs
                )
                - labels
            )
            ** 2
        )

    deltas = 1e-7 * np.eye(len(updated))
    numerical_gradient = [
        (
            compute_mse(initial.parameters + delta)
            - compute_mse(initial.parameters - delta)
        )
        / 2e-7
        for delta in deltas
    ]
    assert_allclose(initial.parameters - updated, numerical_gradient, atol=1e-7)


def test_single_shard_matches_sequential_sgd(spark):
    inputs, labels = make_noisy_examples(700)
    permutations = [
        np.random.default_rng([42, epoch, 0]).permutation(700)
        for epoch in range(SMALL_NETWORK_SETTINGS.epochs)
    ]
    batches = [
        (inputs[idx], labels[idx])
        for order in permutations
        for idx in np.split(order, range(32, 700, 32))
    ]
    layers, batch_losses = train_network_on_batches(
        to_weights_and_biases(Network.random(3, [5, 3])), batches, 0.01, 0.9, 0.01
    )

    histories = train(
        spark, {"net": SMALL_NETWORK_SETTINGS}, sharding=blocks.Sharding(shards=1)
    )
    assert_allclose(get_final_parameters(histories), flatten_layers(layers), atol=1e-12)
    epoch_losses = np.reshape(batch_losses, (SMALL_NETWORK_SETTINGS.epochs, -1)).mean(
        axis=1
    )
    assert_allclose(
        [state.train_loss for state in histories["net"]], epoch_losses, atol=1e-6
    )


def test_each_epoch_starts_from_previous_shard_average(spark):
    # With one batch per shard, averaging the shard updates is equivalent to one full-batch update.
    settings = replace(SMALL_NETWORK_SETTINGS, batch_size=700)
    initial_networks = {"net": Network.random(3, [5, 3])}
    full_batch_histories = train_full_batch(
        *make_feature_df(spark, *make_noisy_examples(700)),
        "label",
        {"net": settings},
        initial_networks,
    )
    assert_allclose(
        get_final_parameters(train(spark, {"net": settings})),
        get_final_parameters(full_batch_histories),
        rtol=1e-12,
    )


def test_parameters_stay_finite_with_very_large_input(spark):
    inputs, labels = make_noisy_examples(700)
    inputs[5, 1] = 1e45
    assert np.isfinite(
        get_final_parameters(
            train(spark, {"net": SMALL_NETWORK_SETTINGS}, examples=(inputs, labels))
        )
    ).all()


def test_results_are_independent_of_partitions_cores_and_other_networks(
    spark, monkeypatch
):
    settings = replace(SMALL_NETWORK_SETTINGS, dropout=0.25)
    baseline = get_final_parameters(train(spark, {"net": settings}, partitions=1))
    monkeypatch.setattr(blocks, "core_count", lambda df: 1)
    monkeypatch.setattr(network_training, "SHARDS_PER_STACK", 3)
    other_settings = NetworkSettings(hidden_sizes=(), batch_size=7, epochs=2)
    assert_allclose(
        get_final_parameters(
            train(spark, {"other": other_settings, "net": settings}, partitions=5)
        ),
        baseline,
        atol=1e-7,
    )
    assert not np.allclose(
        get_final_parameters(train(spark, {"net": settings}, seed=1)), baseline
    )


def test_dropout_applies_only_during_training(spark):
    inputs, labels = make_noisy_examples(700)
    final_state = train(
        spark, {"net": NetworkSettings(hidden_sizes=(8,), dropout=0.5, epochs=100)}
    )["net"][-1]
    assert (
        np.mean(
            (
                predict_network(to_weights_and_biases(final_state.network), inputs)
                - labels
            )
            ** 2
        )
        < 0.95 * final_state.train_loss
        < 0.2
    )


def test_hidden_layer_learns_nonlinear_decision_boundary(spark):
    inputs, _ = make_noisy_examples(3000, width=2)
    labels = inputs[:, 0] * inputs[:, 1] > 0
    histories = train(
        spark, {"net": NetworkSettings()}, examples=(inputs[:2000], labels[:2000])
    )
    assert (
        np.mean(
            (
                predict_network(
                    to_weights_and_biases(histories["net"][-1].network), inputs[2000:]
                )
                > 0.5
            )
            == labels[2000:]
        )
        > 0.95
    )


def test_resumed_training_matches_uninterrupted_run(spark, tmp_path):
    options = {"progress_dir": str(tmp_path)}
    assert (
        len(
            train(spark, {"net": SMALL_NETWORK_SETTINGS}, stop_after=2, **options)[
                "net"
            ]
        )
        == 2
    )
    resumed = train(spark, {"net": SMALL_NETWORK_SETTINGS}, partitions=5, **options)
    assert_array_equal(
        get_final_parameters(resumed),
        get_final_parameters(train(spark, {"net": SMALL_NETWORK_SETTINGS})),
    )
    checkpoint_rows = spark.read.parquet(str(tmp_path)).orderBy("epoch").collect()
    assert [row.train_loss for row in checkpoint_rows] == [
        state.train_loss for state in resumed["net"]
    ]


def test_rejects_checkpoint_from_different_data_or_settings(spark, tmp_path):
    train(spark, {"net": SMALL_NETWORK_SETTINGS}, progress_dir=str(tmp_path))
    with pytest.raises(ValueError, match="other settings or rows"):
        train(
            spark,
            {"net": replace(SMALL_NETWORK_SETTINGS, momentum=0.5)},
            progress_dir=str(tmp_path),
        )
    with pytest.raises(ValueError, match="other settings or rows"):
        train(
            spark,
            {"net": SMALL_NETWORK_SETTINGS},
            examples=make_noisy_examples(700, seed=1),
            progress_dir=str(tmp_path),
        )


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="2 rows have a label"):
        train(spark, {"net": SMALL_NETWORK_SETTINGS}, examples=(np.eye(3), [-1, 1, -1]))


def test_empty_input_leaves_weights_unchanged(spark):
    histories = train(
        spark, {"net": SMALL_NETWORK_SETTINGS}, examples=make_noisy_examples(0)
    )
    assert_array_equal(
        get_final_parameters(histories), Network.random(3, [5, 3]).parameters
    )


@pytest.mark.parametrize(
    "fault", [{"dropout": 1.0}, {"batch_size": 0}, {"hidden_sizes": (4, 0)}]
)
def test_rejects_invalid_settings(fault):
    with pytest.raises(ValueError, match="must"):
        NetworkSettings(**fault)


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_update_avoids_layer_sized_allocations():
    network = Network.random(8, [256])
    parameters = np.tile(network.parameters, (32, 1))
    velocity = np.zeros_like(parameters)
    gradient = Gradient(network.sizes, parameters, 32)
    inputs, targets = split_inputs_and_targets(np.ones((32, 32, 9)))

    def update():
        gradient.compute(inputs, targets)
        network_training._update(
            NetworkSettings(), parameters, velocity, gradient.values
        )

    assert measure_peak_bytes(update) < parameters.nbytes / 2


def make_epoch_runner(settings, shard_sizes):
    rng = np.random.default_rng(0)
    shards = [
        (shard_id, CodedMatrix.of(rng.random((size, 9)).round()))
        for shard_id, size in enumerate(shard_sizes)
    ]
    models = {
        "net": (
            settings,
            TrainingState.at_rest(Network.random(8, settings.hidden_sizes)),
        )
    }
    return shards, lambda task_shards: [
        sums["net"]
        for sums in network_training._train_shards(models, 42, 0, iter(task_shards))
    ]


def test_task_does_not_decode_all_shard_data_at_once():
    shards, run_epoch = make_epoch_runner(SMALL_NETWORK_SETTINGS, [20_000] * 32)
    assert measure_peak_bytes(lambda: run_epoch(shards)) < 0.4 * 32 * 20_000 * 9 * 8


def test_decode_chunk_size_does_not_affect_weights(monkeypatch):
    shards, run_epoch = make_epoch_runner(
        replace(SMALL_NETWORK_SETTINGS, dropout=0.25), [300, 417, 20, 320]
    )
    (expected,) = run_epoch(shards)
    monkeypatch.setattr(network_training, "STRETCH_VALUES", 1)
    assert_array_equal(run_epoch(shards)[0][1:3], expected[1:3])


def test_full_batch_size_updates_are_vectorized_across_uneven_shards(monkeypatch):
    shards, run_epoch = make_epoch_runner(
        replace(SMALL_NETWORK_SETTINGS, dropout=0.25, momentum=0.0),
        [5, 330, 320, 300, 64],
    )
    per_shard_results = [run_epoch([shard])[0] for shard in shards]
    original_update = network_training._update
    stack_sizes = []

    def spy_update(settings, parameters, *args):
        stack_sizes.append(len(parameters))
        original_update(settings, parameters, *args)

    monkeypatch.setattr(network_training, "_update", spy_update)
    for total, *partial_sums in zip(
        *run_epoch(shards), *per_shard_results, strict=True
    ):
        assert_allclose(total, sum(partial_sums), rtol=0, atol=1e-10)
    # The largest shard has ten full batches, and three shards end with a partial batch.
    assert (len(stack_sizes), sum(stack_sizes)) == (13, 34)
