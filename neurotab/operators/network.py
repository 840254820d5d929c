"""Feed-forward binary classifiers (ReLU hidden layers, one sigmoid output) and their scoring functions.

Networks are serialized with the tasks, so scoring needs no shuffle and multiple networks share a single scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.arrays import (
    TILE_ROWS,
    apply_tiled,
    to_matrix_with_invalid_mask,
    sigmoid,
    to_list_array,
)
from neurotab.functions.columns import named, predicted_label, string_array_literal
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.operators.blocks import packed
from neurotab.operators.folding import fold_columns
from neurotab.operators.ordering import BATCH_SIZE, exact_quantiles
from neurotab.operators.scaling import Scaler, fit_scaler
from neurotab.sources.tables import create_small_df


def layer_views(sizes: Sequence[int], parameters: np.ndarray) -> list[np.ndarray]:
    """Return one matrix view of the flat parameters per layer. Each row holds a neuron's weights, then its bias.

    Leading axes are preserved, so stacked networks produce stacked matrices.
    """
    views, start = [], 0
    for n_inputs, n_neurons in pairwise(sizes):
        end = start + n_neurons * (n_inputs + 1)
        views.append(
            parameters[..., start:end].reshape(
                *parameters.shape[:-1], n_neurons, n_inputs + 1
            )
        )
        start = end
    return views


@dataclass(frozen=True)
class Network:
    """A network's layer `sizes` (input, hidden, output) and flat `parameters`, laid out as in `layer_views`."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def random(
        cls, n_inputs: int, hidden_sizes: Sequence[int], seed: int = DEFAULT_SEED
    ) -> "Network":
        """Initialize each layer's weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
        sizes = (n_inputs, *hidden_sizes, 1)
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, fan_out * (fan_in + 1)) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layers))

    @property
    def layers(self) -> list[np.ndarray]:
        """The parameter matrix of each layer."""
        return layer_views(self.sizes, self.parameters)

    def output(self, activations: np.ndarray) -> np.ndarray:
        """Run a forward pass and return a row vector with the probability of label 1 for each input column."""
        *hidden_layers, output_layer = self.layers
        for layer in hidden_layers:
            activations = layer[:, :-1] @ activations
            activations += layer[:, -1:]
            np.maximum(activations, 0.0, out=activations)
        return sigmoid(output_layer[:, :-1] @ activations + output_layer[:, -1:])


def predict_probabilities(networks: Sequence[Network], inputs: Column) -> Column:
    """Return an array of each network's probability for the `inputs` array, with nulls if any input is non-finite."""

    @F.arrow_udf("array<double>")
    def score_batch(vectors: pa.Array) -> pa.Array:
        values, invalid_mask = to_matrix_with_invalid_mask(
            vectors, networks[0].sizes[0]
        )
        outputs = apply_tiled(
            lambda tile: np.vstack([network.output(tile) for network in networks]),
            values,
        )
        return to_list_array(outputs, invalid_mask)

    return score_batch(inputs)


def predict(df: DataFrame, network: Network, inputs: Column) -> DataFrame:
    """Add `probability` and `predicted` columns to a batch or streaming DataFrame."""
    scored_df = df.withColumn(
        "probability", predict_probabilities([network], inputs)[0]
    )
    return scored_df.withColumn("predicted", predicted_label(F.col("probability")))


def predict_per_network(
    df: DataFrame, networks: Mapping[str, Network], inputs: Column
) -> DataFrame:
    """Explode each row into one row per `network`, with that network's `probability` and `predicted` label."""
    probabilities = predict_probabilities(list(networks.values()), inputs)
    return (
        df.select(
            "*", F.posexplode_outer(probabilities).alias("network", "probability")
        )
        .withColumn("network", string_array_literal(networks)[F.col("network")])
        .withColumn("predicted", predicted_label(F.col("probability")))
    )


@dataclass(frozen=True)
class Loss:
    """Mean squared error, both as the unweighted mean of batch means and as the mean over rows."""

    n_rows: int
    n_batches: int
    batch_mean: float | None
    row_mean: float | None


def compute_losses(
    df: DataFrame,
    row_id: str,
    columns: Sequence[str],
    label: str,
    networks: Sequence[Network],
    batch_size: int = BATCH_SIZE,
) -> list[Loss]:
    """Compute each network's loss over rows batched in id order.

    Rows in full batches all have the same weight, so only the final partial batch has to be identified. This avoids
    a global sort and row numbering.
    """
    predict_fns = [network.output for network in networks]
    n_rows, sse = _sum_squared_errors(df, columns, label, predict_fns)
    if not n_rows:
        return [Loss(0, 0, None, None)] * len(networks)
    n_full_batches, remainder = divmod(n_rows, batch_size)
    batch_mse_sums = sse / batch_size
    if remainder:
        _, tail_sse = _sum_squared_errors(
            df.orderBy(named(row_id).desc()).limit(remainder),
            columns,
            label,
            predict_fns,
        )
        batch_mse_sums += tail_sse * (1 / remainder - 1 / batch_size)
    n_batches = n_full_batches + bool(remainder)
    means = zip(
        (batch_mse_sums / n_batches).tolist(), (sse / n_rows).tolist(), strict=True
    )
    return [
        Loss(n_rows, n_batches, batch_mean, row_mean) for batch_mean, row_mean in means
    ]


def feature_importance(
    df: DataFrame, columns: Sequence[str], label: str, network: Network
) -> DataFrame:
    """Rank features by `masked_mse`, the network's error when only that feature is replaced with its mean."""

    def make_masked_predictor(
        feature_idx: int, mean: float
    ) -> Callable[[np.ndarray], np.ndarray]:
        mask = np.arange(len(columns))[:, None] == feature_idx
        return lambda tile: network.output(np.where(mask, mean, tile))

    masked_fns = [
        make_masked_predictor(idx, mean)
        for idx, mean in enumerate(fit_scaler(df, columns).centers)
    ]
    n_rows, sse = _sum_squared_errors(df, columns, label, [network.output, *masked_fns])
    base_mse, *masked_mses = (sse / n_rows).tolist() if n_rows else [None] * len(sse)
    ranking = np.argsort(-sse[1:], kind="stable")
    records = (
        (columns[idx], base_mse, masked_mses[idx], rank)
        for rank, idx in enumerate(ranking, start=1)
    )
    schema = "feature string, base_mse double, masked_mse double, importance_rank int"
    return create_small_df(df.sparkSession, records, schema)


def feature_effects(
    df: DataFrame, scaler: Scaler, network: Network, parts: int = 20
) -> DataFrame:
    """Compute partial dependence: the `mean_probability` over finite rows with one feature fixed at each quantile."""
    quantiles = exact_quantiles(df, scaler.columns, parts)
    grid = [
        (idx, *point)
        for idx, name in enumerate(scaler.columns)
        for point in enumerate(quantiles[name], 1)
    ]

    def sum_probabilities(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(grid))
        for chunk in np.array_split(values, len(values) // TILE_ROWS + 1):
            for grid_idx, (feature_idx, _, value) in enumerate(grid):
                tile = chunk.T.copy()
                tile[feature_idx] = (
                    value - scaler.centers[feature_idx]
                ) / scaler.spreads[feature_idx]
                totals[grid_idx] += network.output(tile).sum()
        return totals

    with packed(scaler.apply(df), scaler.columns) as blocks:
        means = (
            (blocks.total(sum_probabilities) / blocks.n_rows).tolist() if grid else []
        )
    records = (
        (scaler.columns[feature_idx], point_no, value, blocks.n_rows, mean)
        for (feature_idx, point_no, value), mean in zip(grid, means, strict=True)
    )
    schema = "feature string, point_no int, feature_value double, n_rows long, mean_probability double"
    return create_small_df(df.sparkSession, records, schema)


def _sum_squared_errors(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    predict_fns: Sequence[Callable[[np.ndarray], np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Return the row count and the sum of squared errors (SSE) of each prediction function."""

    def compute_partial_sse(values: np.ndarray) -> tuple[int, np.ndarray]:
        sse = np.zeros(len(predict_fns))
        for chunk in np.array_split(values, len(values) // TILE_ROWS + 1):
            tile = np.ascontiguousarray(chunk.T)
            errors = (
                np.vstack([predict_fn(tile[:-1]) for predict_fn in predict_fns])
                - tile[-1]
            )
            sse += np.sum(errors * errors, axis=1)
        return len(values), sse

    return fold_columns(df, [*columns, label], compute_partial_sse) or (
        0,
        np.zeros(len(predict_fns)),
    )
