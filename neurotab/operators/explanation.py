"""Per-prediction feature attribution with exact Shapley values (Štrumbelj and Kononenko, 2014).

For a given row, the value of a coalition (a feature subset) is the network's output with those features at the row's
values and all others at their center. A feature's Shapley value is its marginal contribution averaged over all feature
permutations. Each coalition is scored once per tile of rows within its partition, with no sampling and no shuffle.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.arrays import (
    apply_tiled,
    to_matrix_with_invalid_mask,
    sigmoid,
    to_list_array,
)
from neurotab.operators.network import Network
from neurotab.operators.scaling import Scaler

# Each extra feature doubles the compute and the per-task memory for coalition values (25 MB at this limit).
MAX_EXPLAINED_FEATURES = 12


def explain_predictions(df: DataFrame, scaler: Scaler, network: Network) -> DataFrame:
    """Add `probability`, `base_probability` and one NAME_contribution per feature to a batch or streaming DataFrame.

    The base probability is the value of the empty coalition, and a row's contributions sum to its probability minus
    the base. A feature at its center contributes exactly 0. If any feature is non-finite, only the base is populated.
    """
    n_features = len(scaler.columns)
    if n_features > MAX_EXPLAINED_FEATURES:
        raise ValueError(
            f"Exact contributions take at most {MAX_EXPLAINED_FEATURES} features, not {n_features}."
        )

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        values, invalid_mask = to_matrix_with_invalid_mask(vectors, n_features)
        return to_list_array(
            apply_tiled(partial(_explain_tile, network), values), invalid_mask
        )

    explanation = F.col("_explained")
    output_columns = {
        "probability": explanation[n_features],
        "base_probability": F.lit(
            apply_tiled(network.output, np.zeros((1, n_features))).item()
        ),
        **{
            f"{name}_contribution": explanation[i]
            for i, name in enumerate(scaler.columns)
        },
    }
    return (
        df.withColumn("_explained", shapley_values(scaler.vector()))
        .withColumns(output_columns)
        .drop("_explained")
    )


def _explain_tile(network: Network, tile: np.ndarray) -> np.ndarray:
    """Return one row of contributions per feature, then a row of outputs, for a scaled (features, samples) tile."""
    n_features, n_samples = tile.shape
    values = _coalition_values(network, tile)
    # Shapley weight of each coalition: the fraction of permutations in which exactly its members precede the feature.
    weights_by_size = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    weights = weights_by_size[np.bitwise_count(np.arange(len(values) // 2))]

    def compute_contribution(feature_idx: int) -> np.ndarray:
        # Blocks of coalitions without the feature alternate with blocks of the same coalitions with it.
        without_feature, with_feature = values.reshape(
            -1, 2, 1 << feature_idx, n_samples
        ).swapaxes(0, 1)
        return weights @ (with_feature - without_feature).reshape(-1, n_samples)

    return np.vstack([*map(compute_contribution, range(n_features)), values[-1]])


def _coalition_values(network: Network, tile: np.ndarray) -> np.ndarray:
    """Return one row of network outputs per coalition, indexed by the bitmask of its features.

    Coalitions differ only in which first-layer weights are masked, so they share one copy of the inputs. A trailing
    input of 1 folds that layer's biases into the matmul; adding them separately would cost more than the matmul itself.
    """
    n_features, n_samples = tile.shape
    first_layer, *remaining_layers = network.layers
    subnetwork = Network(network.sizes[1:], network.parameters[first_layer.size :])
    inputs = np.vstack([tile, np.ones(n_samples)])
    masks = (np.arange(1 << n_features)[:, None] >> np.arange(n_features)) & 1
    values = np.empty((len(masks), n_samples))
    preactivations = np.empty((len(first_layer), n_samples))
    for i, mask in enumerate(np.column_stack([masks, np.ones(len(masks))])):
        np.matmul(first_layer * mask, inputs, out=preactivations)
        values[i] = (
            subnetwork.output(np.maximum(preactivations, 0.0, out=preactivations))
            if remaining_layers
            else sigmoid(preactivations)
        )
    return values
