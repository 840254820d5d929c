"""Single-machine reference implementations that share no code with the library under test."""

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd

FEATURES = "ct_health t_health ct_money t_money time_left bomb_planted ct_players_alive t_players_alive".split()


class SnapshotTables:
    """Read the snapshot tables in a directory with pandas."""

    def __init__(self, folder):
        self.folder = folder

    def read(self, name):
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    @property
    def doubles(self):
        columns = self.read("round_snapshots").select_dtypes(float).columns
        return [name for name in columns if name != "tournament_id"]

    def rows(self, columns=FEATURES, labelled=False, table="round_snapshots"):
        """Return the valid rows, deduplicated and sorted by ID, and their `columns` as a matrix.

        Rows are dropped if any of `columns` is non-finite or both teams are at full health.
        """
        pdf = self.read(table)
        pdf = pdf.drop_duplicates(pdf.columns[0]).sort_values(pdf.columns[0])
        pdf = pdf[np.isfinite(pdf[columns].astype(float)).all(axis=1)]
        pdf = pdf[(pdf.ct_health != 500) | (pdf.t_health != 500)]
        if "round_winner" in pdf:
            pdf = pdf.assign(label=pdf.round_winner.map({"CT": 1, "T": 0}))
        pdf = pdf.dropna(subset="label") if labelled else pdf
        return pdf.reset_index(drop=True), pdf[columns].to_numpy(float)

    def vectors(self):
        pdf = self.read("embeddings").dropna(subset="embedding").sort_values("vec_id")
        pdf = pdf[
            [
                len(vector) == 64 and np.isfinite(vector).all()
                for vector in pdf.embedding
            ]
        ]
        return pdf.reset_index(drop=True), np.stack(pdf.embedding).astype(float)

    def scale(self, values):
        scales = self.read("feature_scales").sort_values("feature_no")
        return (values - scales.center.to_numpy()) / scales.spread.to_numpy()

    def network(self, name):
        return neurons_to_layers(self.read("network_weights").query("network == @name"))

    def codebook(self, name):
        return np.stack(
            self.read("som_codebooks")
            .query("codebook == @name")
            .sort_values("unit")
            .weights
        )


def standardize(values, ddof, train_values=None):
    train_values = values if train_values is None else train_values
    std = np.where(
        np.ptp(train_values, axis=0) > 0, train_values.std(axis=0, ddof=ddof), 1
    )
    return (values - train_values.mean(axis=0)) / std


def principal_components(centered):
    """Fit PCA by singular value decomposition.

    Return the variances, sign-normalized loadings and number of components needed to explain over 95% of the variance.
    """
    _, singular_values, loadings = np.linalg.svd(centered, full_matrices=False)
    loadings *= np.sign([loading[np.abs(loading).argmax()] for loading in loadings])[
        :, None
    ]
    variances = singular_values**2 / (len(centered) - 1)
    return (
        variances,
        loadings,
        int(np.argmax(np.cumsum(variances) / variances.sum() > 0.95)) + 1,
    )


def sigmoid(values):
    return (1 + np.tanh(values / 2)) / 2


def logistic_fit(inputs, labels):
    """Fit L2-regularized logistic regression with a fixed Hessian bound; return the weights, then the intercept."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + penalty)
    coefs = np.zeros(design.shape[1])
    while True:
        step = inv_hessian_bound @ (
            design.T @ (sigmoid(design @ coefs) - np.asarray(labels)) + penalty @ coefs
        )
        coefs -= step
        if np.abs(step).max() < 1e-10:
            return coefs


def predict_logistic(coefs, inputs):
    return sigmoid(inputs @ coefs[:-1] + coefs[-1])


def forward_selection(values, labels, feature_names, n_steps):
    """Select features greedily, fitting one model per candidate; return their names and the cost after each step."""
    inputs, labels, selected, costs = (
        standardize(values, 0),
        np.asarray(labels, float),
        [],
        [],
    )

    def evaluate_candidate(feature_idx):
        subset = inputs[:, [*selected, feature_idx]]
        coefs = logistic_fit(subset, labels)
        log_odds = subset @ coefs[:-1] + coefs[-1]
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + coefs[:-1] @ coefs[:-1] / 2
        ) / len(labels)

    for _ in range(n_steps):
        candidate_costs = {
            i: evaluate_candidate(i)
            for i in np.flatnonzero(np.ptp(values, axis=0))
            if i not in selected
        }
        tied = [
            i
            for i, cost in candidate_costs.items()
            if cost <= min(candidate_costs.values()) + 1e-8
        ]
        selected.append(min(tied, key=feature_names.__getitem__))
        costs.append(candidate_costs[selected[-1]])
    return [feature_names[i] for i in selected], costs


def fit_softmax(inputs, class_indices):
    """Fit L2-regularized multinomial logistic regression and return the fitted class probabilities."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * inputs.shape[1] + [0.0])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 2 + penalty)
    targets = np.eye(class_indices.max() + 1)[class_indices]
    coefs = np.zeros((design.shape[1], targets.shape[1]))
    while True:
        exp_logits = np.exp(design @ coefs)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        step = inv_hessian_bound @ (design.T @ (probs - targets) + penalty @ coefs)
        coefs -= step
        if np.abs(step).max() < 1e-9:
            return probs


def neurons_to_layers(neurons):
    """Convert a table of neurons to a (weight matrix, bias vector) pair per layer."""
    ordered = neurons.sort_values(["layer", "neuron"])
    return [
        (np.stack(layer.weights), layer.bias.to_numpy(copy=True))
        for _, layer in ordered.groupby("layer")
    ]


def predict_network(layers, inputs):
    for weights, bias in layers[:-1]:
        inputs = np.maximum(inputs @ weights.T + bias, 0)
    return sigmoid(inputs @ layers[-1][0].T + layers[-1][1])[:, 0]


def shapley_values(layers, inputs):
    """Compute Shapley values for each row and feature from a zero baseline, averaging over all feature orderings."""
    feature_indices = range(inputs.shape[1])
    orderings = list(permutations(feature_indices))
    values = np.zeros(inputs.shape)
    coalition_counts = Counter(
        (frozenset(ordering[:pos]), i)
        for ordering in orderings
        for pos, i in enumerate(ordering)
    )
    for (coalition, i), n_orderings in coalition_counts.items():
        pred_without, pred_with = (
            predict_network(layers, inputs * np.isin(feature_indices, subset))
            for subset in ([*coalition], [*coalition, i])
        )
        values[:, i] += (pred_with - pred_without) * n_orderings / len(orderings)
    return values


def train_network_on_batches(layers, batches, learning_rate, momentum, weight_decay):
    """Run one SGD update per (inputs, labels) batch; return the trained layers and the loss before each update."""
    layers = [(weights.copy(), bias.copy()) for weights, bias in layers]
    velocities = [
        (np.zeros_like(weights), np.zeros_like(bias)) for weights, bias in layers
    ]
    losses = []
    for inputs, labels in batches:
        activations = [inputs]
        for weights, bias in layers[:-1]:
            activations.append(np.maximum(activations[-1] @ weights.T + bias, 0))
        output = predict_network(layers, inputs)
        losses.append(np.mean((output - labels) ** 2))
        delta = (2 * (output - labels) * output * (1 - output) / len(labels))[:, None]
        for layer, layer_velocities, layer_inputs in zip(
            layers[::-1], velocities[::-1], activations[::-1], strict=True
        ):
            gradients = delta.T @ layer_inputs, delta.sum(axis=0)
            delta = delta @ layer[0] * (layer_inputs > 0)
            for param, velocity, gradient in zip(
                layer, layer_velocities, gradients, strict=True
            ):
                velocity[:] = momentum * velocity + gradient + weight_decay * param
                param -= learning_rate * velocity
    return layers, losses


def find_two_nearest_units(points, weights):
    """Return each point's best matching unit (BMU), second BMU and BMU distance. Ties go to the lowest unit index."""
    units, distances = [], []
    for chunk in np.array_split(points, len(points) // 256 + 1):
        squared_distances = ((chunk[:, None] - weights) ** 2).sum(axis=2)
        bmus = squared_distances.argmin(axis=1)
        distances.append(np.sqrt(squared_distances.min(axis=1)))
        squared_distances[np.arange(len(chunk)), bmus] = np.inf
        units.append(np.column_stack([bmus, squared_distances.argmin(axis=1)]))
    return *np.vstack(units).T, np.concatenate(distances)


def squared_grid_distances(width, n_units):
    rows, columns = np.divmod(np.arange(n_units), width)
    return (rows[:, None] - rows) ** 2 + (columns[:, None] - columns) ** 2


def map_errors(points, weights, width):
    """Return the mean BMU distance, mean squared BMU distance and topographic error."""
    bmus, second_bmus, distances = find_two_nearest_units(points, weights)
    non_adjacent = squared_grid_distances(width, len(weights))[bmus, second_bmus] > 1
    return distances.mean(), np.mean(distances**2), non_adjacent.mean()


def train_sequential_map(points, weights, width, schedule, batch_size, seed=0):
    """Train a SOM sequentially on shuffled mini-batches, one epoch per (learning rate, radius) pair in `schedule`."""
    rng = np.random.default_rng(seed)
    weights = weights.copy()
    for eta, sigma in schedule:
        kernel = np.exp(
            -np.minimum(
                squared_grid_distances(width, len(weights)) / (2 * sigma**2 + 1e-9), 200
            )
        )
        shuffled = rng.permutation(points)
        for start in range(0, len(points), batch_size):
            batch = shuffled[start : start + batch_size]
            influence = kernel[
                ((weights**2).sum(axis=1) - 2 * batch @ weights.T).argmin(axis=1)
            ]
            weights += (
                eta
                * (influence.T @ batch - influence.sum(axis=0)[:, None] * weights)
                / len(batch)
            )
    return weights


def train_batch_map(points, weights, width, sigmas):
    for sigma in sigmas:
        kernel = np.exp(
            -squared_grid_distances(width, len(weights)) / (2 * sigma**2 + 1e-9)
        )
        influence = kernel[find_two_nearest_units(points, weights)[0]]
        weights = influence.T @ points / influence.sum(axis=0)[:, None]
    return weights
