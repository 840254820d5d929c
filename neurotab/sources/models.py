"""Save and load models as plain Parquet tables in a folder, in a format shared by all jobs and scoring operators."""

from collections.abc import Mapping, Sequence
from dataclasses import fields
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.operators.logistic import INTERCEPT, LogisticModel
from neurotab.operators.network import Network
from neurotab.operators.network_training import NetworkSettings
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook, collect_codebooks
from neurotab.sources.tables import (
    collect_small,
    read_table,
    create_small_df,
    write_table,
)

SCALES_TABLE = "feature_scales"
SETTINGS_TABLE = "network_configs"
NETWORKS_TABLE = "network_weights"
CODEBOOKS_TABLE = "som_codebooks"
COEFFICIENTS_TABLE = "logistic_coefficients"

SCHEMAS = {
    SCALES_TABLE: "feature string, feature_no int, center double, spread double",
    SETTINGS_TABLE: "network string, hidden_sizes array<int>, weight_decay double, dropout double, momentum double, "
    "compared boolean, learning_rate double, batch_size int, epochs int",
    NETWORKS_TABLE: "network string, layer int, neuron int, bias double, weights array<double>",
    CODEBOOKS_TABLE: "codebook string, unit int, grid_x int, grid_y int, weights array<double>",
    COEFFICIENTS_TABLE: "term string, coefficient double",
}
MAX_MODEL_ROWS = 100_000


def read_model_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a model table with its declared schema."""
    return read_table(spark, folder, table, SCHEMAS[table])


def scaler_to_df(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Convert a scaler to a DataFrame with one row per feature."""
    indices = range(len(scaler.columns))
    return create_small_df(
        spark,
        zip(scaler.columns, indices, scaler.centers, scaler.spreads, strict=True),
        SCHEMAS[SCALES_TABLE],
    )


def save_scaler(spark: SparkSession, folder: str, scaler: Scaler) -> None:
    """Save the scaler used by the models in `folder`."""
    write_table(scaler_to_df(spark, scaler), folder, SCALES_TABLE)


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load the scaler used by the models in `folder`."""
    rows = collect_small(
        read_model_table(spark, folder, SCALES_TABLE), "scaled features", MAX_MODEL_ROWS
    )
    rows.sort(key=lambda row: row.feature_no)
    return Scaler(
        *(
            tuple(row[field] for row in rows)
            for field in ("feature", "center", "spread")
        )
    )


def load_settings(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    where: str = "true",
) -> dict[str, NetworkSettings]:
    """Load the training settings that match the SQL predicate `where`, restricted to `names` if given."""
    settings_df = _filter_by_names(
        read_model_table(spark, folder, SETTINGS_TABLE), "network", names
    ).filter(where)
    settings = {}
    for row in sorted(collect_small(settings_df, "network settings", MAX_MODEL_ROWS)):
        values = {field.name: row[field.name] for field in fields(NetworkSettings)}
        settings[row.network] = NetworkSettings(
            **values | {"hidden_sizes": tuple(row.hidden_sizes)}
        )
    _require_models_found(names, settings, folder)
    return settings


def networks_to_df(spark: SparkSession, networks: Mapping[str, Network]) -> DataFrame:
    """Convert networks to a DataFrame with one row per neuron. Layers are numbered from 1 and neurons from 0."""
    neurons = (
        (name, layer_no, neuron_no, params[-1], params[:-1])
        for name, network in networks.items()
        for layer_no, layer in enumerate(network.layers, start=1)
        for neuron_no, params in enumerate(layer.tolist())
    )
    return create_small_df(spark, neurons, SCHEMAS[NETWORKS_TABLE])


def save_networks(
    spark: SparkSession, folder: str, networks: Mapping[str, Network]
) -> None:
    """Save networks by name."""
    write_table(networks_to_df(spark, networks), folder, NETWORKS_TABLE)


def load_networks(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, Network]:
    """Load the named networks (all by default), sorted by name."""
    neurons_df = _filter_by_names(
        read_model_table(spark, folder, NETWORKS_TABLE), "network", names
    )
    networks = {}
    for name, neurons in groupby(
        sorted(collect_small(neurons_df, "neurons", MAX_MODEL_ROWS)),
        lambda row: row.network,
    ):
        layers = [
            np.array([[*n.weights, n.bias] for n in layer])
            for _, layer in groupby(neurons, lambda row: row.layer)
        ]
        sizes = (layers[0].shape[1] - 1, *map(len, layers))
        if sizes[-1] != 1 or any(
            next_layer.shape[1] != len(prev_layer) + 1
            for prev_layer, next_layer in pairwise(layers)
        ):
            raise ValueError(f"The layers of the network {name} do not fit together.")
        networks[name] = Network(
            sizes, np.concatenate([layer.ravel() for layer in layers])
        )
    _require_models_found(names, networks, folder)
    return networks


def load_network(spark: SparkSession, folder: str, name: str) -> Network:
    """Load a single network by name."""
    return load_networks(spark, folder, [name])[name]


def save_codebooks(
    spark: SparkSession, folder: str, codebooks: Mapping[str, Codebook]
) -> None:
    """Save self-organizing map (SOM) codebooks by name."""
    units = (
        (name, unit, unit % codebook.width, unit // codebook.width, weights)
        for name, codebook in codebooks.items()
        for unit, weights in enumerate(codebook.weights)
    )
    write_table(
        create_small_df(spark, units, SCHEMAS[CODEBOOKS_TABLE]), folder, CODEBOOKS_TABLE
    )


def load_codebooks(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, Codebook]:
    """Load the named SOM codebooks (all by default)."""
    codebooks = collect_codebooks(
        _filter_by_names(
            read_model_table(spark, folder, CODEBOOKS_TABLE), "codebook", names
        )
    )
    _require_models_found(names, codebooks, folder)
    return codebooks


def load_codebook(spark: SparkSession, folder: str, name: str) -> Codebook:
    """Load a single SOM codebook by name."""
    return load_codebooks(spark, folder, [name])[name]


def coefficients_to_df(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return the coefficients as a DataFrame with one row per term, or an empty DataFrame if `model` is None."""
    return create_small_df(
        spark, model.terms.items() if model else [], SCHEMAS[COEFFICIENTS_TABLE]
    )


def save_logistic(
    spark: SparkSession, folder: str, scaler: Scaler, model: LogisticModel | None
) -> None:
    """Save a logistic regression model together with the scaler for its features."""
    save_scaler(spark, folder, scaler)
    write_table(coefficients_to_df(spark, model), folder, COEFFICIENTS_TABLE)


def load_logistic(
    spark: SparkSession, folder: str
) -> tuple[Scaler, LogisticModel | None]:
    """Load the scaler and model written by `save_logistic`."""
    scaler = load_scaler(spark, folder)
    terms = dict(
        collect_small(
            read_model_table(spark, folder, COEFFICIENTS_TABLE),
            "coefficients",
            MAX_MODEL_ROWS,
        )
    )
    if not terms:
        return scaler, None
    return scaler, LogisticModel(
        scaler.columns, tuple(terms[name] for name in (*scaler.columns, INTERCEPT))
    )


def _filter_by_names(
    df: DataFrame, column: str, names: Sequence[str] | None
) -> DataFrame:
    return df if names is None else df.filter(F.col(column).isin(list(names)))


def _require_models_found(
    names: Sequence[str] | None, models: Mapping[str, object], folder: str
) -> None:
    if missing := [name for name in names or () if name not in models]:
        raise ValueError(f"{folder} holds no model named {', '.join(missing)}.")
