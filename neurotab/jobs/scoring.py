"""Score data with saved models and their saved scalers. Feature columns remain unscaled in the output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from neurotab.functions.columns import require_columns
from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.operators.explanation import explain_predictions
from neurotab.operators.network import predict
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook, assign
from neurotab.sources.models import load_codebook, load_network, load_scaler
from neurotab.sources.tables import core_count, get_num_partitions, write_table

UnitSearchFn = Callable[[DataFrame, Codebook, Column], DataFrame]


def with_prediction(
    df: DataFrame, model_dir: str, name: str = DEFAULT_NETWORK
) -> DataFrame:
    """Add a saved network's `probability` of label 1 and its `predicted` label."""
    return predict(
        df,
        load_network(df.sparkSession, model_dir, name),
        load_validated_scaler(df, model_dir).vector(),
    )


def with_explanation(
    df: DataFrame, model_dir: str, name: str = DEFAULT_NETWORK
) -> DataFrame:
    """Add a saved network's `probability`, its `base_probability`, and each feature's contribution to the difference.

    This takes hundreds of predictions per row, so batch input with fewer partitions than cores is repartitioned first.
    """
    if not df.isStreaming and get_num_partitions(df) < core_count(df):
        df = df.repartition(core_count(df))
    return explain_predictions(
        df,
        load_validated_scaler(df, model_dir),
        load_network(df.sparkSession, model_dir, name),
    )


def assign_map_units(
    df: DataFrame, model_dir: str, name: str, search_fn: UnitSearchFn = assign
) -> tuple[DataFrame, Codebook]:
    """Assign rows to the units of a saved SOM (the best-matching unit by default). Also returns the codebook."""
    codebook = load_codebook(df.sparkSession, model_dir, name)
    return (
        search_fn(df, codebook, load_validated_scaler(df, model_dir).vector()),
        codebook,
    )


def score(
    df: DataFrame,
    model_dir: str,
    output_dir: str,
    network: str | None = None,
    codebook: str | None = None,
) -> DataFrame:
    """Write the `scored` table: the input rows with the named network's prediction, the named SOM's unit, or both."""
    if not network and not codebook:
        raise ValueError("Name a stored network, a stored map or both.")
    if network:
        df = with_prediction(df, model_dir, network)
    if codebook:
        df, _ = assign_map_units(df, model_dir, codebook)
    return write_table(df, output_dir, "scored")


def load_validated_scaler(df: DataFrame, model_dir: str) -> Scaler:
    """Load the saved scaler, raising an error if `df` is missing any of its feature columns."""
    scaler = load_scaler(df.sparkSession, model_dir)
    require_columns(df, scaler.columns)
    return scaler
