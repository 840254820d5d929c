"""Streaming jobs over the snapshot tables. Each processes the available data and returns its sink table.

If `output` is given, the job resumes from the state saved there, and keeps running if it sets a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.operators.network import Network
from neurotab.operators.scaling import Scaler
from neurotab.session import run_folder
from neurotab.sources.models import (
    load_codebook,
    load_network,
    load_scaler,
    load_settings,
)
from neurotab.streaming import prepare, scoring, statistics, training
from neurotab.streaming.feeds import read_file_deliveries, round_results, snapshot_feed
from neurotab.streaming.sinks import Output


def stream_prepare_files(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Append valid records from incoming files to the sink exactly once."""
    return prepare.prepare_deliveries(
        read_file_deliveries(spark, data_dir), output or _create_stream_output(spark)
    ).result()


def stream_prepare_with_results(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Preprocess live snapshots and label them with the latest result for each round."""
    streams = snapshot_feed(spark, data_dir), round_results(spark, data_dir)
    return prepare.prepare_with_results(
        *streams, output or _create_stream_output(spark)
    ).result()


def stream_win_probability(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Predict the CT win probability for each live snapshot."""
    model_args = _load_default_network(spark, data_dir)
    return scoring.score_messages(
        snapshot_feed(spark, data_dir),
        *model_args,
        output or _create_stream_output(spark)
    ).result()


def stream_round_forecast_upsert(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Upsert the latest forecast for each live round. Late-arriving snapshots never overwrite a newer forecast."""
    model_args = _load_default_network(spark, data_dir)
    return scoring.forecast_rounds(
        snapshot_feed(spark, data_dir),
        *model_args,
        output or _create_stream_output(spark)
    ).result()


def stream_accuracy_by_day(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Track the default network's daily accuracy on live snapshots as round results arrive."""
    streams = snapshot_feed(spark, data_dir), round_results(spark, data_dir)
    return scoring.track_daily_accuracy(
        *streams,
        *_load_default_network(spark, data_dir),
        output or _create_stream_output(spark)
    ).result()


def stream_som_hourly_hits(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Count live snapshots per hour and unit of the 5x5 self-organizing map (SOM)."""
    model_args = load_scaler(spark, data_dir), load_codebook(
        spark, data_dir, "grid_5x5"
    )
    return scoring.track_hourly_hits(
        snapshot_feed(spark, data_dir),
        *model_args,
        output or _create_stream_output(spark)
    ).result()


def stream_feature_stats(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Track running feature statistics and their drift from the saved scaler."""
    scaler = load_scaler(spark, data_dir)
    return statistics.track_feature_stats(
        snapshot_feed(spark, data_dir), scaler, output or _create_stream_output(spark)
    ).result()


def stream_pca_variance(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Track PCA explained variance over all live snapshots received so far."""
    return statistics.track_explained_variance(
        snapshot_feed(spark, data_dir), output or _create_stream_output(spark)
    ).result()


def stream_som_training(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Incrementally train the saved 20x20 SOM on live snapshots."""
    model_args = load_scaler(spark, data_dir), load_codebook(
        spark, data_dir, "grid_20x20"
    )
    return training.train_map_online(
        snapshot_feed(spark, data_dir),
        *model_args,
        output or _create_stream_output(spark)
    ).result()


def stream_mlp_training(
    spark: SparkSession, data_dir: str, output: Output | None = None
) -> DataFrame:
    """Incrementally train the default network on live snapshots whose rounds have a result."""
    streams = snapshot_feed(spark, data_dir), round_results(spark, data_dir)
    model_args = (
        *_load_default_network(spark, data_dir),
        load_settings(spark, data_dir, [DEFAULT_NETWORK])[DEFAULT_NETWORK],
    )
    return training.train_network_online(
        *streams, *model_args, output or _create_stream_output(spark)
    ).result()


def _load_default_network(spark: SparkSession, data_dir: str) -> tuple[Scaler, Network]:
    return load_scaler(spark, data_dir), load_network(spark, data_dir, DEFAULT_NETWORK)


def _create_stream_output(spark: SparkSession) -> Output:
    return Output(run_folder(spark, "stream"))
