"""Online training on live snapshots. The model is checkpointed after each micro-batch, keyed by batch id."""

import math
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.draws import DEFAULT_SEED
from neurotab.operators.network import Network
from neurotab.operators.network_training import (
    NetworkSettings,
    TrainingState,
    train_networks,
)
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook
from neurotab.operators.som_training import MapSchedule, train_one_epoch
from neurotab.snapshots import ROUND_KEY, complete
from neurotab.sources.models import networks_to_df
from neurotab.sources.progress import CheckpointLog
from neurotab.streaming.feeds import deduplicate_messages
from neurotab.streaming.labels import LabelledFeed
from neurotab.streaming.sinks import StreamingTable, Output, for_each_batch

# A trained SOM is already ordered, so the neighbourhood radius is one cell. Decay is disabled so it can track drift.
ONLINE_MAP_SCHEDULE = MapSchedule(
    epochs=1, batch_size=32, sigma=1.0, eta_decay=math.inf, sigma_decay=math.inf
)


def train_map_online(
    feed: DataFrame,
    scaler: Scaler,
    initial_model: Codebook,
    sink: Output,
    schedule: MapSchedule = ONLINE_MAP_SCHEDULE,
) -> StreamingTable:
    """Train a SOM once on each new snapshot. The table has the current units and the running row count `n_trained`."""
    spark = feed.sparkSession
    checkpoints = CheckpointLog(
        spark,
        f"{sink.folder}/progress",
        {"schedule": asdict(schedule), "shape": initial_model.weights.shape},
    )

    def restore_state(records: list[dict]) -> tuple[Codebook, int]:
        if not records:
            return initial_model, 0
        return (
            Codebook(
                initial_model.width,
                np.reshape(records[0]["weights"], initial_model.weights.shape),
            ),
            records[0]["n_trained"],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if checkpoints.has(batch_id):
            return
        codebook, n_trained = restore_state(
            checkpoints.read(batch_id - 1) if batch_id else []
        )
        codebook = train_one_epoch(
            batch_df, "message_id", scaler.columns, codebook, schedule, epoch=batch_id
        )
        state = {
            "n_trained": n_trained + batch_df.count(),
            "weights": codebook.weights.ravel(),
        }
        checkpoints.commit(batch_id, [{"batch": batch_id, **state}])

    def read_latest_model() -> DataFrame:
        codebook, n_trained = restore_state(checkpoints.latest())
        return codebook.table(spark).withColumn(
            "n_trained", F.lit(n_trained).cast("long")
        )

    messages = deduplicate_messages(
        scaler.apply(complete(feed, scaler.columns)).select(
            "message_id", *scaler.columns
        )
    )
    return StreamingTable(
        for_each_batch(messages, process_batch, sink), read_latest_model
    )


def train_network_online(
    feed: DataFrame,
    results: DataFrame,
    scaler: Scaler,
    initial_model: Network,
    settings: NetworkSettings,
    sink: Output,
    seed: int = DEFAULT_SEED,
) -> StreamingTable:
    """Train a network on each snapshot once it is labelled, and again if its label is corrected.

    Momentum carries over between batches. The table has the current neurons and the running row count `n_trained`.
    """
    spark = feed.sparkSession
    checkpoints = CheckpointLog(
        spark,
        f"{sink.folder}/progress",
        {"settings": asdict(settings), "sizes": initial_model.sizes},
    )
    messages = scaler.apply(complete(feed, scaler.columns)).select(
        "message_id", *ROUND_KEY, *scaler.columns
    )
    labelled_feed = LabelledFeed(messages, results, sink.folder)

    def restore_state(records: list[dict]) -> tuple[TrainingState, int]:
        if not records:
            return TrainingState.at_rest(initial_model), 0
        return TrainingState.from_record(records[0]), records[0]["n_trained"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if checkpoints.has(batch_id):
            return
        examples = labelled_feed.apply(batch_df, batch_id).filter("label IS NOT NULL")
        state, n_trained = restore_state(
            checkpoints.read(batch_id - 1) if batch_id else []
        )
        epoch_settings = {"live": replace(settings, epochs=1)}
        (state,) = train_networks(
            examples,
            "message_id",
            scaler.columns,
            "label",
            epoch_settings,
            starts={"live": state},
            seed=seed + batch_id,
        )["live"]
        checkpoints.commit(
            batch_id,
            [
                {
                    "batch": batch_id,
                    "n_trained": n_trained + examples.count(),
                    **state.record(),
                }
            ],
        )

    def read_latest_model() -> DataFrame:
        state, n_trained = restore_state(checkpoints.latest())
        neurons = networks_to_df(spark, {"live": state.network}).drop("network")
        return neurons.withColumn("n_trained", F.lit(n_trained).cast("long"))

    return StreamingTable(
        for_each_batch(labelled_feed.arrivals, process_batch, sink), read_latest_model
    )
