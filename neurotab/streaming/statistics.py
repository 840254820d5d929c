"""Running statistics on the live feed, used to detect drift from saved scalers and principal components."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import string_array_literal
from neurotab.operators.pca import Components, column_moments, merge_moments
from neurotab.operators.profiling import fill_missing_features, running_stats
from neurotab.operators.scaling import Scaler
from neurotab.snapshots import FEATURES, complete, drop_full_health_snapshots
from neurotab.sources.progress import CheckpointLog
from neurotab.sources.tables import create_small_df
from neurotab.streaming.feeds import deduplicate_messages
from neurotab.streaming.sinks import StreamingTable, Output, for_each_batch, upsert


def track_feature_stats(
    feed: DataFrame, scaler: Scaler, sink: Output
) -> StreamingTable:
    """Maintain each feature's count, mean, standard deviation and `shift` (the mean standardized by `scaler`)."""
    messages = deduplicate_messages(
        drop_full_health_snapshots(feed).select("message_id", *scaler.columns)
    )
    center, spread = (
        F.map_from_arrays(string_array_literal(scaler.columns), F.lit(list(values)))[
            F.col("feature")
        ]
        for values in (scaler.centers, scaler.spreads)
    )
    stats = running_stats(messages, scaler.columns).select(
        "feature",
        "n_values",
        "mean",
        "std_sample",
        ((F.col("mean") - center) / spread).alias("shift"),
    )
    table = upsert(stats, ["feature"], sink)
    return replace(
        table,
        read=lambda: fill_missing_features(table.read(), scaler.columns, ["n_values"]),
    )


def track_explained_variance(feed: DataFrame, sink: Output) -> StreamingTable:
    """Maintain PCA explained variance ratios by merging each micro-batch's moments into the checkpointed ones."""
    spark = feed.sparkSession
    checkpoints = CheckpointLog(spark, f"{sink.folder}/spectra", {"features": FEATURES})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if checkpoints.has(batch_id):
            return
        moments = column_moments(batch_df, FEATURES)
        if batch_id:
            (prev,) = checkpoints.read(batch_id - 1)
            moments = merge_moments(
                (prev["n_rows"], np.array(prev["means"]), np.array(prev["scatter"])),
                moments,
            )
        n_rows, means, scatter = moments
        variance_ratios = Components.from_moments(FEATURES, moments).shares
        state = {
            "n_rows": n_rows,
            "means": means,
            "scatter": list(scatter),
            "variance_shares": variance_ratios,
        }
        checkpoints.commit(batch_id, [{"batch": batch_id, **state}])

    def read_explained_variance() -> DataFrame:
        rows = (
            (
                component,
                state["n_rows"],
                ratio,
                sum(state["variance_shares"][:component]),
            )
            for state in checkpoints.latest()
            for component, ratio in enumerate(state["variance_shares"], start=1)
        )
        schema = (
            "component int, n_rows long, variance_share double, cumulative_share double"
        )
        return create_small_df(spark, rows, schema)

    messages = deduplicate_messages(complete(feed).select("message_id", *FEATURES))
    return StreamingTable(
        for_each_batch(messages, process_batch, sink), read_explained_variance
    )
