"""Score live snapshots with saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import all_finite
from neurotab.operators.network import Network, predict
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook, assign
from neurotab.snapshots import ROUND_KEY, complete
from neurotab.sources.upsert import UpsertTable
from neurotab.streaming.feeds import deduplicate_messages
from neurotab.streaming.labels import LabelledFeed
from neurotab.streaming.sinks import (
    StreamingTable,
    Output,
    append,
    for_each_batch,
    upsert,
)

LATE_SECONDS = 60
DAILY_SCHEMA = "play_date date, n_scored long, n_labelled long, n_correct long, squared_error double, accuracy double, mse double"


def score_messages(
    feed: DataFrame, scaler: Scaler, network: Network, sink: Output
) -> StreamingTable:
    """Append each message's win probability and predicted winner to a table."""
    messages = deduplicate_messages(
        feed.select("message_id", *ROUND_KEY, *scaler.columns)
    )
    return append(
        predict(messages, network, scaler.vector()).drop(*scaler.columns), sink
    )


def forecast_rounds(
    feed: DataFrame, scaler: Scaler, network: Network, sink: Output
) -> StreamingTable:
    """Upsert one row per round with the forecast for its latest snapshot, by event time rather than arrival time."""
    valid_df = feed.filter(all_finite(scaler.columns)).filter("captured_at IS NOT NULL")
    scored_df = predict(valid_df, network, scaler.vector()).select(
        "message_id", *ROUND_KEY, "captured_at", "probability"
    )
    forecasts = (
        deduplicate_messages(scored_df)
        .groupBy(*ROUND_KEY)
        .agg(
            F.count("*").alias("n_messages"),
            F.max(F.struct("captured_at", "message_id", "probability")).alias("last"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
        )
        .selectExpr(
            *ROUND_KEY,
            "n_messages",
            "last.message_id AS last_message_id",
            "last.probability",
            "min_probability",
            "max_probability",
        )
    )
    return upsert(forecasts, ROUND_KEY, sink)


def track_hourly_hits(
    feed: DataFrame, scaler: Scaler, codebook: Codebook, sink: Output
) -> StreamingTable:
    """Maintain hourly hit counts per SOM unit. Late snapshots count towards the hour in which they were captured."""
    valid_df = complete(feed, scaler.columns).filter("captured_at IS NOT NULL")
    assigned_df = assign(valid_df, codebook, scaler.vector()).selectExpr(
        "message_id",
        "date(captured_at) AS play_date",
        "hour(captured_at) AS play_hour",
        "unit",
        "distance",
        f"sent_at > captured_at + INTERVAL {LATE_SECONDS} SECONDS AS late",
    )
    keys = ["play_date", "play_hour", "unit"]
    hits = (
        deduplicate_messages(assigned_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("hits"),
            F.count_if("late").alias("late_hits"),
            F.avg("distance").alias("mean_distance"),
        )
    )
    return upsert(hits, keys, sink)


def track_daily_accuracy(
    feed: DataFrame, results: DataFrame, scaler: Scaler, network: Network, sink: Output
) -> StreamingTable:
    """Maintain a network's accuracy and mean squared error per play date.

    When a result changes a message's label, its old contribution is subtracted and the new one added, so daily totals
    are never recomputed from the messages.
    """
    valid_df = complete(feed, scaler.columns).filter("captured_at IS NOT NULL")
    scored_df = predict(valid_df, network, scaler.vector()).selectExpr(
        "message_id",
        *ROUND_KEY,
        "date(captured_at) AS play_date",
        "probability",
        "predicted",
    )
    labelled_feed = LabelledFeed(scored_df, results, sink.folder)
    daily_table = UpsertTable(
        feed.sparkSession, f"{sink.folder}/table", DAILY_SCHEMA, ["play_date"]
    )
    metric_templates = {
        "n_labelled": "int({} IS NOT NULL)",
        "n_correct": "int(predicted <=> {})",
        "squared_error": "coalesce(pow(probability - {}, 2), 0)",
    }
    delta_exprs = [
        f"{sql.format('label')} - {sql.format('previous_label')} AS {name}"
        for name, sql in metric_templates.items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = labelled_feed.apply(batch_df, batch_id).selectExpr(
            "play_date", "int(is_new) AS n_scored", *delta_exprs
        )
        previous_totals = daily_table.read(batch_id - 1).join(
            deltas.select("play_date").distinct(), "play_date", "semi"
        )
        totals = (
            deltas.union(previous_totals.select(*deltas.columns))
            .groupBy("play_date")
            .agg(*(F.sum(name).alias(name) for name in deltas.columns[1:]))
            .selectExpr(
                "*",
                "try_divide(n_correct, n_labelled) accuracy",
                "try_divide(squared_error, n_labelled) mse",
            )
        )
        daily_table.write(totals, batch_id)

    query = for_each_batch(labelled_feed.arrivals, process_batch, sink)
    return StreamingTable(
        query, lambda: daily_table.read().drop("n_correct", "squared_error")
    )
