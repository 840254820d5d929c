"""Incrementally update the processed table from delivered files or the live feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.snapshot_files import REQUIRED_COLUMNS, validate_lines, select_valid_rows
from neurotab.snapshots import (
    BOMB,
    FEATURES,
    PROCESSED_LABEL,
    ROUND_KEY,
    drop_full_health_snapshots,
)
from neurotab.sources.raw_csv import parse_delivered_files
from neurotab.streaming.labels import LabelledFeed
from neurotab.streaming.sinks import StreamingTable, Output, append, for_each_batch


def prepare_deliveries(deliveries: DataFrame, sink: Output) -> StreamingTable:
    """Validate files as they are delivered.

    Valid lines are written to the `outcome=kept` partition, and rejected files and lines, with their reason, to
    `outcome=rejected`. A single sink commits both, so they stay consistent.
    """
    lines = parse_delivered_files(
        deliveries.select("file_id", "csv_text"), list(REQUIRED_COLUMNS)
    )
    validated_df = (
        validate_lines(lines, ["file_id"])
        .filter("outcome = 'kept' OR reason IS NOT NULL")
        .withColumn("outcome", F.expr("IF(reason IS NULL, 'kept', 'rejected')"))
    )
    table = append(validated_df.drop("status"), sink, partition_by=["outcome"])
    return replace(
        table, read=lambda: select_valid_rows(table.read(), ["file_id", "line_no"])
    )


def prepare_with_results(
    feed: DataFrame, results: DataFrame, sink: Output
) -> StreamingTable:
    """Write live snapshots on arrival, except full-health ones, and backfill or correct labels as results arrive."""
    messages = (
        drop_full_health_snapshots(feed)
        .withColumn(BOMB, F.col(BOMB).cast("int"))
        .select("message_id", *ROUND_KEY, *FEATURES)
    )
    labelled_feed = LabelledFeed(messages, results, sink.folder)
    return StreamingTable(
        for_each_batch(labelled_feed.arrivals, labelled_feed.apply, sink),
        lambda: labelled_feed.messages.read().select(
            "message_id", *FEATURES, F.col("label").alias(PROCESSED_LABEL)
        ),
    )
