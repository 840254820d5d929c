"""Streaming sources for the live inputs, and deduplication of redelivered messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from neurotab.snapshot_files import DELIVERY_SCHEMA
from neurotab.sources import folders
from neurotab.sources.tables import table_path

BYTES_PER_CORE_AND_BATCH = 32 << 20

FEED_SCHEMA = (
    "message_id long, tournament_id long, match_id long, round_no int, captured_at timestamp_ntz, "
    "sent_at timestamp_ntz, map_name string, ct_health double, t_health double, ct_money double, t_money double, "
    "time_left double, bomb_planted boolean, ct_players_alive double, t_players_alive double"
)
RESULT_SCHEMA = "result_id long, match_id long, round_no int, decided_at timestamp_ntz, sent_at timestamp_ntz, round_winner string"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Stream a Parquet table's files as they arrive. A backlog is split into micro-batches sized for the cluster."""
    path = table_path(folder, name)
    folders.require_path(spark, path, f"the table {name}")
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    # Use a glob so the path can also match a single file; a plain path would have to be a directory.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def snapshot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream live snapshots, whose round winner is not yet known."""
    return read_table_stream(spark, data_dir, "snapshot_feed", FEED_SCHEMA)


def round_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results of live rounds."""
    return read_table_stream(spark, data_dir, "round_results", RESULT_SCHEMA)


def read_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw CSV exports, one row per delivered file."""
    return read_table_stream(spark, data_dir, "snapshot_files", DELIVERY_SCHEMA)


def deduplicate_messages(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Deduplicate messages by `key`, regardless of how late or how often they arrive.

    No watermark is set because it would drop late messages; the state store holds only the ids. Spark does not
    deduplicate a stream before the shuffle, so each task does so first to keep a burst of duplicates from skewing
    one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [key]
    )
