"""Streaming sinks with exactly-once output across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from neurotab.session import cached, is_local
from neurotab.sources.tables import create_small_df
from neurotab.sources.upsert import UpsertTable

# State grows with the number of ids seen, so keep it on disk rather than on the heap and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The checkpoint permanently fixes the state partition count, and the cluster may still be scaling up on the first run.
MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class Output:
    """Sink settings. `folder` holds a stream's tables and checkpoint; restarting with it resumes the stream.

    Without a trigger `interval`, the stream processes the available data and stops. With one, such as "30 seconds", it
    runs indefinitely.
    """

    folder: str
    interval: str | None = None


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and a `read` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def append(
    df: DataFrame, sink: Output, partition_by: Sequence[str] = ()
) -> StreamingTable:
    """Append a stream to the Parquet folder `table` with exactly-once semantics."""
    spark = df.sparkSession
    table_dir = f"{sink.folder}/table"
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_dir)
        .partitionBy(*partition_by)
    )
    return StreamingTable(
        _start_query(spark, writer, sink),
        lambda: spark.read.schema(df.schema).parquet(table_dir),
    )


def upsert(
    aggregated_df: DataFrame, keys: Sequence[str], sink: Output
) -> StreamingTable:
    """Upsert a streaming aggregate into the `UpsertTable` in the folder `table`, writing only the changed keys."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{sink.folder}/table", aggregated_df.schema, keys
    )
    return StreamingTable(
        for_each_batch(aggregated_df, table.write, sink, "update"), table.read
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    sink: Output,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its id. The last batch may be replayed after a restart."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union moves the batch to the caller's session, since the streaming session has no adaptive skew handling.
        with cached(
            create_small_df(spark, [], batch_df.schema).union(batch_df)
        ) as cached_df:
            # Stateful operators commit only when the batch is fully consumed, and `handler` may skip a replayed batch.
            cached_df.write.mode("append").format("noop").save()
            handler(cached_df, batch_id)

    return _start_query(
        spark, df.writeStream.outputMode(output_mode).foreachBatch(process_batch), sink
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, sink: Output
) -> StreamingQuery:
    """Start a query with defaults for any unset state settings, then restore the session config."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_PARTITIONS,
    )
    defaults = STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", f"{sink.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
