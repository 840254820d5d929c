"""Positional join that avoids shuffling full rows by indexing results by source file and row position.

Only join keys and positions are shuffled from the input, to write the results to shared storage. Each scan task then
loads the results for its own rows, much as table formats apply deletion vectors. No broadcast is needed at any size.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.llm.batches import iter_with_memory_release
from neurotab.llm.columns import evaluate_once
from neurotab.session import run_folder, shared_folder
from neurotab.sources import folders
from neurotab.sources.tables import is_plain_parquet

# A block is 2 ** BLOCK_BITS consecutive rows of a file. Its results are stored in one shard; a task caches two blocks.
BLOCK_BITS = 16
FINDINGS_PER_SHARD = 50_000


def can_join_by_position(rows: DataFrame) -> bool:
    """Check that row positions are available and that Arrow can access the shared directory without Spark."""
    if not is_plain_parquet(rows):
        return False
    try:
        fs, path = FileSystem.from_uri(
            _to_arrow_uri(rows.sparkSession, shared_folder(rows.sparkSession))
        )
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def join_by_position(
    rows: DataFrame, key: Column, results: DataFrame, n_results: int
) -> DataFrame:
    """Left-join the second column of `results` onto `rows`, matching `key` to its first. Unmatched rows get null."""
    spark, (key_col, value_col) = rows.sparkSession, results.columns
    metadata = rows.metadataColumn("_metadata")
    n_shards = n_results // FINDINGS_PER_SHARD + 1
    block = F.xxhash64(
        metadata["file_path"], F.shiftright(metadata["row_index"], BLOCK_BITS)
    )
    row_index = metadata["row_index"]
    indexed = rows.select(
        key.alias(key_col), block.alias("block"), row_index.alias("place")
    ).join(results, key_col)
    sharded = indexed.select(
        F.pmod("block", F.lit(n_shards)).alias("shard"), "block", "place", value_col
    )
    # Write a placeholder row to every shard, so a missing shard fails the task instead of silently matching nothing.
    padded = sharded.unionByName(
        spark.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    output_dir = run_folder(spark, "findings")
    padded.repartition("shard").sortWithinPartitions(
        "shard", "block"
    ).write.partitionBy("shard").parquet(output_dir)
    output_uri = _to_arrow_uri(spark, output_dir)

    @F.arrow_udf(results.schema[value_col].dataType.toNullable())
    def lookup_by_position(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs, path = FileSystem.from_uri(output_uri)

        @lru_cache(2)
        def read_block(block_id: int) -> pa.Table:
            shard_path = f"{path}/shard={block_id % n_shards}"
            return pq.read_table(
                shard_path,
                filesystem=fs,
                filters=pc.field("block") == block_id,
                use_threads=False,
            )

        for blocks, row_indices in iter_with_memory_release(batches):
            block_ids, chunks = blocks.to_numpy(), []
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
                    len(block_ids),
                ]
            ):
                block_results = read_block(int(block_ids[start]))
                chunks += (
                    block_results[value_col]
                    .take(pc.index_in(row_indices[start:end], block_results["place"]))
                    .chunks
                )
            yield pa.concat_arrays(chunks)

    return rows.withColumn(value_col, lookup_by_position(block, row_index)).withColumn(
        value_col, evaluate_once(F.col(value_col))
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a directory path to an Arrow-compatible URI."""
    return re.sub("^s3[an]:", "s3:", folders.full_address(spark, folder))
