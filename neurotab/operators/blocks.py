"""Block cache for iterative training: rows are cached once as small matrices, and each pass returns only sums.

The cache preserves lineage, so blocks are recomputed if an executor is lost.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.arrays import to_matrix
from neurotab.functions.coding import CodedMatrix
from neurotab.functions.columns import assemble_vectors
from neurotab.operators.folding import fold
from neurotab.session import cached
from neurotab.sources.tables import core_count, get_num_partitions

BLOCK_SCHEMA = "part long, levels binary, cells binary"
MIN_TASK_VALUES = 1 << 17
# Spark builds and reads a task's cached blocks as one buffer, and the buffers of concurrent tasks must fit in memory.
MAX_TASK_VALUES = 1 << 24
MAX_SHARD_VALUES = 1 << 20
GATHERED_VALUES = 1 << 22
CLUSTER_ROWS = 12_000


@dataclass(frozen=True)
class Sharding:
    """Splits rows into `shards` random shards, or a multiple of that if a shard would exceed `max_shard_rows`.

    Fewer, larger shards give more sequential updates per epoch, while more shards increase parallelism. The row limit
    is lowered for very wide rows to keep per-task memory bounded.
    """

    shards: int = 4
    max_shard_rows: int = 20_000

    def __post_init__(self) -> None:
        if min(self.shards, self.max_shard_rows) < 1:
            raise ValueError(
                f"The number and the size of shards must be positive: {self}"
            )

    def count(self, n_rows: int, width: int) -> int:
        """Return the number of shards for a table of the given shape."""
        max_rows = min(self.max_shard_rows, max(1, MAX_SHARD_VALUES // width))
        return self.shards * max(1, math.ceil(n_rows / max_rows / self.shards))


@dataclass(frozen=True)
class Blocks:
    """Cached matrices, each belonging to one of the table's `n_parts` logical partitions (parts).

    `checksum` is independent of row order, and `zeros_and_ones` holds the counts of 0 and 1 in the last column.
    """

    table: DataFrame
    width: int
    tasks: int
    n_parts: int
    n_rows: int = 0
    checksum: int = 0
    zeros_and_ones: tuple[int, int] = (0, 0)

    def require_binary_label(self) -> None:
        """Raise `ValueError` if the last column contains any value other than 0 or 1."""
        if n_invalid := self.n_rows - sum(self.zeros_and_ones):
            raise ValueError(f"{n_invalid} rows have a label that is neither 0 nor 1.")

    def total(
        self, summarize: Callable[[np.ndarray], Any], parts: Iterable[int] | None = None
    ) -> Any:
        """Sum `summarize` over all matrices, or only those in `parts`. Return None if there are no rows."""
        df = (
            self.table
            if parts is None
            else self.table.filter(F.col("part").isin(list(parts)))
        )
        return replace(self, table=df).total_by_task(
            lambda blocks: (summarize(block[1].values()) for block in blocks)
        )

    def total_by_task(self, summarize: Callable[[Iterator[tuple]], Iterable]) -> Any:
        """Apply `summarize` to each task's (part, matrix, optional annotation) tuples and sum the values it yields."""
        width = self.width
        return fold(
            self.table,
            lambda batches: summarize(_unpack_blocks(batches, width)),
            tasks=self.tasks,
        )


@contextmanager
def packed(
    rows: DataFrame,
    columns: Sequence[str],
    ticket: Column | None = None,
    n_parts: int = 1,
    spread: bool = True,
    clustered: bool = False,
) -> Iterator[Blocks]:
    """Cache `columns`, which must be finite, for a fit that only sums over rows and therefore needs no shuffle.

    A row's part is its integer key `ticket` modulo `n_parts`. With `spread`, an input with too few partitions to use
    the whole cluster is repartitioned first, which pays off for fits with many passes. With `clustered`, each task
    groups rows that are close in feature space into the same matrix.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch[0]) for batch in batches)
        for matrix in (
            chain.from_iterable(map(_split_into_clusters, _rebatch_matrices(matrices)))
            if clustered
            else matrices
        ):
            for part in np.unique(matrix[:, :1]).astype(int).tolist():
                yield _block(part, CodedMatrix.of(matrix[matrix[:, 0] == part, 1:]))

    keyed_df = rows.withColumn(
        "_part", F.lit(0) if ticket is None else F.pmod(ticket, F.lit(n_parts))
    )
    vectors_df = assemble_vectors(keyed_df, ["_part", *columns])
    n_tasks = get_num_partitions(vectors_df)
    if spread and 2 * n_tasks <= core_count(rows):
        target_tasks = min(
            core_count(rows), rows.count() * len(columns) // n_parts // MIN_TASK_VALUES
        )
        if target_tasks >= 2 * n_tasks > 0:
            vectors_df = vectors_df.repartition(target_tasks)
            n_tasks = target_tasks
    with cached(vectors_df.mapInArrow(pack_partition, BLOCK_SCHEMA)) as blocks_df:
        yield _cache_and_validate(
            Blocks(blocks_df, len(columns), n_tasks, n_parts), columns
        )


@contextmanager
def sharded(
    rows: DataFrame,
    row_id: str,
    columns: Sequence[str],
    sharding: Sharding = Sharding(),
    n_rows: int | None = None,
) -> Iterator[Blocks]:
    """Cache `columns`, which must be finite, for stochastic training. Each part is a random shard sorted by id.

    Rows are hash-partitioned by their unique id, so column values cannot cause skew, and the shards are the same for
    any partitioning and on any cluster. Pass `n_rows`, if known, to avoid a scan.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    n_cores = core_count(rows)
    n_shards = sharding.count(n_rows, len(columns))
    n_tasks = min(
        n_shards,
        n_cores * max(1, math.ceil(n_rows * len(columns) / MAX_TASK_VALUES / n_cores)),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        matrix = to_matrix(shard["values"].combine_chunks())[
            np.argsort(shard["id"].to_numpy())
        ]
        return pa.Table.from_batches(
            [_block(shard["part"][0].as_py(), CodedMatrix.of(matrix))]
        )

    blocks_df = (
        assemble_vectors(rows, columns, keep=[row_id])
        .toDF("id", "values")
        .withColumn("part", F.expr(f"pmod(xxhash64('shard', id), {n_shards})"))
        .withColumn("task", F.expr(f"int(part % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "part")
        .applyInArrow(pack_shard, BLOCK_SCHEMA)
    )
    with cached(blocks_df):
        yield _cache_and_validate(
            Blocks(blocks_df, len(columns), n_tasks, n_shards), columns
        )


@contextmanager
def annotated(
    blocks: Blocks, describe: Callable[[np.ndarray], Any]
) -> Iterator[Blocks]:
    """Cache a copy of the blocks, each annotated with `describe(matrix)`, for use with `total_by_task`."""
    width = blocks.width

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _unpack_blocks(batches, width):
            yield _block(part, matrix, note=[pickle.dumps(describe(matrix.values()))])

    with cached(
        blocks.table.mapInArrow(annotate, f"{BLOCK_SCHEMA}, note binary")
    ) as annotated_df:
        yield replace(blocks, table=annotated_df)


def _rebatch_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into batches of about `GATHERED_VALUES` values."""
    buffer = []
    for matrix in matrices:
        buffer.append(matrix)
        if sum(chunk.size for chunk in buffer) >= GATHERED_VALUES:
            buffer = [np.vstack(buffer)]
            yield buffer.pop()
    if buffer:
        yield np.vstack(buffer)


def _split_into_clusters(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Repeatedly split rows at the mean of their highest-variance column until no cluster exceeds `CLUSTER_ROWS`."""
    pending = [np.arange(len(matrix))]
    while pending:
        rows = pending.pop()
        if len(rows) <= CLUSTER_ROWS:
            yield matrix[rows]
            continue
        with np.errstate(over="ignore", invalid="ignore"):
            column = matrix[
                rows, matrix[rows[:: len(rows) // CLUSTER_ROWS]].var(axis=0).argmax()
            ]
            left_mask = column <= column.mean()
        pending += (
            (rows[left_mask], rows[~left_mask])
            if 0 < left_mask.sum() < len(rows)
            else np.array_split(rows, 2)
        )


def _block(part: int, matrix: CodedMatrix, **extra_columns: list) -> pa.RecordBatch:
    base_columns = {
        "part": [part],
        "levels": [matrix.levels.tobytes()],
        "cells": [matrix.cells.tobytes()],
    }
    return pa.record_batch(base_columns | extra_columns)


def _unpack_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Yield each block's part number, matrix and annotation, if present."""
    for batch in batches:
        for part, levels, cells, *annotations in zip(*batch.columns, strict=True):
            matrix = CodedMatrix.from_buffers(
                levels.as_buffer(), cells.as_buffer(), width
            )
            yield part.as_py(), matrix, *(
                pickle.loads(annotation.as_buffer()) for annotation in annotations
            )


def _cache_and_validate(blocks: Blocks, columns: Sequence[str]) -> Blocks:
    """Materialize the cache, counting and validating the rows in the same pass."""

    def compute_stats(matrix: np.ndarray) -> tuple:
        n_non_finite = int(np.sum(~np.isfinite(matrix).all(axis=1)))
        bits = matrix.view(np.uint64)
        mixed = (bits ^ (bits >> np.uint64(29))) @ np.arange(
            1, 2 * matrix.shape[1], 2, dtype=np.uint64
        )
        return (
            len(matrix),
            n_non_finite,
            int(mixed @ mixed),
            [int(np.sum(matrix[:, -1] == label)) for label in (0, 1)],
        )

    n_rows, n_invalid, checksum, label_counts = blocks.total(compute_stats) or (
        0,
        0,
        0,
        (0, 0),
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rows hold a null, NaN or infinite value in {list(columns)}."
        )
    return replace(
        blocks,
        n_rows=n_rows,
        checksum=checksum % 2**64,
        zeros_and_ones=tuple(label_counts),
    )
