"""Tree aggregation for matrix computations: each task computes a partial aggregate with NumPy, and these are merged."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from neurotab.functions.arrays import to_matrix
from neurotab.functions.columns import assemble_vectors
from neurotab.sources.tables import get_num_partitions

MERGE_FAN_IN = 64


def add(left: Any, right: Any) -> Any:
    """Recursively add numbers or arrays in matching nested lists, tuples and dictionaries."""
    if isinstance(left, dict):
        return (
            left
            | right
            | {key: add(left[key], right[key]) for key in left.keys() & right.keys()}
        )
    if isinstance(left, list | tuple):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def fold(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable],
    merge: Callable = add,
    tasks: int | None = None,
) -> Any:
    """Merge the model-sized partial aggregates that `summarize` yields per partition; return None if there are none.

    The merge tree has a fixed shape, so no process receives more than `MERGE_FAN_IN` partial aggregates and
    floating-point rounding does not depend on task completion order.
    """
    fan_in = MERGE_FAN_IN
    schema = "task long, parent long, summary binary"

    def serialize_summary(task_id: int, summary: Any) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "task": [task_id],
                "parent": [task_id // fan_in],
                "summary": [pickle.dumps(summary)],
            }
        )

    def merge_serialized(summaries: Iterable[bytes]) -> Any:
        return reduce(merge, map(pickle.loads, summaries))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = iter(summarize(batch for batch in batches if batch.num_rows))
        if (first := next(summaries, None)) is not None:
            yield serialize_summary(
                TaskContext.get().partitionId(), reduce(merge, summaries, first)
            )

    def merge_siblings(siblings: pa.Table) -> pa.Table:
        summary = merge_serialized(siblings.sort_by("task")["summary"].to_pylist())
        return pa.Table.from_batches(
            [serialize_summary(siblings["parent"][0].as_py(), summary)]
        )

    partials_df = rows.mapInArrow(summarize_partition, schema)
    n_partials = tasks or get_num_partitions(rows)
    while n_partials > fan_in:
        partials_df = partials_df.groupBy("parent").applyInArrow(merge_siblings, schema)
        n_partials = math.ceil(n_partials / fan_in)
    partials = sorted(partials_df.collect())
    return merge_serialized(row.summary for row in partials) if partials else None


def fold_columns(
    rows: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], Any],
    merge: Callable = add,
) -> Any:
    """Run `fold` in a single scan, passing each batch's `columns` to `summarize` as a matrix."""
    return fold(
        assemble_vectors(rows, columns),
        lambda batches: (summarize(to_matrix(b[0])) for b in batches),
        merge,
    )
