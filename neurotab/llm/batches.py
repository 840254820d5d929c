"""Apply Arrow functions to a text column in slices of bounded size."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Intermediate arrays are tens of times larger than the text, so tasks process this much at a time, or one longer row.
SLICE_BYTES = 2 << 20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Batches slightly overshoot this limit and their buffers grow by doubling, so stay a little under a power of two.
BATCH_BYTES = 7 << 20


def map_column(
    df: DataFrame,
    input_col: Column,
    map_fn: Callable[[pa.Array], Mapping],
    result_ddl: str,
    passthrough_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_fn` to a string or binary column and return `passthrough_cols` followed by the result columns.

    `map_fn` returns one value per row for each field in `result_ddl`. These replace same-named passthrough columns.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough_indices = [
        i
        for i, name in enumerate(df.columns)
        if name in passthrough_cols and name.lower() not in result_schema.names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *result_schema]
    # Rename columns by position so that no name is ambiguous or needs quoting.
    renamed_df = df.select("*", input_col).toDF(
        *(f"_{i}" for i in range(len(df.columns))), "source"
    )
    schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(fields)]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for *passthrough_arrays, values in (
                batch_slice.columns for batch_slice in _slice_batch(batch, slice_bytes)
            ):
                results = map_fn(values)
                result_arrays = [
                    pa.array(results[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *result_arrays], names=schema.names
                )

    mapped_df = renamed_df.select(
        *(f"_{i}" for i in passthrough_indices), "source"
    ).mapInArrow(map_batches, schema)
    return mapped_df.toDF(*(field.name for field in fields))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of text. Each task holds two copies of its batch off-heap in
    the JVM and another in Python, where no memory manager tracks it.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_with_memory_release[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield batches, releasing unused Arrow and NumPy memory to the OS before the first batch and after each one.

    Python workers are reused across tasks, and both allocators would otherwise retain earlier stages' peak memory.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        # NumPy allocates from the C heap, and only glibc supports trimming it.
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(ctypes.c_size_t(0))

    release_memory()
    for batch in batches:
        yield batch
        release_memory()


def iter_records(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dictionaries, converting `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group dictionaries into record batches of about `SLICE_BYTES`."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    slice_ids = (
        np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64)
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
