"""Transfer per-token values from one tokenizer to another using a token alignment."""

from collections.abc import Iterator
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neurotab.functions.columns import named
from neurotab.llm.batches import limit_arrow_batch_size
from neurotab.llm.vocabulary import ID_BYTES, ID_TYPE
from neurotab.llm.words import range_sums

AggregationRule = Literal["split", "mean", "min", "max"]


def transfer_token_values(
    aligned_df: DataFrame, values_col: str, rule: AggregationRule = "split"
) -> DataFrame:
    """Add `values_b` (one value per B token) to the output of `align_tokens`, from `values_col` (one per A token).

    "split" divides each alignment group's sum evenly among its B tokens, which preserves the per-group total of a
    teacher model's log-probabilities. "mean", "min" and "max" assign the group's aggregate to each B token; applying
    "min" to a loss mask excludes every token that overlaps masked text from training. No shuffle is required.

    The result is null if `values_col` is null or its length differs from the A token count, and empty for a text with
    no tokens. A null or NaN element makes its group NaN. Rows are processed independently, and an existing `values_b`
    column is overwritten.
    """
    if rule not in get_args(AggregationRule):
        raise ValueError(f"The rule is one of {', '.join(get_args(AggregationRule))}.")
    limit_arrow_batch_size(aligned_df.sparkSession)
    row_struct = F.struct(
        *(named(name) for name in aligned_df.columns if name.lower() != "values_b")
    ).alias("row")
    df = aligned_df.select(
        row_struct,
        named(values_col).cast("array<double>").alias("values"),
        "sizes_a",
        "sizes_b",
    )
    schema = StructType(
        [df.schema["row"], *StructType.fromDDL("values_b array<double>")]
    )
    arrow_schema = to_arrow_schema(schema)

    def transfer_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, *inputs in (batch.columns for batch in batches):
            yield pa.record_batch(
                [row, _transfer_batch(*inputs, rule)], schema=arrow_schema
            )

    return df.mapInArrow(transfer_partition, schema).select("row.*", "values_b")


def _transfer_batch(
    values: pa.ListArray, packed_a: pa.Array, packed_b: pa.Array, rule: AggregationRule
) -> pa.ListArray:
    n_groups = np.asarray(pc.binary_length(packed_a)) // ID_BYTES
    bounds, sizes_a, sizes_b = (
        np.append(0, np.cumsum(n_groups)),
        _unpack_integers(packed_a),
        _unpack_integers(packed_b),
    )
    is_valid = np.asarray(values.value_lengths().fill_null(-1)) == range_sums(
        sizes_a, bounds
    )
    offsets = np.append(0, np.cumsum(is_valid * range_sums(sizes_b, bounds))).astype(
        np.int32
    )
    sizes_a, sizes_b = (
        sizes[np.repeat(is_valid, n_groups)] for sizes in (sizes_a, sizes_b)
    )

    flat_values = values.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    reducer = {"min": np.minimum, "max": np.maximum}.get(rule, np.add)
    divisors = {"split": sizes_b, "mean": sizes_a}.get(rule, 1)
    group_values = (
        reducer.reduceat(flat_values, np.cumsum(sizes_a) - sizes_a) / divisors
    )
    return pa.ListArray.from_arrays(
        offsets, np.repeat(group_values, sizes_b), mask=pa.array(~is_valid)
    )


def _unpack_integers(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), ID_TYPE).astype(np.int64)
