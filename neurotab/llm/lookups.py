"""Join narrow result tables back to wide rows without shuffling the unmatched rows.

Results whose estimated size is within `spark.sql.autoBroadcastJoinThreshold` are broadcast. Larger ones are stored by
row position and read alongside the input (`row_positions`). When that is not possible, a Bloom filter selects the rows
that may have a match, and only those are joined (`key_filter`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.llm.columns import unique_column_name
from neurotab.llm.key_filter import split_by_bloom_filter
from neurotab.llm.row_positions import can_join_by_position, join_by_position
from neurotab.operators.joins import salted_join
from neurotab.session import broadcast_limit, materialize
from neurotab.sources.tables import broadcast_if_small, core_count, get_source_bytes

MAX_BROADCAST_KEYS = 500_000
SOURCE_BYTES_PER_FILE = 512 << 20


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame as one file per core, or more if its sources are large.

    Keeping a partitioning sized for full texts would produce many small files.
    """
    return materialize(
        df.repartition(
            max(core_count(df), get_source_bytes(df) // SOURCE_BYTES_PER_FILE)
        ),
        label,
    )


def hint_lookup_side(lookup: DataFrame) -> DataFrame:
    """Mark a table of a few numeric columns for broadcast, if small enough, in a join with another narrow table."""
    return broadcast_if_small(lookup, MAX_BROADCAST_KEYS)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup with unique keys, using a broadcast join if it is small and a salted join if not."""
    if _estimate_table_size(lookup)[1] <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def left_join_results(
    df: DataFrame, key: Column, results: DataFrame, built_in: bool = False
) -> tuple[DataFrame, str]:
    """Left join `results` as a nullable struct column, and return the joined DataFrame and that column's name.

    `results` must be materialized, with a unique join key in its first column. With `built_in`, no task runs Python.
    """
    result_col = unique_column_name(df, "_findings")
    key_col = unique_column_name(df, "_key")
    packed = results.select(
        results[0].alias(key_col), F.struct(*results.columns).alias(result_col)
    )
    keyed, (n_results, n_bytes) = df.withColumn(key_col, key), _estimate_table_size(
        results
    )
    if n_bytes <= broadcast_limit(df.sparkSession):
        return _left_join_packed(keyed, F.broadcast(packed)), result_col
    if not built_in and can_join_by_position(df):
        return join_by_position(df, key, packed, n_results), result_col
    candidates, unmatched = split_by_bloom_filter(
        keyed, packed.select(key_col), n_results
    )
    return (
        _left_join_packed(candidates, packed).union(
            unmatched.drop(key_col).withColumn(result_col, F.lit(None))
        ),
        result_col,
    )


def inner_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Return the rows matched by `left_join_results`, with the non-key columns of `results` appended."""
    joined, result_col = left_join_results(df, key, results)
    result_fields = (
        F.col(result_col)[column].alias(column) for column in results.columns[1:]
    )
    return (
        joined.filter(F.col(result_col).isNotNull())
        .select("*", *result_fields)
        .drop(result_col)
    )


def _left_join_packed(keyed: DataFrame, packed: DataFrame) -> DataFrame:
    return keyed.join(packed, packed.columns[0], "left").drop(packed.columns[0])


def _estimate_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the JSON size in bytes, which tracks memory use better than compressed file size."""
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return n_rows, n_bytes or 0
