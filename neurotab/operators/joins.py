"""Salted joins for tables with skewed join keys.

Each row gets one of 64 salts, hashed from a column that varies within its key. A pre-aggregated bitmask records the
salts each key uses, and the matching lookup row is replicated only for those. Hot keys are split, rare keys cost one
copy, and no hot-key list is broadcast. Adaptive query execution can split the salted partitions further.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named

NUM_SALTS = 64


def salt_column(column: str) -> Column:
    """Compute a row's salt by hashing `column`, which should vary within each join key."""
    return F.pmod(F.xxhash64(named(column)), F.lit(NUM_SALTS)).cast("int")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window function, keeping only groups that satisfy `having`."""
    salted_df = df.withColumn("_salt", salt_column(salt_by))
    aggregated_df = salted_df.groupBy(*keys).agg(
        _salt_bitmask(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _replicate_and_join(salted_df, aggregated_df.filter(having), keys, "inner")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` on salted keys to a lookup table that has one row per key."""
    salted_df = df.withColumn("_salt", salt_column(salt_by))
    return _replicate_and_join(
        salted_df,
        lookup_df.join(salted_df.groupBy(*keys).agg(_salt_bitmask()), list(keys)),
        keys,
        how,
    )


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _replicate_and_join(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    used_salts = F.expr(
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), _bit -> getbit(_salts, _bit) = 1))"
    )
    return salted_df.join(
        lookup_df.withColumn("_salt", used_salts).drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")
