"""Row-wise preprocessing for model training. These transformations do not shuffle the input rows."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from neurotab.functions.columns import (
    is_finite_sql,
    named,
    quote_identifier,
    require_columns,
    vector,
)

log = logging.getLogger(__name__)

Transform = Callable[[Column], Column]


def encode_categories(value: Column, codes: Mapping[str, int]) -> Column:
    """Map categories to integer codes by exact match. Unknown categories become null."""
    return F.coalesce(
        *(F.when(value == category, code) for category, code in codes.items())
    )


def matches_all(values: Mapping[str, object]) -> Column:
    """Build a predicate that matches all the given column values. Equality is null-safe, so it never returns null."""
    return reduce(
        and_, (named(name).eqNullSafe(value) for name, value in values.items())
    )


def drop_matching(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Drop the rows that match all the given column values."""
    return df.filter(~matches_all(values))


def numeric_features(
    df: DataFrame, label: str, id_columns: Iterable[str] = ()
) -> list[str]:
    """Return the numeric column names in schema order, excluding the label, id columns and booleans."""
    require_columns(df, [label])
    excluded = {label, *id_columns}
    names = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
    log.info("Chose %d numeric features: %s", len(names), ", ".join(names))
    return names


def assemble(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keep: Sequence[str] = (),
    transform: Transform | None = None,
    label_transform: Transform | None = None,
) -> DataFrame:
    """Assemble a `features` array column and a `label` column, applying the optional transform for each.

    A transform maps a column to a column, so both built-in expressions and vectorized UDFs are supported.
    """
    require_columns(df, [*keep, *features, label])
    feature_vector = vector(features)
    target = named(label)
    return df.select(
        *map(named, keep),
        (transform(feature_vector) if transform else feature_vector).alias("features"),
        (label_transform(target) if label_transform else target).alias("label"),
    )


def unpack_vectors(
    df: DataFrame, column: str, width: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Expand an array into one column per element, keeping only rows whose array has `width` elements, all finite.

    `width` defaults to the most common non-zero length. Returns the DataFrame and the new column names.
    """
    size = F.array_size(named(column))
    if width is None:
        width = df.filter(size > 0).agg(F.mode(size, deterministic=True)).first()[0]
    if width is None:
        raise ValueError(f"The column {column} holds no vectors.")
    names = [f"{column}_{idx}" for idx in range(width)]
    element_exprs = (
        f"double(get({quote_identifier(column)}, {idx})) AS {quote_identifier(name)}"
        for idx, name in enumerate(names)
    )
    all_finite = F.expr(
        f"forall({quote_identifier(column)}, element -> {is_finite_sql('element')})"
    )
    return (
        df.filter((size == width) & all_finite)
        .selectExpr("*", *element_exprs)
        .drop(column),
        names,
    )


def preview(df: DataFrame, row_id: str | None = None, limit: int = 5) -> DataFrame:
    """Return the first rows in id or storage order, with the table's `n_rows` and `n_columns` (excluding the id)."""
    ordered_df = df.orderBy(named(row_id)) if row_id else df
    n_columns = len([name for name in df.columns if name != row_id])
    return ordered_df.limit(limit).withColumns(
        {"n_rows": F.lit(df.count()).cast("long"), "n_columns": F.lit(n_columns)}
    )
