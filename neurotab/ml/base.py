"""Shared utilities for the MLlib stages: parameter handling and conversion between vector and scalar columns."""

from collections.abc import Callable, Sequence
from typing import Any, ClassVar

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import array_of, named, quote_identifier
from neurotab.operators.splits import SPLIT_COLUMN


def param(name: str, converter: Callable, description: str) -> Param:
    """Declare a stage parameter."""
    return Param(Params._dummy(), name, description, converter)


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base stage configured by keyword arguments. Models store fitted state as params, so it is persisted too."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)

    def value(self, name: str) -> Any:
        """Return the value of a parameter, or its default if unset."""
        return self.getOrDefault(name)


class HasIdCol(Params):
    """Mixin for stages that derive randomness from row ids, making results independent of partitioning."""

    idCol = param("idCol", TypeConverters.toString, "a column of unique integers")


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, or all rows if there is no split column."""
    return (
        df.filter(F.col(SPLIT_COLUMN) == "train") if SPLIT_COLUMN in df.columns else df
    )


def with_vector_elements(
    df: DataFrame, column: str, width: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Add one column per vector element and also return their names. `width` defaults to the first vector's size."""
    if width is None:
        first_row = df.select(named(column)).first()
        if first_row is None:
            raise ValueError("There are no rows to learn from.")
        width = len(first_row[0])
    element_cols = [f"_element_{i}" for i in range(width)]
    element_exprs = (f"_elements[{i}] AS {name}" for i, name in enumerate(element_cols))
    unpacked_df = df.withColumn("_elements", vector_to_array(named(column))).selectExpr(
        "*", *element_exprs
    )
    return unpacked_df.drop("_elements"), element_cols


def to_vector(columns: Sequence[str]) -> Column:
    """Assemble the columns into a vector. Nulls become NaN because vectors cannot contain nulls."""
    return array_to_vector(
        array_of(
            f"coalesce({quote_identifier(name)}, double('nan'))" for name in columns
        )
    )
