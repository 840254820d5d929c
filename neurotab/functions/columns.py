"""Column expressions for wide numeric tables.

Expressions are built as SQL strings because a single parse is much cheaper than a JVM call per operator and column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and keywords are safe."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quote_identifier(name))


def number(value: float) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def vector(columns: Iterable[str]) -> Column:
    """Pack columns into one array of doubles, which transfers to a task several times faster than separate columns."""
    return array_of(f"double({quote_identifier(name)})" for name in columns)


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate for a finite value. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('inf')"


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if no column is null, NaN or infinite, and false or null otherwise."""
    return F.expr(
        " AND ".join(
            is_finite_sql(f"double({quote_identifier(name)})") for name in columns
        )
        or "true"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus `offset`."""
    terms = (
        f"{number(weight)} * {quote_identifier(name)}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join([number(offset), *terms]))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly above 0.5, otherwise 0. Nulls are preserved."""
    return (probability > 0.5).cast("int")


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two array columns."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return F.expr(
        "CAST(array("
        + ", ".join(f"'{value}'" for value in escaped)
        + ") AS array<string>)"
    )


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ValueError listing the missing and available columns if any required column is absent."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"Missing columns {missing}. The available columns are {df.columns}."
        )


def checksum(df: DataFrame) -> str:
    """Return a checksum built from the row count and the sum of row hashes, independent of order and partitioning."""
    n_rows, hash_sum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
    ).first()
    return f"{n_rows}:{hash_sum}"


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a generator, so each is evaluated once per row in compiled code.

    Catalyst inlines a projected expression into every downstream filter that uses it, and into the whole-stage codegen
    method, which on a wide table grows too large for the JVM to compile. Generator output avoids both problems.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def assemble_vectors(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by an array of `columns` that tasks can convert to a matrix."""
    return with_columns_evaluated_once(df, {"_values": vector(columns)}).select(
        *map(named, keep), "_values"
    )
