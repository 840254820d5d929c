"""Feature standardization, fitted with a single aggregation and applied as a projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import array_of, is_finite_sql, number, quote_identifier


@dataclass(frozen=True)
class Scaler:
    """Standardizes each column as (value - center) / spread."""

    columns: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    def vector(self) -> Column:
        """Return the scaled values as an array column, for use alongside the unscaled columns."""
        return array_of(self._scaled())

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values, leaving other columns unchanged."""
        return df.withColumns(
            dict(zip(self.columns, map(F.expr, self._scaled()), strict=True))
        )

    def _scaled(self) -> list[str]:
        return [
            f"(double({quote_identifier(name)}) - {number(center)}) / {number(scale)}"
            for name, center, scale in zip(
                self.columns, self.centers, self.spreads, strict=True
            )
        ]


def fit_scaler(
    df: DataFrame, columns: Sequence[str], population: bool = False
) -> Scaler:
    """Fit a scaler using the mean and the sample or population standard deviation of each column's finite values.

    A zero or undefined standard deviation is replaced with 1, so an unseen value in a constant column keeps its
    distance from the mean.
    """
    cast_df = df.selectExpr(
        *(f"double({quote_identifier(name)}) AS _{i}" for i, name in enumerate(columns))
    )
    finite_df = cast_df.selectExpr(
        *(
            f"IF({is_finite_sql(name)}, {name}, NULL) AS {name}"
            for name in cast_df.columns
        )
    )
    stddev_fn = "stddev_pop" if population else "stddev_samp"
    # Detect constant columns explicitly, because merging partial aggregates can introduce rounding error.
    exprs = (
        f"IF(min({c}) = max({c}), array(min({c}), 0), array(avg({c}), {stddev_fn}({c})))"
        for c in cast_df.columns
    )
    means, stddevs = zip(*finite_df.selectExpr(*exprs).first(), strict=True)
    return Scaler(
        tuple(columns),
        tuple(mean or 0.0 for mean in means),
        tuple(stddev or 1.0 for stddev in stddevs),
    )
