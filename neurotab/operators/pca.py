"""Principal component analysis (PCA) of standardized columns. One scan fits the scaler and all components."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.arrays import (
    apply_tiled,
    to_matrix_with_invalid_mask,
    to_list_array,
)
from neurotab.functions.columns import finite_or_null, quote_identifier, weighted_sum
from neurotab.operators.folding import fold_columns
from neurotab.operators.scaling import Scaler
from neurotab.sources.tables import create_small_df

VARIANCE_TO_KEEP = 0.95
# Above this many terms, a projection is too large for codegen and runs faster as a matrix multiplication.
MAX_INLINE_TERMS = 256
SPECTRUM_SCHEMA = "component int, variance double, variance_share double, cumulative_share double, kept boolean"

# Row count, column means and scatter matrix (sums of products of the centered columns).
Moments = tuple[int, np.ndarray, np.ndarray]


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of rows, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    if not n_left or not n_right:
        return left if n_left else right
    count = n_left + n_right
    delta = mean_right - mean_left
    scatter = (
        scatter_left
        + scatter_right
        + np.outer(delta, delta) * (n_left * n_right / count)
    )
    return count, mean_left + delta * (n_right / count), scatter


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, which must contain only finite values."""

    def compute_partial_moments(values: np.ndarray) -> Moments:
        # Shift by the first row so that a constant column has a scatter of exactly zero.
        deviations = values - values[0]
        shifted_mean = deviations.mean(axis=0)
        deviations -= shifted_mean
        return len(values), values[0] + shifted_mean, deviations.T @ deviations

    n_columns = len(columns)
    moments = fold_columns(df, columns, compute_partial_moments, merge_moments)
    if moments is not None and not np.isfinite(moments[2]).all():
        raise ValueError(
            f"Some rows hold a null, NaN, infinite or overflowing value in {list(columns)}."
        )
    return moments or (0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: one `loadings` row per component, by descending variance. Constant data has no components."""

    scaler: Scaler
    n_rows: int
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def from_moments(
        cls, columns: Sequence[str], moments: Moments, population: bool = True
    ) -> "Components":
        """Eigendecompose the covariance of the standardized columns. Each component's largest loading is positive."""
        count, mean, scatter = moments
        stddevs = np.sqrt(np.diag(scatter) / max(1, count if population else count - 1))
        stddevs[stddevs == 0] = 1.0
        scaler = Scaler(tuple(columns), tuple(mean.tolist()), tuple(stddevs.tolist()))
        if not scatter.any():
            return cls(scaler, count, np.zeros(0), np.zeros((0, len(columns))))
        variances, eigenvectors = np.linalg.eigh(
            scatter / np.outer(stddevs, stddevs) / (count - 1)
        )
        loadings = eigenvectors.T[::-1]
        magnitudes = np.abs(loadings)
        largest_idx = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-9, axis=1
        )
        signs = np.sign(loadings[np.arange(len(loadings)), largest_idx])
        return cls(
            scaler,
            count,
            np.maximum(variances[::-1], 0.0),
            loadings * signs[:, None] + 0.0,
        )

    @property
    def shares(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def needed_for(self, threshold: float = VARIANCE_TO_KEEP) -> int:
        """Return the minimum number of components whose cumulative explained variance ratio exceeds `threshold`."""
        return min(
            int(np.sum(np.cumsum(self.shares) <= threshold)) + 1, len(self.variances)
        )

    def spectrum(
        self, spark: SparkSession, threshold: float = VARIANCE_TO_KEEP
    ) -> DataFrame:
        """Return each component's variance, ratio and cumulative ratio, flagging those needed to exceed `threshold`."""
        ranks = np.arange(1, len(self.variances) + 1)
        columns = (
            ranks,
            self.variances,
            self.shares,
            np.cumsum(self.shares),
            ranks <= self.needed_for(threshold),
        )
        return create_small_df(
            spark,
            zip(*(column.tolist() for column in columns), strict=True),
            SPECTRUM_SCHEMA,
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings as one row per component and feature."""
        records = (
            (component, feature, loading)
            for component, loadings in enumerate(self.loadings.tolist(), start=1)
            for feature, loading in zip(self.scaler.columns, loadings, strict=True)
        )
        return create_small_df(
            spark, records, "component int, feature string, loading double"
        )

    def project(self, df: DataFrame, count: int) -> DataFrame:
        """Project the standardized rows onto the top `count` components, adding columns `pc1`, `pc2` and so on.

        Components beyond those fitted have no variance, so their scores are zero.
        """
        loadings = np.zeros((count, len(self.scaler.columns)))
        loadings[: len(self.loadings)] = self.loadings[:count]
        return apply_linear_map(df, self.scaler.vector(), loadings, score_names(count))

    def with_residual(self, df: DataFrame, count: int) -> DataFrame:
        """Add `residual`, each standardized row's squared reconstruction error using the top `count` components."""
        discarded = self.loadings[count:]
        names = [f"_rest_{idx}" for idx in range(len(discarded))]
        residual = F.expr(" + ".join(["0D", *(f"{name} * {name}" for name in names)]))
        return (
            apply_linear_map(df, self.scaler.vector(), discarded, names)
            .withColumn("residual", residual)
            .drop(*names)
        )


def fit_components(
    df: DataFrame, columns: Sequence[str], population: bool = True
) -> Components:
    """Fit all components of the finite `columns`, scaled by the population or sample standard deviation."""
    return Components.from_moments(columns, column_moments(df, columns), population)


def score_names(count: int) -> list[str]:
    """Return the names of the columns that `Components.project` adds."""
    return [f"pc{component}" for component in range(1, count + 1)]


def apply_linear_map(
    df: DataFrame, inputs: Column, matrix: np.ndarray, names: Sequence[str]
) -> DataFrame:
    """Add a column per row of `matrix`: its dot product with the `inputs` array, or null if any input is non-finite."""
    if matrix.size <= MAX_INLINE_TERMS:
        input_cols = {f"_input_{idx}": inputs[idx] for idx in range(matrix.shape[1])}
        sum_cols = {
            name: weighted_sum(list(input_cols), weights)
            for name, weights in zip(names, matrix, strict=True)
        }
        finite_cols = {name: finite_or_null(F.col(name)) for name in input_cols}
        return (
            df.withColumns(input_cols)
            .withColumns(finite_cols)
            .withColumns(sum_cols)
            .drop(*input_cols)
        )

    @F.arrow_udf("array<double>")
    def multiply_batch(vectors: pa.Array) -> pa.Array:
        values, invalid_mask = to_matrix_with_invalid_mask(vectors, matrix.shape[1])
        return to_list_array(
            apply_tiled(lambda tile: matrix @ tile, values), invalid_mask
        )

    element_exprs = (
        f"_products[{idx}] AS {quote_identifier(name)}"
        for idx, name in enumerate(names)
    )
    return (
        df.withColumn("_products", multiply_batch(inputs))
        .selectExpr("*", *element_exprs)
        .drop("_products")
    )
