"""Feature transformation stages for vector columns: standardization and principal component analysis (PCA)."""

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame

from neurotab.ml.base import (
    Stage,
    param,
    to_vector,
    training_rows,
    with_vector_elements,
)
from neurotab.operators.pca import VARIANCE_TO_KEEP, fit_components, apply_linear_map
from neurotab.operators.scaling import Scaler, fit_scaler


class _HasScaling(Params):
    centers = param(
        "centers", TypeConverters.toListFloat, "what is subtracted from each element"
    )
    spreads = param(
        "spreads", TypeConverters.toListFloat, "what each element is then divided by"
    )

    def _with_scaler(self, df: DataFrame, column: str) -> tuple[DataFrame, Scaler]:
        centers = self.getOrDefault(self.centers)
        scales = self.getOrDefault(self.spreads)
        unpacked_df, element_cols = with_vector_elements(df, column, len(centers))
        return unpacked_df, Scaler(tuple(element_cols), tuple(centers), tuple(scales))


class StandardizerModel(Stage, Model, HasInputCol, HasOutputCol, _HasScaling):
    """Model fitted by `Standardizer`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, scaler = self._with_scaler(dataset, self.getInputCol())
        return (
            scaler.apply(df)
            .withColumn(self.getOutputCol(), to_vector(scaler.columns))
            .drop(*scaler.columns)
        )


class Standardizer(Stage, Estimator, HasInputCol, HasOutputCol):
    """Centers and scales each feature.

    Unlike MLlib's `StandardScaler`, it supports the population standard deviation and divides constant features by 1
    instead of zeroing them, so values not seen in training remain distinguishable.
    """

    population = param(
        "population",
        TypeConverters.toBoolean,
        "whether the deviation has the divisor n, not n - 1",
    )
    defaults = {"population": False}

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        scaler = fit_scaler(
            *with_vector_elements(training_rows(dataset), self.getInputCol()),
            self.value("population"),
        )
        return self._copyValues(
            StandardizerModel(centers=scaler.centers, spreads=scaler.spreads)
        )


class PrincipalComponentsModel(Stage, Model, HasInputCol, HasOutputCol, _HasScaling):
    """Model fitted by `PrincipalComponents`."""

    loadings = param(
        "loadings", TypeConverters.toListFloat, "the kept components, one after another"
    )
    varianceShares = param(
        "varianceShares",
        TypeConverters.toListFloat,
        "the share of every component, kept or not",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, scaler = self._with_scaler(dataset, self.getInputCol())
        loadings = np.reshape(self.value("loadings"), (-1, len(scaler.columns)))
        score_cols = [f"_score_{i}" for i in range(len(loadings))]
        projected_df = apply_linear_map(df, scaler.vector(), loadings, score_cols)
        return projected_df.withColumn(self.getOutputCol(), to_vector(score_cols)).drop(
            *scaler.columns, *score_cols
        )


class PrincipalComponents(Stage, Estimator, HasInputCol, HasOutputCol):
    """PCA on standardized features. Keeps `k` components if set, else the fewest that explain over `varianceShare`."""

    varianceShare = param(
        "varianceShare", TypeConverters.toFloat, "the share of the variance to exceed"
    )
    k = param("k", TypeConverters.toInt, "a fixed number of components")
    defaults = {"varianceShare": VARIANCE_TO_KEEP}

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        components = fit_components(
            *with_vector_elements(training_rows(dataset), self.getInputCol())
        )
        if not components.variances.size:
            raise ValueError("The rows have no variance, and so no components.")
        n_components = (
            self.value("k")
            if self.isSet("k")
            else components.needed_for(self.value("varianceShare"))
        )
        model = PrincipalComponentsModel(
            centers=components.scaler.centers,
            spreads=components.scaler.spreads,
            loadings=components.loadings[:n_components].ravel(),
            varianceShares=components.shares,
        )
        return self._copyValues(model)
