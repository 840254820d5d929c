"""Missing-value imputation from a self-organizing map's best matching unit (Cottrell and Letrémy, 2005)."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from neurotab.functions.arrays import to_list_array, to_matrix
from neurotab.functions.columns import all_finite, named, vector
from neurotab.functions.nearest import nearest_units
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook

# Metadata columns added by `impute_from_som`. These are not features.
IMPUTATION_COLUMNS = ("n_missing", "donor_unit")


def impute_from_som(
    df: DataFrame, scaler: Scaler, codebook: Codebook, flags: Collection[str] = ()
) -> DataFrame:
    """Impute null, NaN and infinite features in a batch or streaming DataFrame, and add the `IMPUTATION_COLUMNS`.

    The donor is the nearest SOM unit over the row's finite features, with ties broken by lowest index. Missing values
    take the donor's weight on the feature's original scale, thresholded at > 0.5 for boolean columns and the 0/1
    `flags`. Finite values are unchanged. Complete rows have no donor. Rows with no finite features have none either,
    and all their features become null. Only values from rows with a donor are sent from the JVM to Python.
    """
    if unknown := [name for name in flags if name not in scaler.columns]:
        raise ValueError(
            f"The flags {unknown} are not among the features {list(scaler.columns)}."
        )
    centers = np.array(scaler.centers)
    scales = np.array(scaler.spreads)

    @F.arrow_udf("unit int, offers array<double>")
    def find_donor(vectors: pa.Array) -> pa.Array:
        needs_donor = np.asarray(vectors.is_valid())
        units = np.zeros(len(vectors), np.int32)
        values = to_matrix(vectors.drop_null()).reshape(-1, len(centers))
        with np.errstate(over="ignore"):
            units[needs_donor] = _masked_nearest_units(
                (values - centers) / scales, np.isfinite(values), codebook.weights
            )
        donors = pa.array(units, mask=~needs_donor)
        fill_values = to_list_array(codebook.weights * scales + centers).take(donors)
        return pa.StructArray.from_arrays([donors, fill_values], ["unit", "offers"])

    def impute_column(feature_idx: int, name: str) -> Column:
        fill_value = F.col("_donor.offers")[feature_idx]
        dtype = df.schema[name].dataType
        if name in flags or isinstance(dtype, BooleanType):
            fill_value = (fill_value > 0.5).cast(dtype)
        return F.when(all_finite([name]), named(name)).otherwise(fill_value)

    n_missing = sum(
        F.when(all_finite([name]), 0).otherwise(1) for name in scaler.columns
    )
    donor = find_donor(
        F.when(n_missing.between(1, len(centers) - 1), vector(scaler.columns))
    )
    metadata = dict(
        zip(IMPUTATION_COLUMNS, (n_missing, F.col("_donor.unit")), strict=True)
    )
    features = {name: impute_column(i, name) for i, name in enumerate(scaler.columns)}
    return (
        df.withColumn("_donor", donor).withColumns(metadata | features).drop("_donor")
    )


def _masked_nearest_units(
    points: np.ndarray, observed_mask: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find each point's nearest unit using only its observed features, batching points by missingness pattern."""
    units = np.empty(len(points), np.int32)
    patterns, pattern_ids = np.unique(observed_mask, axis=0, return_inverse=True)
    for pattern_id, feature_mask in enumerate(patterns):
        row_indices = np.flatnonzero(pattern_ids == pattern_id)
        units[row_indices] = nearest_units(
            points[row_indices][:, feature_mask], weights[:, feature_mask]
        )[0][0]
    return units
