"""Missing values are imputed from the nearest SOM unit, matched on the observed features."""

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from neurotab.operators.imputation import impute_from_som
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import Codebook
from neurotab.sources.tables import create_small_df
from tests.building import INF, NAN, make_feature_df, collect_tuples

# On the original feature scale, the codebook vectors are (10, 0.5, 0), (14, 0.75, 1), (14, 0, -7) and (6, 1, 0).
SCALER = Scaler(("size", "flag", "a.b"), (10.0, 0.5, 0.0), (2.0, 0.5, 1.0))
CODEBOOK = Codebook(2, np.array([[0, 0, 0], [2, 0.5, 1], [2, -1, -7], [-2, 1, 0]]))


def test_imputation_of_random_missing_values_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(30, 4))
    values = rng.normal(3, 2, (600, 4))
    values[rng.random(values.shape) < 0.4] = NAN
    df, columns = make_feature_df(spark, values)
    imputed_df = impute_from_som(
        df, Scaler(tuple(columns), (3.0,) * 4, (2.0,) * 4), Codebook(5, weights)
    )
    result = imputed_df.orderBy("id").toPandas()
    n_missing = np.isnan(values).sum(axis=1)
    best_units = np.nansum(((values[:, None] - 3) / 2 - weights) ** 2, axis=2).argmin(
        axis=1
    )
    has_donor = n_missing % 4 > 0
    donor_values = weights[best_units] * 2 + 3
    assert set(n_missing) == set(range(5))
    assert_array_equal(result.n_missing, n_missing)
    assert_array_equal(result.donor_unit, np.where(has_donor, best_units, NAN))
    assert_array_equal(
        result[columns],
        np.where(np.isnan(values) & has_donor[:, None], donor_values, values),
    )


@pytest.mark.parametrize(("kind", "flags"), [("int", ["flag"]), ("boolean", [])])
def test_handles_ties_flags_non_finite_values_and_rows_without_donor(
    spark, kind, flags
):
    cases = [
        ((-999.0, 1, 1e300), (-999.0, 1, 1e300, 0, None)),
        ((14.0, None, INF), (14.0, 1, 1.0, 2, 1)),
        ((10.0, None, 0.0), (10.0, 0, 0.0, 1, 0)),
        ((NAN, 0, -6.0), (14.0, 0, -6.0, 1, 2)),
        ((1e308, 1, None), (1e308, 1, 0.0, 1, 0)),
        ((-INF, None, NAN), (None, None, None, 3, None)),
    ]
    input_rows = [(row_id, *values) for row_id, (values, _) in enumerate(cases)]
    df = create_small_df(
        spark, input_rows, "id long, size double, flag int, `a.b` double"
    )
    imputed_df = impute_from_som(
        df.withColumn("flag", df.flag.cast(kind)), SCALER, CODEBOOK, flags
    )
    assert collect_tuples(imputed_df, "id") == [
        (row_id, *expected) for row_id, (_, expected) in enumerate(cases)
    ]
    assert dict(imputed_df.dtypes)["flag"] == kind


def test_handles_complete_or_empty_input_and_rejects_unknown_flags(spark):
    df = create_small_df(
        spark, [(1.0, 0.0, 2.0)], "size double, flag double, `a.b` double"
    )
    assert collect_tuples(impute_from_som(df, SCALER, CODEBOOK), "size") == [
        (1.0, 0.0, 2.0, 0, None)
    ]
    assert impute_from_som(df.where("size > 1"), SCALER, CODEBOOK).isEmpty()
    with pytest.raises(ValueError, match="banner"):
        impute_from_som(df, SCALER, CODEBOOK, ["banner"])
