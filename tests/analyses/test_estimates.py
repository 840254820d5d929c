"""Check that approximate analyses match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from neurotab.plans import map_reports, profiles
from tests.brute_force import find_two_nearest_units

pytestmark = pytest.mark.also_on_odd_rows


def assert_near_rank(values, estimate, quantile):
    assert np.isclose(values, estimate, rtol=1e-9).any()
    assert np.mean(values < estimate - 1e-9) <= quantile + 0.005
    assert np.mean(values <= estimate + 1e-9) >= quantile - 0.005


def test_feature_quantiles(spark, data_dir, tables):
    pdf, _ = tables.rows(labelled=True)
    result = profiles.approx_feature_quantiles(spark, data_dir).collect()
    assert len(result) == 8 * 2 * 5
    for feature, label, quantile, n_values, estimate in result:
        values = pdf[feature][pdf.label == label].to_numpy(float)
        assert n_values == len(values)
        assert_near_rank(values, estimate, quantile)


def test_distance_quantiles(spark, data_dir, tables):
    bmus, _, distances = find_two_nearest_units(
        tables.scale(tables.rows()[1]), tables.codebook("grid_20x20")
    )
    result = map_reports.approx_som_distance_quantiles(spark, data_dir).collect()
    assert len(result) == 3 * len(set(bmus))
    for unit, quantile, hits, estimate in result:
        assert hits == np.sum(bmus == unit)
        assert_near_rank(distances[bmus == unit], estimate, quantile)


def test_distinct_round_and_match_counts(spark, data_dir, tables):
    pdf, values = tables.rows()
    pdf["unit"] = find_two_nearest_units(
        tables.scale(values), tables.codebook("grid_20x20")
    )[0]
    result = (
        map_reports.approx_rounds_per_unit(spark, data_dir)
        .toPandas()
        .sort_values("unit")
    )
    assert result.hits.tolist() == np.bincount(pdf.unit, minlength=400).tolist()
    for count_col, key_cols in (
        ("n_rounds", ["match_id", "round_no"]),
        ("n_matches", ["match_id"]),
    ):
        exact_counts = np.bincount(
            pdf.drop_duplicates(["unit", *key_cols]).unit, minlength=400
        )
        assert (
            np.abs(result[count_col] - exact_counts)
            <= np.maximum(0.05 * exact_counts, 3) * (exact_counts > 0)
        ).all()


def test_approximate_best_matching_units(spark, data_dir, tables):
    points = tables.scale(tables.rows()[1])
    weights = tables.codebook("grid_40x30")
    _, _, exact_distances = find_two_nearest_units(points, weights)
    result = (
        map_reports.approx_som_assign(spark, data_dir)
        .toPandas()
        .sort_values("snapshot_id", ignore_index=True)
    )
    assert_allclose(
        result.distance, np.linalg.norm(points - weights[result.unit], axis=1)
    )
    assert (result.distance <= 1.1 * exact_distances).all()
    assert np.isclose(result.distance, exact_distances, rtol=1e-12).mean() >= 0.95
    assert (
        pd.Series(result.unit)
        .groupby(np.unique(points, axis=0, return_inverse=True)[1])
        .nunique()
        .max()
        == 1
    )
