"""Check PCA analyses against a reference singular value decomposition."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from neurotab.plans import components, live
from tests.brute_force import FEATURES, principal_components, standardize

pytestmark = pytest.mark.also_on_odd_rows


def fit_pca(values):
    standardized = standardize(values, 0)
    return standardized, *principal_components(standardized)


@pytest.mark.parametrize("wide", [False, True])
def test_explained_variance(spark, data_dir, tables, wide):
    _, variances, _, n_components = fit_pca(
        tables.rows(tables.doubles if wide else FEATURES)[1]
    )
    result = (components.pca_wide_variance if wide else components.pca_variance)(
        spark, data_dir
    ).toPandas()
    assert result.component.tolist() == list(range(1, len(variances) + 1))
    assert (result.variance >= 0).all()
    assert_allclose(result.variance, variances, rtol=0, atol=1e-9)
    assert_allclose(
        result.variance_share, variances / variances.sum(), rtol=0, atol=1e-9
    )
    assert_allclose(result.cumulative_share, result.variance_share.cumsum())
    assert result.kept.tolist() == (result.component <= n_components).tolist()


def test_leading_components(spark, data_dir, tables):
    standardized, variances, _, _ = fit_pca(tables.rows(tables.doubles)[1])
    result = components.approx_pca_leading(spark, data_dir).toPandas()
    loadings = np.stack(result.loadings)
    assert set(result.n_rows) == {len(standardized)}
    assert_allclose(loadings @ loadings.T, np.eye(5), atol=1e-9)
    assert_allclose(
        result.variance, (standardized @ loadings.T).var(axis=0, ddof=1), rtol=1e-6
    )
    assert (result.variance.cumsum() >= 0.99 * variances[:5].cumsum()).all()


def test_loadings(spark, data_dir, tables):
    _, _, loadings, _ = fit_pca(tables.rows()[1])
    result = components.pca_loadings(spark, data_dir).toPandas()
    assert_allclose(
        result.pivot(index="component", columns="feature", values="loading")[FEATURES],
        loadings,
        atol=1e-8,
    )


def test_dimensionality_reduction(spark, data_dir, tables):
    pdf, values = tables.rows()
    standardized, _, loadings, n_components = fit_pca(values)
    result = (
        components.pca_reduce(spark, data_dir).toPandas().sort_values("snapshot_id")
    )
    assert set(result.n_components) == {n_components}
    assert_allclose(
        np.stack(result.scores), standardized @ loadings[:n_components].T, atol=1e-8
    )
    assert_allclose(result.label, pdf.label)


def test_2d_projection(spark, data_dir, tables):
    standardized, variances, loadings, _ = fit_pca(tables.rows()[1])
    result = (
        components.pca_project_2d(spark, data_dir).toPandas().sort_values("snapshot_id")
    )
    assert_allclose(result[["pc1", "pc2"]], standardized @ loadings[:2].T, atol=1e-8)
    assert_allclose(
        result[["pc1_share", "pc2_share"]].drop_duplicates(),
        [variances[:2] / variances.sum()],
    )


def test_density_grid(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    standardized, _, loadings, _ = fit_pca(values)
    expected = pdf.groupby(
        list(np.floor(loadings[:2] @ standardized.T / 0.25))
    ).label.agg(["size", "sum", "mean"])
    result = (
        components.pca_density_2d(spark, data_dir)
        .toPandas()
        .sort_values(["cell_x", "cell_y"])
    )
    assert_allclose(result, expected.reset_index())


def test_reconstruction_outliers(spark, data_dir, tables):
    pdf, values = tables.rows()
    standardized, _, loadings, n_components = fit_pca(values)
    residuals = (
        (
            standardized
            - standardized @ loadings[:n_components].T @ loadings[:n_components]
        )
        ** 2
    ).sum(axis=1)
    expected = pd.Series(residuals.round(10), pdf.snapshot_id).nlargest(100)
    result = (
        components.pca_reconstruction_outliers(spark, data_dir)
        .toPandas()
        .sort_values("outlier_rank")
    )
    assert result.outlier_rank.tolist() == list(range(1, 101))
    assert result.snapshot_id.tolist() == expected.index.tolist()
    assert_allclose(result.residual, expected)


def test_streaming_explained_variance(spark, data_dir, tables):
    standardized, variances, _, _ = fit_pca(tables.rows(table="snapshot_feed")[1])
    result = (
        live.stream_pca_variance(spark, data_dir).toPandas().sort_values("component")
    )
    assert set(result.n_rows) == {len(standardized)}
    assert_allclose(
        result.variance_share, variances / variances.sum(), rtol=0, atol=1e-9
    )
    assert_allclose(result.cumulative_share, result.variance_share.cumsum())
