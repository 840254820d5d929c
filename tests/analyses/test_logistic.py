"""Check that logistic regression analyses converge to the same optimum as an independent solver."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from neurotab.plans import logistic, sampling
from tests.brute_force import (
    FEATURES,
    forward_selection,
    logistic_fit,
    predict_logistic,
    principal_components,
    fit_softmax,
    standardize,
)

TERMS = [*FEATURES, "intercept"]


@pytest.mark.also_on_odd_rows
def test_coefficients(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    result = (
        logistic.logreg_fit(spark, data_dir).toPandas().set_index("term").coefficient
    )
    assert_allclose(
        result[TERMS], logistic_fit(standardize(values, 0), pdf.label), atol=1e-6
    )


@pytest.mark.also_on_odd_rows
def test_feed_predictions(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    feed_pdf = (
        tables.read("snapshot_feed")
        .drop_duplicates("message_id")
        .sort_values("message_id")
    )
    inputs = standardize(
        feed_pdf[FEATURES].astype(float).replace([np.inf, -np.inf], np.nan).to_numpy(),
        0,
        values,
    )
    expected = predict_logistic(logistic_fit(standardize(values, 0), pdf.label), inputs)
    result = (
        logistic.logreg_predict(spark, data_dir).toPandas().sort_values("message_id")
    )
    assert result.message_id.tolist() == feed_pdf.message_id.tolist()
    assert_allclose(result.probability, expected, atol=1e-6)
    assert_allclose(
        result.predicted, np.where(np.isnan(expected), np.nan, result.probability > 0.5)
    )


@pytest.mark.also_on_odd_rows
def test_models_per_tournament(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    result = (
        logistic.logreg_per_tournament(spark, data_dir)
        .toPandas()
        .set_index(["tournament_id", "term"])
    )
    two_class_groups = {
        key: group
        for key, group in pdf.groupby("tournament_id")
        if group.label.nunique() == 2
    }
    assert len(result) == len(TERMS) * len(two_class_groups)
    for key, group in two_class_groups.items():
        fitted = result.loc[int(key)].loc[TERMS]
        assert set(fitted.n_rows) == {len(group)}
        assert_allclose(
            fitted.coefficient,
            logistic_fit(tables.scale(values[group.index]), group.label),
            atol=1e-6,
        )


@pytest.mark.also_on_odd_rows
def test_pca_logreg_confusion_matrix(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    is_test = (
        sampling.split_stratified(spark, data_dir)
        .orderBy("snapshot_id")
        .toPandas()
        .split_name
        == "test"
    )
    _, loadings, n_components = principal_components(standardize(values, 0))
    scores = standardize(values, 0) @ loadings[:n_components].T
    predicted = (
        predict_logistic(
            logistic_fit(scores[~is_test], pdf.label[~is_test]), scores[is_test]
        )
        > 0.5
    )
    confusion_counts = np.bincount(
        (2 * pdf.label[is_test] + predicted).astype(int), minlength=4
    )

    result = (
        logistic.pca_logreg_classify(spark, data_dir)
        .toPandas()
        .sort_values(["actual", "predicted"])
    )
    assert result.n_rows.tolist() == confusion_counts.tolist()
    assert (
        result.actual_total.tolist()
        == np.repeat(confusion_counts.reshape(2, 2).sum(axis=1), 2).tolist()
    )
    assert set(result.n_components) == {n_components}
    assert_allclose(
        result.accuracy,
        (confusion_counts[0] + confusion_counts[3]) / confusion_counts.sum(),
    )


@pytest.mark.also_on_odd_rows
def test_fits_on_training_rows_only(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    result = (
        logistic.pca_logreg_train_only(spark, data_dir)
        .orderBy("snapshot_id")
        .toPandas()
    )
    is_train = result.split_name == "train"
    standardized = standardize(values, 0, values[is_train])
    _, loadings, n_components = principal_components(standardized[is_train])
    scores = standardized @ loadings[:n_components].T
    expected = predict_logistic(
        logistic_fit(scores[is_train], pdf.label[is_train]), scores
    )
    assert set(result.n_components) == {n_components}
    assert_allclose(result.probability, expected, atol=1e-6)
    assert (result.predicted == (result.probability > 0.5)).all()


@pytest.mark.also_on_odd_rows
def test_component_sweep(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    variances, loadings, _ = principal_components(standardize(values, 0))
    result = logistic.pca_component_sweep(spark, data_dir).collect()
    assert sorted(row.n_components for row in result) == list(range(1, 9))
    for n_components, variance_ratio, log_loss, accuracy in result:
        scores = standardize(values, 0) @ loadings[:n_components].T
        probs = predict_logistic(logistic_fit(scores, pdf.label), scores)
        assert variance_ratio == pytest.approx(
            variances[:n_components].sum() / variances.sum()
        )
        assert log_loss == pytest.approx(
            -np.log(np.where(pdf.label, probs, 1 - probs)).mean(), rel=1e-9
        )
        assert accuracy == pytest.approx(np.mean((probs > 0.5) == pdf.label), abs=1e-4)


@pytest.mark.also_on_odd_rows
def test_multiclass_probabilities(spark, data_dir, tables):
    pdf, values = tables.vectors()
    standardized = standardize(values[pdf.label.notna()], 0)
    class_indices = np.unique(pdf.label.dropna(), return_inverse=True)[1]
    _, loadings, n_components = principal_components(standardized)
    probs = fit_softmax(standardized @ loadings[:n_components].T, class_indices)
    result = (
        logistic.pca_logreg_embeddings(spark, data_dir).toPandas().sort_values("vec_id")
    )
    assert set(result.n_components) == {n_components}
    assert_allclose(
        result.label_probability,
        probs[np.arange(len(class_indices)), class_indices],
        atol=2e-4,
    )
    assert_allclose(result.top_probability, probs.max(axis=1), atol=2e-4)


def test_model_family_comparison(spark, data_dir, tables):
    pdf, values = tables.rows(labelled=True)
    split_names = (
        sampling.split_exact(spark, data_dir)
        .orderBy("snapshot_id")
        .toPandas()
        .split_name
    )
    is_train = split_names == "train"
    is_test = split_names == "test"
    standardized = standardize(values, 1, values[is_train])
    _, loadings, n_components = principal_components(standardized[is_train])
    inputs_by_model = {
        "constant": standardized[:, :0],
        "logistic": standardized,
        "pca_logistic": standardized @ loadings[:n_components].T,
    }

    result = (
        logistic.model_family_comparison(spark, data_dir).toPandas().set_index("model")
    )
    assert set(result.n_test) == {is_test.sum()}
    for model, inputs in inputs_by_model.items():
        probs = predict_logistic(
            logistic_fit(inputs[is_train], pdf.label[is_train]), inputs[is_test]
        )
        assert result.test_mse[model] == pytest.approx(
            np.mean((probs - pdf.label[is_test]) ** 2)
        )
        assert result.test_accuracy[model] == pytest.approx(
            np.mean((probs > 0.5) == pdf.label[is_test])
        )
    assert result.test_mse["network"] <= 1.03 * result.test_mse["logistic"]


@pytest.mark.also_on_odd_rows
def test_forward_selection_matches_brute_force(spark, data_dir, tables):
    candidate_cols = [*tables.doubles, "bomb_planted"]
    pdf, values = tables.rows(candidate_cols, labelled=True)
    selected_cols, costs = forward_selection(values, pdf.label, candidate_cols, 8)
    steps = (
        logistic.feature_forward_selection(spark, data_dir).orderBy("step_no").collect()
    )
    assert [step[:3] for step in steps] == [
        (i, name, len(pdf)) for i, name in enumerate(selected_cols, start=1)
    ]
    assert_allclose([step.cost for step in steps], costs, rtol=0, atol=1e-11)
