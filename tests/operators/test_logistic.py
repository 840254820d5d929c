import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from neurotab.operators import logistic
from neurotab.operators.logistic import (
    classify,
    distinct_classes,
    fit_logistic,
    fit_logistic_per_group,
)
from tests.brute_force import logistic_fit, predict_logistic
from tests.building import INF, make_feature_df, make_noisy_examples


def test_converges_with_extreme_outliers_and_class_imbalance(spark):
    inputs = np.r_[
        make_noisy_examples(400)[0] * [30, 1, 0], [[-4000, 900, 0], [5000, 0, 0]]
    ]
    labels = (inputs[:, 0] > 70).astype(float)
    coefficients = np.array(
        fit_logistic(*make_feature_df(spark, inputs, labels), "label").coefficients
    )
    residuals = predict_logistic(coefficients, inputs) - labels
    assert_allclose(
        [*(inputs.T @ residuals + coefficients[:-1]), residuals.sum()], 0, atol=1e-6
    )


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_fit_returns_none_without_both_classes(spark, labels):
    assert (
        fit_logistic(
            *make_feature_df(spark, np.ones((len(labels), 1)), labels), "label"
        )
        is None
    )


def test_prediction_is_null_for_infinite_input(spark):
    model = fit_logistic(*make_feature_df(spark, [[-1], [1]], [0, 1]), "label")
    scored_df = model.predict(make_feature_df(spark, [[2], [INF]])[0]).orderBy("id")
    assert [row.predicted for row in scored_df.collect()] == [1, None]


@pytest.mark.parametrize("small_rows", [None, 50, 1])
def test_single_task_and_distributed_group_fits_match_reference(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(logistic, "GROUPS_PER_WAVE", 2)
    inputs, labels = make_noisy_examples(600)
    labels[500:560] = 1
    df, columns = make_feature_df(spark, inputs, labels)
    group_sql = "CASE WHEN id < 400 THEN 'hot' WHEN id < 480 THEN 'b' WHEN id < 500 THEN 'c' WHEN id < 560 THEN 'pure' END"
    models = fit_logistic_per_group(
        df.withColumn("g", F.expr(group_sql)), "g", columns, "label", small_rows
    ).toPandas()
    assert set(models.g) == {"hot", "b", "c"}
    for group, row_slice in {
        "hot": slice(400),
        "b": slice(400, 480),
        "c": slice(480, 500),
    }.items():
        terms = models[models.g == group].set_index("term").loc[[*columns, "intercept"]]
        assert set(terms.n_rows) == {len(labels[row_slice])}
        assert_allclose(
            terms.coefficient,
            logistic_fit(inputs[row_slice], labels[row_slice]),
            atol=1e-7,
        )


@pytest.mark.parametrize("n_classes", [1, 2, 3])
def test_classify_supports_any_number_of_string_classes(spark, n_classes):
    class_ids = np.arange(90) % n_classes
    df, columns = make_feature_df(
        spark, make_noisy_examples(90)[0] + 9 * np.eye(3)[class_ids], class_ids
    )
    df = df.withColumn("label", F.expr("array('oak', 'elm', 'ash')[label]"))
    classes = distinct_classes(df, "label")
    assert (
        classify(df, df, columns, "label", classes).where("predicted = label").count()
        == 90
    )


def test_multiclass_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_MULTICLASS_STEPS", 2)
    df, columns = make_feature_df(spark, make_noisy_examples(60)[0], np.arange(60) % 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        classify(df, df, columns, "label", [0, 1, 2])
