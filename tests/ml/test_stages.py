"""Tests that the pipeline stages integrate with MLlib, fit on training rows only, and can be saved and loaded."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from neurotab.ml import (
    ExactSplitter,
    NetworkClassifier,
    PrincipalComponents,
    SelfOrganizingMap,
    Standardizer,
    StratifiedSplitter,
)
from tests.brute_force import map_errors, standardize, find_two_nearest_units
from tests.building import NAN, make_feature_df, make_noisy_examples, collect_tuples


def vectors(spark, inputs, labels=None):
    df, columns = make_feature_df(spark, inputs, labels)
    return (
        VectorAssembler(inputCols=columns, outputCol="raw", handleInvalid="keep")
        .transform(df)
        .drop(*columns)
    )


def collect_matrix(df, column):
    return np.array([row[column].toArray() for row in df.orderBy("id").collect()])


@pytest.mark.parametrize(("population", "expected"), [(False, 2), (True, 2.449490)])
def test_standardizer_preserves_deviation_from_constant_feature(
    spark, population, expected
):
    stage = Standardizer(inputCol="raw", outputCol="scaled", population=population)
    scaled_df = stage.fit(vectors(spark, [[1, 5], [2, 5], [3, 5]])).transform(
        vectors(spark, [[4, 7], [NAN, 5]])
    )
    assert scaled_df.columns == ["id", "label", "raw", "scaled"]
    assert_allclose(
        collect_matrix(scaled_df, "scaled"), [[expected, 2], [NAN, 0]], atol=1e-6
    )


def test_fit_uses_only_training_rows(spark):
    inputs, _ = make_noisy_examples(100)
    stages = [
        ExactSplitter(idCol="id"),
        Standardizer(inputCol="raw", outputCol="scaled"),
    ]
    scaled_df = (
        Pipeline(stages=stages)
        .fit(vectors(spark, inputs))
        .transform(vectors(spark, inputs))
    )
    train_mask = np.array(
        [
            name == "train"
            for _, name in collect_tuples(scaled_df.select("id", "split_name"))
        ]
    )
    assert train_mask.sum() == 80
    assert_allclose(
        collect_matrix(scaled_df, "scaled"), standardize(inputs, 1, inputs[train_mask])
    )


def test_pca_selects_components_by_explained_variance_or_k(spark):
    df = vectors(spark, [[1, 2], [2, 1], [3, 4], [4, 3]])
    expected = np.array([[-1, -1], [-1, 1], [1, -1], [1, 1]]) * [1.264911, 0.632456]
    stage = PrincipalComponents(inputCol="raw", outputCol="scores")
    for model, n_components in ((stage.fit(df), 2), (stage.fit(df, {stage.k: 1}), 1)):
        assert model.value("varianceShares") == pytest.approx([0.8, 0.2])
        assert_allclose(
            collect_matrix(model.transform(df), "scores"),
            expected[:, :n_components],
            atol=1e-6,
        )


def test_pca_output_works_with_mllib_classifier(spark):
    df = StratifiedSplitter(idCol="id").transform(
        vectors(spark, *make_noisy_examples(1000))
    )
    reduced_df = (
        PrincipalComponents(inputCol="raw", outputCol="features").fit(df).transform(df)
    )
    train_df = reduced_df.filter("split_name = 'train'")
    test_df = reduced_df.filter("split_name = 'test'")
    assert test_df.count() == 300
    assert LogisticRegression().fit(train_df).evaluate(test_df).accuracy > 0.72


def test_tuning_selects_hidden_layer_when_not_linearly_separable(spark):
    inputs, _ = make_noisy_examples(2000, width=2)
    df = vectors(spark, inputs, inputs[:, 0] * inputs[:, 1] > 0)
    stage = NetworkClassifier(idCol="id", featuresCol="raw")
    tuned_model = TrainValidationSplit(
        estimator=stage,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(stage.hiddenSizes, [[], [16]])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        seed=0,
    ).fit(df)
    assert tuned_model.bestModel.network.sizes == (2, 16, 1)
    assert len(tuned_model.bestModel.value("trainLosses")) == 50
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            tuned_model.transform(df)
        )
        > 0.97
    )


def test_som_reports_errors_and_assigns_best_matching_units(spark):
    inputs, _ = make_noisy_examples(500)
    model = SelfOrganizingMap(featuresCol="raw", grid=[4, 3], epochs=3, radius=1).fit(
        vectors(spark, inputs)
    )
    quantization_error, _, topographic_error = map_errors(
        inputs, model.codebook.weights, 4
    )
    assert model.value("quantizationErrors")[2:] == pytest.approx([quantization_error])
    assert model.value("topographicErrors")[2:] == pytest.approx([topographic_error])
    assigned_df = model.transform(vectors(spark, [*inputs, [NAN, 0, 0]]))
    expected = [
        *find_two_nearest_units(inputs, model.codebook.weights)[0].tolist(),
        None,
    ]
    assert collect_tuples(assigned_df.select("id", "unit")) == list(enumerate(expected))


def test_pipeline_output_is_unchanged_after_save_and_load(spark, tmp_path):
    df = vectors(spark, *make_noisy_examples(300))
    stages = [
        ExactSplitter(idCol="id", seed=7),
        Standardizer(inputCol="raw", outputCol="scaled"),
        PrincipalComponents(inputCol="scaled", outputCol="features", k=2),
        NetworkClassifier(idCol="id", hiddenSizes=[4], epochs=2),
        SelfOrganizingMap(grid=[3, 2], rule="whole-table", epochs=2),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "stages"))
    model = Pipeline.load(str(tmp_path / "stages")).fit(df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert collect_tuples(loaded_model.transform(df), "id") == collect_tuples(
        model.transform(df), "id"
    )


def test_fit_rejects_invalid_data_and_params(spark):
    with pytest.raises(ValueError, match="no rows"):
        Standardizer(inputCol="raw").fit(vectors(spark, [[1.0]]).limit(0))
    with pytest.raises(ValueError, match="no variance"):
        PrincipalComponents(inputCol="raw").fit(vectors(spark, [[1.0], [1.0]]))
    with pytest.raises(ValueError, match="NaN"):
        NetworkClassifier(idCol="id", featuresCol="raw").fit(
            vectors(spark, [[1.0], [NAN]])
        )
    with pytest.raises(ValueError, match="one of: online"):
        SelfOrganizingMap(featuresCol="raw", rule="fast").fit(vectors(spark, [[1.0]]))
