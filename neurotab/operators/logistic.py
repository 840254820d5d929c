"""L2-regularized logistic regression: minimize summed log loss plus half the squared weights (intercept unpenalized).

Binary models use Newton's method, which needs about six passes where quasi-Newton solvers need dozens, and lets many
models share each pass. Multiclass models are fitted with MLlib.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.functions.arrays import sigmoid, to_matrix
from neurotab.functions.columns import (
    all_finite,
    logistic,
    named,
    predicted_label,
    string_array_literal,
    vector,
    weighted_sum,
)
from neurotab.operators.blocks import packed
from neurotab.session import cached, materialize, run_folder
from neurotab.sources.tables import collect_small, create_small_df

INTERCEPT = "intercept"
MAX_CLASSES = 1000
MAX_PASSES = 100
MAX_MULTICLASS_STEPS = 1000
# Newton's method converges quadratically, so the error after a step this small is roughly the step size squared.
STEP_TOLERANCE = 1e-4
# Lower and upper bounds on the default row-count threshold for fitting a group in a single task.
SMALL_GROUP_ROWS = (1 << 15, 1 << 21)
GROUPS_PER_WAVE = 1024
MAX_BROADCAST_GROUPS = 1 << 21

# The summed log loss over a set of rows, with its gradient and Hessian.
LossTerms = tuple[float, np.ndarray, np.ndarray]
# Evaluates the loss terms of several models at the given coefficients in one pass over the data.
ObjectiveFunction = Callable[
    [Mapping[Hashable, np.ndarray]], Mapping[Hashable, LossTerms]
]


class Optimum(NamedTuple):
    """An optimization result: the weights followed by the intercept in `point`, and the total regularized `loss`."""

    point: np.ndarray
    loss: float


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model. `coefficients` holds one weight per column, followed by the intercept."""

    columns: tuple[str, ...]
    coefficients: tuple[float, ...]

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients by name."""
        return dict(zip((*self.columns, INTERCEPT), self.coefficients, strict=True))

    def log_odds(self) -> Column:
        """Return the log odds of label 1."""
        return weighted_sum(self.columns, self.coefficients[:-1], self.coefficients[-1])

    def probability(self) -> Column:
        """Return the probability of label 1, or null unless all features are finite."""
        return F.when(all_finite(self.columns), logistic(self.log_odds()))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the `probability` and `predicted` columns."""
        scored_df = rows.withColumn("probability", self.probability())
        return scored_df.withColumn("predicted", predicted_label(F.col("probability")))


@dataclass(frozen=True)
class MulticlassModel:
    """A multinomial model with a weight vector and an intercept for each of the sorted `classes`."""

    columns: tuple[str, ...]
    classes: tuple
    fitted: LogisticRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `probabilities`, a map from class to probability, and the most probable class as `predicted`."""
        classes = F.lit(list(self.classes))
        scored_df = self.fitted.transform(
            rows.withColumn("_vector", array_to_vector(vector(self.columns)))
        )
        output_columns = {
            "probabilities": F.map_from_arrays(classes, vector_to_array("_chances")),
            "predicted": classes[F.col("_best").cast("int")],
        }
        return scored_df.withColumns(output_columns).drop(
            "_vector", "_chances", "_best"
        )


def fit_logistic(
    rows: DataFrame, columns: Sequence[str], label: str
) -> LogisticModel | None:
    """Fit a model for a 0/1 label. Return None if either class is absent, since no optimum exists."""
    models = fit_logistic_subsets(rows, [columns], label)
    return models[0] if models else None


def fit_logistic_subsets(
    rows: DataFrame, subsets: Sequence[Sequence[str]], label: str
) -> list[LogisticModel]:
    """Fit one model per feature subset in shared passes. Return an empty list if either class is absent."""
    columns = list(dict.fromkeys(name for subset in subsets for name in subset))
    column_indices = [[columns.index(name) for name in subset] for subset in subsets]

    def evaluate_subsets(
        points: Mapping[int, np.ndarray], matrix: np.ndarray
    ) -> dict[int, LossTerms]:
        return {
            i: _compute_loss_terms(matrix[:, column_indices[i]], matrix[:, -1], point)
            for i, point in points.items()
        }

    with packed(rows, [*columns, label], spread=False) as blocks:
        blocks.require_binary_label()
        if not all(blocks.zeros_and_ones):
            return []
        coefficients = _minimize_from_zero(
            lambda points: blocks.total(partial(evaluate_subsets, points)),
            dict(enumerate(map(len, subsets))),
        )
    return [
        LogisticModel(tuple(subset), tuple(coefficients[i].tolist()))
        for i, subset in enumerate(subsets)
    ]


def fit_logistic_per_group(
    rows: DataFrame,
    group: str,
    columns: Sequence[str],
    label: str,
    small_group_limit: int | None = None,
) -> DataFrame:
    """Fit a model for each non-null group that has both classes, returning a `coefficient` per `term` and `n_rows`.

    Groups with at most `small_group_limit` rows are each fitted within one task, using a single shuffle in total.
    Larger groups are distributed across the cluster and fitted in shared passes. Both paths reach the same optimum.
    """
    feature_cols = [f"input_{i}" for i in range(len(columns))]
    rows = (
        rows.select(*map(named, [group, *columns, label]))
        .toDF("key", *feature_cols, "label")
        .filter("key IS NOT NULL")
    )
    group_stats_df = rows.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.expr("min(label) < max(label) AS mixed")
    )
    schema = StructType(
        [
            rows.schema["key"],
            *StructType.fromDDL("n_rows long, coefficients array<double>"),
        ]
    )
    with cached(group_stats_df):
        total_rows, max_group_rows = group_stats_df.agg(
            F.sum("n_rows"), F.max("n_rows")
        ).first()
        small_group_limit = small_group_limit or int(
            np.clip((total_rows or 0) // GROUPS_PER_WAVE, *SMALL_GROUP_ROWS)
        )
        has_large_groups = (max_group_rows or 0) > small_group_limit
        large_groups_df = (
            materialize(
                group_stats_df.filter(F.col("n_rows") > small_group_limit),
                "large-groups",
            )
            if has_large_groups
            else None
        )

    if large_groups_df is None:
        models_df = _fit_small_groups(rows, schema)
    else:
        large_keys_df = (
            F.broadcast(large_groups_df)
            if total_rows // small_group_limit <= MAX_BROADCAST_GROUPS
            else large_groups_df
        )
        models_df = _fit_small_groups(rows.join(large_keys_df, "key", "anti"), schema)
        models_df = models_df.union(
            _fit_large_groups(
                rows, large_groups_df.filter("mixed"), feature_cols, schema
            )
        )
    terms = F.map_from_arrays(
        string_array_literal([*columns, INTERCEPT]), "coefficients"
    )
    return models_df.select(
        F.col("key").alias(group),
        F.explode(terms).alias("term", "coefficient"),
        "n_rows",
    )


def distinct_classes(rows: DataFrame, label: str) -> list:
    """Return the sorted distinct non-null values of a label column."""
    labels_df = rows.select(named(label)).filter(named(label).isNotNull()).distinct()
    return sorted(
        row[0]
        for row in collect_small(
            labels_df, f"classes in the column {label}", MAX_CLASSES
        )
    )


def class_index(label: str, classes: Sequence) -> Column:
    """Return the zero-based index of each row's label in `classes`."""
    return F.array_position(F.lit(list(classes)), named(label)) - 1


def fit_multiclass(
    rows: DataFrame, columns: Sequence[str], label: str, classes: Sequence
) -> MulticlassModel:
    """Fit a multinomial model. `classes` must have at least two entries and include every label."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    train_df = rows.select(
        array_to_vector(vector(columns)).alias("_vector"),
        class_index(label, classes).alias("_class", metadata=label_metadata),
    )
    # MLlib penalizes the mean loss, so the penalty on the summed loss is divided by the row count.
    estimator = LogisticRegression(
        featuresCol="_vector",
        labelCol="_class",
        probabilityCol="_chances",
        predictionCol="_best",
        rawPredictionCol="",
        family="multinomial",
        regParam=1 / rows.count(),
        standardization=False,
        tol=1e-10,
        maxIter=MAX_MULTICLASS_STEPS,
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= MAX_MULTICLASS_STEPS:
        raise RuntimeError(
            f"Multinomial regression did not converge in {MAX_MULTICLASS_STEPS} steps."
        )
    return MulticlassModel(tuple(columns), tuple(classes), model)


def classify(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence,
) -> DataFrame:
    """Fit a model on `train` and add `predicted` to `test`. Supports any number of sorted `classes` of any type.

    If `train` has a single class, that class is predicted. If it is empty, the first of `classes` is predicted.
    """
    if len(classes) > 2:
        return fit_multiclass(train, columns, label, classes).predict(test)
    model = fit_logistic(
        train.withColumn(label, class_index(label, classes)), columns, label
    )
    if model is None:
        return test.withColumn(
            "predicted", F.lit((distinct_classes(train, label) or classes)[0])
        )
    return test.withColumn(
        "predicted", F.lit(list(classes))[predicted_label(model.probability())]
    )


def _fit_small_groups(rows: DataFrame, schema: StructType) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        matrix = to_matrix(table["values"].combine_chunks())
        if not np.isfinite(matrix).all():
            raise ValueError("Some rows hold a null, NaN or infinite value.")
        features, labels = matrix[:, :-1], matrix[:, -1]
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Some rows have a label that is neither 0 nor 1.")
        coefficients = None
        if labels.min() < labels.max():
            coefficients = _minimize_from_zero(
                lambda points: {0: _compute_loss_terms(features, labels, points[0])},
                {0: features.shape[1]},
            )[0]
        coefficients_array = pa.array([coefficients], pa.list_(pa.float64()))
        return pa.table(
            {
                "key": table["key"][:1],
                "n_rows": [len(labels)],
                "coefficients": coefficients_array,
            }
        )

    return (
        rows.select("key", vector(rows.columns[1:]).alias("values"))
        .groupBy("key")
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    rows: DataFrame,
    large_groups_df: DataFrame,
    feature_cols: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Fit the groups in batches of bounded size, so that neither the broadcast nor the Hessians grow with the data."""
    spark = rows.sparkSession
    output_path = run_folder(spark, "large-group-models")
    create_small_df(spark, [], schema).write.parquet(output_path)
    model_id_schema = StructType([schema["key"]]).add("model", "integer")

    for batch in batched(large_groups_df.toLocalIterator(), GROUPS_PER_WAVE):
        model_ids_df = create_small_df(
            spark, ((group.key, i) for i, group in enumerate(batch)), model_id_schema
        )
        with packed(
            rows.join(F.broadcast(model_ids_df), "key"),
            ["model", *feature_cols, "label"],
            spread=False,
        ) as blocks:
            blocks.require_binary_label()
            feature_counts = dict.fromkeys(range(len(batch)), len(feature_cols))
            coefficients = _minimize_from_zero(
                lambda points: blocks.total(partial(_loss_terms_by_model, points)),
                feature_counts,
            )
        models = (
            (group.key, group.n_rows, coefficients[i].tolist())
            for i, group in enumerate(batch)
        )
        create_small_df(spark, models, schema).write.mode("append").parquet(output_path)
    return spark.read.schema(schema).parquet(output_path)


def _loss_terms_by_model(
    points: Mapping[int, np.ndarray], matrix: np.ndarray
) -> dict[int, LossTerms]:
    """Compute the loss terms per model. The first column of `matrix` holds each row's model ID."""
    sorted_matrix = matrix[np.argsort(matrix[:, 0], kind="stable")]
    model_ids, starts = np.unique(sorted_matrix[:, 0].astype(int), return_index=True)
    parts = zip(model_ids.tolist(), np.split(sorted_matrix, starts[1:]), strict=True)
    return {
        model_id: _compute_loss_terms(part[:, 1:-1], part[:, -1], points[model_id])
        for model_id, part in parts
        if model_id in points
    }


def _compute_loss_terms(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> LossTerms:
    design = np.ones((len(coefficients), len(labels)))
    design[:-1] = features.T
    log_odds = coefficients @ design
    probs = sigmoid(log_odds)
    loss = np.sum(
        np.log1p(np.exp(-np.abs(log_odds)))
        + np.maximum(log_odds, 0)
        - labels * log_odds
    )
    return loss, design @ (probs - labels), (design * (probs * (1 - probs))) @ design.T


def _minimize_from_zero(
    evaluate: ObjectiveFunction, feature_counts: Mapping[Hashable, int]
) -> dict[Hashable, np.ndarray]:
    optima = minimize(
        evaluate,
        {key: np.zeros(n_features + 1) for key, n_features in feature_counts.items()},
    )
    return {key: optimum.point for key, optimum in optima.items()}


def minimize(
    evaluate: ObjectiveFunction, starts: Mapping[Hashable, np.ndarray]
) -> dict[Hashable, Optimum]:
    """Optimize several models at once with damped Newton steps. Each `evaluate` call covers all unconverged models."""
    points = dict(starts)
    best_objectives = dict.fromkeys(starts, np.inf)
    steps, optima = {}, {}
    for _ in range(MAX_PASSES):
        if not points:
            return optima
        for key, (loss, gradient, hessian) in evaluate(points).items():
            penalty_mask = np.append(np.ones(len(gradient) - 1), 0.0)
            objective = loss + penalty_mask @ points[key] ** 2 / 2
            if objective > best_objectives[key] * (1 + 1e-12):
                steps[key] /= 2
                points[key] = points[key] - steps[key]
                continue
            best_objectives[key] = objective
            regularized_hessian = hessian + np.diag(penalty_mask + 1e-12)
            steps[key] = -np.linalg.solve(
                regularized_hessian, gradient + penalty_mask * points[key]
            )
            points[key] = points[key] + steps[key]
            newton_decrement_sq = steps[key] @ regularized_hessian @ steps[key]
            if (
                np.abs(steps[key]).max() < STEP_TOLERANCE
                and newton_decrement_sq < STEP_TOLERANCE**2 * objective
            ):
                optima[key] = Optimum(
                    points.pop(key), float(objective - newton_decrement_sq / 2)
                )
    raise RuntimeError(f"Logistic regression did not converge in {MAX_PASSES} passes.")
