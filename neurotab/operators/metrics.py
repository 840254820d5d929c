"""Classifier metrics over rows with `label`, `predicted` and `probability`, for one model or many at once."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.functions.arrays import to_matrix
from neurotab.functions.columns import string_array_literal, vector
from neurotab.session import shuffle_partitions
from neurotab.sources.tables import core_count, create_small_df, get_num_partitions


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.expr("avg(int(predicted = label))")


def mean_squared_error() -> Column:
    """Return an aggregate expression for the mean squared error between `probability` and `label`."""
    return F.expr("avg((probability - label) * (probability - label))")


def log_loss() -> Column:
    """Return an aggregate expression for mean log loss. Uses `log_odds` because probabilities can round to 0 or 1."""
    return F.expr(
        "avg(log1p(exp(-abs(log_odds))) + greatest(log_odds, 0) - label * log_odds)"
    )


def fill_missing_models(
    metrics_df: DataFrame, by: str, models: Sequence[str], zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Ensure every model has a row, even with no scored data, and fill nulls in `zero_fill_cols` with 0."""
    models_df = create_small_df(metrics_df.sparkSession, zip(models), f"{by} string")
    return models_df.join(metrics_df, by, "left").fillna(0, list(zero_fill_cols))


def accuracy_ranking(scored_df: DataFrame, by: str, models: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `n_correct`, `accuracy`, `accuracy_percent` and `accuracy_rank` per model; ties share a rank."""
    counts_df = scored_df.groupBy(by).agg(
        F.count("*").alias("n_rows"), F.expr("count_if(predicted = label) AS n_correct")
    )
    return fill_missing_models(
        counts_df, by, models, ["n_rows", "n_correct"]
    ).selectExpr(
        "*",
        "try_divide(n_correct, n_rows) AS accuracy",
        "try_divide(100 * n_correct, n_rows) AS accuracy_percent",
        "rank() OVER (ORDER BY n_correct DESC) AS accuracy_rank",
    )


def confusion_matrix(
    scored_df: DataFrame,
    classes: Sequence = (0, 1),
    by: str | None = None,
    models: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Return `n_rows` per `actual` and `predicted` class, including zero counts, for each of `models` if `by` is set.

    Each cell also includes its class's `actual_total` and its matrix's `accuracy`. `weight` is an optional row weight.
    """
    keys, key_values = ([by], [models]) if by else ([], [])
    label_type = scored_df.schema["label"].dataType
    schema = (
        StructType([scored_df.schema[key] for key in keys])
        .add("actual", label_type)
        .add("predicted", label_type)
    )
    zero_counts_df = create_small_df(
        scored_df.sparkSession, product(*key_values, classes, classes), schema
    ).withColumn("n_rows", F.lit(0))
    observed_df = scored_df.select(
        *keys,
        "label",
        F.col("predicted").cast(label_type),
        F.lit(1) if weight is None else weight,
    )
    counts_df = (
        zero_counts_df.union(observed_df)
        .groupBy(*keys, "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    model_window = Window.partitionBy(*keys)
    n_correct = F.sum(F.expr("IF(actual = predicted, n_rows, 0)")).over(model_window)
    return counts_df.withColumns(
        {
            "actual_total": F.sum("n_rows").over(Window.partitionBy(*keys, "actual")),
            "accuracy": F.try_divide(n_correct, F.sum("n_rows").over(model_window)),
        }
    )


def calibration(scored_df: DataFrame, by: str, n_bins: int = 10) -> DataFrame:
    """Return `n_rows`, `mean_probability` and `label_mean` per model and non-empty probability bin."""
    return scored_df.groupBy(
        by, F.expr(f"int(least(floor({n_bins} * probability), {n_bins - 1})) AS bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("label_mean"),
    )


def roc_auc(
    scored_df: DataFrame, row_id: str, by: str, models: Sequence[str]
) -> DataFrame:
    """Compute each model's exact `auc`: the fraction of concordant positive-negative pairs, counting ties as half.

    Pairs are never materialized. Rows are range-partitioned by model and score, then sorted, and each task counts the
    pairs within its partition. Cross-partition pair counts are derived from the partition totals.

    To avoid skew, tied scores are salted by source partition ID, or by `row_id` if there are too few partitions to use
    all cores. Without row IDs, the rows in a shuffle block differ only in score and label, so they compress well.
    """
    model = F.array_position(string_array_literal(models), F.col(by))
    # Null scores become NaN in the Python worker, where they sort last.
    score_order = F.col("probability").asc_nulls_last()
    salt = (
        F.spark_partition_id()
        if get_num_partitions(scored_df) * len(models) >= core_count(scored_df)
        else F.col(row_id)
    )
    # Without an explicit count, Spark would coalesce partitions by compressed size, giving each task more rows to sort.
    n_partitions = shuffle_partitions(scored_df.sparkSession)
    runs_df = (
        scored_df.select(
            model.alias("model"), "probability", "label", salt.alias("origin")
        )
        .repartitionByRange(n_partitions, "model", score_order, "origin")
        .sortWithinPartitions(score_order)
        .select(vector(["model", "probability", "label"]))
        .mapInArrow(
            _runs,
            "model int, lowest double, positives double, negatives double, lead double",
        )
        .groupBy("model", "lowest")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "lead")))
    )
    cumulative_window = "OVER (PARTITION BY model ORDER BY lowest)"
    auc_df = (
        runs_df.withColumn(
            "across",
            F.expr(
                f"positives * sum(negatives) {cumulative_window} - negatives * sum(positives) {cumulative_window}"
            ),
        )
        .groupBy(string_array_literal(models)[F.col("model") - 1].alias(by))
        .agg(
            F.expr("bigint(sum(positives)) AS n_positive"),
            F.expr("bigint(sum(negatives)) AS n_negative"),
            F.expr(
                "0.5 + try_divide(sum(lead + across), 2 * sum(positives) * sum(negatives)) AS auc"
            ),
        )
    )
    return fill_missing_models(auc_df, by, models, ["n_positive", "n_negative"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition to at most three runs of scores per model.

    Each run holds its `lowest` score, its positive and negative counts, and `lead` (concordant minus discordant pairs).
    """
    runs = defaultdict(lambda: np.zeros((0, 4)))
    for batch in batches:
        model, probability, label = to_matrix(batch[0]).T
        single_row_runs = np.column_stack(
            [probability, label, 1 - label, np.zeros(len(label))]
        )
        for model_id in np.unique(model).astype(int).tolist():
            runs[model_id] = _merge_sorted_runs(
                np.vstack([runs[model_id], single_row_runs[model == model_id]])
            )
    for model_id, model_runs in runs.items():
        columns = [np.full(len(model_runs), model_id, np.int32), *model_runs.T]
        yield pa.record_batch(
            columns, ["model", "lowest", "positives", "negatives", "lead"]
        )


def _merge_sorted_runs(runs: np.ndarray) -> np.ndarray:
    """Merge sorted runs, keeping the min and max scores separate as they may have ties in other batches or partitions."""
    min_scores, starts = np.unique(runs[:, 0], return_index=True)
    runs = np.column_stack([min_scores, np.add.reduceat(runs[:, 1:], starts)])
    if len(runs) <= 3:
        return runs
    _, positives, negatives, net_concordant = runs[1:-1].T
    cross_run_net_concordant = positives @ np.cumsum(negatives) - negatives @ np.cumsum(
        positives
    )
    return np.vstack(
        [
            runs[0],
            [
                min_scores[1],
                positives.sum(),
                negatives.sum(),
                net_concordant.sum() + cross_run_net_concordant,
            ],
            runs[-1],
        ]
    )
