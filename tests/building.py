"""Helpers for building and collecting small synthetic test DataFrames."""

import numpy as np

from neurotab.sources.tables import create_small_df

NAN, INF = float("nan"), float("inf")


def make_feature_df(spark, inputs, labels=None, partitions=3):
    """Return a DataFrame with columns `id`, `x0`, `x1`, ..., `label`, along with the feature column names."""
    feature_cols = [f"x{i}" for i in range(np.shape(inputs)[1])]
    labels = (
        [0] * len(inputs) if labels is None else np.asarray(labels).astype(int).tolist()
    )
    rows = [
        (i, *values, labels[i])
        for i, values in enumerate(np.asarray(inputs, dtype=float).tolist())
    ]
    schema = ", ".join(
        ["id long", *(f"{name} double" for name in feature_cols), "label int"]
    )
    return create_small_df(spark, rows, schema).repartition(partitions), feature_cols


def make_noisy_examples(n_rows, width=3, seed=0):
    """Generate standard normal features and noisy binary labels based on the first two features."""
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(n_rows, width))
    return inputs, (inputs[:, 0] - inputs[:, 1] + rng.normal(size=n_rows) > 0).astype(
        float
    )


def collect_tuples(df, *sort_cols):
    """Collect rows as plain tuples, sorted by `sort_cols` or by all columns if none are given."""
    return [
        tuple(row)
        for row in df.orderBy(*(sort_cols or range(1, len(df.columns) + 1))).collect()
    ]
