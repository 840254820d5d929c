"""Paired accuracy comparison of classifiers on grouped data, where rows within a group are not independent.

The accuracy difference uses a cluster-robust standard error (Liang and Zeger, 1986). All model pairs share one scan,
which counts each model's correct predictions over two grouping sets: by group and by combination of correct models.
Both are pre-aggregated before the shuffle, so large groups do not cause skew. Pairs are built only from the aggregated
counts, and their sums are exact integers, which avoids catastrophic cancellation in the variance.
"""

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.sources.tables import collect_small, create_small_df

# Two-sided critical value at the 5% significance level.
CRITICAL_Z_SCORE = 1.96
COMPARISON_METRICS_SCHEMA = "n_rows long, n_groups long, only_a long, only_b long, accuracy_gap double, standard_error double"


class _PairTotals(NamedTuple):
    """Aggregates for a model pair. A group's `lead` is model A's correct count minus model B's."""

    n_rows: int = 0
    n_groups: int = 0
    only_a: int = 0
    only_b: int = 0
    lead_lead: int = 0
    lead_size: int = 0
    size_size: int = 0

    def gap(self) -> float | None:
        return (self.only_a - self.only_b) / self.n_rows if self.n_rows else None

    def standard_error(self) -> float | None:
        if self.n_groups < 2:
            return None
        diff = self.only_a - self.only_b
        size = self.n_rows
        scaled_rss = (
            size * size * self.lead_lead
            - 2 * size * diff * self.lead_size
            + diff * diff * self.size_size
        )
        return math.sqrt(self.n_groups * scaled_rss / ((self.n_groups - 1) * size**4))


def paired_comparison(
    df: DataFrame,
    predictions: Column,
    models: Sequence[str],
    group: str,
    label: str = "label",
    critical_z: float = CRITICAL_Z_SCORE,
) -> DataFrame:
    """Return one row per pair (`model_a`, `model_b`) of `models`, in order, given their `predictions` as an array.

    `only_a` and `only_b` count the rows that only that model predicts correctly; nulls count as incorrect.
    `better_model` is set if the absolute `accuracy_gap` exceeds `critical_z` times its `standard_error`, with no
    multiple-comparison correction. `better_model` and `standard_error` are null with fewer than two groups, and
    `accuracy_gap` is null for empty input. Rows with a null `group` are treated as one group.
    """
    pair_totals = (
        _collect_pair_totals(df, predictions, len(models), group, label)
        if len(models) > 1
        else {}
    )

    def compare_pair(a: int, b: int) -> tuple:
        pair = pair_totals.get((a, b), _PairTotals())
        gap, std_error = pair.gap(), pair.standard_error()
        is_significant = std_error is not None and abs(gap) > critical_z * std_error
        better_model = models[a if gap > 0 else b] if is_significant else None
        return (
            models[a],
            models[b],
            pair.n_rows,
            pair.n_groups,
            pair.only_a,
            pair.only_b,
            gap,
            std_error,
            better_model,
        )

    results = (compare_pair(a, b) for a, b in combinations(range(len(models)), 2))
    return create_small_df(
        df.sparkSession,
        results,
        f"model_a string, model_b string, {COMPARISON_METRICS_SCHEMA}, better_model string",
    )


def _collect_pair_totals(
    df: DataFrame, predictions: Column, n_models: int, group: str, label: str
) -> dict[tuple, _PairTotals]:
    scored_df = df.select(named(group), named(label), predictions).toDF(
        "key", "label", "predictions"
    )
    correctness_df = scored_df.selectExpr(
        "key",
        "transform(predictions, predicted -> if(predicted = label, 1, 0)) AS is_right",
    )
    counts_df = correctness_df.groupingSets(
        [["key"], ["is_right"]], "key", "is_right"
    ).agg(
        F.grouping("is_right").alias("of_group"),
        F.count("*").cast("decimal(19)").alias("size"),
        F.array(*(F.sum(F.col("is_right")[i]) for i in range(n_models))).alias(
            "n_right"
        ),
    )
    diffs_df = (
        counts_df.selectExpr("*", "posexplode(n_right) AS (a, right_a)")
        .selectExpr("*", "posexplode(n_right) AS (b, right_b)")
        .filter("a < b")
        .withColumn("lead", F.expr("right_a - right_b").cast("decimal(19)"))
    )
    # Within one combination of correct models, `lead` counts only rows where exactly one model of the pair is correct.
    sum_exprs = [
        "if(of_group = 1, size, 0)",
        "of_group",
        "if(of_group = 0, greatest(lead, 0), 0)",
        "if(of_group = 0, greatest(-lead, 0), 0)",
        *(
            f"if(of_group = 1, {product}, 0)"
            for product in ("lead * lead", "lead * size", "size * size")
        ),
    ]
    totals_df = diffs_df.groupBy("a", "b").agg(
        *(F.expr(f"sum({expr})") for expr in sum_exprs)
    )
    return {
        (a, b): _PairTotals(*map(int, sums))
        for a, b, *sums in collect_small(totals_df, "pairs of models")
    }
