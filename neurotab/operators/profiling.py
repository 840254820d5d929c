"""Per-column statistics of a wide table, computed in a single scan over each column's finite values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import (
    is_finite_sql,
    named,
    quote_identifier,
    string_array_literal,
    vector,
    with_columns_evaluated_once,
)
from neurotab.sources.tables import create_small_df

QUANTILE_RANK_ERROR = 0.001
DISTINCT_SKETCH_BITS = 14

# Detect constant columns explicitly, because merging partial aggregates can introduce floating-point error.
_IS_CONSTANT_SQL = "min(value) = max(value)"


def aggregate_per_feature(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into `value`, replace non-finite values with null, and apply the SQL `aggregates`.

    Returns one row per `feature` and group. Supports both batch and streaming DataFrames.
    """
    return (
        with_columns_evaluated_once(df, {"_values": vector(columns)})
        .selectExpr("*", "posexplode(_values) AS (feature_no, _raw)")
        .withColumn("value", F.expr(f"IF({is_finite_sql('_raw')}, _raw, NULL)"))
        .groupBy("feature_no", *by)
        .agg(*map(F.expr, aggregates))
        .select(
            string_array_literal(columns)[F.col("feature_no")].alias("feature"), "*"
        )
        .drop("feature_no")
    )


def fill_missing_features(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure every feature has a row even if the input was empty, filling missing `count_columns` with 0."""
    features_df = create_small_df(stats_df.sparkSession, zip(columns), "feature string")
    return features_df.join(stats_df, "feature", "left").fillna(0, list(count_columns))


def running_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, and sample and population standard deviation per feature. Empty input returns no rows."""
    aggregates = [
        "count(value) AS n_values",
        "count(*) - count(value) AS n_missing",
        f"IF({_IS_CONSTANT_SQL}, min(value), avg(value)) AS mean",
        f"IF({_IS_CONSTANT_SQL} AND count(value) > 1, 0, stddev_samp(value)) AS std_sample",
    ]
    std_pop_sql = "IF(n_values = 1, 0, std_sample * sqrt(try_divide(n_values - 1, n_values))) AS std_population"
    return aggregate_per_feature(df, columns, aggregates).selectExpr("*", std_pop_sql)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `running_stats` for every column, plus the `divisor` used for standardization."""
    stats_df = fill_missing_features(
        running_stats(df, columns), columns, ["n_values", "n_missing"]
    )
    return stats_df.withColumn("divisor", F.expr("IF(std_sample > 0, std_sample, 1)"))


def label_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's per-class means and its Pearson correlation with a 0/1 label."""
    label_sql = quote_identifier(label)
    aggregates = [
        "count(value) AS n_values",
        f"avg(IF({label_sql} = 1, value, NULL)) AS mean_positive",
        f"avg(IF({label_sql} = 0, value, NULL)) AS mean_negative",
        f"avg(IF(value IS NULL, NULL, {label_sql})) AS share",
        f"IF({_IS_CONSTANT_SQL}, NULL, stddev_pop(value)) AS deviation",
    ]
    correlation_sql = "try_divide((mean_positive - mean_negative) * sqrt(share * (1 - share)), deviation)"
    stats_df = aggregate_per_feature(df, columns, aggregates).withColumn(
        "correlation", F.expr(correlation_sql)
    )
    return fill_missing_features(
        stats_df.drop("share", "deviation"), columns, ["n_values"]
    )


def quantile_estimates(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    quantiles: Sequence[float],
    rank_error: float = QUANTILE_RANK_ERROR,
) -> DataFrame:
    """Return the exact `n_values` and an `estimate` within `rank_error` for each group, `feature` and `quantile`.

    Each task emits one bounded-size sketch per group and column, regardless of the group's row count.
    """

    def approx_quantiles(name: str) -> Column:
        return F.percentile_approx(
            named(name).cast("double"), list(quantiles), round(1 / rank_error)
        )

    estimates = F.map_from_arrays(
        string_array_literal(columns), F.array(*map(approx_quantiles, columns))
    )
    by_quantile = F.map_from_arrays(F.lit(list(quantiles)), "estimates")
    return (
        df.groupBy(by)
        .agg(F.count("*").alias("n_values"), estimates.alias("by_feature"))
        .select(by, "n_values", F.explode("by_feature").alias("feature", "estimates"))
        .select(
            "feature",
            by,
            "n_values",
            F.explode(by_quantile).alias("quantile", "estimate"),
        )
    )


def distinct_estimate(columns: Sequence[str]) -> Column:
    """Build a HyperLogLog aggregate that estimates the number of distinct value combinations (0.8% standard error)."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*map(named, columns)), DISTINCT_SKETCH_BITS)
    )
