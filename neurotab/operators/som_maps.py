"""SOM diagnostics. Rows are aggregated per unit before any join to avoid data skew."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import euclidean_distance, quote_identifier
from neurotab.operators.profiling import aggregate_per_feature
from neurotab.operators.som import Codebook
from neurotab.operators.som_training import RADIUS_GUARD, MapSchedule
from neurotab.sources.tables import create_small_df


def fill_missing_units(
    per_unit_df: DataFrame, codebook: Codebook, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Return a row with grid coordinates for every unit. Empty units get 0 in `zero_fill_cols` and null elsewhere."""
    grid_df = codebook.table(per_unit_df.sparkSession).drop("weights")
    return grid_df.join(per_unit_df, "unit", "left").fillna(0, list(zero_fill_cols))


def hit_map(assigned_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Compute each unit's row count (`hits`) and fraction of all rows (`hit_share`)."""
    hits_df = fill_missing_units(
        assigned_df.groupBy("unit").agg(F.count("*").alias("hits")), codebook, ["hits"]
    )
    return hits_df.withColumn(
        "hit_share", F.expr("coalesce(try_divide(hits, sum(hits) OVER ()), 0)")
    )


def label_map(
    assigned_df: DataFrame,
    codebook: Codebook,
    label: str,
    empty_value: float | None = 0.0,
) -> DataFrame:
    """Compute each unit's `hits`, its `positives` for a 0/1 label, and the `label_mean` of its labelled rows."""
    counts_df = assigned_df.groupBy("unit").agg(
        F.count("*").alias("hits"),
        F.expr(f"count_if({quote_identifier(label)} = 1) AS positives"),
        F.expr(f"avg({quote_identifier(label)}) AS label_mean"),
    )
    grid_df = fill_missing_units(counts_df, codebook, ["hits", "positives"])
    return grid_df.withColumn(
        "label_mean", F.coalesce("label_mean", F.lit(empty_value))
    )


def u_matrix(units_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the U-matrix of each map, identified by the `by` columns.

    A unit's `u_value` is the mean distance between its weights and those of its up to eight neighbours.
    """
    offsets = ", ".join(
        f"({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy
    )
    neighbours_df = units_df.selectExpr(
        "*", f"inline(array({offsets})) AS (dx, dy)"
    ).selectExpr(
        *by, "grid_x + dx AS grid_x", "grid_y + dy AS grid_y", "weights AS other"
    )
    return (
        units_df.join(neighbours_df, [*by, "grid_x", "grid_y"])
        .groupBy(*by, "unit", "grid_x", "grid_y")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            F.avg(euclidean_distance(F.col("weights"), F.col("other"))).alias(
                "u_value"
            ),
        )
    )


def component_planes(
    units_df: DataFrame, scaling_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per unit and `feature` in `scaling_df`, with the scaled `weight` and unscaled `raw_value`."""
    return (
        units_df.selectExpr("*", "posexplode(weights) AS (feature_no, weight)")
        .join(scaling_df, "feature_no")
        .selectExpr(
            *by,
            "unit",
            "feature",
            "grid_x",
            "grid_y",
            "weight",
            "weight * spread + center AS raw_value",
        )
    )


def neighbourhood(
    assigned_df: DataFrame,
    codebook: Codebook,
    schedule: MapSchedule,
    epochs: Sequence[int],
) -> DataFrame:
    """Compute, per epoch, the Gaussian `influence` of each `best_unit` on each `unit` and `pull` (influence * hits)."""
    sigma_by_epoch = F.map_from_arrays(
        F.lit(list(epochs)), F.lit([schedule.sigma_at(epoch) for epoch in epochs])
    )
    grid_x, grid_y = codebook.cell("unit")
    sq_grid_dist = (F.col("grid_x") - grid_x) ** 2 + (F.col("grid_y") - grid_y) ** 2
    return (
        hit_map(assigned_df, codebook)
        .withColumnRenamed("unit", "best_unit")
        .select("*", F.explode(sigma_by_epoch).alias("epoch", "sigma"))
        .withColumn("unit", F.expr(f"explode(sequence(0, {codebook.n_units - 1}))"))
        .withColumn(
            "influence", F.exp(-sq_grid_dist / (2 * F.col("sigma") ** 2 + RADIUS_GUARD))
        )
        .selectExpr(
            "epoch",
            "best_unit",
            "unit",
            "sigma",
            "influence",
            "influence * hits AS pull",
        )
    )


def regions(
    assigned_df: DataFrame, codebook: Codebook, label: str, max_gap: float
) -> DataFrame:
    """Cluster units into connected regions and summarize each, keyed by its lowest unit index (`first_unit`).

    Two units are connected if they share a grid edge and the distance between their weights is below `max_gap`.
    """
    unit_regions = enumerate(_connected_components(codebook, max_gap).tolist())
    counts_df = assigned_df.groupBy("unit").agg(
        F.count("*").alias("hits"),
        F.count(label).alias("labelled"),
        F.sum(label).alias("positives"),
    )
    return (
        create_small_df(
            assigned_df.sparkSession, unit_regions, "unit int, first_unit int"
        )
        .join(counts_df, "unit", "left")
        .groupBy("first_unit")
        .agg(
            F.expr("int(count(*)) AS n_units"),
            F.expr("coalesce(sum(hits), 0) AS hits"),
            F.expr(
                "coalesce(try_divide(sum(positives), sum(labelled)), 0) AS label_mean"
            ),
        )
    )


def _connected_components(codebook: Codebook, max_gap: float) -> np.ndarray:
    """Label each unit with the lowest unit index in its connected component.

    The graph has only one node per unit, so it is small enough to process on the driver.
    """
    grid = np.arange(codebook.n_units).reshape(codebook.height, codebook.width)
    pairs = np.hstack(
        [
            [grid[:, :-1].ravel(), grid[:, 1:].ravel()],
            [grid[:-1].ravel(), grid[1:].ravel()],
        ]
    )
    edges = pairs[
        :,
        np.linalg.norm(codebook.weights[pairs[0]] - codebook.weights[pairs[1]], axis=1)
        < max_gap,
    ]
    component_ids = np.arange(codebook.n_units)
    while (component_ids[edges[0]] != component_ids[edges[1]]).any():
        np.minimum.at(component_ids, edges.ravel(), component_ids[edges[::-1]].ravel())
        component_ids = component_ids[component_ids]
    return component_ids


def cell_profiles(assigned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column's finite values, per non-empty unit and overall."""
    agg_df = aggregate_per_feature(
        assigned_df,
        columns,
        ["count(value) AS n_values", "sum(value) AS total"],
        by=["unit"],
    )
    feature_window = Window.partitionBy("feature")
    return agg_df.select(
        "unit",
        "feature",
        "n_values",
        F.try_divide("total", "n_values").alias("unit_mean"),
        F.try_divide(
            F.sum("total").over(feature_window), F.sum("n_values").over(feature_window)
        ).alias("overall_mean"),
    )


def drift(assigned_df: DataFrame, period: str) -> DataFrame:
    """Compute each period's quantization error and `hit_shift`.

    `hit_shift` is the total variation distance between the period's hit distribution and the overall one.
    """
    hits_df = assigned_df.groupBy(period, "unit").agg(
        F.count("*").alias("hits"), F.sum("distance").alias("distance")
    )
    period_share = f"hits / sum(hits) OVER (PARTITION BY {quote_identifier(period)})"
    overall_share = "sum(hits) OVER (PARTITION BY unit) / sum(hits) OVER ()"
    # Summing the positive differences is enough: they balance the negative ones, and a unit with no hits never has one.
    return (
        hits_df.withColumn(
            "gain", F.expr(f"greatest({period_share} - {overall_share}, 0)")
        )
        .groupBy(period)
        .agg(
            F.sum("hits").alias("n_rows"),
            F.expr("sum(distance) / sum(hits) AS quantization_error"),
            F.sum("gain").alias("hit_shift"),
        )
    )
