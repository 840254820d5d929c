"""Self-organizing maps (SOMs) and best matching unit (BMU) search.

A map is a full, non-wrapping grid of units, each with a weight vector; unit = grid_y * width + grid_x. The codebook is
serialized in the UDF closure, so the search is a narrow transformation that needs no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.functions.arrays import (
    to_matrix_with_invalid_mask,
    squared_norms,
    to_list_array,
)
from neurotab.functions.draws import DEFAULT_SEED, uniform
from neurotab.functions.nearest import nearest_units, nearly_nearest_unit
from neurotab.sources.tables import collect_small, create_small_df

MAX_UNITS = 250_000
MAX_LISTED_UNITS = 100


@dataclass(frozen=True)
class Codebook:
    """The `weights` of a SOM, with one row per unit of a grid that is `width` cells wide."""

    width: int
    weights: np.ndarray

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or len(self.weights) % self.width:
            raise ValueError("A map needs a full grid of at least two units.")

    @property
    def n_units(self) -> int:
        """The number of units in the grid."""
        return len(self.weights)

    @property
    def height(self) -> int:
        """The number of grid rows."""
        return self.n_units // self.width

    def cell(self, unit_col: str) -> tuple[Column, Column]:
        """Return the grid x and y coordinates for a column of unit indices."""
        return F.expr(f"{unit_col} % {self.width}"), F.expr(
            f"int({unit_col} DIV {self.width})"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per unit, with its grid coordinates and weights."""
        units = (
            (unit, unit % self.width, unit // self.width, weights)
            for unit, weights in enumerate(self.weights)
        )
        return create_small_df(
            spark, units, "unit int, grid_x int, grid_y int, weights array<double>"
        )


def collect_codebooks(units_df: DataFrame) -> dict[str, Codebook]:
    """Collect a DataFrame of `codebook`, `unit`, `grid_x` and `weights` into codebooks keyed by name."""
    rows_by_name: dict[str, list] = {}
    for row in sorted(
        collect_small(
            units_df.select("codebook", "unit", "grid_x", "weights"),
            "map units",
            MAX_UNITS,
        )
    ):
        rows_by_name.setdefault(row.codebook, []).append(row)
    for name, rows in rows_by_name.items():
        if [row.unit for row in rows] != list(range(len(rows))):
            raise ValueError(
                f"The units of the map {name} are not numbered from 0 without gaps."
            )
    return {
        name: Codebook(
            max(row.grid_x for row in rows) + 1,
            np.array([row.weights for row in rows], dtype=float),
        )
        for name, rows in rows_by_name.items()
    }


def random_units(shapes_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate units with uniform [0, 1) weights for each row of `codebook`, `width`, `height` and `n_weights`."""
    weight_indices = F.expr("sequence(0, n_weights - 1)")
    return shapes_df.withColumn(
        "unit", F.expr("explode(sequence(0, width * height - 1))")
    ).select(
        "codebook",
        "unit",
        F.expr("unit % width AS grid_x"),
        F.expr("int(unit DIV width) AS grid_y"),
        "n_weights",
        F.transform(
            weight_indices, lambda i: uniform(seed, "codebook", F.col("unit"), i)
        ).alias("weights"),
    )


def random_codebooks(
    spark: SparkSession,
    grid_shapes: Mapping[str, tuple[int, int]],
    n_weights: int,
    seed: int = DEFAULT_SEED,
) -> dict[str, Codebook]:
    """Create a randomly initialized codebook for each named (width, height) pair."""
    shapes = (
        (name, width, height, n_weights)
        for name, (width, height) in grid_shapes.items()
    )
    schema = "codebook string, width int, height int, n_weights int"
    return collect_codebooks(random_units(create_small_df(spark, shapes, schema), seed))


def assign(
    rows: DataFrame, codebook: Codebook, inputs: Column, exact: bool = True
) -> DataFrame:
    """Add the BMU's `unit`, `grid_x`, `grid_y` and Euclidean `distance`, all null for non-finite inputs.

    If `exact` is False, use a faster approximate search that may return a unit up to 10% farther than the nearest.
    """
    search_fn = nearest_units if exact else nearly_nearest_unit

    @F.arrow_udf("unit int, distance double")
    def nearest_unit(vectors: pa.Array) -> pa.Array:
        points, invalid_mask = to_matrix_with_invalid_mask(
            vectors, codebook.weights.shape[1]
        )
        return _build_match_structs(
            *search_fn(points, codebook.weights), invalid_mask, [""]
        )

    grid_x, grid_y = codebook.cell("_match.unit")
    bmu_cols = {
        "unit": F.col("_match.unit"),
        "grid_x": grid_x,
        "grid_y": grid_y,
        "distance": F.col("_match.distance"),
    }
    return (
        rows.withColumn("_match", nearest_unit(inputs))
        .withColumns(bmu_cols)
        .drop("_match")
    )


def assign_two(rows: DataFrame, codebook: Codebook, inputs: Column) -> DataFrame:
    """Add the unit, coordinates and distance of the `best_` and `second_` BMUs, and whether they share a grid edge."""

    @F.arrow_udf(
        "best_unit int, best_distance double, second_unit int, second_distance double"
    )
    def two_nearest_units(vectors: pa.Array) -> pa.Array:
        points, invalid_mask = to_matrix_with_invalid_mask(
            vectors, codebook.weights.shape[1]
        )
        return _build_match_structs(
            *nearest_units(points, codebook.weights, 2),
            invalid_mask,
            ["best_", "second_"],
        )

    bmu_cols = {}
    for rank in ("best", "second"):
        bmu_cols[f"{rank}_unit"] = F.col(f"_match.{rank}_unit")
        bmu_cols[f"{rank}_x"], bmu_cols[f"{rank}_y"] = codebook.cell(
            f"_match.{rank}_unit"
        )
        bmu_cols[f"{rank}_distance"] = F.col(f"_match.{rank}_distance")
    matched_df = (
        rows.withColumn("_match", two_nearest_units(inputs))
        .withColumns(bmu_cols)
        .drop("_match")
    )
    return matched_df.withColumn(
        "adjacent", F.expr("abs(best_x - second_x) + abs(best_y - second_y) = 1")
    )


def unit_distances(
    rows: DataFrame,
    codebook: Codebook,
    inputs: Column,
    max_units: int = MAX_LISTED_UNITS,
) -> DataFrame:
    """Explode each row into one per `unit` of a small map, with its coordinates, `squared_distance` and `distance`."""
    if codebook.n_units > max_units:
        raise ValueError(
            f"This would repeat every row {codebook.n_units} times; raise max_units if that is meant."
        )

    @F.arrow_udf("array<double>")
    def squared_unit_distances(vectors: pa.Array) -> pa.Array:
        points, invalid_mask = to_matrix_with_invalid_mask(
            vectors, codebook.weights.shape[1]
        )
        return to_list_array(
            np.column_stack(
                [squared_norms(points - unit) for unit in codebook.weights]
            ),
            invalid_mask,
        )

    grid_x, grid_y = codebook.cell("unit")
    pairs_df = rows.select(
        "*",
        F.posexplode_outer(squared_unit_distances(inputs)).alias(
            "unit", "squared_distance"
        ),
    )
    return pairs_df.withColumns(
        {"grid_x": grid_x, "grid_y": grid_y, "distance": F.sqrt("squared_distance")}
    )


def _build_match_structs(
    units: np.ndarray,
    sq_dists: np.ndarray,
    null_mask: np.ndarray,
    prefixes: Sequence[str],
) -> pa.StructArray:
    fields = {}
    for rank, prefix in enumerate(prefixes):
        fields[f"{prefix}unit"] = pa.array(units[rank].astype(np.int32), mask=null_mask)
        fields[f"{prefix}distance"] = pa.array(np.sqrt(sq_dists[rank]), mask=null_mask)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
