"""The round snapshot schema: feature columns, label encoding and training row filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from neurotab.functions.columns import all_finite, require_columns
from neurotab.operators.prepare import drop_matching, encode_categories
from neurotab.sources.tables import read_table

# The model inputs, in the order that saved networks and self-organizing maps expect.
FEATURES = (
    "ct_health",
    "t_health",
    "ct_money",
    "t_money",
    "time_left",
    "bomb_planted",
    "ct_players_alive",
    "t_players_alive",
)
# The label for each winning side, and each team's health before any damage is taken.
WINNER_CODES = {"CT": 1, "T": 0}
FULL_HEALTH = {"ct_health": 500.0, "t_health": 500.0}

BOMB = "bomb_planted"
WINNER = "round_winner"
PROCESSED_LABEL = "round_winner_numeric"
ROW_ID = "snapshot_id"
ROUND_KEY = ("match_id", "round_no")
IDENTIFIERS = (ROW_ID, "tournament_id", *ROUND_KEY)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived snapshots."""
    return read_table(spark, data_dir, "round_snapshots")


def winner_label() -> Column:
    """Encode the winner as 1 for exactly "CT", 0 for exactly "T", and null otherwise."""
    return encode_categories(F.col(WINNER), WINNER_CODES)


def double_columns(snapshots_df: DataFrame) -> list[str]:
    """Return the names of the double columns (time left, scores, team totals and equipment counts) in schema order."""
    return [
        field.name
        for field in snapshots_df.schema
        if isinstance(field.dataType, DoubleType)
    ]


def measure_columns(snapshots_df: DataFrame) -> list[str]:
    """Return the names of the double columns and the bomb state column."""
    return [*double_columns(snapshots_df), BOMB]


def drop_full_health_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Drop snapshots where both teams are at full health, as they say little about the outcome."""
    return drop_matching(snapshots_df, FULL_HEALTH)


def complete(snapshots_df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return snapshots with finite `columns`, excluding full-health rows. Add `label` if the winner column exists."""
    complete_df = drop_full_health_snapshots(snapshots_df).filter(all_finite(columns))
    return (
        complete_df.withColumn("label", winner_label())
        if WINNER in complete_df.columns
        else complete_df
    )


def labelled(snapshots_df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return the complete snapshots with a known winner."""
    return complete(snapshots_df, columns).filter("label IS NOT NULL")


def preprocess_snapshots(
    snapshots_df: DataFrame,
    keep: Sequence[str] = (ROW_ID,),
    drop_full_health: bool = True,
    all_measures: bool = False,
) -> DataFrame:
    """Return the `keep` columns, the features (every measure if `all_measures`) and the label, in that order.

    The bomb state is encoded as 0 or 1. Null, non-finite and out-of-range values pass through unchanged.
    """
    require_columns(snapshots_df, [*keep, *FEATURES, WINNER])
    df = drop_full_health_snapshots(snapshots_df) if drop_full_health else snapshots_df
    encoded_df = df.withColumns(
        {BOMB: F.col(BOMB).cast("int"), PROCESSED_LABEL: winner_label()}
    )
    return encoded_df.select(
        *keep,
        *(measure_columns(snapshots_df) if all_measures else FEATURES),
        PROCESSED_LABEL
    )
