"""Schema and validation rules for raw snapshot exports, including the handling of rejected files and lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.operators.csv_lines import is_header_line, with_values
from neurotab.operators.prepare import matches_all
from neurotab.snapshots import (
    BOMB,
    FEATURES,
    FULL_HEALTH,
    PROCESSED_LABEL,
    WINNER,
    winner_label,
)
from neurotab.sources.tables import read_table

# The team totals and the equipment that an export counts for each side.
TEAM_TOTALS = ("health", "armor", "money", "helmets")
WEAPONS = (
    "wren",
    "finch",
    "shrike",
    "marten",
    "stoat",
    "badger",
    "lynx",
    "osprey",
    "jackal",
    "heron",
    "condor",
    "walrus",
)
GRENADES = ("blast", "dazzle", "fog", "ember")


def _with_team_prefixes(*names: str) -> list[str]:
    return [f"{side}_{name}" for name in names for side in ("ct", "t")]


# The numeric columns of an export, in archive column order.
MEASURES = (
    "time_left",
    *_with_team_prefixes("score", *TEAM_TOTALS),
    "ct_defuse_kits",
    *_with_team_prefixes("players_alive"),
    *_with_team_prefixes(*(f"weapon_{name}" for name in WEAPONS)),
    *_with_team_prefixes(*(f"grenade_{name}" for name in GRENADES)),
)
ALL_COLUMNS = {"map": "string", BOMB: "boolean", WINNER: "string"} | dict.fromkeys(
    MEASURES, "double"
)
REQUIRED_COLUMNS = {name: ALL_COLUMNS[name] for name in (*FEATURES, WINNER)}

DELIVERY_SCHEMA = (
    "file_id long, file_name string, exported_at timestamp_ntz, csv_text string"
)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered exports, one row per file."""
    return read_table(spark, data_dir, "snapshot_files", DELIVERY_SCHEMA)


def validate_lines(lines_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Validate and classify each line parsed with `REQUIRED_COLUMNS`.

    `status` is per file: `ok`, `empty` or `missing_columns`. `outcome` is per line: `header`, `rejected`,
    `full_health` or `kept`. Rejected lines, and the header of a rejected file, have a `reason` and keep their raw text.
    """
    status = """CASE WHEN header IS NULL THEN 'empty' WHEN array_contains(places, -1) THEN 'missing_columns'
        ELSE 'ok' END"""
    reason = "CASE WHEN status != 'ok' THEN status WHEN line_no > 1 THEN coalesce(malformed, 'bad_' || unreadable) END"
    outcome = (
        F.when(F.expr("line_no = 1"), "header")
        .when(F.expr("reason IS NOT NULL"), "rejected")
        .when(matches_all(FULL_HEALTH), "full_health")
        .otherwise("kept")
    )
    return (
        with_values(lines_df, REQUIRED_COLUMNS)
        .withColumns(
            {
                "status": F.expr(status),
                BOMB: F.col(BOMB).cast("int"),
                PROCESSED_LABEL: winner_label(),
            }
        )
        .withColumn("reason", F.expr(reason))
        .withColumns(
            {"outcome": outcome, "line": F.expr("IF(reason IS NULL, NULL, line)")}
        )
        .select(
            *file_columns,
            "line_no",
            "status",
            "outcome",
            "reason",
            "line",
            *FEATURES,
            PROCESSED_LABEL,
        )
    )


def select_valid_rows(
    validated_df: DataFrame, keep: Sequence[str] = (), drop_full_health: bool = True
) -> DataFrame:
    """Return the valid rows with the `keep` columns, the features and the label, in that order."""
    outcomes = ["kept"] if drop_full_health else ["kept", "full_health"]
    return validated_df.filter(F.col("outcome").isin(outcomes)).select(
        *keep, *FEATURES, PROCESSED_LABEL
    )


def select_rejected_rows(
    validated_df: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Return the rejected files and lines with their reason and raw text. A rejected file is reported on line 1."""
    return validated_df.filter("reason IS NOT NULL").select(
        *file_columns, "line_no", "reason", "line"
    )


def build_file_report(
    validated_df: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Return each file's status and its line counts by validation outcome."""
    return validated_df.groupBy(*file_columns, "status").agg(
        F.expr("count_if(line_no > 1) AS n_lines"),
        F.expr("count_if(outcome = 'rejected') AS n_rejected"),
        F.expr("count_if(outcome = 'full_health') AS n_full_health"),
        F.expr("count_if(outcome = 'kept') AS n_kept"),
        F.expr(
            f"count_if(outcome = 'kept' AND {PROCESSED_LABEL} IS NULL) AS n_unlabelled"
        ),
    )


def parse_typed_lines(lines_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Cast every column of the lines parsed with `ALL_COLUMNS`. Malformed lines have a `reason` and keep their raw text."""
    return with_values(lines_df.filter(~is_header_line()), ALL_COLUMNS).selectExpr(
        *file_columns,
        "line_no",
        "map AS map_name",
        BOMB,
        WINNER,
        *MEASURES,
        "malformed AS reason",
        "IF(malformed IS NULL, NULL, line) AS line",
    )
