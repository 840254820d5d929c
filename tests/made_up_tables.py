"""Small synthetic snapshot tables for tests, covering every kind of edge-case row the real tables can contain."""

import shutil
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DATA_TABLES = (
    "round_snapshots",
    "snapshot_files",
    "snapshot_feed",
    "round_results",
    "embeddings",
)
MODEL_TABLES = ("feature_scales", "network_configs", "network_weights", "som_codebooks")

EDGE_CASE_NUMBERS = [None, np.nan, np.inf, -np.inf, -3.0, 6.0]
INVALID_WINNERS = [None, "", "ct", " CT", "draw", "ＣＴ"]


def write_tables(
    source_dir: str, output_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Copy the tables from `source_dir` to `output_dir`, applying `transform` to all but the model tables."""
    for name in MODEL_TABLES:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), output_dir / f"{name}.parquet"
        )
    for name in DATA_TABLES:
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def replace_columns(table: pa.Table, **columns) -> pa.Table:
    """Replace the values of the given columns, ignoring any that are not in the table."""
    for name in columns.keys() & set(table.column_names):
        table = table.set_column(
            table.column_names.index(name),
            name,
            pa.array(columns[name], table[name].type),
        )
    return table


def odd_rows(name: str, like: pa.Table) -> pa.Table:
    """Generate archive, feed or embedding rows with the schema of `like`. Return other tables unchanged."""
    if name == "embeddings":
        return pa.table(_make_embedding_columns(300), like.schema)
    if name not in ("round_snapshots", "snapshot_feed"):
        return like
    table = pa.table(_make_snapshot_columns(like.schema, 1500), like.schema)
    # A third of the rows duplicate a single row: with distinct IDs in the archive, and as redeliveries in the feed.
    table = table.take([*range(1000), *[999] * 500])
    return replace_columns(
        table,
        snapshot_id=np.random.default_rng(2).integers(-(2**62), 2**62, len(table)),
    )


def _make_snapshot_columns(schema: pa.Schema, n_rows: int) -> dict[str, list]:
    rng = np.random.default_rng(0)
    row_index = np.arange(n_rows)
    features = {
        field.name: rng.integers(3, size=n_rows)
        for field in schema
        if pa.types.is_floating(field.type)
    }
    for side in ("ct", "t"):
        features[f"{side}_players_alive"] = rng.integers(1, 6, n_rows)
        features[f"{side}_health"] = features[f"{side}_players_alive"] * rng.integers(
            40, 100, n_rows
        )
        features[f"{side}_health"][100:200] = 500
        features[f"{side}_money"] = 50 * rng.integers(600, size=n_rows)
    features |= {
        "time_left": rng.uniform(0, 175, n_rows),
        "t_helmets": np.full(n_rows, 0.1),
    }
    bomb_planted = rng.random(n_rows) < 0.2
    ct_advantage = (
        (features["ct_health"] - features["t_health"]) / 100
        - bomb_planted
        + rng.logistic(size=n_rows)
    )
    timestamps = np.datetime64("2025-06-01", "us") + row_index * np.timedelta64(1, "h")

    columns = {name: values.astype(float).tolist() for name, values in features.items()}
    for start, name in zip(
        range(0, 100, 10),
        ("ct_health", "t_money", "time_left", "t_players_alive"),
        strict=False,
    ):
        columns[name][start : start + len(EDGE_CASE_NUMBERS)] = EDGE_CASE_NUMBERS
    return columns | {
        "snapshot_id": row_index,
        "message_id": row_index,
        "tournament_id": [
            tournament_id or None for tournament_id in (row_index // 150).tolist()
        ],
        "match_id": row_index // 50,
        "round_no": row_index // 5 % 10,
        "captured_at": [None, *timestamps[1:].tolist()],
        "sent_at": timestamps,
        "map_name": ["arena"] * n_rows,
        "bomb_planted": [
            *bomb_planted[:50].tolist(),
            None,
            *bomb_planted[51:].tolist(),
        ],
        "round_winner": [
            *np.where(ct_advantage > 0, "CT", "T")[:60],
            *INVALID_WINNERS,
            *np.where(ct_advantage > 0, "CT", "T")[66:],
        ],
    }


def _make_embedding_columns(n_rows: int) -> dict[str, list]:
    rng = np.random.default_rng(1)
    labels = rng.choice([-4, 0, 70], n_rows)
    vectors = (rng.normal(size=(n_rows, 64)) + 0.3 * np.sign(labels)[:, None]).tolist()
    edge_cases = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([value] + [1.0] * 63 for value in EDGE_CASE_NUMBERS),
        vectors[-1],
    ]
    return {
        "vec_id": range(n_rows),
        "embedding": edge_cases + vectors[len(edge_cases) :],
        "label": [*labels[:-1].tolist(), None],
    }
