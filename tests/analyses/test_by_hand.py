"""Check reports against hand-computed results on small synthetic edge cases.

The models use only `ct_money`, scaled to (money - 100) / 10. Unit u of every SOM lies at u on that axis. The network
predicts odds of 3 to the power of the scaled value, giving probabilities of 0.5, 0.75 and 0.9 at units 0, 1 and 2.
"""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from neurotab.plans import map_reports, network_reports, profiles
from tests.brute_force import FEATURES
from tests.building import INF, NAN, collect_tuples

DEFAULT_FEATURE_VALUES = dict(
    zip(FEATURES, [200.0, 200.0, 100.0, 100.0, 60.0, False, 3.0, 3.0], strict=True)
)
GRIDS = {"grid_3x2": (3, 2), "grid_5x5": (5, 5), "grid_20x20": (20, 20)}
JUNE = datetime(2025, 6, 30, 23, 59, 59, 999_999)
JULY = datetime(2025, 7, 1)
FULL_HEALTH = {
    "ct_health": 500,
    "t_health": 500,
    "ct_players_alive": 5,
    "t_players_alive": 5,
}
INVALID_OVERRIDES = [FULL_HEALTH, {"time_left": None}, {"t_money": INF}]


def at(position, winner="CT", **overrides):
    return {"ct_money": 100 + 10 * position, "round_winner": winner, **overrides}


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    def write_table(name, rows):
        schema = pq.read_schema(f"{small_data_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    scales = [
        {"feature": name, "center": float(DEFAULT_FEATURE_VALUES[name]), "spread": 10}
        for name in FEATURES
    ]
    write_table(
        "feature_scales", [scale | {"feature_no": i} for i, scale in enumerate(scales)]
    )
    neuron = {"network": "h64_momentum", "layer": 1, "neuron": 0, "bias": 0}
    write_table(
        "network_weights", [neuron | {"weights": [0, 0, math.log(3), *[0] * 5]}]
    )
    units = [
        {
            "codebook": name,
            "unit": i,
            "grid_x": i % width,
            "grid_y": i // width,
            "weights": [0, 0, i, *[0] * 5],
        }
        for name, (width, height) in GRIDS.items()
        for i in range(width * height)
    ]
    write_table("som_codebooks", units)

    def run_analysis(analysis, rows):
        defaults = DEFAULT_FEATURE_VALUES | {"round_winner": "CT", "captured_at": JULY}
        write_table(
            "round_snapshots",
            [defaults | row | {"snapshot_id": i} for i, row in enumerate(rows)],
        )
        return analysis(spark, str(tmp_path))

    return run_analysis


def test_range_checks(run):
    cases = [
        (FULL_HEALTH | {"time_left": 0, "t_money": 0}, (0, 0, 0, 0, 0, 1)),
        (
            {"ct_health": INF, "t_money": -INF, "t_players_alive": NAN},
            (1, 0, 0, 0, 0, 0),
        ),
        ({"bomb_planted": None, "round_winner": None}, (1, 1, 0, 0, 0, 0)),
        ({"round_winner": "ct", "t_players_alive": 2.5}, (0, 1, 1, 0, 0, 0)),
        ({"ct_players_alive": 6, "ct_health": 501}, (0, 0, 1, 1, 0, 0)),
        (
            {"t_health": 301, "ct_health": -1, "time_left": -1, "ct_money": -1},
            (0, 0, 0, 1, 1, 0),
        ),
        ({"t_health": 301}, (0, 0, 0, 1, 0, 0)),
    ]
    rows = [row | {"tournament_id": i or None} for i, (row, _) in enumerate(cases)]
    expected = [
        (i or None, 2, *(2 * flag for flag in flags))
        for i, (_, flags) in enumerate(cases)
    ]
    assert collect_tuples(run(profiles.snapshot_range_checks, rows * 2)) == expected


def test_advantage_win_rates(run):
    rows = [
        at(1),
        at(1, "T"),
        at(2, **FULL_HEALTH),
        at(3, " CT"),
        at(0),
        at(INF),
        at(-1, "T", t_armor=5),
    ]
    assert collect_tuples(run(profiles.advantage_win_rates, rows)) == [
        *(
            (resource, side, 0, 0, None)
            for resource in ("armor", "health")
            for side in ("CT", "T")
        ),
        ("money", "CT", 3, 2, 2 / 3),
        ("money", "T", 1, 1, 1.0),
        *(("players_alive", side, 0, 0, None) for side in ("CT", "T")),
    ]


def test_equipment_win_rates(run):
    cases = [
        (2, "T"),
        (0.5, "CT"),
        (0, "T"),
        (-1, "T"),
        (0, "CT"),
        (INF, "T"),
        (NAN, "T"),
        (1, "draw"),
    ]
    rates_df = run(
        profiles.equipment_win_rates,
        [at(0, winner, t_grenade_fog=count) for count, winner in cases],
    )
    rates_by_item = {row[:3]: row[3:] for row in rates_df.collect()}
    assert rates_by_item.pop(("T", "grenade", "fog")) == pytest.approx(
        (2, 3, 1 / 2, 2 / 3)
    )
    assert list(rates_by_item.values()) == [(0, 0, None, None)] * 31


def test_som_distances(run):
    squared_distances = [25, 20, 17, 16, 17, 20]
    expected = (
        (0, unit, unit % 3, unit // 3, sq_dist, math.sqrt(sq_dist))
        for unit, sq_dist in enumerate(squared_distances)
    )
    assert collect_tuples(
        run(map_reports.som_distances, [at(3, None, t_money=140), *INVALID_OVERRIDES])
    ) == approx_rows(*expected)


def test_som_neighbourhood(run):
    pairs = {
        row[:3]: row[3:]
        for row in run(
            map_reports.som_neighbourhood, [at(4), at(4.5), *INVALID_OVERRIDES]
        ).collect()
    }
    assert len(pairs) == 3 * 25 * 25
    assert [
        pairs[0, 4, 5],
        pairs[0, 5, 4],
        pairs[5, 4, 9],
        pairs[10, 4, 4],
    ] == approx_rows(
        (5, math.exp(-17 / 50), 2 * math.exp(-17 / 50)),
        (5, math.exp(-17 / 50), 0),
        (5 / math.e, math.exp(-(math.e**2) / 50), 2 * math.exp(-(math.e**2) / 50)),
        (5 / math.e**2, 1, 2),
    )


def test_som_component_planes(run):
    planes_df = run(map_reports.som_component_planes, []).filter(
        "codebook = 'grid_3x2' AND unit = 5"
    )
    expected = {name: (2, 1, 0, DEFAULT_FEATURE_VALUES[name]) for name in FEATURES} | {
        "ct_money": (2, 1, 5, 150)
    }
    assert {row.feature: row[3:] for row in planes_df.collect()} == expected


def test_som_cell_profiles(run):
    rows = [
        at(0, ct_armor=10),
        at(0.5, ct_armor=20, bomb_planted=True),
        at(1, ct_armor=NAN),
        at(2, ct_armor=60),
    ]
    cells = {
        row[:2]: row[2:]
        for row in run(
            map_reports.som_cell_profiles, rows + INVALID_OVERRIDES
        ).collect()
    }
    assert len(cells) == 3 * 47
    assert [cells[unit, "ct_armor"] for unit in range(3)] == [
        (2, 15, 30),
        (0, None, 30),
        (1, 60, 30),
    ]
    assert (cells[0, "bomb_planted"], cells[0, "t_armor"]) == (
        (2, 0.5, 0.25),
        (0, None, None),
    )


def test_som_monthly_drift(run):
    rows = [
        at(0.5, captured_at=JUNE),
        at(0),
        at(1),
        at(1.3),
        at(7, captured_at=None),
        *INVALID_OVERRIDES,
    ]
    months = collect_tuples(run(map_reports.som_monthly_drift, rows))
    assert [month[0] for month in months] == [date(2025, 6, 1), date(2025, 7, 1)]
    assert [month[1:] for month in months] == approx_rows(
        (1, 0.5, 1 / 2), (3, 0.1, 1 / 6)
    )


def test_som_classifier_holdout(run):
    train_rows = [
        at(unit, winner, captured_at=JUNE)
        for unit, winner in [(0, "CT"), (0, "T"), (1, "CT"), (2, "ct")]
    ]
    holdout_rows = [
        at(0),
        at(1),
        at(2),
        at(2, "T"),
        at(1, "draw"),
        at(1, "T", captured_at=None),
        *INVALID_OVERRIDES,
    ]
    confusion_matrix = collect_tuples(
        run(map_reports.som_classifier_holdout, train_rows + holdout_rows)
    )
    assert confusion_matrix == [
        (0, 0, 1, 0.5),
        (0, 1, 0, 0.5),
        (1, 0, 2, 0.5),
        (1, 1, 1, 0.5),
    ]


def test_network_errors_per_som_unit(run):
    units = collect_tuples(
        run(
            map_reports.som_network_errors,
            [at(0), at(1), at(1, "T"), at(2, "t"), *INVALID_OVERRIDES],
        )
    )
    assert len(units) == 400
    assert units[:3] == approx_rows(
        (0, 0, 0, 1, 1, 0.5, 0.25),
        (1, 1, 0, 2, 1, 0.75, 0.3125),
        (2, 2, 0, 0, 0, None, None),
    )


def test_network_accuracy_by_situation(run):
    rows = [
        at(0),
        at(0, "T"),
        at(1, map_name="a", t_players_alive=2),
        at(2, "T", map_name="A", t_players_alive=4),
    ]
    rows += [at(2, bomb_planted=True), *INVALID_OVERRIDES]
    assert collect_tuples(
        run(network_reports.network_accuracy_by_situation, rows)
    ) == approx_rows(
        (None, False, "even", 2, 1, 0.5, 0.25),
        (None, True, "even", 1, 1, 1.0, 0.01),
        ("A", False, "T", 1, 0, 0.0, 0.81),
        ("a", False, "CT", 1, 1, 1.0, 0.0625),
    )
