from datetime import UTC, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from neurotab.operators.network import Network
from neurotab.operators.scaling import Scaler
from neurotab.operators.som import random_codebooks
from neurotab.session import run_folder
from neurotab.sources import models
from neurotab.sources.processed import read_csv, read_labelled_dataset, write_csv
from neurotab.sources.tables import (
    collect_small,
    read_table,
    create_small_df,
    write_table,
)
from neurotab.sources.upsert import UpsertTable
from tests.building import INF, NAN, collect_tuples


def test_run_folder_is_under_checkpoint_dir(spark):
    assert run_folder(spark, "trial").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_run_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        run_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 units"):
        collect_small(spark.range(4), "units", limit=3)


def test_timestamps_are_read_as_utc_in_any_session_time_zone(spark, tmp_path):
    write_table(
        create_small_df(spark, [(datetime(2025, 7, 1, tzinfo=UTC),)], "at timestamp"),
        str(tmp_path),
        "times",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert read_table(spark, str(tmp_path), "times").first().at == datetime(
            2025, 7, 1
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_write_csv_preserves_values_and_overwrites_existing_output(spark, tmp_path):
    values = [
        (None, None),
        (NAN, 0),
        (INF, 1),
        (-INF, None),
        (0.1 + 0.2, 1),
        (5e-324, 1),
        (-0.0, 0),
    ]
    df = create_small_df(spark, values, "x double, y int")
    write_csv(df, str(tmp_path), "out")
    assert str(collect_tuples(write_csv(df, str(tmp_path), "out"))) == str(
        collect_tuples(df)
    )


def test_arbitrary_csv_loads_as_labelled_dataset(spark, tmp_path):
    path = tmp_path / "plants.csv"
    path.write_text(
        "petal.width,wet,site,height,kind\n"
        + "0.5,true,north,3,fern\n" * 2
        + ",false,south,9,oak\n"
    )
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        "double",
        "boolean",
        "string",
        "int",
        "string",
    ]
    dataset = read_labelled_dataset(spark, str(path))
    assert (dataset.features, dataset.label) == (["petal.width", "height"], "kind")
    assert dataset.labelled().select(dataset.row_id).distinct().count() == 2
    with pytest.raises(ValueError, match="available columns.*height"):
        read_labelled_dataset(spark, str(path), label="species")
    with pytest.raises(FileNotFoundError, match="processed data"):
        read_labelled_dataset(spark, str(tmp_path / "absent.csv"))


def test_models_round_trip_through_save_and_load(spark, tmp_path):
    folder = str(tmp_path)
    scaler = Scaler(("b", "a"), (1.0, 2.0), (3.0, 4.0))
    network = Network.random(2, [12, 3])
    codebook = random_codebooks(spark, {"map": (3, 2)}, 2)["map"]
    models.save_scaler(spark, folder, scaler)
    models.save_networks(spark, folder, {"net": network})
    models.save_codebooks(spark, folder, {"map": codebook})
    assert models.load_scaler(spark, folder) == scaler
    assert_array_equal(
        models.load_network(spark, folder, "net").parameters, network.parameters
    )
    assert collect_tuples(
        models.load_codebook(spark, folder, "map").table(spark)
    ) == collect_tuples(codebook.table(spark))
    with pytest.raises(ValueError, match="no model named other"):
        models.load_network(spark, folder, "other")


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], merge_every=2
    )
    assert table.latest() == -1 and table.read().count() == 0
    rng = np.random.default_rng(0)
    expected_states = [{}]
    for version in range(9):
        updates = dict.fromkeys(rng.integers(8, size=version % 4).tolist(), version)
        table.write(create_small_df(spark, updates.items(), table.schema), version)
        expected_states.append(expected_states[-1] | updates)
        assert collect_tuples(table.changes(version)) == sorted(updates.items())
    reopened = UpsertTable.open(spark, str(tmp_path))
    assert reopened.latest() == 8
    for version, state in enumerate(expected_states[1:]):
        assert collect_tuples(reopened.read(version)) == sorted(state.items())


def test_upsert_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.write(create_small_df(spark, [(1, 1), (1, 2)], table.schema), 0)
    table.write(create_small_df(spark, [(1, 9)], table.schema), 0)
    create_small_df(spark, [(1, 8)], table.schema).write.parquet(
        str(tmp_path / "v0000000001")
    )
    assert collect_tuples(table.read()) == [(1, 1), (1, 2)]
    table.write(create_small_df(spark, [(1, 3)], table.schema), 1)
    assert collect_tuples(table.read()) == [(1, 3)]
