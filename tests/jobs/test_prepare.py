"""Tests for the data preparation jobs. All files here, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest

from neurotab.jobs.prepare import load_typed, prepare_files, prepare_table
from neurotab.jobs.resent_files import upsert_deliveries, read_current_rows
from neurotab.snapshot_files import DELIVERY_SCHEMA
from neurotab.snapshots import FEATURES, read_archive
from neurotab.sources.tables import read_table, create_small_df
from tests.building import collect_tuples

HEADER = ",".join([*FEATURES, "round_winner"])


def make_csv_export(*health_values):
    return "\n".join(
        [HEADER, *(f"{health},500,1,2,3,True,4,5,CT" for health in health_values)]
    )


def test_invalid_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    raw_dir.mkdir()
    dirty_lines = [
        "1,2,3",
        '1,1,1,1,1,true,1,1,"T',
        "1,1,1,1,1,yes,1,1,T",
        HEADER,
        ",,,,,,,, CT",
    ]
    (raw_dir / "a.csv").write_text(
        "\n".join([make_csv_export(80, 500, "$5"), *dirty_lines])
    )
    (raw_dir / "b.csv").write_text("ct_health\n1\n")
    (raw_dir / "c.csv").touch()

    prepare_files(spark, str(raw_dir), output_dir)
    assert collect_tuples(prepare_files(spark, str(raw_dir), output_dir)) == [
        (None,) * 9,
        (80, 500, 1, 2, 3, 1, 4, 5, 1),
    ]
    assert collect_tuples(read_table(spark, output_dir, "rejected").drop("line")) == [
        ("a.csv", 4, "bad_ct_health"),
        ("a.csv", 5, "field_count"),
        ("a.csv", 6, "open_quote"),
        ("a.csv", 7, "bad_bomb_planted"),
        ("a.csv", 8, "bad_ct_health"),
        ("b.csv", 1, "missing_columns"),
        ("b.csv", 2, "missing_columns"),
        ("c.csv", 1, "empty"),
    ]
    headers = {
        part.read_text().splitlines()[0]
        for part in (tmp_path / "out" / "processed.csv").glob("part-*")
    }
    assert headers == {f"{HEADER}_numeric"}
    assert (
        prepare_files(spark, str(raw_dir), output_dir, drop_full_health=False).count()
        == 3
    )


def test_csv_files_are_not_silently_skipped_by_name(spark, tmp_path):
    raw_dir = tmp_path / "raw" / "day=1"
    output_dir = str(tmp_path / "out")
    raw_dir.mkdir(parents=True)
    for name in ("UPPER.CSV", "_draft 1.csv", ".partial.Csv", "_SUCCESS"):
        (raw_dir / name).write_text(make_csv_export(80))
    assert prepare_files(spark, str(raw_dir.parent), output_dir).count() == 1
    rejected = collect_tuples(read_table(spark, output_dir, "rejected"))
    assert rejected == [
        (f"day=1/{name}", 1, "hidden_name", None)
        for name in (".partial.Csv", "_draft 1.csv")
    ]


def test_empty_directory_produces_no_rows(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    assert (
        prepare_files(spark, str(tmp_path / "raw"), str(tmp_path / "out")).count() == 0
    )


def test_missing_column_raises(spark, small_data_dir, tmp_path):
    with pytest.raises(ValueError, match=r"Missing columns \['t_money'\]"):
        prepare_table(
            read_archive(spark, small_data_dir).drop("t_money"), str(tmp_path)
        )


def test_load_typed_quarantines_malformed_lines(spark, tmp_path):
    csv_text = 'map,t_armor\n"a, b",x\nmap,t_armor\nshort\n'
    typed_df = load_typed(
        create_small_df(spark, [(7, "f", None, csv_text)], DELIVERY_SCHEMA),
        str(tmp_path),
    )
    assert collect_tuples(
        typed_df.select("line_no", "map_name", "t_armor", "ct_armor")
    ) == [(2, "a, b", None, None)]
    assert collect_tuples(read_table(spark, str(tmp_path), "malformed")) == [
        (7, 4, "field_count", "short")
    ]


def test_upsert_replaces_all_file_rows_with_latest_version(spark, tmp_path):
    def upsert_and_read(*files):
        rows = [
            (file_id, name, datetime(2025, 1, day), text)
            for file_id, name, day, text in files
        ]
        upsert_deliveries(create_small_df(spark, rows, DELIVERY_SCHEMA), str(tmp_path))
        return collect_tuples(
            read_current_rows(spark, str(tmp_path)).select(
                "file_name", "line_no", "ct_health"
            )
        )

    initial = [
        (1, "a", 5, make_csv_export(10, 11)),
        (2, "b", 5, make_csv_export(20)),
        (3, "b", 4, make_csv_export(21)),
    ]
    assert upsert_and_read(*initial) == [("a", 2, 10), ("a", 3, 11), ("b", 2, 20)]
    shorter_same_timestamp = (4, "a", 5, make_csv_export(12))
    stale_version = (5, "b", 1, make_csv_export(22))
    assert upsert_and_read(shorter_same_timestamp, stale_version) == [
        ("a", 2, 12),
        ("b", 2, 20),
    ]
    assert upsert_and_read((6, "b", 9, None)) == [("a", 2, 12)]
    assert upsert_and_read((7, "b", 8, make_csv_export(23)), *initial) == [("a", 2, 12)]
