"""Tests for reading raw CSV exports. All input files, including the malformed ones, are synthetic."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql import functions as F

from neurotab.functions.csv_text import has_unclosed_quote, split_fields
from neurotab.operators.csv_lines import infer_types, with_values
from neurotab.sources import raw_csv
from neurotab.sources.raw_csv import parse_delivered_files, read_folder_lines
from neurotab.sources.tables import create_small_df
from tests.building import collect_tuples


def make_deliveries_df(spark, *csv_texts):
    return create_small_df(spark, enumerate(csv_texts), "file_id long, csv_text string")


def test_split_fields_round_trips_csv_writer_output(spark):
    records = list(
        product(["", "a", " b ", ",", '"', '""', 'say "hi", twice', "霧"], repeat=3)
    )
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        lines_df = create_small_df(
            spark, enumerate(buffer.getvalue().splitlines()), "no int, line string"
        )
        parsed_df = lines_df.select(
            "no", split_fields(F.col("line")), has_unclosed_quote(F.col("line"))
        )
        assert collect_tuples(parsed_df, "no") == [
            (i, list(record), False) for i, record in enumerate(records)
        ]


def test_only_fully_quoted_fields_are_unescaped(spark):
    lines_df = create_small_df(spark, [('a""b,"a""b","a"b"c",""x,""',)], "line string")
    assert lines_df.select(split_fields(F.col("line"))).first()[0] == [
        'a""b',
        'a"b',
        '"a"b"c"',
        '""x',
        "",
    ]


def test_split_fields_handles_very_long_quoted_field(spark):
    lines_df = create_small_df(
        spark, [('1,"' + 'a,""' * 50_000 + '",2',)], "line string"
    )
    assert lines_df.select(split_fields(F.col("line"))).first()[0] == [
        "1",
        'a,"' * 50_000,
        "2",
    ]


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid = {
        "1": 1.0,
        "+1.": 1.0,
        "-.5": -0.5,
        "1E+2": 100.0,
        '"7"': 7.0,
        "1e-999": 0.0,
        "": None,
    }
    invalid = [
        " 1",
        "1 ",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "-",
        "1e",
        "$4",
        "1:35",
        "１",
        '"1,5"',
    ]
    text = "x,pad\n" + "\n".join(f"{field}," for field in [*valid, *invalid])
    values_df = with_values(
        parse_delivered_files(make_deliveries_df(spark, text), ["x"]), {"x": "double"}
    ).filter("line_no > 1")
    expected = [(value, None) for value in valid.values()] + [(None, "x")] * len(
        invalid
    )
    assert [
        row[1:]
        for row in collect_tuples(values_df.select("line_no", "x", "unreadable"))
    ] == expected


def test_columns_are_resolved_from_per_file_headers(spark):
    files_df = make_deliveries_df(
        spark,
        "x,on\r\n1,tRuE\r\n\r\n2,yes",
        'on,"x",x\n,3,4\n"open,5,6\n7\n',
        "y\n8",
        "",
        None,
    )
    lines_df = with_values(
        parse_delivered_files(files_df, ["x", "on"]), {"x": "double", "on": "boolean"}
    )
    assert collect_tuples(
        lines_df.filter("line_no = 1").select("file_id", F.isnull("header"))
    ) == [(n, n > 2) for n in range(5)]
    body_df = lines_df.filter("line_no > 1")
    assert collect_tuples(
        body_df.filter("malformed IS NULL").select(
            "file_id", "line_no", "x", "on", "unreadable"
        )
    ) == [
        (0, 2, 1.0, True, None),
        (0, 4, 2.0, None, "on"),
        (1, 2, 3.0, None, None),
        (2, 2, None, None, None),
    ]
    assert collect_tuples(body_df.select("line_no", "malformed").dropna()) == [
        (3, "open_quote"),
        (4, "field_count"),
    ]


def test_type_inference_uses_values_from_all_files(spark):
    header = "none,flag,whole,huge,mixed,text,whole"
    first_csv = f"{header}\n,TRUE,+9223372036854775807,1,1,1,x\n{header}\n,,,,,\n"
    files_df = make_deliveries_df(
        spark,
        first_csv,
        "flag,huge,mixed,text\nfalse,9223372036854775808,true, 1\n,,,",
        "lone",
        None,
    )
    assert collect_tuples(infer_types(parse_delivered_files(files_df, []))) == [
        ("flag", 2, 2, 1, "boolean"),
        ("huge", 2, 2, 1, "double"),
        ("lone", 1, 0, 0, "double"),
        ("mixed", 2, 2, 1, "string"),
        ("none", 1, 0, 1, "double"),
        ("text", 2, 2, 1, "string"),
        ("whole", 1, 1, 0, "bigint"),
    ]


def test_large_file_is_parsed_across_multiple_partitions(
    spark, monkeypatch, unmerged_partitions
):
    monkeypatch.setattr(raw_csv, "PIECE_LINES", 10)
    files_df = make_deliveries_df(
        spark, "\n".join(map(str, range(1, 501))), "1\n2"
    ).repartition(64)
    rows = (
        parse_delivered_files(files_df, [], large_bytes=100)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == 502 and all(
        row.line == str(row.line_no) and row.header == "1" for row in rows
    )
    assert len({row.task for row in rows if row.file_id == 0}) > 1


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_split_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(raw_csv, "MAX_BROADCAST_SPLITS", most_broadcast)
    monkeypatch.setattr(raw_csv, "MAX_BROADCAST_HEADERS", most_broadcast)
    (tmp_path / "long one+%.csv").write_bytes(
        b"a,b\r\n" + b"".join(b"%d,x\r\n\r\n" % i for i in range(300))
    )
    (tmp_path / "short.csv").write_text("b\n1")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not an export")
    columns = ["file_name", "line_no", "line", "header", "names", "places"]
    whole_file_rows = collect_tuples(
        read_folder_lines(spark, str(tmp_path), ["b"]).select(columns)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert (
            collect_tuples(
                read_folder_lines(spark, str(tmp_path), ["b"], large_bytes=100).select(
                    columns
                )
            )
            == whole_file_rows
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row[0] for row in whole_file_rows] == ["empty.csv"] + [
        "long one+%.csv"
    ] * 301 + ["short.csv"] * 2


@pytest.mark.parametrize("large_bytes", [1, 1000])
def test_bom_and_line_ending_handling_is_independent_of_file_size(
    spark, tmp_path, large_bytes
):
    cases = list(product(["", "\ufeff"], ["", "\r", "\n", "\r\n", "\r\r\n", "\n\r"]))
    expected = []
    for i, (bom, line_ending) in enumerate(cases):
        text = f"{bom}a,b\r\n1,\u00e9\n2,CT{line_ending}"
        (tmp_path / f"{i:02}.CSV").write_bytes(text.encode())
        lines = text.replace("\r\n", "\n").split("\n")
        expected += [
            (f"{i:02}.CSV", line_no, line, lines[0])
            for line_no, line in enumerate(lines, 1)
            if line
        ]
    actual_df = read_folder_lines(spark, str(tmp_path), ["a"], large_bytes)
    assert (
        collect_tuples(actual_df.select("file_name", "line_no", "line", "header"))
        == expected
    )


@pytest.mark.parametrize("large_bytes", [1, 100])
def test_same_named_files_in_different_partitions_use_their_own_headers(
    spark, tmp_path, large_bytes
):
    for day, text in enumerate(["a,b\n1,2", "b,a\n3,4"]):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "export.csv").write_text(text)
    values_df = with_values(
        read_folder_lines(spark, str(tmp_path), ["a"], large_bytes), {"a": "double"}
    ).filter("line_no > 1")
    assert collect_tuples(values_df.select("file_name", "line_no", "a")) == [
        ("day=0/export.csv", 2, 1.0),
        ("day=1/export.csv", 2, 4.0),
    ]


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw CSV files at .*absent"):
        read_folder_lines(spark, str(tmp_path / "absent"), [])
