"""Tests for the contents of sink tables as a streaming query progresses."""

from datetime import datetime

from neurotab.plans import live
from neurotab.sources.tables import create_small_df, table_path
from neurotab.sources.upsert import UpsertTable
from neurotab.streaming.feeds import (
    FEED_SCHEMA,
    RESULT_SCHEMA,
    round_results,
    snapshot_feed,
)
from neurotab.streaming.prepare import prepare_with_results
from neurotab.streaming.sinks import STATE_STORE_DEFAULTS, Output
from tests.building import collect_tuples

NOON = datetime(2026, 1, 5, 12)


def make_message(message_id, round_no):
    return (
        message_id,
        None,
        1,
        round_no,
        None,
        NOON,
        None,
        None,
        500.0,
        1.0,
        1.0,
        1.0,
        True,
        5.0,
        5.0,
    )


def make_round_result(result_id, round_no, minute, winner):
    return result_id, 1, round_no, NOON.replace(minute=minute), NOON, winner


def test_labels_reflect_latest_round_result(spark, tmp_path):
    folder = str(tmp_path)

    def append_inputs(messages=(), results=()):
        create_small_df(spark, messages, FEED_SCHEMA).write.parquet(
            table_path(folder, "snapshot_feed"), "append"
        )
        create_small_df(spark, results, RESULT_SCHEMA).write.parquet(
            table_path(folder, "round_results"), "append"
        )

    def ingest_and_get_labels(**inputs):
        append_inputs(**inputs)
        table.query.processAllAvailable()
        return dict(
            collect_tuples(table.read().select("message_id", "round_winner_numeric"))
        )

    append_inputs()
    sink_config = Output(f"{folder}/out", interval="1 second")
    table = prepare_with_results(
        snapshot_feed(spark, folder), round_results(spark, folder), sink_config
    )
    try:
        assert ingest_and_get_labels(
            messages=[make_message(1, 1)] * 50,
            results=[make_round_result(1, 2, 0, "T")],
        ) == {1: None}
        assert ingest_and_get_labels(
            messages=[make_message(2, 2)], results=[make_round_result(3, 1, 5, "CT")]
        ) == {1: 1, 2: 0}
        assert ingest_and_get_labels(
            results=[make_round_result(9, 1, 4, "T"), make_round_result(2, 1, 5, "T")]
        ) == {1: 1, 2: 0}
        corrections = [
            make_round_result(4, 1, 5, "T"),
            make_round_result(5, 2, 9, "draw"),
        ]
        assert ingest_and_get_labels(
            messages=[make_message(1, 1)], results=corrections
        ) == {1: 0, 2: None}
    finally:
        table.query.stop()


def test_rejected_lines_are_written_to_same_table_as_valid_lines(
    spark, data_dir, tmp_path
):
    live.stream_prepare_files(spark, data_dir, Output(str(tmp_path)))
    rejected_df = spark.read.parquet(str(tmp_path / "table")).filter(
        "outcome = 'rejected'"
    )
    assert {"empty", "missing_columns", "field_count"} <= {
        row.reason for row in rejected_df.collect()
    }


def test_stream_does_not_leak_state_store_config_into_session(spark, small_data_dir):
    live.stream_feature_stats(spark, small_data_dir)
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )


def test_late_round_result_reads_only_its_match_bucket(spark, tmp_path):
    folder, match_ids = str(tmp_path), (1, 1000, 2000)

    def append_and_process(messages, results):
        create_small_df(spark, messages, FEED_SCHEMA).write.mode("append").parquet(
            table_path(folder, "snapshot_feed")
        )
        create_small_df(spark, results, RESULT_SCHEMA).write.mode("append").parquet(
            table_path(folder, "round_results")
        )
        feeds = snapshot_feed(spark, folder), round_results(spark, folder)
        prepare_with_results(*feeds, Output(f"{folder}/out")).query.awaitTermination()

    append_and_process(
        [(match_id, None, match_id, *make_message(0, 1)[3:]) for match_id in match_ids],
        [],
    )
    # These files are corrupted on purpose: reading the bucket between the oldest and the newest match would fail.
    middle_bucket_files = list(tmp_path.glob("out/messages/*/table_bucket=3/*.parquet"))
    for file in middle_bucket_files:
        file.write_bytes(b"not Parquet")
    append_and_process(
        [],
        [
            (match_id, match_id, *make_round_result(0, 1, 5, "CT")[2:])
            for match_id in match_ids[::2]
        ],
    )
    changes_df = UpsertTable.open(spark, f"{folder}/out/messages").changes(1)
    assert middle_bucket_files and collect_tuples(
        changes_df.select("message_id", "label")
    ) == [(1, 1), (2000, 1)]
