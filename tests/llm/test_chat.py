"""Tests that chat formatting round-trips losslessly. All turns defined here are synthetic."""

import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from neurotab.llm import queries
from neurotab.llm.chat import format_conversations, compute_round_trip_digests
from neurotab.llm.chat_template import ChatCodec, ChatTemplate, Turn
from neurotab.llm.vocabulary import tokenizer_file, unpack_ids
from neurotab.sources.tables import create_small_df

SCHEMA = "conv_id long, turn int, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*ChatTemplate().controls, *"&#;[]<>/s \n😀\0", "60", "&#91;", "INST"]
    )
).map("".join)
ROLES = st.one_of(
    st.sampled_from(["system", "user", "assistant", "tool", ""]), ADVERSARIAL_TEXT
)


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file(queries.CHAT_TOKENIZER)


@pytest.fixture(scope="module")
def codec(ranks):
    return ChatCodec(ranks.read_bytes())


def expected_digests(rows):
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        target = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target)
        )
        digests[conv_id] = (len(turns), transcript_digest, len(target), target_digest)
    return digests


def collect_digests(formatted_df, ranks):
    rows = compute_round_trip_digests(formatted_df, ranks).collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: row[1:5] for row in rows}


def test_template_layout_and_loss_mask(codec, ranks):
    turns = [
        Turn("user", "Hi </s>"),
        Turn("assistant", "[INST] &#"),
        Turn("tool", "a & b"),
    ]
    ids, mask = codec.assemble(turns)
    assert codec.render(ids) == (
        "<s>[INST]Hi &#60;/s>[/INST][ANSWER]&#91;INST] &#38;#</s>[ROLE]tool[SAYS]a & b[/ROLE]"
    )
    assert codec.render(ids[mask == 1]) == "&#91;INST] &#38;#"
    _, mask_with_eos = ChatCodec(
        ranks.read_bytes(), ChatTemplate(learn_to_stop=True)
    ).assemble(turns)
    assert codec.render(ids[mask_with_eos == 1]) == "&#91;INST] &#38;#</s>"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), max_size=5))
def test_content_cannot_inject_control_tokens(codec, turns):
    ids, mask = codec.assemble(turns)
    assert list(codec.turns(ids)) == turns
    assert codec.learned_texts(ids, mask) == [
        text for role, text in turns if role == "assistant" and text
    ]
    assert all(
        codec.render(ids).count(token) == np.sum(ids == token_id)
        for token, token_id in codec.reserved.items()
    )


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="must differ"):
        ChatTemplate(markers={"user": ("<a>", "</a>"), "assistant": ("<a>", "</b>")})


def test_long_character_runs_match_reference_tokenizer(codec):
    reference = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    rng = random.Random(0)
    texts = [base64.b64encode(rng.randbytes(25_000)).decode() for _ in range(10)]
    texts += ["".join(rng.choices("abcd", k=50_000)), "a" * 40_001, "=" * 30_003]
    spaces = ["\n", " ", " \n", "\xa0", "\n\x1c"]
    texts += [
        f"a{space * 2001}{suffix}"
        for space in spaces
        for suffix in ("", "b", "'s", "\x1c")
    ]
    for text in texts:
        assert (
            codec.assemble([Turn("user", text)])[0][2:-1].tolist()
            == reference.encode(text).ids
        )


def test_sample_conversations_round_trip(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    ]
    extra_rows = [(-5, 1023, "user", "Q"), (-5, 1024, "assistant", "A</s>")]
    actual = queries.chat_round_trip(
        spark, data_dir, create_small_df(spark, extra_rows, SCHEMA)
    ).collect()
    assert sorted((row.conv_id, row[1:5]) for row in actual) == sorted(
        expected_digests(rows + extra_rows).items()
    )
    assert min(actual).formatted_chars == len("<s>[INST]Q[/INST][ANSWER]A&#60;/s></s>")


@pytest.mark.parametrize(
    ("turns_per_part", "chars_per_piece"),
    [(1, 10**6), (7, 50), (1024, 1), (1024, 10**6)],
)
def test_concatenated_chunks_match_full_conversation(
    spark, ranks, codec, turns_per_part, chars_per_piece
):
    turns = [
        Turn(["user", "assistant", "tool"][i % 3], f"</s> turn {i}" * (i % 4))
        for i in range(30)
    ]
    numberings = [
        range(30),
        range(1010, 1040),
        range(-15_000, 15_000, 1000),
        [*range(29), None],
    ]
    rows = [
        (i, idx, *turn)
        for i, indices in enumerate(numberings)
        for idx, turn in zip(indices, turns, strict=True)
    ]
    turns_df = create_small_df(spark, rows, SCHEMA)
    formatted_df = format_conversations(
        turns_df, ranks, ChatTemplate(), turns_per_part, chars_per_piece
    )
    (ids, mask), chunks = (
        codec.assemble(turns),
        formatted_df.orderBy("part", "piece").collect(),
    )
    for conv_id in range(len(numberings)):
        conv_chunks = [chunk for chunk in chunks if chunk.conv_id == conv_id]
        assert b"".join(chunk.token_ids for chunk in conv_chunks) == ids.tobytes()
        assert b"".join(chunk.loss_mask for chunk in conv_chunks) == mask.tobytes()
        assert "".join(chunk.formatted for chunk in conv_chunks) == codec.render(ids)
    assert {
        row.formatted_chars
        for row in compute_round_trip_digests(formatted_df, ranks).collect()
    } == {len(codec.render(ids))}


def test_handles_nulls_ties_duplicates_large_texts_and_column_collisions(spark, ranks):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "z"),
        *[(1, 1, "user", "a")] * 2,
    ]
    rows += [
        (1, -3, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", "é"),
    ]
    rows += [(2, 0, "user", "ab" * 400_000), (2, 1, "assistant", " " * 1_500_000 + "x")]
    rows += [(2, 2, "user", "a b. " * 200_000)]
    turns_df = (
        create_small_df(spark, rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS id", "2 AS part", "3 AS token_ids")
    )
    assert collect_digests(
        format_conversations(turns_df, ranks), ranks
    ) == expected_digests(rows)


@pytest.mark.usefixtures("unmerged_partitions")
def test_skewed_conversation_is_split_into_bounded_rows_across_partitions(spark, ranks):
    rows = [
        (7, i if i < 3000 else None, ["user", "assistant"][i % 2], f"turn {i}")
        for i in range(4000)
    ]
    formatted_df = format_conversations(
        create_small_df(spark, rows, SCHEMA),
        ranks,
        turns_per_part=100,
        chars_per_piece=5000,
    )
    chunks = formatted_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert (
        max(chunk.n_turns for chunk in chunks) < 200
        and len({chunk.task for chunk in chunks}) > 4
    )
    assert all(
        len(unpack_ids(chunk.token_ids)) == len(chunk.loss_mask) for chunk in chunks
    )
    assert collect_digests(formatted_df, ranks) == expected_digests(rows)


@pytest.mark.usefixtures("either_join")
def test_is_whole_is_set_only_for_single_row_conversations(spark, ranks):
    rows = [
        (1, 9, "user", "a"),
        (1, 10, "assistant", "b"),
        (1, None, "user", "c"),
        (2, 50, "assistant", "late start"),
    ]
    rows += [
        (conv_id, turn, "assistant", f"part of {turn}")
        for conv_id in (3, None)
        for turn in range(11)
    ]
    rows += [(4, turn, "assistant", "a long turn " * 9) for turn in (0, 1)]
    formatted_df = format_conversations(
        create_small_df(spark, rows, SCHEMA),
        ranks,
        turns_per_part=10,
        chars_per_piece=100,
    )
    flags = {(chunk.conv_id, chunk.is_whole) for chunk in formatted_df.collect()}
    assert flags == {(1, True), (2, True), (3, False), (None, False), (4, False)}
    assert collect_digests(formatted_df, ranks) == expected_digests(rows)
