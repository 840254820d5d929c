"""Tests for token alignment against a brute-force reference that encodes whole texts. Edge-case texts are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from neurotab.llm import queries
from neurotab.llm.diagonal_runs import find_group_ends
from neurotab.llm.spelled_tokens import encode_with_tokenizers, load_tokenizer
from neurotab.llm.token_alignment import (
    MAX_LISTED_LINKS,
    align_tokens,
    count_pairs,
    score_links,
)
from neurotab.llm.vocabulary import tokenizer_file, unpack_ids
from neurotab.session import materialize
from tests.llm.building import collect_by_id, documents, make_sentence

TOKENIZER_FILES = [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]
FRAGMENTS = [
    *"ab é😀語\n\r\t\0\x1c\x85\xa0　 '.1",
    " ",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
    "</s>",
    "<0x41>",
]


class ReferenceTokenizers:
    """Reference implementation that runs both tokenizer libraries on one whole text at a time."""

    def __init__(self):
        self.first = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
        self.second = SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1]))
        self.first.encode_special_tokens = True
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 32
        ]
        non_printable = (byte for byte in range(256) if byte not in printable)
        self.byte_of = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }

    def piece_bytes(self, token_id):
        piece = self.second.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.second.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text):
        """Return the token IDs from tokenizers A and B for each alignment group."""
        if not text:
            return []
        ids = self.first.encode(
            f" {text}", add_special_tokens=False
        ).ids, self.second.encode(text)
        token_bytes_a = [
            bytes(map(self.byte_of.get, self.first.id_to_token(token_id)))
            for token_id in ids[0]
        ]
        token_bytes = token_bytes_a, list(map(self.piece_bytes, ids[1]))
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        sides = ([[]], [[]])
        for side, side_ids, side_ends in zip(sides, ids, end_offsets, strict=True):
            for token_id, end in zip(side_ids, side_ends, strict=True):
                side[-1].append(token_id)
                side += [[]] * (end in shared_ends)
        return list(zip(*sides, strict=True))[:-1]


@pytest.fixture(scope="module")
def whole_texts():
    return ReferenceTokenizers()


def links_of(groups):
    links = Counter()
    for ids_a, ids_b in groups:
        links.update(
            {
                (a, b): m * n
                for a, m in Counter(ids_a).items()
                for b, n in Counter(ids_b).items()
            }
        )
    return links


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def expected_totals(groups_by_text):
    """Return the expected (n_a, n_b, n_groups, n_links, n_best, count_sum) for each text."""
    links_by_text = list(map(links_of, groups_by_text))
    pair_counts = Counter(pair for links in links_by_text for pair in links)
    max_counts = defaultdict(int)
    for (a, _), count in pair_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(occurrences * pair_counts[pair] for pair, occurrences in links.items()),
        )
        for groups, links in zip(groups_by_text, links_by_text, strict=True)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("abc", min_size=1, max_size=4), st.sampled_from([1, 2, 3, 40, 400])
        ),
        max_size=12,
    )
)
def test_group_ends_match_offset_intersection(patterns):
    # At each offset a token ends on side a, on side b, or on both.
    markers = np.array(
        list(
            "".join(pattern * repeats for pattern, repeats in patterns)
            + "c" * bool(patterns)
        )
    )
    ends_a = np.flatnonzero(markers != "b")
    ends_b = np.flatnonzero(markers != "a")
    _, indices_a, indices_b = np.intersect1d(ends_a, ends_b, return_indices=True)
    assert [side.tolist() for side in find_group_ends(ends_a, ends_b)] == [
        (indices_a + 1).tolist(),
        (indices_b + 1).tolist(),
    ]


def test_segmented_encoding_matches_whole_text_encoding(whole_texts):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(10_000)
    ]
    texts += [
        whole_texts.first.decode([token_id]).strip()
        for token_id in range(whole_texts.first.get_vocab_size())
    ]
    encodings = encode_with_tokenizers(
        pa.array(texts),
        *(load_tokenizer(file.read_bytes()) for file in TOKENIZER_FILES),
    )
    for i, groups in enumerate(map(whole_texts.groups, texts)):
        for side, tokens in enumerate(encodings):
            expected = [token for group in groups for token in group[side]]
            assert (
                tokens.ids[tokens.bounds[i] : tokens.bounds[i + 1]].tolist() == expected
            ), texts[i]


def test_corpus_alignment_matches_reference(spark, small_data_dir, whole_texts):
    texts = dict(
        spark.read.parquet(f"{small_data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    groups_by_text = list(map(whole_texts.groups, texts.values()))
    rows = collect_by_id(queries.token_alignment(spark, small_data_dir))
    assert rows.keys() == texts.keys()
    for doc_id, groups, totals in zip(
        texts, groups_by_text, expected_totals(groups_by_text), strict=True
    ):
        digest = (
            hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
            if groups
            else ""
        )
        assert tuple(rows[doc_id]) == (doc_id, *totals, digest)


def test_edge_case_texts_match_reference_at_any_broadcast_limit(spark, whole_texts):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "x <|endoftext|> </s>",
        *["same words"] * 3,
        "語" * 3000,
        make_sentence(30_000, 1),
    ]
    texts += [
        "bc" * 100_000,
        "=" * 300_001,
        "x" + "ha" * 5000,
        f"{'nr' * 40} and {'nr' * 30}",
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id AS no", "NULL + 1 AS doc_id", "text", "1 AS n_best", "2 AS row"
    )
    aligned_df = materialize(align_tokens(docs, *TOKENIZER_FILES), "aligned")
    groups_by_text = list(map(whole_texts.groups, texts))
    assert any(
        len(a) * len(b) > 1000 * MAX_LISTED_LINKS
        for groups in groups_by_text
        for a, b in groups
    )
    for i, row in collect_by_id(aligned_df, "no").items():
        assert row.groups == serialize_groups(groups_by_text[i])
        for side, ids, sizes in [
            (0, row.ids_a, row.sizes_a),
            (1, row.ids_b, row.sizes_b),
        ]:
            assert unpack_ids(sizes).tolist() == [
                len(group[side]) for group in groups_by_text[i]
            ]
            assert unpack_ids(ids).tolist() == [
                token for group in groups_by_text[i] for token in group[side]
            ]

    pair_counts = count_pairs(aligned_df)
    expected = dict(enumerate(expected_totals(groups_by_text)))
    for max_broadcast_pairs in (0, 50, 1_000_000):
        scored_df = score_links(aligned_df, pair_counts, max_broadcast_pairs).filter(
            "row = 2"
        )
        rows = collect_by_id(
            scored_df.select(
                "no", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
            ),
            "no",
        )
        assert {i: row[1:] for i, row in rows.items()} == expected


def test_texts_without_tokens_have_zero_counts(spark):
    aligned_df = align_tokens(documents(spark, [None, ""]), *TOKENIZER_FILES)
    assert [
        tuple(row)
        for row in score_links(aligned_df, count_pairs(aligned_df))[
            "n_a", "n_best"
        ].collect()
    ] == [(0, 0)] * 2
