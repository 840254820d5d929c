"""Tokenizers whose tokens decode to the input bytes: byte-level BPE, and SentencePiece with byte fallback.

Both encode a text with a leading space. If tokens cannot cross word boundaries, texts are split into segments at those
boundaries, and each distinct segment is encoded once.
"""

import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from neurotab.llm.plain_words import PLAIN_CHAR_PATTERN, PRINTABLE_BYTES
from neurotab.llm.vocabulary import BYTE_LEVEL_PATTERN
from neurotab.llm.words import Words

SPACE_MARK = "▁"
# Lookup table of the bytes that can end a whitespace character (the highest is U+3000) or the space marker.
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [
        char.encode()[-1]
        for char in (*filter(str.isspace, map(chr, range(0x3001))), SPACE_MARK)
    ],
)


class ByteLevelTokenizer:
    """Wrapper for a byte-level `tokenizers` definition. Special token strings are encoded as plain text."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
        )
        tokens = [
            self._tokenizer.id_to_token(i) or ""
            for i in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        self.spellings = pa.array(token_bytes, pa.binary())

        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        merges = config["model"].get("merges", [])
        self.keeps_words_apart = (
            config["normalizer"] is None
            and pre_tokenizer.items() >= {("type", "ByteLevel"), ("use_regex", True)}
            and all(token["special"] for token in config["added_tokens"])
        )
        # Fast path: if ids follow merge order, `tiktoken` produces the same ids for plain words several times faster.
        self._quick, n_ranks = None, 256 + len(merges)
        if (
            self.keeps_words_apart
            and merges
            and tokens[256:n_ranks] == list(map("".join, merges))
        ):
            ranks = {token: rank for rank, token in enumerate(token_bytes[:n_ranks])}
            self._quick = tiktoken.Encoding(
                "ids",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each segment. Segments must start with a space."""
        if not self._quick:
            return self._encode_each(segments)
        is_plain = np.asarray(
            pc.match_substring_regex(segments, rf"^ (?:\n*{PLAIN_CHAR_PATTERN})+$")
        )
        fast_segments = segments.filter(is_plain)
        slow_segments = segments.filter(~is_plain)
        ids = self._quick.encode_to_numpy(
            "".join(_to_numpy_strings(fast_segments))
        ).astype(np.int32)
        offsets = np.searchsorted(
            _byte_offsets(self.spellings.take(ids)), _byte_offsets(fast_segments)
        )
        encoded = pa.concat_arrays(
            [
                pa.LargeListArray.from_arrays(offsets, ids),
                self._encode_each(slow_segments),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_segments) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_each(self, segments: pa.Array) -> pa.LargeListArray:
        return _to_arrow_id_lists(
            [
                self._tokenizer.encode(segment, add_special_tokens=False).ids
                for segment in _to_numpy_strings(segments)
            ]
        )


class PieceTokenizer:
    """Wrapper for a SentencePiece model that prepends a space to each text."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        self.keeps_words_apart = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )

    def encode(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each segment. Segments must start with a space."""
        return _to_arrow_id_lists(
            self._model.encode(
                [segment[1:] for segment in _to_numpy_strings(segments)], num_threads=1
            )
        )


type SpellingTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(content: bytes) -> SpellingTokenizer:
    """Load a tokenizer from the contents of a `tokenizers` JSON file or a SentencePiece model."""
    return (
        ByteLevelTokenizer(content)
        if re.match(rb"\s*\{", content)
        else PieceTokenizer(content)
    )


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch. Text t has `ids[bounds[t]:bounds[t + 1]]`; `ends` are batch-wide token end offsets in bytes."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


def encode_with_tokenizers(
    texts: pa.Array, *tokenizers: SpellingTokenizer
) -> list[Tokens]:
    """Encode the texts with each tokenizer, prepending a space to each text.

    A text gets no tokens if it is empty or fails to round-trip through any one of the tokenizers.
    """
    segments = _split_segments(
        texts, cut=all(tokenizer.keeps_words_apart for tokenizer in tokenizers)
    )
    encodings = [tokenizer.encode(segments.vocabulary) for tokenizer in tokenizers]

    is_valid = np.asarray(pc.binary_length(texts)) > 0
    for tokenizer, ids in zip(tokenizers, encodings, strict=True):
        decoded = pc.binary_join(
            pa.LargeListArray.from_arrays(
                ids.offsets, tokenizer.spellings.take(ids.values)
            ),
            b"",
        )
        is_lossless = segments.each(
            pc.equal(decoded, segments.vocabulary.cast(pa.binary()))
        )
        is_valid &= np.logical_and.reduceat(is_lossless, segments.bounds[:-1])
    codes = segments.codes[np.repeat(is_valid, np.diff(segments.bounds))]
    text_offsets = np.append(0, np.cumsum(is_valid * np.diff(segments.bounds)))

    def assemble_tokens(
        tokenizer: SpellingTokenizer, ids_by_segment: pa.LargeListArray
    ) -> Tokens:
        ordered_ids = ids_by_segment.take(codes)
        ids = ordered_ids.values.to_numpy()
        lengths = np.asarray(pc.binary_length(tokenizer.spellings))
        return Tokens(
            ids,
            ordered_ids.offsets.to_numpy()[text_offsets],
            np.cumsum(lengths[ids], dtype=np.uint32),
        )

    return list(map(assemble_tokens, tokenizers, encodings))


def _to_numpy_strings(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _to_arrow_id_lists(ids: list[list[int]]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        np.cumsum([0, *map(len, ids)]), np.fromiter(chain(*ids), np.int32)
    )


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(np.asarray(pc.binary_length(values)), dtype=np.int64))


def _split_segments(texts: pa.Array, cut: bool) -> Words:
    """Prepend a space to each text. If `cut`, split before every space that follows a word, unless it ends the text."""
    content = b" " + b" ".join(texts.cast(pa.large_binary()).to_pylist())
    text_starts = _byte_offsets(texts) + np.arange(len(texts) + 1)
    byte_values = np.frombuffer(content, np.uint8)
    is_start = np.zeros(len(byte_values) + 1, bool)
    spaces = np.flatnonzero(byte_values == ord(" "))
    is_start[spaces[~IS_WHITESPACE_END_BYTE[byte_values[spaces - 1]]]] = cut
    is_start[text_starts[1:] - 1] = False
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(content)
    )
    encoded = segments.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_starts),
    )
