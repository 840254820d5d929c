"""Fast path for encoding many distinct words with a lowercasing BPE vocabulary that uses an end-of-word suffix.

`tokenizers` spends most of its time tracking offsets through normalization, which plain words do not need. Here Arrow
lowercases and splits them in bulk, and `tiktoken` applies the merges, using a space as the end-of-word marker.
"""

import json
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from neurotab.llm.words import split_words

# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul characters that are NFC-stable and lowercase one-to-one.
PLAIN_CHAR_PATTERN = r"[!-~¡-įı-ɏΆΈ-ΊΌΎ-ΡΣ-ώЀ-џ‐-‧、。ぁ-ゖァ-ー一-龥가-힣]"
# BPE merging is quadratic in word length.
MAX_WORD_BYTES = 256
END_OF_WORD_SUFFIX = "</w>"
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The parts of the tokenizer definition that this module reimplements.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
MODEL_CONFIG = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": END_OF_WORD_SUFFIX,
}
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class PlainWords:
    """Fast-path encoder that produces the same token ids as the full tokenizer for every word it `accepts`."""

    def __init__(self, tokens: Sequence[str], added_tokens: Sequence[str]):
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, 256))
        token_bytes = [
            token.replace(END_OF_WORD_SUFFIX, " ")
            .translate(byte_decoder)
            .encode("latin-1")
            for token in tokens
        ]
        ranks = {token: rank for rank, token in enumerate(token_bytes)}
        self._encoding = tiktoken.Encoding(
            "plain words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        self._ends_word = np.array([token.endswith(b" ") for token in token_bytes])
        self._added_tokens = added_tokens

    @classmethod
    def for_definition(cls, content: bytes) -> "PlainWords | None":
        """Build an encoder, or return None if the tokenizer is unsupported or its ids are not in merge order."""
        definition = json.loads(content)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if not _is_supported_tokenizer(definition):
            return None
        tokens = sorted(model["vocab"], key=model["vocab"].get)[
            : 512 + len(model["merges"])
        ]
        in_merge_order = (
            tokens[512:] == list(map("".join, model["merges"]))
            and model["vocab"][tokens[-1]] == len(tokens) - 1
        )
        return (
            cls(tokens, [token["content"] for token in added_tokens])
            if in_merge_order
            else None
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words within the length limit that contain only plain characters and no added tokens."""
        is_plain = pc.match_substring_regex(words, f"^{PLAIN_CHAR_PATTERN}+$")
        for token in self._added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return np.asarray(is_plain) & (
            np.asarray(pc.binary_length(words)) <= MAX_WORD_BYTES
        )

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word, packed as little-endian 32-bit integers."""
        pre_tokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), PRE_TOKENIZER_PATTERN, r"\0 "
        )
        pieces = split_words(pc.ascii_rtrim_whitespace(pre_tokenized))
        distinct_pieces = pa.ListArray.from_arrays(
            [0, len(pieces.vocabulary)], pieces.vocabulary.cast(pa.string())
        )
        ids = self._encoding.encode_to_numpy(
            pc.binary_join(distinct_pieces, " ")[0].as_py() + " "
        ).astype("<u4")
        offsets = ids.itemsize * np.flatnonzero(
            np.append(True, self._ends_word[ids])
        ).astype(np.int32)
        ids_by_piece = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        return pieces.concatenated(ids_by_piece)


def _is_supported_tokenizer(definition: Mapping) -> bool:
    return (
        definition["normalizer"] == {"type": "Sequence", "normalizers": NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": PRE_TOKENIZERS}
        and all(
            definition["model"].get(key) == value for key, value in MODEL_CONFIG.items()
        )
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )
