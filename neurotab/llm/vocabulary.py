"""Tokenizer loading for Spark tasks, and the packed storage format for token ids.

Token ids are stored as one binary value per row, as little-endian uint32. Training data loaders memory-map this
format, and Spark can shuffle, slice and hash it without iterating over individual ids.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from neurotab.llm.plain_words import PlainWords
from neurotab.llm.words import split_words

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
# Pre-tokenization regex for GPT-2-style byte-level BPE. The possessive quantifiers and the end-of-text branch do not
# change what matches; they prevent stack overflows on long runs.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return a tokenizer file's path on the driver. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to the packed binary format."""
    return np.asarray(ids, ID_TYPE).tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    """Deserialize token ids from the packed binary format."""
    return np.frombuffer(packed, ID_TYPE)


def broadcast_model_loader[T](
    spark: SparkSession, path: str | Path, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a model file and return a loader for tasks to call, which builds the model once per process."""
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load_model() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["content"])
        return cache["built"]

    return load_model


class Vocabulary:
    """Encodes and decodes text using a `tokenizers` definition, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_words = PlainWords.for_definition(definition)
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids. If words are tokenized independently, each distinct word is encoded once."""
        if not self._plain_words:
            return self._encode_each(texts)
        words = split_words(texts)
        plain = self._plain_words.accepts(words.vocabulary)
        fast = words.vocabulary.filter(plain)
        fallback = words.vocabulary.filter(~plain)
        encoded = pa.concat_arrays(
            [self._plain_words.encode(fast), self._encode_each(fallback)]
        )
        return words.concatenated(
            encoded.take(
                np.where(plain, np.cumsum(plain), len(fast) + np.cumsum(~plain)) - 1
            )
        )

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """Decode each packed value to text, keeping special tokens and skipping unknown ids."""
        rows = [unpack_ids(value) for value in packed.to_pylist()]
        ids = np.concatenate(rows)
        if (
            self._tokenizer.decoder
            or self._tokens.null_count
            or ids.max(initial=0) >= len(self._tokens)
        ):
            return pa.array(
                [
                    self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                    for row in rows
                ]
            )
        # A tokenizer without a decoder joins its tokens with spaces.
        offsets = np.cumsum([0, *map(len, rows)])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids)), " "
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [pack_ids(self.encode(text)) for text in texts.to_pylist()], pa.binary()
        )
