"""Flat array representation of the words in a batch of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word i is `vocabulary[codes[i]]`, and text t spans words `bounds[t]:bounds[t + 1]`.

    Values that depend only on the word itself are computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up the value of each word, given one value per vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def concatenated(self, vocab_values: pa.BinaryArray) -> pa.BinaryArray:
        """Concatenate the values of each text's words, given one value per vocabulary entry."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.bounds, vocab_values.take(self.codes)),
            b"",
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, indexed by start position."""
    n_windows = max(0, len(hashes) - width + 1)
    windows = hashes[:n_windows]
    for shift in range(1, width):
        windows = mix64(windows) + hashes[shift : shift + n_windows]
    return windows


def range_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each element, given the bounds of consecutive ranges."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers or booleans over consecutive ranges, which may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])
