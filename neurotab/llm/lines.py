"""Per-line statistics for a batch of texts, shared by the quality rules and the quality model."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from neurotab.llm.words import (
    mix64,
    range_indices,
    range_sums,
    split_words,
    window_hashes,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Patterns that classify individual words.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*$|[。！？]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2}"
ALL_CAPS_PATTERN = r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"
SEPARATOR_PATTERN = r"^(?:[|>›•·/]+|::)$"


class Lines:
    """A batch of texts split on line feeds. Text t spans the lines `bounds[t]:bounds[t + 1]`."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        self.texts = lines_by_text.flatten()
        self.bounds = lines_by_text.offsets.to_numpy()
        self._words = split_words(self.texts)
        self.n_words = np.diff(self._words.bounds)
        self.word_chars = self._per_line(
            self._words.each(pc.utf8_length(self._words.vocabulary))
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return range_sums(values, self.bounds)

    def matching(self, pattern: str, mask: np.ndarray) -> np.ndarray:
        """Flag the lines selected by `mask` that contain a case-insensitive match for `pattern`."""
        matches = np.zeros(len(self.texts), bool)
        matches[mask] = pc.match_substring_regex(
            self.texts.filter(mask), pattern, ignore_case=True
        )
        return matches

    def count_characters(self, char_class: str) -> np.ndarray:
        """Count the characters in each line that match `char_class`, which must not include whitespace."""
        return self._per_line(
            self._words.each(
                pc.count_substring_regex(self._words.vocabulary, char_class)
            )
        )

    def count_words(self, pattern: str) -> np.ndarray:
        """Count the words in each line that contain a match for `pattern`."""
        return self._per_line(
            self._words.each(pc.match_substring_regex(self._words.vocabulary, pattern))
        )

    def count_stutters(self) -> np.ndarray:
        """Count the words in each line that repeat the preceding word on that line."""
        same_line = np.diff(range_indices(self._words.bounds), prepend=-1) == 0
        return self._per_line(same_line & (np.diff(self._words.codes, prepend=-1) == 0))

    def count_repeat_words(self) -> np.ndarray:
        """Count the words in each line covered by a 5-gram that repeats within the text, compared by 64-bit hash."""
        text_ids = range_indices(self._words.bounds[self.bounds])
        ngram_hashes = window_hashes(
            mix64(self._words.codes.astype(np.uint64) + 1), REPEAT_WINDOW
        )
        starts = np.flatnonzero(
            text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
        )
        ngram_keys = mix64(ngram_hashes[starts]) + text_ids[starts].astype(np.uint64)
        repeated_starts = starts[
            pd.Series(ngram_keys).duplicated(keep=False).to_numpy()
        ]
        covered = np.zeros(len(text_ids), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeated_starts + offset] = True
        return self._per_line(covered)

    def duplicates(self) -> np.ndarray:
        """Flag the lines that contain at least one word and duplicate an earlier line of the same text."""
        line_keys = (
            range_indices(self.bounds) * len(self.texts)
            + self.texts.dictionary_encode().indices.to_numpy()
        )
        return pd.Series(line_keys).duplicated().to_numpy() & (self.n_words > 0)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by `mask`."""
        bounds = np.concatenate([[0], np.cumsum(self.per_text(mask))])
        lines_by_text = pa.LargeListArray.from_arrays(bounds, self.texts.filter(mask))
        return pc.binary_join(lines_by_text, pa.scalar("\n", self.texts.type))

    def _per_line(self, values: np.ndarray) -> np.ndarray:
        return range_sums(values, self._words.bounds)
