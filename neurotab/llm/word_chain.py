"""A linear-chain conditional random field (CRF) for word-level language identification.

The score of a label sequence is the sum of each word's feature weights for its label, plus a transition weight for
each pair of adjacent labels. Features are character n-grams, prefixes, suffixes and lexicon membership.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from neurotab.llm.chain_scan import messages
from neurotab.llm.words import mix64, range_indices

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# N-grams and affixes are hashed into 2 ** FEATURE_BITS buckets. The bias and per-lexicon weights are stored after them.
FEATURE_BITS = 17
BIAS_INDEX = 1 << FEATURE_BITS
NGRAM, PREFIX, SUFFIX = np.arange(3, dtype=np.uint64)


class LanguageSpan(NamedTuple):
    """A span of consecutive words in the same language."""

    language: str
    words: Sequence[str]


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format: each entry is a word index, a feature index and a value."""

    word: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Training:
    """AdaGrad settings: `updates` steps, each on `chains_per_update` sequences of concatenated random spans."""

    updates: int = 120
    chains_per_update: int = 64
    stretches_per_chain: int = 4
    learning_rate: float = 0.3
    penalty: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with a lexicon, a row of feature `weights` and a row of outgoing `transitions` per language."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        """Extract features from distinct, non-empty words."""
        text = "".join(vocabulary.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = np.asarray(pc.utf8_length(vocabulary))
        bounds = np.append(0, np.cumsum(lengths))
        all_words = np.arange(len(vocabulary))
        char_to_word = range_indices(bounds)
        remaining_chars = bounds[char_to_word + 1] - np.arange(len(code_points))
        hashed_features, windows = [], code_points
        for width in range(1, MAX_AFFIX_LENGTH + 1):
            eligible_words = np.flatnonzero(lengths >= width)
            hashed_features.append(
                (
                    eligible_words,
                    _hash_features(windows[bounds[eligible_words]], PREFIX),
                )
            )
            hashed_features.append(
                (
                    eligible_words,
                    _hash_features(windows[bounds[eligible_words + 1] - width], SUFFIX),
                )
            )
            if width <= MAX_NGRAM_LENGTH:
                ngram_starts = np.flatnonzero(remaining_chars >= width)
                hashed_features.append(
                    (
                        char_to_word[ngram_starts],
                        _hash_features(windows[ngram_starts], NGRAM),
                    )
                )
            windows = mix64(windows[:-1]) + code_points[width:]
        # Normalize by length so that one long word does not outweigh all its neighbours.
        length_norm = 1 / np.sqrt(lengths)
        entries = [
            (words, features, length_norm[words]) for words, features in hashed_features
        ]
        matches = (
            np.flatnonzero(pc.is_in(vocabulary, lexicon.cast(vocabulary.type)))
            for lexicon in self.lexicons
        )
        for feature, words in enumerate([all_words, *matches], BIAS_INDEX):
            entries.append((words, np.full(len(words), feature), np.ones(len(words))))
        return SparseFeatures(*map(np.concatenate, zip(*entries, strict=True)))

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Compute the emission scores of each distinct word, with one row per language."""
        return np.stack(
            [
                np.bincount(features.word, row[features.feature] * features.value)
                for row in self.weights
            ]
        )

    def marginals(
        self, vocabulary: pa.Array, codes: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Compute marginal probabilities for `vocabulary[codes]`, one row per language. Sequences start at `bounds`."""
        potentials = _potentials(self.scores(self.features(vocabulary))).take(
            codes, axis=1
        )
        forward, backward = messages(potentials, np.exp(self.transitions), bounds)
        joint = forward * potentials * backward
        return joint / sum(joint)

    def gradient(
        self, chains: Sequence[Sequence[LanguageSpan]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of the negative log-likelihood with respect to `weights` and `transitions`."""
        spans = [span for chain in chains for span in chain]
        words = pa.array(
            [word for span in spans for word in span.words], pa.string()
        ).dictionary_encode()
        labels = np.concatenate(
            [
                np.full(len(tokens), self.languages.index(language))
                for language, tokens in spans
            ]
        )
        bounds = np.cumsum(
            [0, *(sum(len(span.words) for span in chain) for chain in chains)]
        )
        features = self.features(words.dictionary)
        codes = words.indices.to_numpy()
        exp_trans = np.exp(self.transitions)
        potentials = _potentials(self.scores(features))[:, codes]
        forward, backward = messages(potentials, exp_trans, bounds)

        joint = forward * potentials * backward
        residuals = joint / joint.sum(axis=0) - (
            labels == np.arange(len(exp_trans))[:, None]
        )
        entry_grads = (
            np.bincount(codes, row)[features.word] * features.value for row in residuals
        )
        weight_grad = np.stack(
            [
                np.bincount(features.feature, row, self.weights.shape[1])
                for row in entry_grads
            ]
        )

        next_indices = np.setdiff1d(np.arange(len(codes)), bounds)
        left = (forward * potentials)[:, next_indices - 1]
        right = (potentials * backward)[:, next_indices]
        normalizers = np.einsum("jn,jk,kn->n", left, exp_trans, right)
        transition_grad = exp_trans * np.einsum("jn,kn->jk", left / normalizers, right)
        np.subtract.at(
            transition_grad, (labels[next_indices - 1], labels[next_indices]), 1
        )
        return weight_grad, transition_grad


def fit(
    spans: Sequence[LanguageSpan],
    lexicons: Mapping[str, Sequence[str]],
    config: Training,
    seed: int,
) -> LanguageModel:
    """Fit the CRF on synthetic code-switched text, built by concatenating randomly sampled monolingual spans."""
    languages = tuple(sorted({span.language for span in spans}))
    lexicon_arrays = tuple(
        pa.array(sorted(lexicons.get(language, ())), pa.string())
        for language in languages
    )
    parameters = np.zeros((len(languages), BIAS_INDEX + 1 + len(languages))), np.zeros(
        (len(languages),) * 2
    )
    model = LanguageModel(languages, lexicon_arrays, *parameters)
    rng = np.random.default_rng(seed)
    squared_grad_sums = [np.ones_like(values) for values in parameters]
    for _ in range(config.updates if spans else 0):
        sample_indices = rng.integers(
            len(spans), size=config.chains_per_update * config.stretches_per_chain
        )
        grads = model.gradient(
            list(
                batched((spans[i] for i in sample_indices), config.stretches_per_chain)
            )
        )
        for values, grad, squared_grad_sum in zip(
            parameters, grads, squared_grad_sums, strict=True
        ):
            nonzero = np.nonzero(grad)
            regularized_grad = grad[nonzero] + config.penalty * values[nonzero]
            squared_grad_sum[nonzero] += regularized_grad * regularized_grad
            values[nonzero] -= (
                config.learning_rate
                * regularized_grad
                / np.sqrt(squared_grad_sum[nonzero])
            )
    return model


def _hash_features(windows: np.ndarray, kind: np.uint64) -> np.ndarray:
    # Fibonacci hashing: the multiplier is 2 ** 64 divided by the golden ratio.
    return (
        (windows << 2 | kind) * np.uint64(0x9E3779B97F4A7C15) >> 64 - FEATURE_BITS
    ).view(np.int64)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=0))
