"""Compute shingle sets and their SuperMinHash signatures (Ertl 2017) for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from neurotab.llm.words import mix64, split_words, window_hashes

RANK_SHIFT = 48
EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            sets.append(window_hashes(word_hashes[start:end], max(1, end - start)))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def compute_signatures(
    sets: Sequence[np.ndarray], n_slots: int, seed: int
) -> np.ndarray:
    """Compute a signature of `n_slots` values per set. The per-slot collision probability is the Jaccard similarity.

    Each element visits the slots in its own random permutation, with a candidate value of its rank plus a random
    fraction; each slot keeps the minimum. An element uses each rank once, so it is rarely the minimum of several slots,
    which gives lower variance than independent hashes. Later ranks cannot improve a filled slot, so a set terminates
    early once all its slots are filled. For a long text, this takes one iteration.
    """
    signatures = np.full((len(sets), n_slots), EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = rows = None
    for rank, rank_seed in enumerate(
        mix64(np.arange(1, n_slots + 1, dtype=np.uint64) + np.uint64(seed * n_slots))
    ):
        if not len(elements):
            break
        hashes = mix64(elements ^ rank_seed)
        slot = swap_idx = rank + (hashes % np.uint64(n_slots - rank)).astype(np.intp)
        if rank:
            # One step of each element's Fisher-Yates shuffle of the slots.
            slot = permutations[rows, swap_idx]
            permutations[rows, swap_idx] = permutations[rows, rank]
        candidates = np.uint64(rank << RANK_SHIFT) | hashes >> (64 - RANK_SHIFT)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)

        is_active = (signatures == EMPTY_SLOT).any(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if rank:
            rows = rows[is_active]
        else:
            # Only elements of short texts are still active, so allocate permutations just for those.
            rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)),
                (len(elements), 1),
            )
            permutations[rows, swap_idx[is_active]] = 0
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands and hash each band, with its band number, into a signed 64-bit key."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys) + values
    return mix64(keys).view(np.int64)
