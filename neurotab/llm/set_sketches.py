"""Bitmap filter that prunes set similarity candidates with no false negatives (Sandes et al. 2020, "Bitmap Filter").

Each element toggles one bit of its set's sketch. Shared elements toggle the same bits in both sketches, so the Hamming
distance between two sketches is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Sequence

import numpy as np

MIN_BITS_PER_ELEMENT = 4
MAX_PARTNERS = 16


def sketch(members: np.ndarray) -> bytes:
    """Build the XOR bitmap of a set of 64-bit hashes. Its length is a power of two, so it folds to any shorter sketch."""
    n_bits = max(64, 1 << (MIN_BITS_PER_ELEMENT * len(members)).bit_length())
    bit_counts = np.bincount(
        (members % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(bit_counts % 2).tobytes()


def find_candidate_pairs(
    sketches: Sequence[bytes], sizes: np.ndarray, labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return index pairs with different `labels` that may reach the Jaccard threshold. `sizes` must be ascending."""
    bitmaps = [np.frombuffer(buffer, np.uint64) for buffer in sketches]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    candidate_ends = np.searchsorted(min_percent * sizes, 100 * sizes, "right")
    neighbors = []
    for width in np.unique(widths):
        start, end = np.searchsorted(widths, [width, width + 1])
        candidate_bitmaps = bitmaps[start : candidate_ends[end - 1]]
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in candidate_bitmaps
            ],
            axis=1,
        )
        for i in range(start, end):
            candidates = slice(i + 1, candidate_ends[i])
            diff_bits = (
                folded[:, candidates.start - start : candidates.stop - start]
                ^ folded[:, i - start, None]
            )
            distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int64)
            may_match = (100 + min_percent) * distances <= (100 - min_percent) * (
                sizes[i] + sizes[candidates]
            )
            neighbors.append(
                i + 1 + np.flatnonzero(may_match & (labels[candidates] != labels[i]))
            )
    return np.column_stack(
        [
            np.repeat(np.arange(len(neighbors)), list(map(len, neighbors))),
            np.concatenate(neighbors),
        ]
    )


def group_candidate_pairs(pairs: np.ndarray) -> list[np.ndarray]:
    """Return index groups that cover every pair, with each index in at most `MAX_PARTNERS` + 1 groups.

    Pairs that involve a high-degree index are merged into one group, as are all pairs if there are only a few sets.
    Each remaining pair forms its own group.
    """
    degrees = np.bincount(pairs.ravel())
    should_merge = (degrees[pairs] > MAX_PARTNERS).any(axis=1) | (
        np.count_nonzero(degrees) <= MAX_PARTNERS
    )
    return [
        *pairs[~should_merge],
        *[np.unique(pairs[should_merge])] * bool(should_merge.any()),
    ]
