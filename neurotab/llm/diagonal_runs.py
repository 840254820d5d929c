"""Find the token boundaries shared by two tokenizations of the same bytes by skipping along alignment diagonals.

While tokens align one to one, the two arrays of end offsets are equal at some index shift. A scan compares them in
windows of doubling size and skips all matches. On a mismatch, it advances whichever side is behind until both reach a
shared boundary, which ends a misaligned group and gives the next shift. The input is split into segments that are
scanned together in vectorized steps, so the number of Python iterations does not grow with text length.
"""

import numpy as np

# Tokens between candidate split points. Prime, so that they do not all miss the shared boundaries of a periodic text.
TOKENS_PER_SEGMENT = 127
INITIAL_WINDOW_SIZE = 2
LOCAL_STEPS = 32


def find_group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cumulative A and B token counts at each group's end. Offsets must ascend and share the same final value."""
    # Toggles mark the start and end of each run of tokens that are inside a group but do not end it.
    toggles_a = np.zeros(len(ends_a), bool)
    toggles_b = np.zeros(len(ends_b), bool)
    idx_a, idx_b, stop = _split_into_segments(ends_a, ends_b)
    while len(idx_a):
        run_lengths = _count_matching_ends(ends_a, ends_b, idx_a, idx_b, stop - idx_a)
        active = np.flatnonzero(idx_a + run_lengths < stop)
        idx_a = (idx_a + run_lengths)[active]
        idx_b = (idx_b + run_lengths)[active]
        stop = stop[active]
        toggles_a[idx_a] = toggles_b[idx_b] = True
        _advance_to_common_end(ends_a, ends_b, idx_a, idx_b)
        toggles_a[idx_a] ^= True
        toggles_b[idx_b] ^= True
        idx_a, idx_b = idx_a + 1, idx_b + 1
    return tuple(
        np.flatnonzero(~np.logical_xor.accumulate(toggles)) + 1
        for toggles in (toggles_a, toggles_b)
    )


def _split_into_segments(
    ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split at shared boundaries, returning each segment's start indices in A and B and exclusive stop index in A."""
    candidates_a = np.arange(TOKENS_PER_SEGMENT, len(ends_a) - 1, TOKENS_PER_SEGMENT)
    candidates_b = np.searchsorted(ends_b, ends_a[candidates_a])
    is_shared = ends_b[candidates_b] == ends_a[candidates_a]
    starts_a, starts_b = (
        np.append(0, indices[is_shared] + 1)[: len(ends_a)]
        for indices in (candidates_a, candidates_b)
    )
    return starts_a, starts_b, np.append(starts_a, len(ends_a))[1:]


def _count_matching_ends(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    idx_a: np.ndarray,
    idx_b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching end offsets from `idx_a` and `idx_b`, stopping at most one window past `limits`.

    Whole windows are compared because single probes would miss two misaligned groups whose shifts cancel out.
    """
    run_lengths = np.zeros(len(idx_a), np.intp)
    active = np.arange(len(idx_a))
    width = INITIAL_WINDOW_SIZE
    while len(active):
        window = run_lengths[active] + np.arange(width)[:, None]
        is_match = ends_a.take(idx_a[active] + window, mode="clip") == ends_b.take(
            idx_b[active] + window, mode="clip"
        )
        n_matches = np.logical_and.accumulate(is_match).sum(axis=0)
        run_lengths[active] += n_matches
        active = active[(n_matches == width) & (run_lengths[active] < limits[active])]
        width = 2 * width
    return run_lengths


def _advance_to_common_end(
    ends_a: np.ndarray, ends_b: np.ndarray, idx_a: np.ndarray, idx_b: np.ndarray
) -> None:
    """Advance `idx_a` and `idx_b` in place to the next tokens with the same end offset."""
    active = np.arange(len(idx_a))
    for _ in range(LOCAL_STEPS):
        end_a = ends_a[idx_a[active]]
        end_b = ends_b[idx_b[active]]
        idx_a[active] += end_a < end_b
        idx_b[active] += end_b < end_a
        if not len(active := active[end_a != end_b]):
            return
    for segment in active:
        remaining_a = ends_a[idx_a[segment] :]
        remaining_b = ends_b[idx_b[segment] :]
        width = LOCAL_STEPS
        while not len(
            shared_ends := np.intersect1d(
                remaining_a[:width], remaining_b[:width], assume_unique=True
            )
        ):
            width *= 2
        idx_a[segment] += np.searchsorted(remaining_a, shared_ends[0])
        idx_b[segment] += np.searchsorted(remaining_b, shared_ends[0])
