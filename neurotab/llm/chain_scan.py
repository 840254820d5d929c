"""Batched forward-backward message passing on linear chains with any number of labels.

Long chains are split into blocks. Each block is reduced to a transfer matrix, the matrices propagate messages between
blocks, and then all blocks are scanned in one vectorized pass. This is exact and avoids a Python iteration for every
position in the chain. Blocks are aligned to the start of their chain, so results do not depend on batching.
"""

import numpy as np

from neurotab.llm.words import range_indices

BLOCK_LENGTH = 256
# A transfer matrix costs O(n_labels^3) per position. Above this many labels, a single sequential scan is faster.
MAX_BLOCKED_LABELS = 16


def messages(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages at each position, up to a scale factor.

    `potentials[k, i]` is the weight of label k at position i, and `transitions[j, k]` is the positive weight of label k
    after label j. Chain c spans positions `offsets[c]:offsets[c + 1]`. Both results have the shape of `potentials`.
    """
    backward = _compute_forward_messages(
        potentials[:, ::-1], transitions.T, offsets[-1] - offsets[::-1]
    )
    return (
        _compute_forward_messages(potentials, transitions, offsets),
        backward[:, ::-1],
    )


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    n_labels, n_positions = potentials.shape
    block_length = (
        BLOCK_LENGTH if n_labels <= MAX_BLOCKED_LABELS else max(n_positions, 1)
    )
    block_offsets = np.append(0, np.cumsum(-(-np.diff(offsets) // block_length)))
    chain_ids = range_indices(block_offsets)
    starts = offsets[chain_ids] + block_length * (
        np.arange(len(chain_ids)) - block_offsets[chain_ids]
    )
    remaining = offsets[chain_ids + 1] - starts
    has_next = remaining > block_length

    transfer_matrices = np.zeros(
        (n_labels, n_labels, len(starts) if has_next.any() else 0)
    )
    if has_next.any():
        identities = np.repeat(np.eye(n_labels)[:, :, None], has_next.sum(), axis=2)
        transfer_matrices[:, :, has_next] = _propagate_through_blocks(
            identities, potentials, transitions, starts[has_next], block_length
        )
    incoming, block_ids = np.ones((n_labels, len(starts))), np.flatnonzero(
        starts == offsets[chain_ids]
    )
    while len(block_ids := block_ids[has_next[block_ids]]):
        outgoing = sum(
            transfer_matrices[:, label, block_ids] * incoming[label, block_ids]
            for label in range(n_labels)
        )
        block_ids = block_ids + 1
        incoming[:, block_ids] = outgoing / outgoing.max(axis=0)

    longest_first = np.argsort(-remaining, kind="stable")
    starts = starts[longest_first]
    lengths = np.minimum(remaining[longest_first], block_length)
    forward = np.empty((n_labels, n_positions))
    current = incoming[:, None, longest_first]
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        positions = starts[:n_active] + step
        current = current[:, :, :n_active]
        forward[:, positions] = current[:, 0]
        current = _advance_messages(current, potentials[:, positions], transitions)
    return forward


def _propagate_through_blocks(
    current: np.ndarray,
    potentials: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    block_length: int,
) -> np.ndarray:
    for step in range(block_length):
        current = _advance_messages(current, potentials[:, starts + step], transitions)
    return current


def _advance_messages(
    current: np.ndarray, potentials: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Advance messages, indexed by (label, column, block), by one position.

    To keep rounding independent of batching, sum label by label, or use one matrix product per block for many labels.
    """
    weighted = current * potentials[:, None]
    if len(transitions) > MAX_BLOCKED_LABELS:
        outgoing = (np.ascontiguousarray(weighted.T) @ transitions).T
    else:
        outgoing = transitions[0][:, None, None] * weighted[0]
        for label in range(1, len(transitions)):
            outgoing += transitions[label][:, None, None] * weighted[label]
    outgoing /= outgoing.max(axis=(0, 1))
    return outgoing
