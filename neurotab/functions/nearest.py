"""Batched nearest-neighbour search over SOM units.

For a point x, the score |w|^2 - 2 x.w ranks the units w in order of distance, and one float32 matrix multiplication
scores many points at once. Results have one row per rank and one column per point.
"""

import numpy as np

from neurotab.functions.arrays import squared_norms

# Scores (points times units) per matrix multiplication, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 200_000
# A multiple of the row block size used by matrix multiplication kernels.
CHUNK_MULTIPLE = 192
PRUNING_SLACK_FACTOR = 1.1**2
# Pruning compares against the units nearest the bounding box centre: the number requested plus this many extra.
EXTRA_PRUNING_UNITS = 4
# Relative distance tolerance, well above float64 rounding error.
PRUNING_MARGIN = 1e-6
# `_lowest_products` is cheaper per point than `_pop_lowest_scores` but more expensive per unit.
MAX_KEYED_UNITS = 160


def nearest_units(
    points: np.ndarray, weights: np.ndarray, count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` nearest units and their squared distances, breaking ties by lowest unit index.

    Where rounding error could affect the score order, candidates are reranked by directly computed distances, so the
    result is exact and identical units tie.
    """
    chunk_size = max(16, SCORES_PER_CHUNK // len(weights))
    with np.errstate(over="ignore", invalid="ignore"):
        lifted, basis = _build_score_factors(points, weights, len(points))
        units, scores = np.empty((count + 1, len(points)), np.intp), np.empty(
            (count + 1, len(points)), np.float32
        )
        for start in range(0, len(points), chunk_size):
            chunk = slice(start, start + chunk_size)
            units[:, chunk], scores[:, chunk] = _pop_lowest_scores(
                lifted[chunk] @ basis, count + 1
            )
        units = units[:count]
        sq_dists = squared_norms(points - weights.take(units, axis=0))

        error_bound = _rounding_error_bound(points, sq_dists)
        ambiguous = np.flatnonzero(~(np.diff(scores, axis=0).min(axis=0) > error_bound))
        for start in range(0, len(ambiguous), chunk_size):
            chunk = ambiguous[start : start + chunk_size]
            pruned = (
                lifted[chunk] @ basis
                > (scores[count - 1, chunk] + error_bound[chunk])[:, None]
            )
            row_idx, unit_idx = np.divmod(np.flatnonzero(~pruned), len(weights))
            exact_sq_dists = squared_norms(points[chunk[row_idx]] - weights[unit_idx])
            top_k = np.lexsort((exact_sq_dists, row_idx))[
                np.searchsorted(row_idx, np.arange(len(chunk)))
                + np.arange(count)[:, None]
            ]
            units[:, chunk], sq_dists[:, chunk] = unit_idx[top_k], exact_sq_dists[top_k]
    return units, sq_dists


def find_nearest_units_pruned(
    points: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return the same units as `nearest_units` using bounding box pruning, which is faster for clustered points.

    Units too far from the points' bounding box are not scored, and near ties fall back to `nearest_units`.
    """
    if not len(points):
        return np.empty((count, 0), np.intp)
    float32_info = np.finfo(np.float32)
    width = points.shape[1]
    with np.errstate(over="ignore", invalid="ignore"):
        # Append a row for |x|^2 so that the scores are full squared distances.
        lifted = np.empty((width + 2, len(points)), np.float32)
        lifted[:width], lifted[width] = points.T, 1
        lifted[-1] = squared_norms(lifted[:width].T)
        bounds = np.nextafter(lifted[:width].min(axis=1), -np.inf), np.nextafter(
            lifted[:width].max(axis=1), np.inf
        )
        candidates = _find_candidate_units(*np.array(bounds, float), weights, count)
        if len(candidates) > MAX_KEYED_UNITS:
            return candidates[nearest_units(points, weights[candidates], count)[0]]
        basis = np.column_stack(
            [
                -2 * weights[candidates],
                squared_norms(weights[candidates]),
                np.ones(len(candidates)),
            ]
        )
        indices, scores = _lowest_products(basis.astype(np.float32), lifted, count + 1)

        kth_score = scores[count - 1]
        error_bound = (
            12 * (width + 2) * (lifted[-1] + kth_score)
            + 4 * len(candidates) * kth_score
        ) * float32_info.eps + float32_info.tiny
        ambiguous = np.flatnonzero(~(np.diff(scores, axis=0).min(axis=0) > error_bound))
    units = candidates.take(indices[:count])
    if len(ambiguous):
        units[:, ambiguous] = candidates[
            nearest_units(points[ambiguous], weights[candidates], count)[0]
        ]
    return units


def nearly_nearest_unit(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the approximate nearest unit and its squared distance, at most `PRUNING_SLACK_FACTOR` times the minimum.

    This avoids finding the second-nearest unit and resolving near ties. Exact search is only used for points so close
    to their unit that rounding error could exceed the tolerance. Chunks are padded to a fixed shape, so identical
    points round identically.
    """
    unique_units = np.sort(np.unique(weights, axis=0, return_index=True)[1])
    chunk_size = CHUNK_MULTIPLE * max(
        1, SCORES_PER_CHUNK // len(unique_units) // CHUNK_MULTIPLE
    )
    with np.errstate(over="ignore", invalid="ignore"):
        lifted, basis = _build_score_factors(
            points, weights[unique_units], chunk_size * (len(points) // chunk_size + 1)
        )
        best_idx = np.concatenate(
            [
                (chunk @ basis).argmin(axis=1)
                for chunk in lifted.reshape(-1, chunk_size, len(basis))
            ]
        )
        units = unique_units[None, best_idx[: len(points)]]
        sq_dists = squared_norms(points - weights.take(units, axis=0))
        ambiguous = ~(
            _rounding_error_bound(points, sq_dists)
            < sq_dists[0] * (1 - 1 / PRUNING_SLACK_FACTOR)
        )
    units[:, ambiguous], sq_dists[:, ambiguous] = nearest_units(
        points[ambiguous], weights
    )
    return units, sq_dists


def _find_candidate_units(
    box_min: np.ndarray, box_max: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return sorted unit indices, pruning units for which `count` others are closer everywhere in the bounding box.

    The difference between two squared distances is linear in the point, so its minimum is at a corner of the box.
    """
    offsets = weights - (box_min + box_max) / 2
    half_widths = (box_max - box_min) / 2
    sq_dists = squared_norms(offsets)
    pivots = np.argsort(sq_dists)[: count + EXTRA_PRUNING_UNITS]
    min_gap = (
        sq_dists
        - sq_dists[pivots, None]
        - 2 * (np.abs(offsets - offsets[pivots, None]) @ half_widths)
    )
    dominated = min_gap > PRUNING_MARGIN * (sq_dists + half_widths @ half_widths)
    return np.flatnonzero(dominated.sum(axis=0) < count)


def _lowest_products(
    basis: np.ndarray, lifted: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the `count` smallest magnitudes in each column of `basis @ lifted`.

    Values are infinite for ranks beyond the number of rows. The row index is packed into the low bits of each
    magnitude. Viewed as integers, these keys are unique and preserve order, so a single minimum finds both value and
    row. Subtracting that minimum plus one wraps its key around to the largest integer, excluding it from the next pass.
    """
    index_mask = (1 << (len(basis) - 1).bit_length()) - 1
    row_idx = np.arange(len(basis), dtype=np.uint32)[:, None]
    value_mask = 0x7FFFFFFF ^ index_mask
    chunk_size = max(64, SCORES_PER_CHUNK // len(basis))
    min_keys = np.full((count, lifted.shape[1]), np.inf, np.float32).view(np.uint32)
    for start in range(0, lifted.shape[1], chunk_size):
        keys = (basis @ lifted[:, start : start + chunk_size]).view(np.uint32)
        keys &= value_mask
        keys |= row_idx
        chunk_min_keys = min_keys[:, start : start + chunk_size]
        chunk_min_keys[0] = delta = keys.min(axis=0)
        for rank in range(1, min(count, len(basis))):
            keys -= delta + 1
            delta = keys.min(axis=0)
            chunk_min_keys[rank] = chunk_min_keys[rank - 1] + delta + 1
    return min_keys & index_mask, (min_keys & value_mask).view(np.float32)


def _build_score_factors(
    points: np.ndarray, weights: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build two float32 matrices whose product is the score matrix. The first is padded to `n_rows`."""
    lifted = np.ones((n_rows, points.shape[1] + 1), np.float32)
    lifted[: len(points), :-1] = points
    return lifted, np.vstack([-2 * weights.T, squared_norms(weights)]).astype(
        np.float32, order="C"
    )


def _rounding_error_bound(points: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
    """Return twice the maximum rounding error in the score of any unit within the given squared distances."""
    float32_info = np.finfo(np.float32)
    magnitude = (
        2 * np.sqrt(squared_norms(points)) + np.sqrt(sq_dists.max(axis=0))
    ) ** 2
    return np.where(
        magnitude < float32_info.max,
        (points.shape[1] + 4) * float32_info.eps * magnitude + float32_info.tiny,
        np.inf,
    )


def _pop_lowest_scores(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's `count` lowest scores, overwriting them in place with infinity."""
    flat_scores = scores.reshape(-1)
    row_offsets = np.arange(0, scores.size, scores.shape[1])
    indices = np.empty((count, len(scores)), np.intp)
    values = np.empty((count, len(scores)), scores.dtype)
    for rank in range(count):
        flat_idx = (
            flat_scores.reshape(scores.shape).argmin(axis=1, out=indices[rank])
            + row_offsets
        )
        values[rank] = flat_scores[flat_idx]
        flat_scores[flat_idx] = np.inf
    return indices, values
