"""Count comparable, concordant and tied pairs of weighted points. Pairs are only materialised for small inputs."""

from __future__ import annotations

from functools import partial

import numpy as np

# With this many cases or more, pair counts may overflow 64 bits, so Python integers are used instead.
_MAX_CASES = 2**31


def _find_run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the last index of each run of equal keys."""
    is_boundary = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.append(np.flatnonzero(is_boundary), len(keys[0]) - 1)


def _sum_at_run_end(weight: np.ndarray, values: np.ndarray, ends: np.ndarray) -> int:
    """Sum each element's weight multiplied by the value at the end of its run."""
    return np.add.reduceat(weight, np.append(0, ends[:-1] + 1)) @ values[ends]


def _count_weighted_inversions(
    keys: np.ndarray, weight_i: np.ndarray, weight_j: np.ndarray
) -> int:
    """Sum ``weight_i[i] * weight_j[j]`` over all ``i < j`` with ``keys[i] > keys[j]``, in one pass per key bit.

    Each pair is counted at the highest bit in which its keys differ. Stable partitioning keeps keys with the same
    higher bits contiguous.
    """
    total, starts = 0, np.zeros(1, np.intp)
    for bit in reversed(range(int(keys.max()).bit_length())):
        is_high = (keys & (1 << bit)) != 0
        low_idx = np.flatnonzero(~is_high)
        high_idx = np.flatnonzero(is_high)
        order, n_low = np.concatenate([low_idx, high_idx]), len(low_idx)
        keys, weight_i, weight_j = (
            keys.take(order),
            weight_i.take(order),
            weight_j.take(order),
        )
        high_sums, low_sums = (
            np.cumulative_sum(w, include_initial=True)
            for w in (weight_i[n_low:], weight_j[:n_low])
        )
        low_starts = np.searchsorted(low_idx, starts)
        cross_run_total = (
            np.diff(low_sums[np.append(low_starts, n_low)])
            @ high_sums[starts - low_starts]
        )
        total += (
            weight_j[:n_low] @ high_sums.take(low_idx - np.arange(n_low))
            - cross_run_total
        )
        starts = np.concatenate([low_starts, n_low + starts - low_starts])
        starts = starts[np.append(True, starts[1:] != starts[:-1])]
    return total


def _sort_by_score(
    duration: np.ndarray, event: np.ndarray, score: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return dense score ranks, time keys and weights, sorted by ascending score.

    Time keys increase with duration, and are even for events and odd for censored points.
    """
    weight = weight.astype(object) if weight.sum() >= _MAX_CASES else weight
    ends = _find_run_ends(duration)
    order = np.argsort(score)
    times, time_ranks = np.unique(duration[ends], return_inverse=True)
    time_key = (2 * time_ranks).astype(np.min_scalar_type(2 * len(times))).repeat(
        np.diff(ends, prepend=-1)
    ) + (event == 0)
    sorted_scores = score.take(order)
    return (
        np.cumulative_sum(
            sorted_scores[1:] != sorted_scores[:-1], include_initial=True
        ),
        time_key.take(order),
        weight.take(order),
    )


def _count_sorted_pairs(
    rank: np.ndarray, time_key: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Count comparable, concordant and tied pairs of points that are sorted by score.

    Once equal scores are ordered by time, a concordant pair is a point followed by an event with a smaller time key.
    """
    totals = np.zeros(int(time_key.max()) + 1, np.result_type(weight, np.int64))
    tied = 0
    np.add.at(totals, time_key, weight)
    comparable = totals[::2] @ (totals.sum() - np.cumsum(totals))[::2]
    if rank[-1] + 1 < len(rank):
        order = np.argsort(rank * len(totals) + time_key, kind="stable")
        time_key = time_key.take(order)
        weight = weight.take(order)
        sum_at_ends = partial(
            _sum_at_run_end, weight * (~time_key & 1), np.cumsum(weight)
        )
        tied = sum_at_ends(_find_run_ends(rank)) - sum_at_ends(
            _find_run_ends(rank, time_key)
        )
    return np.array(
        [
            comparable,
            _count_weighted_inversions(time_key, weight, weight * (~time_key & 1)),
            tied,
        ],
        totals.dtype,
    )


def count_pairs(
    duration: np.ndarray, event: np.ndarray, score: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Count comparable, concordant and tied pairs in O(n log n). Each point represents ``weight`` cases."""
    return _count_sorted_pairs(*_sort_by_score(duration, event, score, weight))


def count_pairs_brute_force(
    duration: np.ndarray, event: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Compute ``count_pairs`` for each row of ``scores``, ignoring non-finite values.

    Compares all pairs of cases, so it is only suitable for small inputs.
    """
    is_earlier = (duration[:, None] < duration) | (
        (duration[:, None] == duration) & (event == 0)
    )
    earlier, later = (
        scores.take(indices, axis=1)
        for indices in np.nonzero(is_earlier & (event[:, None] != 0))
    )
    is_finite = np.isfinite(earlier) & np.isfinite(later)
    return (
        np.array(
            [is_finite, is_finite & (earlier > later), is_finite & (earlier == later)]
        )
        .sum(axis=2)
        .T
    )


def count_pairs_across_times(
    duration: np.ndarray, event: np.ndarray, score: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the pair counts minus the counts that would result if all durations were equal."""
    rank, time_key, weight = _sort_by_score(duration, event, score, weight)
    return _count_sorted_pairs(rank, time_key, weight) - _count_sorted_pairs(
        rank, time_key & 1, weight
    )


def count_pairs_across_scores(
    duration: np.ndarray, event: np.ndarray, score: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the pair counts minus the counts that would result if all scores were equal."""
    counts = count_pairs(duration, event, score, weight)
    return counts - np.array([counts[0], 0, counts[0]], counts.dtype)
