"""Select the small subset of text positions whose suffixes must be sorted to find all repeated windows.

Each window contains ``cores_per_window(window)`` shorter substrings (k-grams), called *cores*. The core with the
smallest hash is the window's *anchor*, or minimizer (Schleimer et al., "Winnowing", 2003). It depends only on the
window's bytes, so equal windows have equal anchors at equal offsets. Adjacent windows usually share an anchor, and
a run of such windows forms a *piece*.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from hazardloom.llm.batches import flatten_bytes
from hazardloom.llm.hashing import GOLDEN, sliding_uint64_view

PIECES_TYPE = (
    "array<struct<core: long, start: int, size: int, anchor: int, n_periodic: int>>"
)
MIN_WINDOW, MAX_WINDOW = 32, 16_384

# A core's 32-bit rank packs an is-repetitive flag, 16 bits of its hash and its position within the text block.
_POSITION_BITS = 15
_POSITIONS = np.arange(1 << _POSITION_BITS, dtype=np.uint32)


def cores_per_window(window: int) -> int:
    """Return the number of cores in a window.

    More cores mean fewer pieces, but the cores are shorter and produce more false positive matches.
    """
    return window * 16 // 25


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine values that each cover ``span`` positions into values that cover ``width``, by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN
    hashes ^= hashes >> 32
    hashes += right
    return hashes


def _find_block_anchors(
    block: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's anchor and the hashes of all cores."""
    core_size = window - cores_per_window(window) + 1
    gram_hashes = sliding_uint64_view(block) * GOLDEN
    core_hashes = _sliding_reduce(gram_hashes, 8, core_size, _combine_hashes)
    # Rank cores with similar halves last: they may be periodic, and every repetition would create its own piece.
    half_width = (core_size - 7) // 2
    min_hashes = _sliding_reduce(
        (gram_hashes >> 32).astype(np.uint32), 1, half_width, np.minimum
    )
    is_repetitive = min_hashes[: len(core_hashes)] == min_hashes[-len(core_hashes) :]
    ranks = (core_hashes >> 48).astype(np.uint32) << _POSITION_BITS | _POSITIONS[
        : len(core_hashes)
    ]
    ranks |= is_repetitive.astype(np.uint32) << 31
    return (
        _sliding_reduce(ranks, 1, cores_per_window(window), np.minimum)
        & _POSITIONS[-1],
        core_hashes,
    )


def _find_anchor_runs(
    data: np.ndarray, is_boundary: np.ndarray, window: int
) -> np.ndarray:
    """Find runs of windows that share an anchor.

    Returns three rows: the start of each run's first window, the anchor's offset from it, and the anchor's hash.
    """
    runs = [np.empty((3, 0), np.int64)]
    step = len(_POSITIONS) - window
    for base in range(0, len(data) - window + 1, step):
        positions, core_hashes = _find_block_anchors(
            data[base : base + step + window - 1], window
        )
        starts = np.flatnonzero(
            np.append(True, positions[1:] != positions[:-1])
            | is_boundary[base : base + len(positions)]
        )
        runs.append(
            np.stack(
                [
                    base + starts,
                    positions[starts] - starts,
                    core_hashes[positions[starts]].view(np.int64),
                ]
            )
        )
    return np.concatenate(runs, axis=1)


def _find_consecutive_duplicates(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the pieces that are byte-identical to the previous piece, as happens in periodic text.

    Bytes are only compared for adjacent pieces with equal ``keys``.
    """
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[1:] = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
    for first, stop in np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).reshape(-1, 2):
        period = starts[first] - starts[first - 1]
        size = sizes[first]
        segment = data[starts[first - 1] : starts[stop - 1] + size]
        mismatches = np.flatnonzero(segment[period:] != segment[:-period])
        offsets = starts[first:stop] - starts[first]
        is_duplicate[first:stop] = np.searchsorted(
            mismatches, offsets
        ) == np.searchsorted(mismatches, offsets + size)
    return is_duplicate


def find_pieces(texts: pa.Array, window: int) -> pa.ListArray:
    """Return the pieces of each text as ``PIECES_TYPE``. ``anchor`` is a byte offset from the piece's ``start``.

    Consecutive identical pieces are deduplicated, keeping the first. Its ``n_periodic`` is the number of bytes the
    whole run covers from its start, all of which are repeated. For other pieces ``n_periodic`` is 0.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window + 1, 0)] = True
    starts, anchors, core_hashes = _find_anchor_runs(data, is_boundary, window)
    sizes = np.diff(starts, append=len(data) - window + 1) + window - 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    pieces = np.stack([starts, sizes, anchors, core_hashes, rows])[
        :, starts + window <= offsets[rows + 1]
    ]

    is_duplicate = _find_consecutive_duplicates(data, pieces[0], pieces[1], pieces[1:])
    first_idx = np.flatnonzero(~is_duplicate)
    last_idx = first_idx + np.diff(first_idx, append=len(is_duplicate)) - 1
    starts, sizes, anchors, core_hashes, rows = pieces[:, first_idx]
    n_periodic = np.where(last_idx > first_idx, pieces[0, last_idx] + sizes - starts, 0)
    int_fields = [
        values.astype(np.int32)
        for values in (starts - offsets[rows], sizes, anchors, n_periodic)
    ]
    structs = pa.StructArray.from_arrays(
        [core_hashes, *int_fields], ["core", "start", "size", "anchor", "n_periodic"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32), structs
    )
