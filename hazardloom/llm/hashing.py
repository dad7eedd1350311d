"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazardloom.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def read_prefix_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a uint64. ``data`` must extend seven bytes past the last start."""
    return sliding_uint64_view(data)[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def flatten_padded_bytes(
    texts: pa.Array, padding: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but append ``padding`` to each text."""
    dtype = pa.large_binary()
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts.cast(dtype), pa.scalar(padding, dtype), pa.scalar(b"", dtype)
        )
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words after ASCII lowercasing, and the word count of each text."""
    data, offsets = flatten_padded_bytes(pc.ascii_lower(texts), b" " * 8)
    is_word = (data != ord(" ")) & (data - 9 > 4)
    boundaries = np.flatnonzero(np.diff(is_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = mix_bits(
        read_prefix_uint64(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for pos in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix_bits(
            hashes[pending]
            ^ read_prefix_uint64(data, starts[pending] + pos, lengths[pending] - pos)
        )
        pending = pending[lengths[pending] > pos + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word-shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than ``shingle_size`` words produces a single shingle. A text with no words produces none.
    """
    word_hashes, n_words = hash_words(texts)
    padded_offsets = lengths_to_offsets(n_words + shingle_size - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = mix_bits(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
