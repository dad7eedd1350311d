"""Find pairs of words at edit distance 1 using a bit-sliced position index.

The index has one bitset over the words for each position and letter. A query word is scanned letter by letter, and
bitwise recurrences track which words match exactly so far and which match with exactly one edit (based on Wu and
Manber, "Fast Text Searching Allowing Errors", 1992, but with one bit per word instead of one per position).
Each machine word covers 64 candidates, and each NumPy call is vectorised across all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazardloom.llm.batches import flatten_bytes, concat_ranges

_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


class PositionBitsets:
    """Index of words with ``length`` or ``length + 1`` code points. Word ``64 * i + j`` is bit ``j`` of lane ``i``."""

    def __init__(self, words: pa.Array, length: int) -> None:
        word_lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        word_ids = np.arange(len(words))
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        # Letter IDs start at 1, and 0 is the padding after the end of a word.
        letter_ids = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
        letters = np.zeros(len(words) * (length + 1), np.int32)
        letters[concat_ranges(word_ids * (length + 1), word_lengths)] = letter_ids[
            code_points
        ]
        self.is_shorter = word_lengths == length
        self._letters = letters.reshape(-1, length + 1).T.copy()
        self._bits = np.uint64(1) << (word_ids & 63).astype(np.uint64)
        self._lanes = word_ids >> 6
        self._n_letters = int(letter_ids[-1]) + 1
        self._n_lanes = -(-len(words) // 64)

    def _slice(self, position: int) -> np.ndarray:
        """Build one bitset per letter of the words that have it at ``position``. Only two slices are kept at a time."""
        bitsets = np.zeros(self._n_letters * self._n_lanes, np.uint64)
        np.add.at(
            bitsets,
            self._letters[position] * np.int64(self._n_lanes) + self._lanes,
            self._bits,
        )
        return bitsets.reshape(self._n_letters, self._n_lanes)

    def neighbours(
        self, start: np.ndarray, stop: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of words at edit distance 1, in both directions. Each argument has one entry per word.

        A word is matched against the words in ``[start, stop)`` whose first mismatch with it is at a position in
        ``[low, high)``. An appended letter counts as a mismatch at the last position. Pairs of two longer words are
        not returned; they are found by the index for the next length.
        """
        query_ids = np.flatnonzero(self.is_shorter & (stop - start > 1))
        n_lanes = ((stop[query_ids] - 1) >> 6) - (start[query_ids] >> 6) + 1
        query, lane = query_ids.repeat(n_lanes), concat_ranges(
            start[query_ids] >> 6, n_lanes
        )
        exact = (
            _LOW_BIT_MASKS[(stop[query] - 64 * lane).clip(0, 64)]
            & ~_LOW_BIT_MASKS[(start[query] - 64 * lane).clip(0, 64)]
        )
        replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)

        length = len(self._letters) - 1
        next_slice = self._slice(0)
        for position in range(length):
            if not len(query):
                break
            current_slice = next_slice
            next_slice = self._slice(position + 1)
            letter = self._letters[position][query]
            aligned = current_slice[letter, lane]
            shifted = next_slice[letter, lane]
            mismatched = np.where(
                (low[query] <= position) & (position < high[query]), exact & ~aligned, 0
            )
            exact, replaced, inserted = (
                exact & aligned,
                replaced & aligned | mismatched,
                (inserted | mismatched) & shifted,
            )
            active = np.flatnonzero(exact | replaced | inserted)
            query, lane, exact, replaced, inserted = (
                arr[active] for arr in (query, lane, exact, replaced, inserted)
            )

        has_ended = next_slice[0, lane]
        inserted |= np.where(high[query] == length, exact, 0)
        substitutions, insertions = (
            list(_iter_set_bits(query, lane, matches))
            for matches in (replaced & has_ended, inserted & ~has_ended)
        )
        pairs = [
            (query[:0], query[:0]),
            *substitutions,
            *insertions,
            *(pair[::-1] for pair in insertions),
        ]
        left_ids, right_ids = map(np.concatenate, zip(*pairs, strict=True))
        return left_ids, right_ids


def _iter_set_bits(
    query: np.ndarray, lane: np.ndarray, bitsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of query IDs and the word IDs of their set bits, lowest bit first."""
    while len(nonzero := np.flatnonzero(bitsets)):
        query = query[nonzero]
        lane = lane[nonzero]
        bitsets = bitsets[nonzero]
        decremented = bitsets - np.uint64(1)
        yield query, 64 * lane + np.bitwise_count(decremented & ~bitsets)
        bitsets = bitsets & decremented
