"""Tokenize a batch of texts and extract word-shape features.

A token's pattern uses ``A`` for an uppercase letter, ``a`` for any other letter and ``9`` for a digit: ``Aaaa``,
``999-9999``. A batch has few distinct patterns, so features are computed per pattern rather than per token.
"""

from __future__ import annotations

import functools
import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from hazardloom.llm.hashing import read_prefix_uint64, flatten_padded_bytes

# Number of context tokens on each side that contribute to a token's features.
CONTEXT_SIZE = 3
LINE_BREAK = "\n"

# Cue words that signal personal data or are part of it, grouped by role. They are matched on their first eight bytes.
CUE_GROUPS = {
    "title": "mr mrs ms dr prof herr frau mme señor señora",
    "greeting": "dear signed contact regards sincerely author",
    "naming": "name names named",
    "agent": "by according",
    "person": "friend colleague neighbour neighbor wife husband mother father brother sister daughter patient customer",
    "doing": "lives lived said says wrote works told asked replied explained presented died married",
    "calling": "phone tel telefon telephone call ring fax mobile cell dial",
    "number": "ssn iban account passport",
    "password": "password passwd pwd passwort passphrase",
    "key": "token secret key api_key apikey bearer",
    "way": "street road avenue lane drive boulevard",
    "copula": "is",
    "article": "the",
}
CUE_WORDS = {
    word: group for group, words in CUE_GROUPS.items() for word in words.split()
}

_LOWERCASE_MASK = np.uint64(int.from_bytes(b" " * 8))
_CUE_KEYS = pd.Index(
    np.array([word.encode() for word in CUE_WORDS], "S8").view("<u8") | _LOWERCASE_MASK
)
_NON_ASCII = bytes(range(0x80, 0x100))
_BYTE_CLASS_TABLE = bytes.maketrans(
    (
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "\t\v\f\r"
    ).encode()
    + _NON_ASCII,
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b" " * 4 + b"a" * len(_NON_ASCII),
)
# These characters do not split a token when they have a letter or digit on both sides.
_JOINER_BYTES = np.frombuffer(b"@._%+-/", np.uint8)
_MAX_PATTERN_LENGTH = 64


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch. Line breaks count as tokens, and each text is padded with ``CONTEXT_SIZE`` of them.

    ``is_joined`` is true for a pattern if the next token follows without whitespace, as in a password with symbols.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    pattern_ids: np.ndarray
    patterns: list[str]
    pattern_lengths: np.ndarray
    is_joined: list[bool]

    def stops(self, indices: np.ndarray) -> np.ndarray:
        return self.starts[indices] + self.pattern_lengths[self.pattern_ids[indices]]

    def cues(self) -> np.ndarray:
        """Return each token's index in ``CUE_WORDS``, or -1 if it is not a cue word."""
        prefixes = read_prefix_uint64(
            self.data, self.starts, self.pattern_lengths[self.pattern_ids]
        )
        return _CUE_KEYS.get_indexer(prefixes | _LOWERCASE_MASK)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to the index of its text and its code point offset within that text."""
        rows = np.searchsorted(self.text_offsets, positions, side="right") - 1
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_offsets[rows]
        return rows, positions - text_starts - (
            np.searchsorted(continuations, positions)
            - np.searchsorted(continuations, text_starts)
        )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return each byte's character class. Latin-1 capitals map to ``A``; NBSP and typographic marks to a space."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC2)
    byte_pairs = data[lead_positions].astype(np.int32) << 8 | data[lead_positions + 1]
    for is_match, n_bytes, char_class in (
        (byte_pairs >> 5 == 0xC380 >> 5, 2, "A"),
        (byte_pairs == 0xC2A0, 2, " "),
        (byte_pairs == 0xE280, 3, " "),
    ):
        classes[
            lead_positions[is_match & (byte_pairs != 0xC39F), None] + np.arange(n_bytes)
        ] = ord(char_class)
    return classes


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens: runs of letters, digits and inner joiners, or any other single non-space character."""
    data, offsets = flatten_padded_bytes(
        texts, LINE_BREAK.encode() * CONTEXT_SIZE + b" " * 8
    )
    classes = _classify_bytes(data)
    is_word = (classes | 0x20 == ord("a")) | (classes == ord("9"))
    is_symbol = ~is_word & (classes != ord(" "))
    symbol_idx = np.flatnonzero(is_symbol)
    is_joiner = (
        np.isin(data[symbol_idx], _JOINER_BYTES)
        & is_word[symbol_idx + 1]
        & (is_word[symbol_idx - 1] | (data[symbol_idx] == ord("+")))
    )
    is_word[symbol_idx[is_joiner]], is_symbol[symbol_idx[is_joiner]] = True, False
    starts = np.flatnonzero(is_symbol | (is_word & ~np.roll(is_word, 1)))
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(classes)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    raw_patterns = encoded.dictionary.to_pylist()
    patterns = [pattern.rstrip(" ") for pattern in raw_patterns]
    is_joined = [pattern[-1] != " " for pattern in raw_patterns]
    lengths = np.fromiter(map(len, patterns), np.int64)
    return Tokens(
        data,
        offsets,
        starts,
        encoded.indices.to_numpy(),
        list(map(_abbreviate_pattern, patterns)),
        lengths,
        is_joined,
    )


def _abbreviate_pattern(pattern: str) -> str:
    """Replace an overlong pattern with a fixed-length one built from its distinct character classes."""
    return (
        pattern
        if len(pattern) <= _MAX_PATTERN_LENGTH
        else ("".join(sorted(set(pattern))) * 64)[:_MAX_PATTERN_LENGTH]
    )


@functools.lru_cache(maxsize=65_536)
def shape_of(pattern: str) -> str:
    """Collapse each run of the same character class in the pattern to a single character."""
    return re.sub(r"(.)\1+", r"\1", pattern)


def cue_features(word: str, offset: int) -> list[str]:
    return [f"{offset} cue {CUE_WORDS.get(word, '')}"]


@functools.lru_cache(maxsize=65_536)
def shape_features(pattern: str, is_joined: bool, offset: int) -> list[str]:
    """Return the features that a token with this pattern contributes to the token ``offset`` positions before it."""
    shape = shape_of(pattern)
    n_digits = pattern.count("9")
    char_classes = "".join(sorted(set(pattern)))
    length_bucket = min(len(pattern) // 4, 8)
    features = [
        f"shape {shape if len(shape) < 10 else char_classes}",
        f"digits {pattern if 0 < n_digits < 20 > len(pattern) else ''}",
        f"word {pattern.isalnum() or len(pattern) > 1} joined {is_joined}",
    ]
    if offset == 0:
        features += [
            f"make-up {char_classes}",
            f"make-up {char_classes} size {length_bucket}",
            f"changes {min(len(shape) // 3, 4)} size {length_bucket}",
        ]
    return [f"{offset} {feature}" for feature in features]
