"""Batch encoding with a pretrained tokenizer inside a Python worker.

A safe boundary is a position where a text can be split without changing its tokens. Safe boundaries depend on the
tokenizer, so texts are never split when the tokenizer configuration is not recognised.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazardloom.llm.batches import (
    slice_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20

# Normalizer and pre-tokenizer config of tokenizers that lowercase, drop whitespace and encode words independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches the UTF-8 bytes of CJK ideographs U+4E00 to U+9F7F and hiragana U+3041 to U+3096.
_CJK_LETTER = rb"(?:\xe4[\xb8-\xbf]|[\xe5-\xe8].|\xe9[\x80-\xbd]).|\xe3\x81[\x81-\xbf]|\xe3\x82[\x80-\x96]"
# Boundary for texts without spaces: after a letter and before a digit, period or comma.
_LETTER_BOUNDARY_PATTERN = b"(?:(?<=[A-Za-z])|(?<=%b))(?=%b)" % (
    _CJK_LETTER,
    "[0-9.,]|、|。|，".encode(),
)


class Encoder:
    """Base encoder that splits texts into segments and encodes them in batches of roughly equal byte size."""

    # Segment delimiter: a segment ends at the start of a match, and the next one starts at the end of the match.
    boundary: re.Pattern[bytes] | None = None
    # The tokenizer libraries use on the order of a hundred bytes of memory per input byte.
    batch_bytes = 64 << 10

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _encode_batch(
        self, segments: pa.Array, with_ids: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode_strings(to_python_strings(segments))
        return np.fromiter(map(len, encoded), np.int64), np.fromiter(
            chain(*encoded) if with_ids else (), TOKEN_ID_DTYPE
        )

    def _cut(self, text: bytes, target_bytes: int) -> Iterator[bytes]:
        start = 0
        while self.boundary and (
            match := self.boundary.search(text, start + target_bytes)
        ):
            yield text[start : match.start()]
            start = match.end()
        yield text[start:]

    def encode(
        self, texts: pa.Array, *, with_ids: bool, batch_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and, if ``with_ids`` is set, the concatenated token ids of all texts."""
        byte_limit = min(batch_bytes, self.batch_bytes)
        segments, n_segments = texts.cast(pa.large_binary()), np.ones(
            len(texts), np.int64
        )
        if pc.max(pc.binary_length(segments)).as_py() > byte_limit:
            splits = [
                list(self._cut(text, byte_limit)) for text in segments.to_pylist()
            ]
            segments, n_segments = pa.array(
                chain(*splits), pa.large_binary()
            ), np.fromiter(map(len, splits), np.int64)
        batches = [
            self._encode_batch(segments[rows], with_ids)
            for rows in slice_by_bytes(segments, byte_limit)
        ]
        counts, ids = zip(*batches, strict=True)
        return np.diff(
            lengths_to_offsets(np.concatenate(counts))[lengths_to_offsets(n_segments)]
        ), np.concatenate(ids)


class SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
        # Splitting drops the space at the boundary, which is only safe if the model prepends a space to every text.
        if not has_multiword_pieces and self._model.encode("a b") == self._model.encode(
            "a"
        ) + self._model.encode("b"):
            self.boundary = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class JsonEncoder(Encoder):
    def __init__(
        self, content: bytes, boundary: bytes | None, *extra_boundaries: bytes
    ) -> None:
        """Skip ``extra_boundaries`` if any added token has digits or non-ASCII characters, as they could split it."""
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_text = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        allow_extra = added_text.isascii() and not any(map(str.isdigit, added_text))
        self.boundary = (
            re.compile(
                b"|".join([boundary, *(extra_boundaries if allow_extra else ())])
            )
            if boundary
            else None
        )

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class CachedWordEncoder(JsonEncoder):
    """Encoder for tokenizers that encode words independently. Splits at every boundary and encodes only cache misses.

    Each word's token ids are stored in a bounded cache that is reused across tasks. This gives roughly a 10x speedup
    without changing the output.
    """

    batch_bytes = BATCH_BYTES
    _MEMO_WORDS = 500_000
    _MEMO_WORD_BYTES = 32
    _LATIN = [letter for letter in map(chr, range(0x100)) if letter.isalpha()]

    def __init__(self, content: bytes) -> None:
        super().__init__(content, rb"\s", _LETTER_BOUNDARY_PATTERN, rb"(?=[0-9])")
        self._memo: dict[bytes, bytes] = {}
        # Fast path: Latin words are normalised per character and never split, so they can go straight to the model.
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._is_latin = re.compile(f" ?[{''.join(self._LATIN)}]+").fullmatch
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(" "): None} | {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in self._LATIN
        }

    @staticmethod
    def _split(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, each with its leading space, and the index of each segment's first word.

        A period or comma after a letter starts a new word, and a word's initial capital is lowercased.
        """
        raw_bytes, offsets = flatten_bytes(segments)
        data = raw_bytes.copy()
        data[data - 9 <= 4] = ord(" ")
        is_start = np.append(data == ord(" "), True)
        capitals = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
        # Skip capitals followed by a combining mark: some marks compose only with the lowercase letter.
        data[capitals[is_start[capitals - 1] & (data[capitals + 1] < 0xCC)]] |= 0x20
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_start[before_punct[(data[before_punct] | 0x20) - ord("a") < 26] + 1] = True
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, offsets)

    def _encode_new(self, words: pa.Array) -> Iterator[bytes]:
        for rows in slice_by_bytes(words, Encoder.batch_bytes):
            texts = to_python_strings(words[rows])
            is_latin = list(map(self._is_latin, texts))
            latin_words = [
                text.translate(self._spelling)
                for text, latin in zip(texts, is_latin, strict=True)
                if latin
            ]
            latin_encodings = iter(
                self._bare_model.encode_batch_fast(
                    latin_words, add_special_tokens=False
                )
            )
            other_words = [
                text for text, latin in zip(texts, is_latin, strict=True) if not latin
            ]
            other_ids = iter(self._encode_strings(other_words))
            yield from (
                array(
                    "I", next(latin_encodings).ids if latin else next(other_ids)
                ).tobytes()
                for latin in is_latin
            )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words`` as bytes, encoding any cache misses."""
        keys = words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._memo.get, keys))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_new(words.take(pa.array(cache_misses, pa.int64()))),
            strict=True,
        ):
            encoded[i] = ids
            if len(keys[i]) <= self._MEMO_WORD_BYTES:
                self._memo[keys[i]] = ids
        if len(self._memo) > self._MEMO_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self._memo) - self._MEMO_WORDS * 3 // 4):
                self._memo.popitem()
        return pa.array(encoded, pa.large_binary())

    def _encode_batch(
        self, segments: pa.Array, with_ids: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._split(segments)
        dict_array = words.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary)
        lengths = pc.binary_length(encoded).to_numpy() // TOKEN_ID_DTYPE.itemsize
        counts = np.diff(
            lengths_to_offsets(lengths[dict_array.indices.to_numpy()])[word_offsets]
        )
        ids = (
            flatten_bytes(encoded.take(dict_array.indices))[0].view(np.uint32)
            if with_ids
            else np.empty(0, np.uint32)
        )
        return counts, ids.astype(TOKEN_ID_DTYPE, copy=False)


@functools.lru_cache(maxsize=2)
def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Build an encoder from the content of a ``.json`` or ``.model`` tokenizer file. Cached per worker."""
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if suffix == ".model":
        return SentencePieceEncoder(content)
    config = json.loads(content)
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["model"].get("dropout") or not all(
        map(_is_self_contained, config["added_tokens"])
    ):
        return JsonEncoder(content, None)
    if (
        normalizer.get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS
    ):
        return CachedWordEncoder(content)
    is_byte_level = (
        not normalizer
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    extra_boundaries = (
        () if pre_tokenizer.get("add_prefix_space") else (_LETTER_BOUNDARY_PATTERN,)
    )
    return JsonEncoder(
        content, rb"(?<=[A-Za-z])(?= )" if is_byte_level else None, *extra_boundaries
    )


def _is_self_contained(token: dict) -> bool:
    """Return whether an added token cannot be split by a boundary and matches regardless of the surrounding text."""
    depends_on_context = any(
        token[option] for option in ("lstrip", "rstrip", "single_word", "normalized")
    )
    return (
        not depends_on_context
        and re.fullmatch(r"[^\w\s.,][^\s.,]*", token["content"]) is not None
    )
