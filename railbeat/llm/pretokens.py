"""Exact tokenisation that encodes each distinct pre-token once per worker.

A BPE tokenizer first splits a text into pre-tokens (runs of letters, numbers or symbols) and then
encodes each independently. This module vectorises that split over a whole batch, but only at
unambiguous boundaries. Around apostrophes, combining marks, runs of whitespace, special tokens and
unusual characters, a few pre-tokens are left joined for the `tokenizers` library to split.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from railbeat.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from railbeat.llm.hash_table import ABSENT, HashTable
from railbeat.llm.texts import TextBuffer

MAX_CACHED_PRETOKENS = 1 << 21

_IDS_PER_CACHED_PRETOKEN = 8
_ENCODE_BATCH_SIZE = 2048

_CHARACTER_CLASSES = _UNSURE, _SPACE, _LETTER, _NUMBER, _SYMBOL, _APOSTROPHE = range(6)
_CLASS_BY_CATEGORY = {"L": _LETTER, "N": _NUMBER, "P": _SYMBOL, "S": _SYMBOL}
_TERMINATORS_BY_CLASS = {
    _LETTER: (_SPACE, _NUMBER, _SYMBOL, _APOSTROPHE),
    _NUMBER: (_SPACE, _LETTER, _SYMBOL, _APOSTROPHE),
    _SYMBOL: (_SPACE, _LETTER, _NUMBER),
    _APOSTROPHE: (_SPACE, _NUMBER),
}
_SPLIT_TABLE = bytes(
    b in _TERMINATORS_BY_CLASS.get(a, ())
    for a in _CHARACTER_CLASSES
    for b in _CHARACTER_CLASSES
).ljust(256, b"\0")

# Tokenizer pipeline steps known to split at these boundaries, or never to operate across them.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_CONTEXT_SENSITIVE_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _classify_char(char: str) -> int:
    """Return the character's class, or `_UNSURE` if Unicode version or normalisation may affect it."""
    if char in " \t\n\v\f\r'":
        return _APOSTROPHE if char == "'" else _SPACE
    category = unicodedata.category(char)[0]
    is_stable = (
        category == unicodedata.ucd_3_2_0.category(char)[0]
        and unicodedata.is_normalized("NFC", char)
        and len(char.lower()) == 1
    )
    return _CLASS_BY_CATEGORY.get(category, _UNSURE) if is_stable else _UNSURE


def _supports_presplitting(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_step, *later_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = config.get("added_tokens", [])
    return (
        matches_any(first_step, _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in [*get_steps("normalizer", "normalizers"), *later_steps]
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in _CONTEXT_SENSITIVE_TOKEN_OPTIONS
        )
    )


@dataclass(frozen=True)
class Pretokens:
    """The pre-tokens of a batch of texts, stored as hashes and byte ranges into `data`."""

    hashes: RaggedArray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def at(self, indices: np.ndarray) -> Pretokens:
        """Select the pre-tokens at `indices`, which must be in ascending order."""
        return Pretokens(
            self.hashes.at(indices), self.data, self.starts[indices], self.ends[indices]
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the pre-tokens at `indices` to strings."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end].decode() for start, end in spans]


class CachedTokenizer:
    """A tokenizer loaded from a `tokenizers` JSON file, with a cache that is cleared when full.

    Token ids match the library's, without added special tokens, truncation or padding. If the file
    has unsupported pipeline steps, texts are not pre-split, which is slower but still exact.
    """

    def __init__(self, path: str, capacity: int = MAX_CACHED_PRETOKENS) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._specials = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        self._classes = np.full(1 << 16, _UNSURE, np.uint8)
        if _supports_presplitting(config):
            self._classes[:] = [
                _classify_char(chr(code_point)) for code_point in range(1 << 16)
            ]
        self._capacity = capacity
        self._library: Tokenizer | None = None
        self._empty_cache(0)

    def _empty_cache(self, capacity: int) -> None:
        self._entries = HashTable(capacity)
        self._ids, self._bounds = array("I"), array("q", [0])

    def _classes_of(self, data: bytes) -> np.ndarray:
        """Classify each UTF-8 character at its first and last byte; four-byte ones are `_UNSURE`."""
        ascii_classes = self._classes[:128].tobytes() + bytes([_UNSURE]) * 128
        classes = np.frombuffer(data.translate(ascii_classes), np.uint8).copy()
        raw = np.frombuffer(data, np.uint8)
        lead_offsets = np.flatnonzero((raw >= 0xC0) & (raw < 0xF0))
        first, second, third = (
            raw.take(lead_offsets + n, mode="clip").astype(int) for n in range(3)
        )
        is_three_byte = first >= 0xE0
        code_points = (first & 0x1F) << 6 | second & 0x3F
        code_points = np.where(
            is_three_byte, code_points << 6 | third & 0x3F, code_points
        )
        classes[lead_offsets] = classes[lead_offsets + 1 + is_three_byte] = (
            self._classes[code_points]
        )
        return classes

    def split(self, texts: pa.Array) -> Pretokens:
        """Split texts into pre-tokens whose concatenated token ids equal those of the full text."""
        buffer = TextBuffer.of(texts)
        classes = self._classes_of(buffer.data)
        class_pairs = classes[:-1] * np.uint8(len(_CHARACTER_CLASSES)) + classes[1:]
        split_mask = np.frombuffer(
            class_pairs.tobytes().translate(_SPLIT_TABLE), bool
        ).copy()
        for special_token in self._specials:
            offset = -1
            while (offset := buffer.data.find(special_token, offset + 1)) >= 0:
                split_mask[offset : offset + len(special_token) - 1] = False
        starts, ends = buffer.cut(split_mask)
        return Pretokens(buffer.hashed(starts, ends), buffer.data, starts, ends)

    def _learn(self, pretokens: list[str]) -> None:
        if self._library is None:
            self._library = Tokenizer.from_str(self._definition)
            self._library.no_truncation()
            self._library.no_padding()
        for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
            batch = pretokens[start : start + _ENCODE_BATCH_SIZE]
            encoded = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            self._bounds.extend((len(self._ids) + np.cumsum(lengths)).tolist())
            self._ids.extend(encoded.ids)

    def _cached(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding any cache misses."""
        hashes = pretokens.hashes.values
        over_capacity = len(self._ids) > _IDS_PER_CACHED_PRETOKEN * self._capacity
        if over_capacity or len(hashes) > self._entries.room:
            self._empty_cache(max(self._capacity, len(hashes)))
        entries = self._entries.get(hashes)
        misses = np.flatnonzero(entries == ABSENT)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        n_cached = len(self._bounds) - 1
        self._learn(pretokens.spelled(misses[first_indices]))
        self._entries.add(new_hashes, n_cached + np.arange(len(new_hashes)))
        entries[misses] = n_cached + inverse
        offsets = np.frombuffer(self._bounds, np.int64)
        starts = offsets[entries]
        return starts, offsets[entries + 1] - starts

    def lengths(self, pretokens: Pretokens) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._cached(pretokens)[1]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        pretokens = self.split(texts)
        starts, lengths = self._cached(pretokens)
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
        return RaggedArray(ids, lengths_to_offsets(lengths)[pretokens.hashes.offsets])
