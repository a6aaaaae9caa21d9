"""Vectorized tokenization of text batches within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of roughly this size to bound task memory.
SLICE_BYTES = 1 << 20

SPACE, NEWLINE = 0x20, 0x0A
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_ASCII_SYMBOLS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any key."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    values = values.astype(np.uint64) + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of roughly ``target_bytes``. A longer text is never split."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // target_bytes))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and ``len(texts) + 1`` byte offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as byte ranges into one buffer of delimited texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._split(*cls._as_lines(texts))

    @classmethod
    def terms_of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters and digits."""
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
        )
        data, offsets = cls._as_lines(lowercased)
        normalized = data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACE)
        return cls._split(np.frombuffer(normalized, np.uint8), offsets)

    @staticmethod
    def _as_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        return utf8_buffers(
            pc.binary_join_element_wise(texts.fill_null(""), empty, newline)
        )

    @classmethod
    def _split(cls, data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
        in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(_LANE_BYTES, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        result = mix64(lanes[self.starts] & _LANE_MASKS.take(sizes, mode="clip"))

        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        extra_lane_counts = (sizes[long_words] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_words, extra_lane_counts)
        lane_offsets = (
            concat_ranges(np.ones_like(long_words), extra_lane_counts) * _LANE_BYTES
        )
        extra_lanes = lanes[self.starts[word_idx] + lane_offsets]
        extra_lanes &= _LANE_MASKS.take(sizes[word_idx] - lane_offsets, mode="clip")
        extra_lanes = mix64(extra_lanes + lane_offsets.view(np.uint64) * _STEP)
        result[long_words] += np.add.reduceat(
            extra_lanes, sizes_to_offsets(extra_lane_counts)[:-1]
        )
        return mix64(result + sizes.view(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and 64-bit hash of each ``size``-word n-gram."""
        ngram_counts = np.maximum(self.counts - size + 1, 0)
        ngram_starts = concat_ranges(self.bounds[:-1], ngram_counts)
        word_hashes = self.hashes()
        ngram_hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            ngram_hashes *= _STEP
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return (
            np.repeat(np.arange(len(ngram_counts)), ngram_counts),
            ngram_starts,
            mix64(ngram_hashes[ngram_starts]),
        )

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of space-terminated words, and their start offsets plus the final end."""
        keep_mask = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets
