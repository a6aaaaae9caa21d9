"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumigrid.llm.corpus import Batches, with_memory_release, slice_text_batches
from lumigrid.llm.words import (
    NEWLINE,
    SPACE,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODE_BATCH_BYTES = 2 << 20
# These limits cap each task's cache of encoded chunks at about 100 MB.
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 32

# Matches a single Latin or Cyrillic word, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD_REGEX = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Punctuation that always ends a word. Excludes characters used in added tokens such as "<|end_a/b|>".
_WORD_END_BYTES = set(string.punctuation.encode()) - set(b"<>|/_")
# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(SPACE + 1), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_WORD_START = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES + b"<"))
_IS_WORD_END = bytes(byte in _WORD_END_BYTES for byte in range(256))


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer encodes a word to the same ids regardless of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_simple = all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and added_tokens_are_simple
    )


class CachingEncoder(dict):
    """Tokenizer wrapper that caches the token ids of short text chunks.

    A byte-level tokenizer never merges across word boundaries. When ``words_apart`` is set, texts
    are split at those boundaries and each distinct chunk is encoded once, which produces the same ids
    several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, words_apart: bool):
        self.words_apart = words_apart
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, so a worker would leak one per task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self.words_apart and _PLAIN_WORD_REGEX.fullmatch(text):
            byte_level_text = chunk.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self.merge(byte_level_text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            if len(self) >= MAX_CACHED_CHUNKS:
                self.clear()
            self[chunk] = encoded
        return encoded

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self.words_apart:
            # A leading space stays in the word's chunk, but a leading newline does not.
            whitespace_pos = np.flatnonzero(
                (data[:-1] == SPACE) | (data[:-1] == NEWLINE)
            )
            whitespace_pos = whitespace_pos[
                _IS_WORD_START[data[whitespace_pos + 1]]
                & ~is_boundary[whitespace_pos + 1]
            ]
            is_boundary[whitespace_pos] = is_boundary[
                whitespace_pos[data[whitespace_pos] == NEWLINE] + 1
            ] = True
            before_punct_pos = np.flatnonzero(
                np.frombuffer(data[1:].tobytes().translate(_IS_WORD_END), bool)
            )
            is_boundary[before_punct_pos[_IS_LETTER[data[before_punct_pos]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = utf8_buffers(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        distinct_encodings = [
            self[chunk] for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded, byte_offsets = utf8_buffers(
            pa.array(distinct_encodings, pa.large_binary()).take(chunks.indices)
        )
        token_offsets = (
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return encoded.view(np.uint32), token_offsets


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Only documents over the limit are split, and only their first piece may be shorter than it. The
    columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text produces only ``end_id``.
    Duplicate rows and rows with a null id each produce their own pieces. Other columns are ignored.

    The tokenizer file is read on the driver. It defaults to ``DEFAULT_TOKENIZER`` in the directory
    set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    words_apart = _encodes_words_independently(json.loads(tokenizer_json))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = CachingEncoder(broadcast_tokenizer.value, words_apart)
        for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_tokens)
            row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            pieces = binary_array(
                ids.astype(TOKEN_ID_DTYPE),
                sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pieces.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(with_memory_release(tokenize_batches), PIECE_SCHEMA)
