"""Detect documents that contain a benchmark item, verbatim or paraphrased.

Document passages are compared with benchmark passages by cosine similarity in a latent semantic
space. Only the candidates are then aligned word by word and searched for the item's answer. Long
verbatim quotes are looked up by n-gram hash, so they are found regardless of cosine similarity.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import MAX_BROADCAST_BYTES, lookup, lookup_wide
from lumigrid.llm.corpus import (
    Batches,
    make_text_udf,
    read_table,
    row_key,
    small_arrow_batches,
    slice_text_batches,
    unique_column_name,
    text_or_empty,
)
from lumigrid.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    TILE,
    LatentSpace,
    Passages,
    document_frequencies,
    fit_latent_space,
    compute_idf,
    hashes_to_slots,
)
from lumigrid.llm.words import TokenizedTexts, concat_ranges, run_start_mask
from lumigrid.session import materialize

# For longer items, only this many words around the retrieved passage are aligned.
EXCERPT_WORDS = 2 * PASSAGE_WORDS
# An item without an answer is treated as a completion task: its last words are the answer.
CLOSING_WORDS = 3
# This many consecutive words of an item count as a leak, regardless of the item's length.
QUOTE_WORDS = 13
# Size of the hash prefilter that rules out most n-grams before the index lookup.
_QUOTE_FILTER_SIZE = 1 << 22
# Each task caches the indexes of this many item blocks, and rebuilds the rest on demand.
KEPT_BLOCKS = 16

_EVIDENCE_COLUMNS = ["overlap", "cosine", "answer_found"]
_LEAK_SCHEMA = (
    "row struct<id: long, digest: long>, item_id long, "
    "overlap double, cosine double, answer_found boolean"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and classifying them as leaks.

    ``overlap`` is the fraction of the item's words in a longest common subsequence with the nearby
    document words. A leak requires ``min_overlap``, or ``min_overlap_with_answer`` and the answer.
    The IDF of the shared words must also sum to at least ``min_information``, or a few common words
    would match by chance. A quote of ``QUOTE_WORDS`` words is a leak regardless of the thresholds.
    """

    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_information: float = 13.0


def lcs_length(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Compute the longest common subsequence length, bit-parallel (Crochemore et al., 2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    full_mask = unmatched = (1 << len(first)) - 1
    for word in second:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(words == phrase[0])
    return any(
        np.array_equal(words[start : start + len(phrase)], phrase) for start in starts
    )


class QuoteIndex:
    """Index of each item's distinct n-grams of ``QUOTE_WORDS`` words."""

    def __init__(self, items: TokenizedTexts):
        self.items, self.offsets, self.hashes = self._distinct(
            items, *items.windows(QUOTE_WORDS)
        )
        self.flags = np.zeros(_QUOTE_FILTER_SIZE, bool)
        self.flags[self.hashes & _QUOTE_FILTER_SIZE - 1] = True

    @staticmethod
    def _distinct(
        tokens: TokenizedTexts,
        text_indices: np.ndarray,
        starts: np.ndarray,
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate n-grams per text; return text index, first offset and hash, in hash order."""
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order], text_indices[order])]
        return (
            text_indices[order],
            (starts - tokens.bounds[text_indices])[order],
            hashes[order],
        )

    def find(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return each text and item that share an n-gram, with its word offset in both."""
        ngrams = tokens.windows(QUOTE_WORDS)
        candidates = np.flatnonzero(self.flags[ngrams[-1] & _QUOTE_FILTER_SIZE - 1])
        text_indices, starts, hashes = self._distinct(
            tokens, *(column[candidates] for column in ngrams)
        )
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        text_hits = np.repeat(np.arange(len(hashes)), high - low)
        item_hits = concat_ranges(low, high - low)
        matches = (
            text_indices[text_hits],
            self.items[item_hits],
            starts[text_hits],
            self.offsets[item_hits],
        )
        return zip(*(column.tolist() for column in matches))


def _find_passage_index(passages: Passages, text: int, word_offset: int) -> int:
    """Return the index of the last passage of a text that starts at or before ``word_offset``."""
    first, end = np.searchsorted(passages.owners, [text, text + 1])
    return min(first + word_offset // BLOCK_WORDS, end - 1)


class _Alignment(NamedTuple):
    """An item's ``excerpt`` aligned to a text's ``nearby`` words, and whether its answer occurs."""

    overlap: float
    answered: bool
    excerpt: np.ndarray
    nearby: np.ndarray


class _TokenizedTexts:
    """A batch of texts as ``terms``, per-text term hashes (``words``) and ``passages``."""

    def __init__(self, texts: pa.Array, space: LatentSpace):
        self.terms = TokenizedTexts.terms_of(texts)
        hashes = self.terms.hashes()
        self.words = np.split(hashes, self.terms.bounds[1:-1])
        self.passages = Passages.cut(
            space.term_of_slot[hashes_to_slots(hashes)], self.terms.counts
        )


class ItemIndex:
    """Task-local search index over a block of benchmark items in the latent space."""

    def __init__(self, items: pa.RecordBatch, space: LatentSpace):
        self.idf = space.idf
        self.term_vectors = space.term_vectors
        self.item_ids = items["item_id"]
        texts = _TokenizedTexts(items["text"], space)
        self.words = texts.words
        self.passages = texts.passages
        self.quotes = QuoteIndex(texts.terms)
        self.answers = [
            answer if len(answer) else words[-CLOSING_WORDS:]
            for words, answer in zip(
                self.words, _TokenizedTexts(items["answer"], space).words
            )
        ]
        vectors = self.passages.vectors(self.term_vectors)
        self.norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        self.directions = (vectors / self.norms[:, None]).T.copy()

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, item_passage, cosine)`` for each pair that reaches ``min_cosine``.

        A passage's norm is clamped to at least the item passage's. Otherwise a passage that shares
        a single rare word with the item, and has few other terms in the space, would score near 1.
        """
        for tile_start in range(0, len(passages.owners), TILE):
            vectors = passages.vectors(
                self.term_vectors, slice(tile_start, tile_start + TILE)
            )
            projections = vectors @ self.directions
            flat_indices = np.flatnonzero(projections >= min_cosine * self.norms)
            rows, columns = np.divmod(flat_indices, len(self.norms))
            clamped_norms = np.maximum(
                np.linalg.norm(vectors[rows], axis=1), self.norms[columns]
            )
            cosines = projections[rows, columns] / clamped_norms
            is_similar = cosines >= min_cosine
            yield from zip(
                *(
                    values[is_similar].tolist()
                    for values in (rows + tile_start, columns, cosines)
                )
            )

    def cosine(self, passages: Passages, passage: int, item_passage: int) -> float:
        """Compute the cosine similarity of a single pair, as defined in ``candidates``."""
        (vector,) = passages.vectors(self.term_vectors, slice(passage, passage + 1))
        clamped_norm = max(np.linalg.norm(vector), self.norms[item_passage])
        return float(vector @ self.directions[:, item_passage] / clamped_norm)

    def align(self, words: np.ndarray, start: int, item_passage: int) -> _Alignment:
        """Align an item passage with the text passage that begins at ``start``."""
        item = self.passages.owners[item_passage]
        item_words = self.words[item]
        offset = self.passages.first_words[item_passage]
        excerpt_start = max(
            min(offset - BLOCK_WORDS, len(item_words) - EXCERPT_WORDS), 0
        )
        excerpt = item_words[excerpt_start : excerpt_start + EXCERPT_WORDS]
        margin = min(len(item_words), PASSAGE_WORDS)
        window_start = max(start - (offset - excerpt_start) - margin, 0)
        window_end = start + PASSAGE_WORDS + excerpt_start + len(excerpt) - offset
        common_length = lcs_length(
            excerpt.tolist(), words[window_start:window_end].tolist()
        )
        search_end = (
            window_end + len(item_words) + len(self.answers[item]) + PASSAGE_WORDS
        )
        answer_found = _contains_phrase(
            words[window_start:search_end], self.answers[item]
        )
        return _Alignment(
            common_length / len(excerpt),
            answer_found,
            excerpt,
            words[window_start:window_end],
        )

    def is_leak(self, alignment: _Alignment, thresholds: LeakThresholds) -> bool:
        """Return whether an alignment meets the leak thresholds."""
        min_overlap = (
            thresholds.min_overlap_with_answer
            if alignment.answered
            else thresholds.min_overlap
        )
        if alignment.overlap < min_overlap:
            return False
        shared_words = alignment.excerpt[np.isin(alignment.excerpt, alignment.nearby)]
        return (
            self.idf[hashes_to_slots(shared_words)].sum() >= thresholds.min_information
        )

    def leaks(
        self, texts: _TokenizedTexts, thresholds: LeakThresholds
    ) -> dict[tuple[int, int], tuple]:
        """Map each leaked ``(text, item)`` pair to its best ``_EVIDENCE_COLUMNS`` values.

        A pair found only through a quote gets the evidence measured at that quote.
        """
        words = texts.words
        passages = texts.passages
        evidence = {}
        for passage, item_passage, cosine in self.candidates(
            passages, thresholds.min_cosine
        ):
            pair = text, _ = int(passages.owners[passage]), int(
                self.passages.owners[item_passage]
            )
            alignment = self.align(
                words[text], passages.first_words[passage], item_passage
            )
            if self.is_leak(alignment, thresholds):
                evidence[pair] = max(
                    (alignment.overlap, cosine, alignment.answered),
                    evidence.get(pair, ()),
                )
        for text, item, start, offset in self.quotes.find(texts.terms):
            if (text, item) not in evidence:
                passage = _find_passage_index(passages, text, start)
                item_passage = _find_passage_index(self.passages, item, offset)
                alignment = self.align(
                    words[text], passages.first_words[passage], item_passage
                )
                cosine = self.cosine(passages, passage, item_passage)
                evidence[text, item] = alignment.overlap, cosine, alignment.answered
        return evidence


def _scan_for_leaks(
    docs: DataFrame,
    items: DataFrame,
    space: LatentSpace,
    thresholds: LeakThresholds,
    block_bytes: int,
) -> DataFrame:
    """Scan the documents once, comparing each slice with every block of the broadcast items."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (items.toArrow().combine_chunks(), *space)
    )

    def search_partition(batches: Batches) -> Batches:
        item_table = broadcast.value[0]
        local_space = LatentSpace(*broadcast.value[1:])
        blocks = list(slice_text_batches(item_table.to_batches(), block_bytes))
        cached_indexes = [
            ItemIndex(block, local_space) for block in blocks[:KEPT_BLOCKS]
        ]
        for batch in slice_text_batches(batches):
            texts = _TokenizedTexts(batch["text"], local_space)
            for index in chain(
                cached_indexes,
                (
                    ItemIndex(block, local_space)
                    for block in blocks[len(cached_indexes) :]
                ),
            ):
                if evidence := index.leaks(texts, thresholds):
                    row_indices, item_indices = map(list, zip(*evidence))
                    keys = {
                        "row": batch["row"].take(row_indices),
                        "item_id": index.item_ids.take(item_indices),
                    }
                    yield pa.record_batch(
                        keys | dict(zip(_EVIDENCE_COLUMNS, zip(*evidence.values())))
                    )

    with small_arrow_batches(docs.sparkSession):
        leaks = materialize(
            docs.select(row_key().alias("row"), "text").mapInArrow(
                search_partition, _LEAK_SCHEMA
            )
        )
    broadcast.destroy()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    block_bytes: int = 500_000,
    **space_options,
) -> DataFrame:
    """Return a row of evidence per document (its ``row_key`` as ``row``) and leaked ``item_id``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are
    ignored, and items reported by ``find_low_information_items`` match nothing. All items share one
    latent space. Tasks hold item vectors in blocks of about ``block_bytes`` of text; the block size
    does not affect results.

    After the scans made by ``fit_latent_space``, the documents are searched in one scan, or one per
    ``MAX_BROADCAST_BYTES`` of a larger benchmark. They are never shuffled.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.filter(F.col("text").rlike(r"[\p{L}\p{N}]")).select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat("text", text_or_empty("answer"))))
    ).first()[0]
    if not total_bytes:
        return docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)

    items = materialize(items.distinct().coalesce(math.ceil(total_bytes / block_bytes)))
    space = fit_latent_space(items, docs, **space_options)
    num_scans = math.ceil(total_bytes / MAX_BROADCAST_BYTES)
    item_chunks = (
        items.filter(F.pmod(F.xxhash64("*"), F.lit(num_scans)) == scan)
        for scan in range(num_scans)
    )
    leak_dfs = [
        _scan_for_leaks(docs, chunk, space, thresholds, block_bytes)
        for chunk in item_chunks
    ]
    return reduce(DataFrame.union, leak_dfs)


def find_low_information_items(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return ``item_id`` and ``information`` for items too short and common to detect in ``docs``.

    Documents may contain these items without being flagged. Null and empty items are included.
    """
    idf = compute_idf(*document_frequencies(docs))

    def sum_idf(texts: pa.Array) -> pa.Array:
        terms = TokenizedTexts.terms_of(texts)
        sums = np.bincount(
            terms.owners(), idf[hashes_to_slots(terms.hashes())], len(texts)
        )
        return pa.array(sums, pa.float64())

    scored = benchmark.select("item_id", make_text_udf(sum_idf, "double")("text"))
    return scored.toDF("item_id", "information").filter(
        F.col("information") < thresholds.min_information
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the strongest evidence for each row.

    ``cosine``, ``overlap`` and ``answer_found`` are null for clean rows. A null or empty text is
    clean, as is every text if the benchmark is empty. Duplicate rows and rows without an id each
    get a row. Other columns are ignored, and an empty table returns no rows.
    """
    leaks = find_leaks(docs, benchmark, **options)
    leaks_per_row = leaks.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in _EVIDENCE_COLUMNS),
    )
    doc_keys = docs.select("doc_id", row_key().alias("row"))
    return lookup(doc_keys, leaks_per_row, "row", "left").select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *_EVIDENCE_COLUMNS,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, with all their columns."""
    join_key = unique_column_name(docs, "row")
    leaked_keys = find_leaks(docs, benchmark, **options).select(
        F.col("row").alias(join_key)
    )
    return lookup_wide(
        docs.withColumn(join_key, row_key()), leaked_keys, join_key, "left_anti"
    ).drop(join_key)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs = read_table(spark, sf_dir, "documents")
    return flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
