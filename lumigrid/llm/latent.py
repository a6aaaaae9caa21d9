"""Latent semantic analysis of short passages, using a distributed randomised SVD of TF-IDF."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.llm.corpus import (
    Batches,
    tree_sum,
    small_arrow_batches,
    slice_text_batches,
)
from lumigrid.llm.words import (
    TokenizedTexts,
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    slices,
    utf8_buffers,
)
from lumigrid.session import materialize

# Terms are hashed into a fixed number of slots, so model size is bounded for any vocabulary.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
# Passages are sliding windows of two blocks of words, with a stride of one block.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Passages per matrix multiplication, chosen so that their vectors fit in the CPU cache.
TILE = 512
# Each fitting task emits a partial sum as large as the model, so use few, large tasks.
PASSAGES_PER_TASK = 1_000_000
# Fan-in of the tree reduction that sums each term's vectors.
_SUM_CHUNK_SIZE = 16
# Packed terms are processed in slices of this size to bound task memory.
_PACKED_SLICE_BYTES = 1 << 19


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to its slot index."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _block_counts(word_counts: np.ndarray) -> np.ndarray:
    return np.where(word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0)


def _count_batch_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(SLOTS + 2)
    for row_slice in slices(batch["text"]):
        tokens = TokenizedTexts.terms_of(batch["text"][row_slice])
        pairs = np.sort(tokens.owners() << SLOT_BITS | hashes_to_slots(tokens.hashes()))
        counts[:SLOTS] += np.bincount(
            pairs[run_start_mask(pairs)] & SLOTS - 1, minlength=SLOTS
        )
        counts[SLOTS + 1] += np.maximum(_block_counts(tokens.counts) - 1, 0).sum()
    counts[SLOTS] = batch.num_rows
    return counts


def _compute_corpus_stats(rows: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the per-slot document frequencies, the document count and the passage count."""
    counts = tree_sum(rows.select("text"), _count_batch_frequencies, (SLOTS + 2,))
    return counts[:SLOTS], int(counts[SLOTS]), int(counts[SLOTS + 1])


def document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    """Return the document frequency of each slot and the total document count."""
    return _compute_corpus_stats(rows)[:2]


def compute_idf(frequencies: np.ndarray, doc_count: int) -> np.ndarray:
    """Compute the smoothed IDF of each slot. A term that occurs in every document has IDF 1."""
    return (1 + np.log((1 + doc_count) / (1 + frequencies))).astype(np.float32)


class LatentSpace(NamedTuple):
    """Per-slot IDF and term IDs, and per-term vectors that sum to give a passage's vector."""

    idf: np.ndarray
    term_of_slot: np.ndarray
    term_vectors: np.ndarray


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts. Term ID 0 is padding."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def cut(cls, terms: np.ndarray, term_counts: np.ndarray) -> Passages:
        """Split texts of ``term_counts`` terms each into passages. Empty texts produce none."""
        blocks_per_text = _block_counts(term_counts)
        block_offsets = sizes_to_offsets(blocks_per_text)
        blocks = np.zeros(block_offsets[-1] * BLOCK_WORDS, np.int32)
        blocks[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, term_counts)] = terms
        passages_per_text = np.maximum(blocks_per_text - 1, 0)
        text_indices = np.repeat(np.arange(len(term_counts)), passages_per_text)
        first_blocks = concat_ranges(block_offsets[:-1], passages_per_text)
        first_words = (first_blocks - block_offsets[text_indices]) * BLOCK_WORDS
        return cls(
            blocks.reshape(-1, BLOCK_WORDS), first_blocks, text_indices, first_words
        )

    def terms(self) -> np.ndarray:
        """Return a matrix of term IDs with one row per passage."""
        return np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )

    def vectors(
        self, term_vectors: np.ndarray, rows: slice = slice(None)
    ) -> np.ndarray:
        """Sum the term vectors of each passage in ``rows``. Shared blocks are summed only once."""
        starts = self.first_blocks[rows]
        block_sums = _sum_term_vectors(
            term_vectors, self.blocks[starts[0] : starts[-1] + 2]
        )
        return (block_sums[:-1] + block_sums[1:])[starts - starts[0]]


# Batches of passages, paired with the scale factor for each passage's TF-IDF vector.
ScaledPassages = Iterator[tuple[Passages, np.ndarray]]


def _sum_term_vectors(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    total = np.empty((len(terms), vectors.shape[1]), np.float32)
    ones = np.ones(terms.shape[1], np.float32)
    step = TILE // terms.shape[1]
    for start in range(0, len(terms), step):
        addends = vectors.take(terms[start : start + step].T, axis=0).reshape(
            len(ones), -1
        )
        np.matmul(ones, addends, out=total[start : start + step].reshape(-1))
    return total


def _scatter_add_to_terms(
    total: np.ndarray, blocks: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each block's vector to the row of ``total`` for every term in that block.

    Uses a tree reduction vectorised across all terms, which is several times faster than a direct
    scatter-add. Row 0 of ``vectors``, and of each later reduction level, is zero padding.
    """
    pairs = np.sort(
        blocks.astype(np.int64) << 32 | np.arange(1, len(blocks) + 1)[:, None], None
    )
    run_starts = np.flatnonzero(run_start_mask(pairs >> 32))
    terms = pairs[run_starts] >> 32
    counts = np.diff(run_starts, append=len(pairs))
    rows = pairs & 0xFFFFFFFF
    while len(terms):
        num_chunks = -(-counts // _SUM_CHUNK_SIZE)
        offsets = sizes_to_offsets(num_chunks)[:-1] + 1
        done = num_chunks == 1
        gather_indices = np.zeros((num_chunks.sum() + 1) * _SUM_CHUNK_SIZE, np.intp)
        gather_indices[concat_ranges(offsets * _SUM_CHUNK_SIZE, counts)] = rows
        vectors = _sum_term_vectors(
            vectors, gather_indices.reshape(-1, _SUM_CHUNK_SIZE)
        )
        total[terms[done]] += vectors[offsets[done]]
        terms = terms[~done]
        counts = num_chunks[~done]
        rows = concat_ranges(offsets[~done], num_chunks[~done])


def _l2_scale_factors(passages: Passages, idf: np.ndarray) -> np.ndarray:
    """Return the factor that L2-normalises each passage's TF-IDF vector."""
    terms = np.sort(passages.terms(), axis=1)
    squared_idf = idf**2
    rows, cols = np.nonzero(terms[:, 1:] == terms[:, :-1])
    # The k-th repeat of a term increases its squared term frequency by 2k + 1.
    indices = np.arange(len(rows))
    is_run_start = run_start_mask(rows, cols - indices)
    repeat_number = indices + 1 - np.maximum.accumulate(indices * is_run_start)
    correction = np.bincount(
        rows, 2 * repeat_number * squared_idf[terms[rows, cols]], len(terms)
    )
    return (squared_idf.take(terms).sum(axis=1) + correction) ** -0.5


def _pack_weighted_passages(rows: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Serialise each text's term IDs and the factors that scale its passages to norm ``weight``."""

    def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return binary_array(values, sizes_to_offsets(counts) * values.itemsize).cast(
            pa.binary()
        )

    def pack_batches(batches: Batches) -> Batches:
        term_of_slot, idf = vocabulary.value
        for batch in slice_text_batches(batches):
            tokens = TokenizedTexts.terms_of(batch["text"])
            terms = term_of_slot[hashes_to_slots(tokens.hashes())]
            passages = Passages.cut(terms, tokens.counts)
            scale = batch["weight"].to_numpy()[passages.owners] * _l2_scale_factors(
                passages, idf
            )
            passage_counts = np.bincount(passages.owners, minlength=len(batch))
            columns = to_binary(terms, tokens.counts), to_binary(
                scale.astype(np.float32), passage_counts
            )
            yield pa.record_batch(list(columns), ["terms", "scale"]).filter(
                passage_counts > 0
            )

    return rows.mapInArrow(pack_batches, "terms binary, scale binary")


def _unpack_passages(term_type: np.dtype, batch: pa.RecordBatch) -> ScaledPassages:
    for row_slice in slices(batch["terms"], _PACKED_SLICE_BYTES):
        (terms, offsets), (scale, _) = utf8_buffers(
            batch["terms"][row_slice]
        ), utf8_buffers(batch["scale"][row_slice])
        term_counts = np.diff(offsets) // term_type.itemsize
        yield Passages.cut(terms.view(term_type), term_counts), scale.view(np.float32)


def _read_passage_rows(batch: pa.RecordBatch) -> ScaledPassages:
    blocks = batch["terms"].flatten().to_numpy().reshape(-1, BLOCK_WORDS)
    rows = np.arange(batch.num_rows)
    yield Passages(blocks, 2 * rows, rows, np.zeros_like(rows)), batch[
        "scale"
    ].to_numpy()


def _project_passages(
    passages: Passages, scale: np.ndarray, weighted_basis: np.ndarray
) -> Iterator[tuple]:
    """Yield the first block indices and scaled projections for each tile of passages."""
    for start in range(0, len(scale), TILE):
        tile = slice(start, start + TILE)
        vectors = passages.vectors(weighted_basis, tile)
        vectors *= scale[tile, None].astype(np.float32)
        yield passages.first_blocks[tile], vectors


def _gram_product(
    idf: np.ndarray, basis: np.ndarray, parts: ScaledPassages
) -> np.ndarray:
    """Compute the partial sum of ``A'A @ basis`` over ``parts``, where A is the scaled TF-IDF."""
    weighted_basis = idf[:, None] * basis
    total = np.zeros(basis.shape, np.float32)
    for passages, scale in parts:
        block_vectors = np.zeros((len(passages.blocks) + 1, basis.shape[1]), np.float32)
        for first_blocks, vectors in _project_passages(
            passages, scale**2, weighted_basis
        ):
            block_vectors[first_blocks + 2] = vectors
            block_vectors[first_blocks + 1] += vectors
        _scatter_add_to_terms(total, passages.blocks, block_vectors)
    return idf[:, None] * total


def _projected_gram(
    idf: np.ndarray, basis: np.ndarray, parts: ScaledPassages
) -> np.ndarray:
    """Compute the partial sum over ``parts`` of the Gram matrix A'A projected onto ``basis``."""
    weighted_basis = idf[:, None] * basis
    total = np.zeros((basis.shape[1],) * 2)
    for passages, scale in parts:
        for _, vectors in _project_passages(passages, scale, weighted_basis):
            total += vectors.T @ vectors
    return total


def randomised_svd(
    rows: DataFrame,
    idf: np.ndarray,
    rank: int,
    seed: int = 0,
    cut: Callable[[pa.RecordBatch], ScaledPassages] = _read_passage_rows,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of the passage TF-IDF matrix A.

    By default, each row is one passage with ``terms`` and ``scale`` columns. Pass ``cut`` to
    convert batches with a different layout into passages.

    A Gaussian sketch of A'A gives a basis, and the projection of A'A onto that basis is small
    enough to decompose (Halko, Martinsson and Tropp, 2011). Each matrix product runs as one Spark
    job, whose final task also factorises the result.
    """
    idf, shape = idf.astype(np.float32), (len(idf), rank + 10)

    def sketch_batch(batch: pa.RecordBatch) -> np.ndarray:
        sketch = np.random.default_rng(seed).standard_normal(shape, np.float32)
        return _gram_product(idf, sketch, cut(batch))

    def project_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _projected_gram(idf, basis.value, cut(batch))

    def decompose(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float32))
        top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max())[::-1][
            :rank
        ]
        return (
            np.sqrt(eigenvalues[top_indices]),
            basis.value @ eigenvectors[:, top_indices],
        )

    sc = rows.sparkSession.sparkContext
    basis = sc.broadcast(
        tree_sum(rows, sketch_batch, shape, lambda total: np.linalg.qr(total)[0])
    )
    decomposition = tree_sum(rows, project_batch, (min(shape),) * 2, decompose)
    basis.destroy()
    return decomposition


def _map_slots_to_terms(
    in_queries: np.ndarray,
    frequencies: np.ndarray,
    corpus_terms: int,
    shared_terms: int,
) -> np.ndarray:
    has_dedicated_id = in_queries.copy()
    top_slots = np.argsort(-frequencies, kind="stable")[:corpus_terms]
    has_dedicated_id[top_slots[frequencies[top_slots] > 0]] = True
    shared_ids = has_dedicated_id.sum() + 1 + np.arange(SLOTS) % shared_terms
    return np.where(has_dedicated_id, np.cumsum(has_dedicated_id), shared_ids).astype(
        np.int32
    )


def fit_latent_space(
    queries: DataFrame,
    docs: DataFrame,
    rank: int = 128,
    corpus_terms: int = 4_096,
    shared_terms: int = 1_024,
    corpus_weight: float = 0.25,
) -> LatentSpace:
    """Fit a latent space for the texts in ``queries``, using IDF computed over all ``docs``.

    The model is fitted on all passages of ``queries``, which it must distinguish, and all passages
    of ``docs``, which supply term co-occurrence and have ``corpus_weight`` times the queries' total
    weight. Each dimension's weight is capped at that of a single passage, so function words do not
    dominate. Documents are never shuffled; their terms are materialised once, at about two bytes
    per term.

    Every word has a vector. Query terms and the ``corpus_terms`` most frequent terms get dedicated
    vectors, and the rest are hashed into ``shared_terms`` shared ones. With ``corpus_terms=SLOTS``
    no vectors are shared, and the model uses up to ``4 * rank * SLOTS`` bytes.
    """
    doc_freqs, doc_count, doc_passage_count = _compute_corpus_stats(docs)
    query_freqs, _, query_passage_count = _compute_corpus_stats(queries)
    term_of_slot = _map_slots_to_terms(
        query_freqs > 0, doc_freqs, corpus_terms, shared_terms
    )
    slot_idf = compute_idf(doc_freqs, doc_count)
    total_freqs = doc_freqs + query_freqs
    idf = np.bincount(term_of_slot, total_freqs * slot_idf) / np.bincount(
        term_of_slot, total_freqs
    ).clip(1)
    sc = docs.sparkSession.sparkContext
    term_type = np.min_scalar_type(len(idf))
    vocabulary = sc.broadcast((term_of_slot.astype(term_type), idf.astype(np.float32)))

    doc_weight = (
        corpus_weight * query_passage_count / max(doc_passage_count, 1)
    ) ** 0.5
    texts_df = docs.select("text", F.lit(doc_weight).alias("weight"))
    texts_df = texts_df.union(queries.select("text", F.lit(1.0)))
    with small_arrow_batches(docs.sparkSession):
        passages_df = materialize(_pack_weighted_passages(texts_df, vocabulary))
    vocabulary.destroy()

    parallelism = sc.defaultParallelism
    num_partitions = parallelism * max(
        math.ceil(doc_passage_count / PASSAGES_PER_TASK / parallelism), 1
    )
    unpack = partial(_unpack_passages, term_type)
    singular_values, components = randomised_svd(
        passages_df.coalesce(num_partitions), idf, rank, cut=unpack
    )
    term_vectors = (
        idf[:, None].astype(np.float32) * components / np.maximum(singular_values, 1)
    )
    return LatentSpace(slot_idf, term_of_slot, term_vectors)
