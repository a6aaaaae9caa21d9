"""Substring deduplication: remove passages that already occur in an earlier document.

The reference set consists of the text blocks that later documents may repeat. It is split into
shards of bounded size, each indexed by a suffix automaton. Documents are matched against the
automata selected by ``route_blocks``, and their matching statistics give the maximal spans to remove.
"""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide
from lumigrid.llm.corpus import Batches, read_table, row_key, slice_text_batches
from lumigrid.llm.routing import BLOCK_WINDOWS, route_blocks
from lumigrid.llm.suffix_automaton import SuffixAutomaton
from lumigrid.llm.words import (
    TokenizedTexts,
    binary_array,
    sizes_to_offsets,
    run_start_mask,
)
from lumigrid.session import materialize

# Target blocks per shard, and the maximum run of a document's consecutive blocks assigned together.
SHARD_BLOCKS = 1_000
RUN_BLOCKS = 16
# An automaton uses under 70 bytes per word, excluding its vocabulary. All automata are broadcast if
# their total size fits this limit; otherwise each shard is replicated only to the tasks that need it.
MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_WORD = 70
# Target probe blocks per shard replica, which limits skew when many blocks repeat the same passage.
BLOCKS_PER_COPY = 5_000

_ROW_KEY_FIELD = "row struct<id: long, digest: long>"
_PASSAGE_SCHEMA = f"{_ROW_KEY_FIELD}, shard long, copy long, indexed boolean, start long, passage string"
_SPAN_SCHEMA = f"{_ROW_KEY_FIELD}, start long, end long"


def _assign_blocks_to_shards(routes: DataFrame, num_shards: int) -> DataFrame:
    """Assign blocks to each ``shard`` and replica (``copy``), as reference (``indexed``) or probe."""
    run_id = F.floor(F.col("source_block") / RUN_BLOCKS)
    shard = F.pmod(F.xxhash64("source_id", run_id), F.lit(num_shards)).alias("shard")
    replica_counts = routes.groupBy(shard).agg(
        F.ceil(F.count("*") / BLOCKS_PER_COPY).alias("copies")
    )
    replica = F.pmod(F.xxhash64("doc_id", "block"), F.col("copies")).alias("copy")
    routes = lookup(
        routes.select("*", shard), replica_counts, "shard", at_most=num_shards
    )
    probes = routes.select(
        "doc_id", "block", "shard", replica, F.lit(False).alias("indexed")
    )
    reference = routes.select(
        "source_id", "source_block", "shard", replica, F.lit(True)
    )
    return materialize(probes.union(reference).distinct())


def _extract_passages(
    docs: DataFrame, assignments: DataFrame, min_words: int
) -> DataFrame:
    """Extract each assigned block as space-joined words, deduplicating rows within each task."""
    blocks = F.collect_list(F.struct("block", "shard", "copy", "indexed")).alias(
        "wanted"
    )
    rows = lookup_wide(docs, assignments.groupBy("doc_id").agg(blocks), "doc_id")

    def extract_blocks(batches: Batches) -> Batches:
        for batch in _deduplicate_batches(slice_text_batches(batches)):
            words, requested = (
                TokenizedTexts.of(batch["text"]),
                batch["wanted"].flatten(),
            )
            row_indices = batch["wanted"].value_parent_indices().to_numpy()
            starts = requested.field("block").to_numpy() * BLOCK_WINDOWS
            # Rows that share an id also receive each other's blocks, which may be out of bounds.
            in_bounds = starts + min_words <= words.counts[row_indices]
            requested, row_indices, starts = (
                requested.filter(in_bounds),
                row_indices[in_bounds],
                starts[in_bounds],
            )
            ends = np.minimum(
                starts + BLOCK_WINDOWS + min_words - 1, words.counts[row_indices]
            )
            data, offsets = words.joined()
            byte_starts, byte_ends = (
                offsets[words.bounds[row_indices] + pos].tolist()
                for pos in (starts, ends)
            )
            passages = [
                data[start : end - 1].tobytes()
                for start, end in zip(byte_starts, byte_ends)
            ]
            yield pa.record_batch(
                {
                    "row": batch["row"].take(row_indices),
                    **{
                        name: requested.field(name)
                        for name in ("shard", "copy", "indexed")
                    },
                    "start": starts,
                    "passage": pa.array(passages, pa.binary()).view(pa.string()),
                }
            )

    return rows.select("row", "text", "wanted").mapInArrow(
        extract_blocks, _PASSAGE_SCHEMA
    )


def _deduplicate_batches(batches: Batches) -> Batches:
    seen = set()
    for batch in batches:
        keys = zip(*(field.to_pylist() for field in batch["row"].flatten()))
        unseen = {key: index for index, key in enumerate(keys) if key not in seen}
        seen.update(unseen)
        if unseen:
            yield batch.take(list(unseen.values()))


def _passages_and_ids(blocks: pa.Table) -> tuple[pa.Array, np.ndarray]:
    return (
        blocks["passage"].combine_chunks(),
        pc.struct_field(blocks["row"], "id").to_numpy(),
    )


def _match_blocks(
    automaton: SuffixAutomaton, blocks: pa.Table, min_words: int
) -> pa.Table:
    block_indices, starts, ends = automaton.maximal_matches(
        *_passages_and_ids(blocks), min_words
    )
    row_keys = blocks["row"].take(block_indices)
    block_starts = blocks["start"].to_numpy()[block_indices]
    return pa.table(
        {"row": row_keys, "start": starts + block_starts, "end": ends + block_starts}
    )


def _match_by_broadcast(
    reference: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    """Build each shard's automaton in a task, then broadcast them all to match the probe blocks."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        arrays = tuple(SuffixAutomaton.build(*_passages_and_ids(shard)))
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [pickle.dumps(arrays)]}
        )

    serialized = reference.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    automata = {shard: pickle.loads(arrays) for shard, arrays in serialized.collect()}
    broadcast_automata = probes.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Batches) -> Batches:
        for batch in batches:
            for blocks in _split_by_shard(pa.table(batch)):
                automaton = SuffixAutomaton(
                    *broadcast_automata.value[blocks["shard"][0].as_py()]
                )
                yield from _match_blocks(automaton, blocks, min_words).to_batches()

    return probes.mapInArrow(match_batches, _SPAN_SCHEMA)


def _split_by_shard(blocks: pa.Table) -> Iterator[pa.Table]:
    blocks = blocks.sort_by("shard")
    starts = np.flatnonzero(run_start_mask(blocks["shard"].to_numpy()))
    return map(blocks.slice, starts, np.diff(starts, append=blocks.num_rows))


def _match_by_replication(passages: DataFrame, min_words: int) -> DataFrame:
    """Build one automaton per shard replica, in the task that matches that replica's probe blocks."""

    def match_replica(blocks: pa.Table) -> pa.Table:
        reference = blocks.filter(pc.field("indexed"))
        probes = blocks.filter(~pc.field("indexed"))
        return _match_blocks(
            SuffixAutomaton.build(*_passages_and_ids(reference)), probes, min_words
        )

    return passages.groupBy("shard", "copy").applyInArrow(match_replica, _SPAN_SCHEMA)


def find_repeated_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns ``row`` (the document's ``row_key``) and the word offsets ``start`` and ``end``.
    A long span is returned as overlapping parts, one per block.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row"), "text"
    ).dropna()
    routes = materialize(route_blocks(docs, min_words))
    block_count = routes.select("source_id", "source_block").distinct().count()
    assignments = _assign_blocks_to_shards(
        routes, max(math.ceil(block_count / SHARD_BLOCKS), 1)
    )
    passages = _extract_passages(docs, assignments, min_words)

    remaining_bytes = (
        MAX_BROADCAST_BYTES - block_count * (BLOCK_WINDOWS + min_words) * BYTES_PER_WORD
    )
    if remaining_bytes >= 0:
        passages = materialize(passages)
        reference = passages.filter("indexed").drop("copy").distinct()
        if (
            reference.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
        ) <= remaining_bytes:
            return _match_by_broadcast(
                reference, passages.filter("NOT indexed"), min_words
            )
    return _match_by_replication(passages, min_words)


def _strip_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, spans = TokenizedTexts.of(batch["text"]), batch["spans"].flatten()
        span_doc_offsets = np.repeat(
            words.bounds[:-1], batch["spans"].value_lengths().fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(
                spans.field(name).to_numpy() + span_doc_offsets,
                minlength=len(words.starts) + 1,
            )
            for name in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        row_indices = words.owners()

        run_bounds = np.append(
            np.flatnonzero(run_start_mask(is_removed, row_indices)), len(is_removed)
        )
        starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
        ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
        doc_offsets = words.bounds[row_indices[starts]]
        merged_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, words.bounds).astype(np.int32)

        data, offsets = words.joined()
        sizes = np.diff(offsets)
        text_offsets = sizes_to_offsets(sizes * ~is_removed)[words.bounds]
        kept_text = binary_array(
            data[np.repeat(~is_removed, sizes)], text_offsets
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.sum_per_text(is_removed),
                "kept_text": pc.binary_slice(kept_text, 0, -1).view(pa.string()),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, merged_spans),
            }
        )


def remove_repeated_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove spans that also occur in an earlier document, returning one row per input row.

    The columns are ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``removed_spans``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in the original
    text of a document with a smaller id. Texts are split on ASCII whitespace, and the remaining
    words are joined by single spaces. A null text has no words. Repeats within a document, or between
    rows with the same id, are kept. Rows with a null id are excluded from both sides of the match.
    Other columns are ignored. Empty input produces an empty result.
    """
    spans = materialize(find_repeated_spans(docs, min_words))
    spans_by_row = spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
    rows = lookup_wide(rows, spans_by_row, "row", "left").drop("row")
    return rows.mapInArrow(
        _strip_spans,
        "doc_id long, n_words long, n_removed long, kept_text string, "
        "removed_spans array<struct<start: long, end: long>>",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its remaining text."""
    result = remove_repeated_spans(read_table(spark, sf_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return result.select("doc_id", "n_words", "n_removed", digest)
