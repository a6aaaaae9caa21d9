"""Tests for token pieces against direct tokenizer output, and bin packing against lower bounds."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lumigrid.llm.packing import (
    ROUNDING_ORDERS,
    assemble_sequences,
    best_fit_decreasing,
    best_fit_packing,
    bin_count_lower_bound,
    pack_pieces,
    build_packing_plan,
)
from lumigrid.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_documents
from tests.llm.helpers import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)

FRAGMENTS = [
    *" \n\t.,'!é×я中😀\u00a0\u2003\x85\x1c<7",
    "  ",
    "'s",
    "the",
    "Word",
    "<|endoftext|>",
]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(
        Path(tokenizer_path()).read_text(encoding="utf-8"), words_apart=True
    )


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@example(["a\n\n", "b\xa0 ", "c"])
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 21), min_size=1, max_size=7), st.integers(21, 24))
@settings(deadline=None, max_examples=300)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    bound = bin_count_lower_bound(*np.unique(lengths, return_counts=True), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize("capacity, count", [(20, 9), (61, 40), (100, 25), (701, 1500)])
def test_lower_bound_matches_brute_force_over_all_cutoffs(capacity, count):
    def dual_feasible_weight(length, order):
        if order is None or length * (order + 1) % capacity == 0:
            return Fraction(length, capacity)
        return Fraction(length * (order + 1) // capacity, order)

    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, count)
    scale = capacity * math.lcm(*ROUNDING_ORDERS)
    bounds = []
    for order in (None, *ROUNDING_ORDERS):
        weights = np.array(
            [
                int(dual_feasible_weight(length, order) * scale)
                for length in range(capacity + 1)
            ]
        )
        for cutoff in range(capacity // 2 + 1):
            mapped = np.where(
                lengths > capacity - cutoff, capacity, lengths * (lengths >= cutoff)
            )
            bounds.append(math.ceil(Fraction(int(weights[mapped].sum()), scale)))
    assert bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    ) == max(bounds)


def test_job_packs_every_document(spark, tiny_dir):
    plan = best_fit_packing(spark, tiny_dir)
    assert plan.schema.simpleString().startswith(
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint"
    )
    expected_doc_ids = Counter(stored(tiny_dir, "documents", "doc_id"))
    assert row_multiset(plan.filter("piece = 0"), "doc_id") == expected_doc_ids


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34]), np.array([30]), 100) == 15
    assert bin_count_lower_bound(np.array([45, 60]), np.array([10, 10]), 100) == 15


def test_best_fit_selects_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 7, 4, 5]), 10).tolist() == [1, 0, 1, 1]


def test_plan_covers_every_token_once_and_is_near_optimal(spark, encoder, tiny_dir):
    boundary_rows = enumerate(
        ("a" + " a" * (count - 1) for count in (2047, 2048, 4095)), 700
    )
    rows = [
        *stored(tiny_dir, "documents", "doc_id", "text"),
        *boundary_rows,
        *edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            piece_ids = np.array(ids[max(end - 2048, 0) : end], "<u4")
            expected[
                doc_id,
                piece,
                end - len(piece_ids),
                len(piece_ids),
                zlib.crc32(piece_ids),
            ] += 1
    plan = build_packing_plan(documents(spark, rows))
    assert (
        row_multiset(plan, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    plan_rows = plan.collect()
    bound = bin_count_lower_bound(
        *np.unique([row.length for row in plan_rows], return_counts=True), 2048
    )
    assert (
        {count_gapless_sequences(plan_rows, 2048) - bound}
        == {row.gap for row in plan_rows}
        <= {0, 1}
    )


def test_cross_partition_exchange_reduces_sequence_count(spark):
    rng = random.Random(0)
    lengths = [rng.randint(20, 80) for _ in range(600)]
    pieces = spark.createDataFrame(
        pa.table(dict.fromkeys(["length", "offset", "item"], lengths))
    )
    baseline, exchanged = (
        pack_pieces(pieces, 100, 30, limit).collect() for limit in (0, 2)
    )
    assert sorted(row.item for row in exchanged) == sorted(lengths)
    assert count_gapless_sequences(exchanged, 100) < count_gapless_sequences(
        baseline, 100
    )


def test_assembles_sequences_with_custom_tokenizer(spark):
    path = tokenizer_path("word_bpe_49k.json")
    text = generate_text(0, 10)
    pieces = tokenize_documents(
        documents(spark, [(1, text), (2, text)]), path, 500, end_id=7
    )
    (sequence,) = assemble_sequences(pack_pieces(pieces, 500)).collect()
    ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + ids
    assert (sorted(sequence.doc_ids), sequence.offsets) == ([1, 2], [0, len(ids)])


def test_rejects_null_and_out_of_range_lengths(spark):
    with pytest.raises(ValueError, match="3 rows"):
        pack_pieces(spark.createDataFrame(pa.table({"length": [None, 0, 5, 11]})), 10)


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []
