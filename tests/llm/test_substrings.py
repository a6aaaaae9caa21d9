"""Test suffix automata and duplicate span removal against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumigrid.llm import routing, substrings
from lumigrid.llm.suffix_automaton import SuffixAutomaton
from tests.llm.helpers import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    stored,
    split_words,
)

LONGS = st.integers(-(2**63), 2**63 - 1)
PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=12)),
    min_size=1,
    max_size=5,
)


def remove_duplicate_spans(rows, n=13):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    min_ids = {}
    for doc_id, text in rows:
        for gram in extract_ngrams(text) if doc_id is not None else []:
            min_ids[gram] = min(doc_id, min_ids.get(gram, doc_id))
    for doc_id, text in rows:
        ngrams = extract_ngrams(text) if doc_id is not None else []
        removed = {
            i + k
            for i, gram in enumerate(ngrams)
            if min_ids[gram] < doc_id
            for k in range(n)
        }
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, len(split_words(text)), len(removed), " ".join(kept_words)


@given(PASSAGES, PASSAGES)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    reference, queries
):
    def to_columns(rows):
        return pa.array([" ".join(text) for _, text in rows]), np.array(
            [key for key, _ in rows]
        )

    def match_length(doc_id, prefix):
        earlier = [text for key, text in reference if key < doc_id]
        sizes = range(1, len(prefix) + 1)
        return max(
            (n for n in sizes if any(prefix[-n:] in text for text in earlier)),
            default=0,
        )

    actual, _ = SuffixAutomaton.build(*to_columns(reference)).matching_statistics(
        *to_columns(queries)
    )
    expected = [
        match_length(key, text[: i + 1])
        for key, text in queries
        for i in range(len(text))
    ]
    assert actual.tolist() == expected


@given(
    st.lists(
        st.lists(st.tuples(LONGS, LONGS, LONGS), min_size=1), min_size=1, max_size=3
    ),
    st.lists(st.tuples(LONGS, LONGS, LONGS, LONGS), max_size=3),
    st.sampled_from([routing.MIN_BUCKETS, 1_000, 20_000_000]),
)
@settings(deadline=None)
def test_payload_round_trip_preserves_windows_and_routes(batches, routes, num_buckets):
    route_array = np.array(routes, np.int64).reshape(-1, 4).T
    packed = [
        routing.pack_payloads(np.int64(sorted(batch)).T, route_array, num_buckets)
        for batch in batches
    ]
    payloads = pa.Table.from_batches(packed)
    actual_windows = Counter()
    actual_routes = Counter()
    for bucket in set(payloads["bucket"].to_pylist()):
        bucket_windows, bucket_routes = routing.unpack_payloads(
            payloads.filter(pc.field("bucket") == bucket)
        )
        actual_windows.update((bucket, *window) for window in bucket_windows.T.tolist())
        actual_routes.update(map(tuple, bucket_routes.T.tolist()))
    width = -(-(2**64) // num_buckets)
    assert width <= 2**56 and actual_routes == Counter(routes * len(batches))
    assert actual_windows == Counter(
        (digest % 2**64 // width, digest % 2**56, *rest)
        for batch in batches
        for digest, *rest in batch
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_span_removal_matches_reference(spark, monkeypatch, broadcast):
    monkeypatch.setattr(substrings, "SHARD_BLOCKS", 4)
    if not broadcast:
        monkeypatch.setattr(substrings, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(substrings, "BLOCKS_PER_COPY", 10)
        monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    rng = random.Random(0)
    source = generate_text("source", 400).split()
    rows = [
        (-5, "\n".join(source)),
        (None, " ".join(source)),
        (90, "z " * 200),
        (91, "z " * 13),
    ]
    for doc_id in range(60):
        start = rng.randrange(300)
        size = rng.choice([12, 13, 14, 70, 100])
        quoted = "  ".join(source[start : start + size])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id)} {quoted}\t{generate_text('common', 20)}",
            )
        )
    rows += [
        (200 + n, " ".join(rng.choices("ab", k=150))) for n in range(10)
    ] + edge_case_rows()
    rows += [
        (9011, generate_text("long", 300)),
        (300, generate_text("own", 20) + " " + generate_text("own", 20)),
    ]
    rng.shuffle(rows)
    result = substrings.remove_repeated_spans(documents(spark, rows))
    columns = ["doc_id", "n_words", "n_removed", "kept_text"]
    assert row_multiset(result, *columns) == Counter(remove_duplicate_spans(rows))


def test_two_stage_routing_finds_all_duplicate_spans(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", routing.MIN_BUCKETS)
    monkeypatch.setattr(routing, "BUCKET_BYTES", 50)
    monkeypatch.setattr(routing, "COMBINED_BYTES", 4_000)
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(n * 7 % 31 + 0.5, 13)} {generate_text(-n, 9)}",
        )
        for n in range(90)
    ]
    assert routing.compute_fan_outs(sum(len(text) for _, text in rows) // 50)[1] > 2
    result = substrings.remove_repeated_spans(documents(spark, rows))
    assert row_multiset(result.drop("removed_spans")) == Counter(
        remove_duplicate_spans(rows)
    )


def test_payload_overhead_stays_low_at_100_tb():
    rng = np.random.default_rng(0)
    count = routing.COMBINED_BYTES // 6
    hashes = np.sort(rng.integers(-(2**63), 2**63 - 1, count))
    windows = np.stack(
        [hashes, rng.integers(0, 2000, count), rng.integers(0, 9, count)]
    )

    def packed_bytes(num_buckets):
        return routing.pack_payloads(
            windows, np.zeros((4, 0), np.int64), num_buckets
        ).nbytes

    fan_outs = routing.compute_fan_outs(10**14 // routing.BUCKET_BYTES)
    assert max(map(packed_bytes, fan_outs)) < 1.05 * packed_bytes(routing.MIN_BUCKETS)


def test_spans_are_maximal_across_blocks(spark):
    shared = generate_text("shared", 200)
    docs = documents(
        spark, [(1, shared), (2, f"x y {shared} z {shared}"), (3, shared)], parts=1
    )
    rows = substrings.remove_repeated_spans(docs, min_words=50).collect()
    spans = {row.doc_id: row.removed_spans for row in rows}
    assert spans == {1: [], 2: [(2, 202), (203, 403)], 3: [(0, 200)]}


def test_removes_all_duplicate_spans_across_partitions(spark):
    quote = generate_text("quote", 13)
    filler = generate_text("between", 300)
    earlier = [(1, quote)]
    later = [(2, f"{quote} {filler} {quote}")]
    docs = documents(spark, earlier + later).repartitionByRange(2, "doc_id")
    result = substrings.remove_repeated_spans(docs)
    assert dict(result.select("doc_id", "kept_text").collect()) == {1: quote, 2: filler}


def test_job_returns_sha256_of_deduplicated_text(spark, small_dir):
    deduped = remove_duplicate_spans(stored(small_dir, "documents", "doc_id", "text"))
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in deduped
    ]
    assert row_multiset(substrings.substring_dedup(spark, small_dir)) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(documents(spark, [])).collect() == []
