"""Test SimHash fingerprints, pigeonring filtering and components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lumigrid.llm import simhash
from lumigrid.llm.components import connected_components
from lumigrid.llm.simhash import Pigeonring, drop_near_duplicates, near_duplicate_groups
from tests.llm.helpers import (
    assert_rows_preserved,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance 3."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_near_duplicate_groups_match_brute_force(spark, tiny_dir):
    base = generate_text("base", 900).split()
    variants = [
        " ".join(base[:i] + ["Edit"] + base[i + 1 :]) for i in range(0, 900, 30)
    ]
    rows = stored(tiny_dir, "documents", "doc_id", "text") + edge_case_rows()
    rows += enumerate([*variants, "ONE", "one two", "É é", "a b c a b c"], 500)
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components(value for _, value in fingerprints)

    def min_doc_id(value):
        ids = [
            key
            for key, other in fingerprints
            if other in groups[value] and key is not None
        ]
        return min(ids, default=None)

    assert max(map(len, groups.values())) > 3
    result = near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in result
    )
    assert actual == Counter(
        (doc_id, value, min_doc_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    "distance, chain", [(0, 5), (1, 5), (2, 3), (3, 1), (3, 5), (3, 8)]
)
def test_pigeonring_filter_has_no_false_negatives(distance, chain):
    ring = Pigeonring.of(distance, chain)
    flips = (
        bits for size in range(distance + 1) for bits in combinations(range(64), size)
    )
    differences = np.uint64([sum(1 << bit for bit in bits) for bits in flips])
    assert len(ring.viable(differences, ring.first_table(differences))) == len(
        differences
    )


def test_chains_prune_candidates_that_share_a_key():
    ring = Pigeonring.of()
    noise = (
        np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
        & ~ring.key_masks[0]
    )
    assert len(ring.viable(noise, np.zeros(len(noise), np.intp))) < 500


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    monkeypatch.setattr(simhash, "COUNTED_ONE_IN", 1)
    rng = random.Random(0)
    values = {rng.getrandbits(22) - 2**63 for _ in range(400)}
    df = spark.createDataFrame(pa.table({"fingerprint": list(values)}))
    tiles = (
        simhash._assign_tiles(df, Pigeonring.of())
        .groupBy("table", "key", "tile")
        .count()
    )
    assert tiles.groupBy().max("count").first()[0] < 150
    parents = connected_components(simhash.link_fingerprints(df, Pigeonring.of()))
    roots = {value: min(group) for value, group in components(values).items()}
    assert dict(parents.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_path_and_star_graphs_each_form_one_component(spark, many_partitions):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 300))]
    parents = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
    assert sorted(parents.collect()) == sorted(expected.items())


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 60) for seed in range(4))
    expected = [(2, first), (7, second), (None, third), (8, None), (5, fourth)]
    duplicates = [
        (5, first.replace("a", "A")),
        (None, first),
        (7, second),
        (None, third),
        (9, " "),
    ]
    assert_rows_preserved(
        drop_near_duplicates(documents(spark, duplicates + expected)), expected
    )


def test_job_formats_fingerprints_as_16_hex_digits(spark, tiny_dir):
    result = simhash.simhash_near_dedup(spark, tiny_dir)
    texts = stored(tiny_dir, "documents", "doc_id", "text")
    assert result.dtypes[1:] == [("fingerprint", "string"), ("component_id", "bigint")]
    actual = dict(result.select("doc_id", "fingerprint").collect())
    assert actual == {doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts}
    assert {"0", "f"} <= {digits[0] for digits in actual.values()}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
