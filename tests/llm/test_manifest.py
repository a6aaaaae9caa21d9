"""Tests for Merkle manifests against a pure-Python reference implementation."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lumigrid.llm.corpus import read_table
from lumigrid.llm.manifest import (
    FIELDS,
    Manifest,
    compute_root_from_proof,
    proof_digest,
)
from lumigrid.sources.versions import VersionedFolder
from tests.llm.helpers import row_multiset, edge_case_rows, stored

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMNS = [
    "group",
    "tree",
    "position",
    "digest",
    "leaf",
    "proof",
    "root",
    "slot_0",
    "a.b",
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes, fanout):
    """Return the root and each node's proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            group, slot = groups[pos // fanout], pos % fanout
            proof.append(("".join(group[:slot]), "".join(group[slot + 1 :])))
        nodes, positions = [sha256(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=16):
    """Return the root and a (row, leaf, subroot, proof) tuple for each row."""

    def sort_key(row):
        doc_id, source, *_ = row
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([leaf_of(row) for row in group], fanout)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return root, [
        (row, leaf_of(row), subroot, (*proof, *subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def table(spark, rows):
    extra_columns = {name: F.lit(name) for name in INTERNAL_COLUMNS}
    return spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(extra_columns)


def assert_matches_reference(manifest, rows, fanout):
    root, entries = reference_manifest(rows, fanout)
    actual = [
        (*row[:3], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert manifest.root == root
    assert Counter(actual) == Counter((row[0], *rest) for row, *rest in entries)
    counts = Counter((row[1], subroot) for row, _, subroot, _ in entries)
    assert row_multiset(manifest.subroots()) == Counter(
        (s, n, subroot) for (s, subroot), n in counts.items()
    )


def test_sample_document_proofs_match_reference(spark, small_dir):
    manifest = Manifest(read_table(spark, small_dir, "documents"))
    assert_matches_reference(manifest, stored(small_dir, "documents", *FIELDS), 16)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_edge_case_rows_and_varying_tree_heights(
    spark, many_partitions, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    sizes = {
        None: 4,
        "": 1,
        "B": 3,
        "a": 9,
        "hot": 82,
        "é": 10,
        "ｚ": 2,
        "😀": 1,
        "+": 27,
    }
    rows = [
        (7 * i - 20, s, "en", i, f"{s} {i}")
        for s, size in sizes.items()
        for i in range(size)
    ]
    rows += [(doc_id, "odd", None, None, text) for doc_id, text in edge_case_rows()]
    assert_matches_reference(Manifest(table(spark, rows), fanout=3), rows, 3)


def test_verify_detects_modified_and_unknown_rows(spark):
    rows = [(i, f"s{i % 3}", "en", 4, f"text {i}") for i in range(60)]
    rows += [(5, "s2", "en", 4, "same id"), rows[6], (None, None, None, None, None)]
    modified_rows = [
        (0, "s0", "en", 4, "Text 0"),
        (1, "s2", "en", 4, "text 1"),
        (2, "s2", None, 4, "text 2"),
        (3, "s0", "en4", None, "text 3"),
    ]
    unknown_rows = [(99, "s0", "en", 4, "text 0"), (None, None, None, None, "")]
    manifest = Manifest(table(spark, rows))
    results = manifest.verify(
        table(spark, rows[4:] + modified_rows + unknown_rows)
    ).collect()

    assert Counter(row.doc_id for row in results if row.verified) == Counter(
        r[0] for r in rows[4:]
    )
    failed = {row.doc_id: row for row in results if not row.verified}
    assert len(results) == len(rows) + 2 and failed.keys() == {0, 1, 2, 3, 99, None}
    assert all(
        failed[i].leaf == leaf_of(rows[i]) and failed[i].folded_root for i in range(4)
    )
    assert failed[99].proof is failed[None].folded_root is None
    assert {row.root for row in results} == {reference_manifest(rows)[0]}


def test_root_can_be_recomputed_from_leaf_and_proof(spark):
    rows = [(i, "only", "en", 1, "x") for i in range(17)]
    manifest = Manifest(table(spark, rows))
    roots_df = manifest.proofs().select(
        "doc_id", compute_root_from_proof("leaf", "proof"), proof_digest("proof")
    )
    actual = {doc_id: rest for doc_id, *rest in roots_df.collect()}
    left_hash = sha256(*map(leaf_of, rows[:16]))
    right_hash = sha256(leaf_of(rows[16]))
    assert (
        {root for root, _ in actual.values()}
        == {manifest.root}
        == {sha256(left_hash, right_hash)}
    )
    assert actual[16][1] == sha256(left_hash)
    assert actual[0][1] == sha256(*map(leaf_of, rows[1:16]), right_hash)


def test_single_row_empty_input_and_invalid_fanout(spark):
    row = (-12, "wiki", None, 2, "né")
    singleton = Manifest(table(spark, [row]))
    assert singleton.root == sha256("3:-12", "4:wiki", "-", "1:2", "3:né")
    assert [entry.proof for entry in singleton.proofs().collect()] == [[]]

    empty = Manifest(table(spark, []))
    assert empty.root is None and empty.proofs().isEmpty()
    assert row_multiset(empty.verify(table(spark, [row])), "verified") == {(False,): 1}
    with pytest.raises(ValueError, match="two children"):
        Manifest(table(spark, []), fanout=1)


def test_saved_manifests_load_by_root_and_report_changes(spark, tmp_path):
    unchanged = [
        (i, f"s{i % 3}" if i % 5 else None, "en", 4, f"text {i}") for i in range(10, 40)
    ]
    removed = [
        (1, "s0", "en", 1, "old"),
        (2, "s1", "en", 1, "moved"),
        (3, "gone", None, None, None),
    ]
    added = [
        (1, "s0", "en", 1, "new"),
        (2, None, "en", 1, "moved"),
        (None, "", "", 0, ""),
    ]
    old_rows = unchanged + removed
    new_rows = unchanged + added + [unchanged[0]] * 2
    for rows in (old_rows, new_rows):
        Manifest(table(spark, rows)).save(str(tmp_path))
    roots = [reference_manifest(rows)[0] for rows in (old_rows, new_rows)]
    old_manifest, new_manifest = (
        Manifest.load(spark, str(tmp_path), root) for root in roots
    )

    assert_matches_reference(old_manifest, old_rows, 16)
    assert set(row_multiset(new_manifest.changes_since(old_manifest))) == {
        (1, 1, 1, "changed"),
        (2, 1, 1, "changed"),
        (3, 0, 1, "removed"),
        (10, 2, 0, "added"),
        (None, 1, 0, "added"),
    }
    assert new_manifest.changes_since(new_manifest).isEmpty()
    with pytest.raises(FileNotFoundError, match="no manifest"):
        Manifest.load(spark, str(tmp_path), sha256("another corpus"))


def test_incremental_update_matches_full_rebuild(spark, monkeypatch):
    rows = [(i, f"s{i % 3}", "en", 4, f"text {i}") for i in range(40)]
    rows += [rows[7], (50, "gone", "en", 1, "x"), (None, None, None, None, None)]
    upserts = [(7, "moved", None, 0, ""), *[(-1, "s0", "en", 1, "new")] * 2, rows[-1]]
    deletes_df = spark.createDataFrame(
        [(50,), (50,), (7,), (3,), (99,), (None,)], "doc_id long"
    )
    manifest = Manifest(table(spark, rows))
    assert manifest.updated(table(spark, [])).root == manifest.root

    monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    expected_rows = [row for row in rows if row[0] not in (3, 7, 50)] + upserts
    assert_matches_reference(
        manifest.updated(table(spark, upserts), deletes_df), expected_rows, 16
    )


def test_load_rejects_tampered_leaves(spark, tmp_path):
    rows = [(i, "only", "en", 1, "x") for i in range(3)]
    manifest = Manifest(table(spark, rows))
    folder = VersionedFolder(spark, str(tmp_path))
    manifest.save(folder.path)
    # Simulate tampering by dropping one leaf while keeping the original root.
    folder.commit(
        {"leaves": folder.read("leaves").filter("doc_id != 1")}, **folder.notes()
    )
    with pytest.raises(ValueError, match="were changed"):
        Manifest.load(spark, folder.path, manifest.root)
