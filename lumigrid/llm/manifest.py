"""Merkle manifest of a corpus: a root hash covering all rows, and an inclusion proof per row.

Each source has its own Merkle tree with rows as leaves, and the roots of those trees (subroots) are
the leaves of a top-level tree. Each level is built by pivoting on the child slot: conditional
aggregates put a parent's children into one column per slot. The parent's digest is the hash of all
slot columns, and a child's siblings are the columns other than its own.

Only digests are shuffled. Proofs are propagated from parent to children, so each join key is shared
by at most one parent's children, which avoids skew regardless of source size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join
from lumigrid.session import materialize
from lumigrid.sources.versions import VersionedFolder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels shrink quickly, so each is coalesced to at most one task per this many parent nodes.
PARENTS_PER_TASK = 2_000

_PARENT_KEYS = ["tree", "parent"]
_PROOF_TYPE = "array<struct<before: string, after: string>>"


def _sha256(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, encoded as ``<bytes>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _sha256(*(F.coalesce(value, F.lit("-")) for value in encoded))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root by hashing a leaf with its siblings at each level of the proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256(step.before, node, step.after)
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered bottom-up and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each row's ``digest`` and a non-null ``group`` key that sorts like its source."""
    group = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("group")
    return materialize(
        docs.select(group, "doc_id", leaf_digest(fields).alias("digest"))
    )


def _assign_tree_positions(
    nodes: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, Row]:
    """Add each node's ``tree`` id (one per ``group``), tree ``width`` and ``position`` in the tree.

    Tree ids follow the sort order of the groups. Positions are computed from per-partition counts
    after range partitioning, so a large group is numbered in parallel. Also returns a row with the
    number of ``nodes`` and ``trees``, and the maximum width as ``widest``.
    """
    sorted_nodes = nodes.repartitionByRange("group", *order).sortWithinPartitions(
        "group", *order
    )
    id_columns = {
        "part": F.spark_partition_id(),
        "mark": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_nodes.withColumns(id_columns))

    window = Window.partitionBy("group")
    count = F.col("count")
    first_id = F.col("first")
    partition_stats = indexed.groupBy("group", "part").agg(F.count("*"), F.min("mark"))
    partition_stats = partition_stats.toDF(
        "group", "part", "count", "first"
    ).withColumns(
        {
            "tree": F.min(first_id).over(window),
            "width": F.sum(count).over(window),
            "shift": F.sum(count).over(window.orderBy("part")) - count - first_id,
        }
    )
    partition_stats = materialize(partition_stats)
    sizes = partition_stats.agg(
        F.sum(count).alias("nodes"),
        F.count_if(first_id == F.col("tree")).alias("trees"),
        F.max("width").alias("widest"),
    )
    position = (F.col("mark") + F.col("shift")).alias("position")
    joined = lookup(indexed, partition_stats, ["group", "part"])
    return (
        joined.select(*nodes.columns, "tree", "width", position),
        sizes.fillna(0).first(),
    )


class _MerkleForest:
    """One Merkle tree per ``group`` of nodes with a ``digest``, stored as one pivot per level.

    A level's ``width`` is the total number of child nodes in that tree at that level. A width of 1
    means the tree is complete, and its root passes through the remaining levels unchanged.
    """

    def __init__(self, nodes: DataFrame, order: Sequence[str], fanout: int) -> None:
        self._fanout = fanout
        self._slots = [f"slot_{slot}" for slot in range(fanout)]
        self._levels: list[DataFrame] = []
        self.leaves, sizes = _assign_tree_positions(nodes, order)
        nodes, leaves_per_node = self.leaves, 1
        while leaves_per_node < sizes.widest or not self._levels:
            leaves_per_node *= fanout
            tasks = math.ceil(
                (sizes.nodes / leaves_per_node + sizes.trees + 1) / PARENTS_PER_TASK
            )
            self._levels.append(materialize(self._pivot(nodes).coalesce(tasks)))
            nodes = self._parents(self._levels[-1])
        self.roots = nodes.select("tree", "digest")

    def prove(self, rows: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` to rows that reference a leaf by ``tree`` and ``position``.

        ``root_proofs`` has one row per ``tree`` with the ``proof`` of its root, which becomes the
        suffix of each leaf's proof. Its other columns are also propagated to the leaves. Rows that
        match no leaf get nulls.
        """
        paths = root_proofs.withColumn("position", F.lit(0).cast("long"))
        for level in reversed(self._levels):
            parents = level.join(
                paths.withColumnRenamed("position", "parent"), _PARENT_KEYS
            )
            paths = self._children(parents).select(paths.columns)
        joined = skewed_join(self._in_slots(rows), parents, _PARENT_KEYS, "left")
        root_columns = root_proofs.drop("tree").columns
        return joined.withColumn("proof", self._child_proof()).select(
            *rows.columns, *root_columns
        )

    def _in_slots(self, nodes: DataFrame) -> DataFrame:
        parent = F.expr(f"position div {self._fanout}")
        slot = F.col("position") % self._fanout
        return nodes.withColumns({"parent": parent, "slot": slot})

    def _pivot(self, nodes: DataFrame) -> DataFrame:
        columns = (
            F.max(F.when(F.col("slot") == slot, F.col("digest"))).alias(name)
            for slot, name in enumerate(self._slots)
        )
        return self._in_slots(nodes).groupBy(*_PARENT_KEYS, "width").agg(*columns)

    def _parents(self, level: DataFrame) -> DataFrame:
        digest = F.when(F.col("width") > 1, _sha256(*self._slots)).otherwise(
            F.col("slot_0")
        )
        width = F.expr(f"(width - 1) div {self._fanout} + 1")
        return level.select("tree", "parent", width, digest).toDF(
            "tree", "position", "width", "digest"
        )

    def _children(self, parents: DataFrame) -> DataFrame:
        exploded = F.posexplode(F.array_compact(F.array(*self._slots))).alias(
            "slot", "digest"
        )
        position = F.col("parent") * self._fanout + F.col("slot")
        columns = {"position": position, "proof": self._child_proof()}
        return parents.select("*", exploded).withColumns(columns)

    def _child_proof(self) -> Column:
        """Prepend the sibling digests on either side of ``slot`` to the parent's ``proof``."""
        child_slot = F.col("slot")
        slots = list(enumerate(map(F.col, self._slots)))
        before = F.concat_ws(
            "", *(F.when(child_slot > slot, digest) for slot, digest in slots)
        )
        after = F.concat_ws(
            "", *(F.when(child_slot < slot, digest) for slot, digest in slots)
        )
        extended = F.array_prepend(
            "proof", F.struct(before.alias("before"), after.alias("after"))
        )
        return F.when(F.col("width") > 1, extended).otherwise(F.col("proof"))


class Manifest:
    """Merkle trees over a corpus with ``doc_id``, ``source`` and the other ``fields``.

    Sources are sorted by their UTF-8 bytes, nulls first. Within a source, rows are sorted by id,
    nulls first, with ties broken by leaf digest. Each run of ``fanout`` consecutive nodes is hashed
    into a parent until one node remains, so the subroot of a single-row source is that row's leaf.
    Null and empty fields hash differently, texts are hashed in full, duplicate rows each get a
    leaf, and other columns are ignored. An empty table has no proofs, and its ``root`` is None.
    """

    def __init__(
        self, docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 16
    ) -> None:
        self._build(_build_leaves(docs, fields), fields, fanout)

    @classmethod
    def _from_leaves(
        cls, leaves: DataFrame, fields: Sequence[str], fanout: int
    ) -> Manifest:
        manifest = cls.__new__(cls)
        manifest._build(leaves, fields, fanout)
        return manifest

    def _build(self, leaves: DataFrame, fields: Sequence[str], fanout: int) -> None:
        if fanout < 2:
            raise ValueError("a parent needs room for at least two children")
        self._leaves, self._fields, self._fanout = leaves, list(fields), fanout
        self._sources = _MerkleForest(leaves, ["doc_id", "digest"], fanout)
        subroots = self._sources.roots.selectExpr(
            "'' AS group", "tree AS below", "digest"
        )
        self._top = _MerkleForest(subroots, ["below"], fanout)
        self.root: str | None = next(
            (row.digest for row in self._top.roots.collect()), None
        )

    def save(self, path: str) -> None:
        """Commit the leaves as a new version at ``path``. Proofs are recomputed, not stored."""
        folder = VersionedFolder(self._leaves.sparkSession, path)
        tree_config = {"fields": self._fields, "fanout": self._fanout}
        folder.commit({"leaves": self._leaves}, root=self.root, shape=tree_config)

    @classmethod
    def load(cls, spark: SparkSession, path: str, root: str | None) -> Manifest:
        """Load the manifest saved at ``path`` with this ``root``, without reading document text.

        Only the root needs to be trusted. Leaves that do not hash to it are rejected.
        """
        folder = VersionedFolder(spark, path)
        matches = (
            v for v in reversed(folder.versions()) if folder.notes(v)["root"] == root
        )
        if (version := next(matches, None)) is None:
            raise FileNotFoundError(f"{path} holds no manifest with the root {root}")
        leaves = folder.read("leaves", version)
        manifest = cls._from_leaves(leaves, **folder.notes(version)["shape"])
        if manifest.root != root:
            raise ValueError(
                f"the leaves in {path} were changed: they lead to {manifest.root}"
            )
        return manifest

    def updated(self, docs: DataFrame, removed: DataFrame | None = None) -> Manifest:
        """Return a new manifest with upserts and deletes applied, reading only the incoming rows.

        ``docs`` replace all existing rows with the same ids, in any source. Rows with any other
        ``doc_id`` listed in ``removed`` are deleted. Deleting an unknown id is a no-op, and rows
        with a null id are append-only. This manifest is not modified.
        """
        new_leaves = _build_leaves(docs, self._fields)
        ids = new_leaves.select("doc_id")
        if removed is not None:
            ids = ids.union(removed.select("doc_id"))
        unchanged = lookup(
            self._leaves, materialize(ids.distinct()), "doc_id", "left_anti"
        )
        leaves = materialize(new_leaves.unionByName(unchanged))
        return self._from_leaves(leaves, self._fields, self._fanout)

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ, with ``n_added``, ``n_removed`` and ``change``.

        ``change`` is ``added``, ``removed``, or ``changed`` if rows were both added and removed.
        Duplicate rows are counted individually, and rows with a null id are grouped together.
        Leaves are only compared for sources whose subroots differ.
        """
        if self._fields != previous._fields:
            raise ValueError(
                f"leaves of {self._fields} and of {previous._fields} never agree"
            )

        def diff_counts(new: DataFrame, old: DataFrame) -> DataFrame:
            signed = new.withColumn("sign", F.lit(1)).union(
                old.withColumn("sign", F.lit(-1))
            )
            return (
                signed.groupBy(new.columns)
                .agg(F.sum("sign").alias("n"))
                .filter("n != 0")
            )

        changed = (
            diff_counts(self._subroots(), previous._subroots())
            .select("group")
            .distinct()
        )
        changed = materialize(changed)
        leaves = (
            lookup(side._leaves, changed, "group", "left_semi")
            for side in (self, previous)
        )
        counts = F.expr("sum(greatest(n, 0)) AS n_added"), F.expr(
            "-sum(least(n, 0)) AS n_removed"
        )
        change = (
            "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' END"
        )
        counts_by_id = diff_counts(*leaves).groupBy("doc_id").agg(*counts)
        return counts_by_id.withColumn(
            "change", F.coalesce(F.expr(change), F.lit("changed"))
        )

    def subroots(self) -> DataFrame:
        """Return ``source``, ``n_rows`` and ``subroot``. Corpora differ only where these differ."""
        source = F.when(F.col("group") != "", F.substr("group", F.lit(2))).alias(
            "source"
        )
        return self._subroots().select(source, "n_rows", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and the inclusion ``proof`` for each row.

        A proof lists the siblings ``before`` and ``after`` the row's node, from the leaf upwards,
        in the format that ``compute_root_from_proof`` expects.
        """
        return self._proved(self._entries()).drop("tree", "position")

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify a copy of any subset of the rows, in any order, against the root.

        Each received row is matched to the first identical row in the manifest, falling back to the
        first with the same id, and gets that row's ``proofs`` columns and the ``root``.
        ``folded_root`` is the root computed from the received row's own leaf and that proof, and
        ``verified`` is whether it equals ``root``. Unmatched rows have no proof and fail
        verification.
        """
        entries = self._entries()
        first_entry = F.min(F.struct("tree", "position", "leaf"))
        by_digest = entries.groupBy(F.col("leaf").alias("shown")).agg(
            first_entry.alias("equal")
        )
        by_id = entries.groupBy("doc_id").agg(first_entry.alias("namesake"))
        rows = received.select("doc_id", leaf_digest(self._fields).alias("shown"))
        for join_key, originals in (("shown", by_digest), ("doc_id", by_id)):
            rows = skewed_join(rows, originals, [join_key], "left")
        rows = rows.withColumn("original", F.coalesce("equal", "namesake"))

        root = F.lit(self.root).cast("string").alias("root")
        computed_root = compute_root_from_proof("shown", "proof").alias("folded_root")
        with_proofs = self._proved(rows.select("doc_id", "shown", "original.*"))
        result = with_proofs.select(
            "doc_id", "leaf", "subroot", root, "proof", computed_root
        )
        return result.withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def _subroots(self) -> DataFrame:
        first_leaves = self._sources.leaves.filter("position = 0").select(
            "tree", "group", "width"
        )
        group_roots = first_leaves.join(self._sources.roots, "tree")
        return group_roots.selectExpr("group", "width AS n_rows", "digest AS subroot")

    def _entries(self) -> DataFrame:
        return self._sources.leaves.selectExpr(
            "doc_id", "digest AS leaf", "tree", "position"
        )

    def _proved(self, rows: DataFrame) -> DataFrame:
        root_proof = self._top.roots.select(
            "tree", F.array().cast(_PROOF_TYPE).alias("proof")
        )
        subroots = self._top.leaves.selectExpr(
            "below", "digest AS subroot", "tree", "position"
        )
        subroot_proofs = self._top.prove(subroots, root_proof).selectExpr(
            "below AS tree", "subroot", "proof"
        )
        return self._sources.prove(rows, subroot_proofs)
