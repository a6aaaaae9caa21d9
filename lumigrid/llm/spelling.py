"""Group rare spelling variants under a frequent word at edit distance 1.

Word pairs are found by composing the vocabulary's finite-state acceptor with a one-edit transducer
and the acceptor again. No task holds the whole automaton. Pairs are partitioned by the length of
the shorter word and by a range of edit positions. Outside that range both words share a prefix and
a suffix, so each partition corresponds to one initial state: the state reached after its prefix,
which accepts the infixes that its suffix completes. Each partition's acceptor is built, minimised
and composed within a single task.

Oversized partitions are split by halving their range, which extends the prefix or the suffix, until
they are small enough. Every pair belongs to exactly one partition, and words are never compared
pairwise.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, skewed_join, spread
from lumigrid.llm.acceptor import Acceptor
from lumigrid.llm.corpus import Batches
from lumigrid.session import materialize

LETTER_REGEX = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
PAIRS_PER_BATCH = 10_000
# An acceptor may need one state per letter, so a few very long words can also overload a partition.
PARTITION_LETTERS = 250_000

# A partition holds the pairs whose shorter word has ``size`` letters and is edited in [low, high).
_PARTITION_KEYS = ["size", "low", "high", "head", "tail"]
_RANGE_KEYS = ["partition", "low", "high"]
_PAIR_COLUMNS = ["word", "n", "near", "near_n"]


def word_occurrences(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Null or empty texts produce no rows, and long texts are not truncated.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_REGEX}{{{max(min_length, 1)},}}"), 0
    )
    lowercased = F.translate("word", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _add_prefix_and_suffix(words: DataFrame) -> DataFrame:
    """Add the prefix (``head``) and suffix (``tail``) outside the edit range, and the partition hash."""
    prefix = F.expr("left(word, low)")
    suffix = F.expr("right(word, size - high)")
    with_affixes = words.withColumns({"head": prefix, "tail": suffix})
    return with_affixes.withColumn("partition", F.xxhash64(*_PARTITION_KEYS))


def _partition_vocabulary(vocabulary: DataFrame, partition_words: int) -> DataFrame:
    """Assign each word to the partitions where it can be the shorter or the longer word of a pair.

    A single-position range cannot be split, but its words differ in at most two letters. A partition
    with only one word needs no acceptor, regardless of the word's length.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    pending = vocabulary.select("word", "n", sizes).selectExpr(
        "*", "0 AS low", "size + 1 AS high"
    )
    midpoint = "int((low + high) div 2)"
    split_expr = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
    word_count = F.col("count")
    letter_count = F.col("count") * (F.col("high") - F.col("low") + 1)
    is_oversized = (word_count > partition_words) | (
        (word_count > 1) & (letter_count > PARTITION_LETTERS)
    )
    finalized = []
    while True:
        pending = _add_prefix_and_suffix(pending)
        counts = pending.filter("high - low > 1").groupBy(_RANGE_KEYS).count()
        oversized = materialize(counts.filter(is_oversized))
        if not (oversized_count := oversized.count()):
            return reduce(DataFrame.unionByName, finalized, pending)
        pending = materialize(
            lookup(pending, oversized, _RANGE_KEYS, "left", at_most=oversized_count)
        )
        finalized.append(pending.filter("count IS NULL").drop("count"))
        pending = pending.filter("count IS NOT NULL").selectExpr(
            "word", "n", "size", split_expr
        )


def _find_partition_pairs(
    partition_key: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    size, low, high, _, suffix = partition_key
    words = sorted(
        (word[low : len(word) - len(suffix)], word, n) for word, n, *_ in rows
    )
    if len(words) > 1:
        for shorter_idx, other_idx, edit_pos in Acceptor(
            [infix for infix, *_ in words]
        ).one_edit_pairs():
            if low + edit_pos < high and len(words[shorter_idx][1]) == size:
                yield *words[shorter_idx][1:], *words[other_idx][1:]


def _find_pairs_in_batches(batches: Batches) -> Batches:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    partitions = groupby(rows, itemgetter(slice(2, None)))
    pairs = chain.from_iterable(
        _find_partition_pairs(*partition) for partition in partitions
    )
    while batch_pairs := list(islice(pairs, PAIRS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_pairs)), names=_PAIR_COLUMNS)


def find_one_edit_pairs(
    vocabulary: DataFrame, partition_words: int = 20_000
) -> DataFrame:
    """Return one row for each pair of the distinct ``word`` values at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Each row holds ``word`` and ``near``,
    with their counts ``n`` and ``near_n``. Each acceptor is limited to ``partition_words`` words and
    ``PARTITION_LETTERS`` letters; these limits do not affect the result.
    """
    partitioned = spread(
        _partition_vocabulary(vocabulary, partition_words), "partition"
    )
    rows = partitioned.sortWithinPartitions("partition", *_PARTITION_KEYS).select(
        "word", "n", *_PARTITION_KEYS
    )
    return rows.mapInArrow(
        _find_pairs_in_batches, "word string, n long, near string, near_n long"
    )


def _resolve_roots(edges: DataFrame, max_depth: int) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the hops per join."""
    for _ in range(math.ceil(math.log2(max(max_depth, 1)))):
        joined = skewed_join(edges, edges.toDF("root", "further"), ["root"], "left")
        edges = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
    return edges


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    **search_options,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling, given one row per occurrence.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences (``n``) are
    included. ``n_near`` is the number of neighbours at edit distance 1. The most frequent neighbour,
    with ties broken by code point order, becomes the word's ``form`` if its count ``form_n`` is at
    least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain
    of forms, or the word itself if it has no form.

    Null words and other columns are ignored. Empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or they could form a circle"
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.col("n") >= min_count) & (F.length("word") >= min_length)
    vocabulary = materialize(word_counts.filter(is_eligible))

    symmetrize_expr = f"stack(2, word, n, near, near_n, near, near_n, word, n) AS ({', '.join(_PAIR_COLUMNS)})"
    pairs = find_one_edit_pairs(vocabulary, **search_options).selectExpr(
        symmetrize_expr
    )
    is_dominant = F.col("near_n") >= dominance * F.col("n")
    words = (
        vocabulary.unionByName(pairs, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            F.count("near").alias("n_near"),
            F.min(F.when(is_dominant, F.struct(-F.col("near_n"), "near"))).near.alias(
                "form"
            ),
            F.max(F.when(is_dominant, F.col("near_n"))).alias("form_n"),
        )
    )
    words = materialize(words)

    # Counts grow by at least a factor of ``dominance`` along each edge, which bounds the chain depth.
    variants = words.filter(F.col("form").isNotNull())
    count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    roots = _resolve_roots(
        variants.selectExpr("word", "form AS root"),
        round(math.log(count_ratio, dominance)),
    )
    root = F.coalesce("root", "word").alias("root")
    return words.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )
