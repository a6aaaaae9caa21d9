"""Score toxicity severity with ordinal regression on term-presence features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup_wide, skewed_join
from lumigrid.llm.components import connected_components
from lumigrid.llm.corpus import bounded_sample, make_text_udf, read_table, text_or_empty
from lumigrid.llm.ordinal import OrdinalModel, fit_ordinal
from lumigrid.llm.words import TokenizedTexts, mix64, sizes_to_offsets, run_start_mask
from lumigrid.session import materialize

# Term hash width. The remaining bits of an int64 hold the text's row index within its batch.
TERM_BITS = 40
# Hash bits used for the feature slot. This bounds the model size however many terms are selected.
SLOT_BITS = 18
# Chi-squared threshold against the labels for a term to be a candidate feature (p < 0.001).
MIN_CHI_SQUARED = 10.83
MIN_DOC_FREQUENCY = 3
# A term is a cue if at least this fraction of the labelled texts containing it are toxic. A toxic
# text starts at grade 1 and gains one grade for each threshold that its distinct cue count reaches.
CUE_PRECISION = 0.9
TERMS_PER_GRADE = (4, 8)
# Near-duplicates share at least this fraction of their word-bigram MinHash values. Texts are only
# compared if they match on a whole LSH band.
MIN_JACCARD_SIMILARITY = 0.6
BANDS, BAND_VALUES = 16, 4
_PERMUTATIONS = mix64(np.arange(BANDS * BAND_VALUES)).astype(np.uint32) | np.uint32(1)


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term hash of each distinct term in each text."""
    words = TokenizedTexts.terms_of(texts)
    hashes = (words.hashes() >> np.uint64(64 - TERM_BITS)).view(np.int64)
    packed_keys = np.sort(words.owners() << TERM_BITS | hashes)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return packed_keys >> TERM_BITS, packed_keys & (1 << TERM_BITS) - 1


@dataclass(frozen=True)
class Vocabulary:
    """Selected terms, hashed into feature slots. Terms that share a slot share its weight.

    Each term also sets two bits in its slot's Bloom filter (``marks``), which screens out unselected
    terms that hash to the same slot.
    """

    slots: np.ndarray
    marks: np.ndarray
    term_count: int

    def __len__(self) -> int:
        return self.term_count

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the terms found in the vocabulary, and the indices of their slots."""
        slots = pa.array(terms >> TERM_BITS - SLOT_BITS)
        slot_indices = (
            pc.index_in(slots, value_set=pa.array(self.slots)).fill_null(-1).to_numpy()
        )
        candidates = np.flatnonzero(slot_indices >= 0)
        bloom_bits = 1 << (terms[candidates] & 63) | 1 << (terms[candidates] >> 6 & 63)
        matches = candidates[
            self.marks[slot_indices[candidates]] & bloom_bits == bloom_bits
        ]
        return matches, slot_indices[matches]


def _build_list_array(rows: np.ndarray, values: np.ndarray, row_count: int) -> pa.Array:
    offsets = sizes_to_offsets(np.bincount(rows, minlength=row_count)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return the MinHash signature of each text's word bigrams, or an empty list if it has none."""
    rows, _, bigrams = TokenizedTexts.terms_of(texts).windows(2)
    bigrams, row_starts = bigrams.astype(np.uint32), np.flatnonzero(
        run_start_mask(rows)
    )
    signatures = np.column_stack(
        [np.minimum.reduceat(bigrams * coeff, row_starts) for coeff in _PERMUTATIONS]
    )
    signature_rows = np.repeat(rows[row_starts], len(_PERMUTATIONS))
    return _build_list_array(
        signature_rows, signatures.astype(np.int16).ravel(), len(texts)
    )


def _extract_terms_and_signatures(texts: pa.Array) -> pa.Array:
    terms = _build_list_array(*_distinct_terms(texts), len(texts))
    return pa.StructArray.from_arrays(
        [terms, _minhash_signatures(texts)], ["terms", "sketch"]
    )


def _encode_features(vocabulary: Vocabulary, terms: Column) -> Column:
    def encode_terms(term_lists: pa.Array) -> pa.Array:
        matches, slot_indices = vocabulary.find(term_lists.flatten().to_numpy())
        return _build_list_array(
            term_lists.value_parent_indices().to_numpy()[matches],
            slot_indices,
            len(term_lists),
        )

    return F.arrow_udf(encode_terms, "array<int>")(terms)


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal model whose features are the slots of ``vocabulary``."""

    vocabulary: Vocabulary
    ordinal: OrdinalModel

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``expected_severity``, the median ``grade`` and ``p_toxic``."""
        schema = "expected_severity double, grade int, p_toxic double"
        return make_text_udf(partial(_predict, self), schema)(text)


def _predict(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, terms = _distinct_terms(texts)
    matches, features = model.vocabulary.find(terms)
    p_exceeds = model.ordinal.exceedance(rows[matches], features, len(texts))
    p_at_least = np.column_stack([np.ones(len(texts)), p_exceeds, np.zeros(len(texts))])
    has_terms = np.bincount(rows, minlength=len(texts)) > 0
    columns = {
        "expected_severity": model.ordinal.expected_grade(p_exceeds),
        "grade": model.ordinal.median_grade(p_exceeds).astype(np.int32),
        "p_toxic": p_at_least[:, np.searchsorted(model.ordinal.grades, 1)],
    }
    return pa.StructArray.from_arrays(
        [value * has_terms for value in columns.values()], list(columns)
    )


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return all but one ``text`` from each cluster of near-duplicates with the same grade."""
    example_count = examples.count()
    signatures = materialize(
        examples.select("text", "grade", "sketch").filter(F.size("sketch") > 0)
    )
    bands = (
        F.slice("sketch", band * BAND_VALUES + 1, BAND_VALUES) for band in range(BANDS)
    )
    bucket_keys = F.array(
        *(F.xxhash64("grade", F.lit(index), band) for index, band in enumerate(bands))
    )
    members = signatures.select(
        F.col("text").alias("node"), F.explode(bucket_keys).alias("bucket")
    )
    # Compare each text only with its bucket's minimum to keep the work linear in the cluster size.
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("parent"), F.count("*").alias("n")
    )
    buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    edges = lookup_wide(members, buckets, "bucket").filter(
        F.col("node") != F.col("parent")
    )
    edges = edges.select("node", "parent").distinct()
    for join_key in ("node", "parent"):
        edges = skewed_join(
            edges, signatures.drop("grade").toDF(join_key, f"of_{join_key}"), [join_key]
        )
    hash_matches = F.array_remove(
        F.zip_with("of_node", "of_parent", lambda a, b: a == b), False
    )
    similar_pairs = edges.filter(
        F.size(hash_matches) >= MIN_JACCARD_SIMILARITY * len(_PERMUTATIONS)
    )
    return connected_components(similar_pairs, example_count).select(
        F.col("node").alias("text")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label: str
) -> DataFrame:
    """Deduplicate labelled texts, returning each one's hash (``text``), ``terms`` and max ``grade``.

    Near-duplicates with different grades are kept, since their differences explain the grade.
    """
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("grade"))
        .dropna()
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = lookup_wide(texts, materialize(doc_grades), "doc_id")
    extracted = make_text_udf(
        _extract_terms_and_signatures, "terms array<long>, sketch array<short>"
    )("text")
    rows = texts.select(extracted.alias("described"), "grade").select(
        "described.*", "grade"
    )
    rows = rows.groupBy("terms").agg(
        F.max("grade").alias("grade"), F.min("sketch").alias("sketch")
    )
    rows = materialize(rows.withColumn("text", F.xxhash64("terms")))
    return lookup_wide(
        rows.drop("sketch"), _find_near_duplicates(rows), "text", "left_anti"
    )


def _select_features(examples: DataFrame) -> pa.Table:
    """Select terms associated with toxic texts using a chi-squared test.

    Returns each ``slot`` with its term count (``terms``), Bloom filter (``marks``) and maximum
    ``precision``.
    """
    is_toxic = F.col("grade") > 0
    total, toxic_count = examples.agg(F.count("*"), F.count_if(is_toxic)).first()
    base_rate = toxic_count / max(total, 1)
    term_stats = examples.select(F.explode("terms").alias("term"), "grade").groupBy(
        "term"
    )
    term_stats = term_stats.agg(
        F.count("*").alias("texts"), F.avg(is_toxic.cast("int")).alias("precision")
    )
    doc_freq = F.col("texts")
    lift = F.col("precision") - base_rate
    chi_squared = F.try_divide(
        total * doc_freq * lift**2, (total - doc_freq) * base_rate * (1 - base_rate)
    )
    selected = term_stats.filter(
        (doc_freq >= MIN_DOC_FREQUENCY) & (lift > 0) & (chi_squared > MIN_CHI_SQUARED)
    )
    bloom_bits = F.expr(
        "shiftleft(1L, int(term & 63)) | shiftleft(1L, int(shiftright(term, 6) & 63))"
    )
    slots = selected.groupBy(F.shiftright("term", TERM_BITS - SLOT_BITS).alias("slot"))
    slots = slots.agg(F.count("*"), F.bit_or(bloom_bits), F.max("precision"))
    return slots.toDF("slot", "terms", "marks", "precision").toArrow().sort_by("slot")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model to the ``label`` column of ``labels``, where 0 is non-toxic and higher is more severe.

    Feature selection uses all labelled texts. Weights and thresholds are then fitted to a sample of
    at most ``max_examples`` texts, which does not depend on the partitioning. Null labels are
    ignored, and exact and near-duplicate texts are counted once in both steps.

    Binary labels carry no severity, so in that case toxic texts are graded from 1 upwards by their
    number of distinct cue terms (see ``TERMS_PER_GRADE``).
    """
    examples = _build_training_examples(docs, labels, label)
    slots, term_counts, bloom_filters, precisions = (
        column.to_numpy() for column in _select_features(examples)
    )
    vocabulary = Vocabulary(slots, bloom_filters, int(term_counts.sum()))
    features = _encode_features(vocabulary, F.col("terms")).alias("features")
    rows = examples.select("text", "grade", features)
    sample = bounded_sample(rows, max_examples).toArrow()

    feature_lists = sample["features"].combine_chunks()
    grades = sample["grade"].to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    if grades.max(initial=0) == 1:
        is_cue = precisions >= CUE_PRECISION
        cue_counts = np.bincount(row_indices, is_cue[features], len(grades))
        grades = grades * (1 + np.searchsorted(TERMS_PER_GRADE, cue_counts, "right"))
    return ToxicityModel(
        vocabulary, fit_ordinal(row_indices, features, grades, len(slots))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``expected_severity``, ``grade`` and ``p_toxic`` for each row.

    A text is flagged as toxic if its probability of being toxic exceeds 0.5. Texts without words,
    including null and empty texts, score 0, as do all texts if the model was trained without toxic
    labels. Duplicate rows and rows with a null id are preserved. Other columns are ignored. Empty
    input produces an empty result.
    """
    scored = docs.select("doc_id", model.predict("text").alias("score"))
    return scored.select("doc_id", (F.col("score.grade") > 0).alias("toxic"), "score.*")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a toxicity model to the labelled documents and score every document."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )
