"""Detection and redaction of PII and the terms that disclose it, using only built-in functions.

Masking an address is not enough if the text contains a word that rarely occurs without that
address. Following Sanchez and Batet (2016), the disclosure of an entity c by a term t is their
pointwise mutual information (PMI) divided by the information content of c:

    disclosure = log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 0 if t is independent of c, and 1 if t never occurs without c. Probabilities are
document frequencies relative to the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide, skewed_join, task_count
from lumigrid.llm.corpus import prevent_inlining, read_table
from lumigrid.llm.spans import (
    SpanPattern,
    find_spans,
    select_keyed_texts,
    replace_spans,
    span_report,
)
from lumigrid.session import materialize

# The cross join of a text's entities and terms is split into tiles of about this many pairs.
PAIRS_PER_TILE = 200_000
# Above this many disclosing terms in a text, matching every word is faster than regex alternation.
MAX_ALTERNATIVES = 500

_ALNUM_REGEX = r"[\p{L}\p{M}\p{N}]"
_NON_ALNUM_REGEX = r"[^\p{L}\p{M}\p{N}]+"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), weight_digit
    )
    luhn = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), luhn % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on any input.
IDENTIFIER_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", valid=_is_ipv4_address
    ),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", valid=_is_card_number),
    SpanPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
)


def truncated(term: Column) -> Column:
    """Mask a term after its first two characters, as in ``19*``; null if too short to mask."""
    return F.when(F.length(term) >= 4, F.concat(F.left(term, F.lit(2)), F.lit("*")))


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the maximum disclosure score allowed for a term.

    A term co-occurs with an entity if both appear in the same text, at any distance. They must
    co-occur in at least ``min_contexts`` texts that differ in their terms, so that neither a single
    chance co-occurrence nor duplicates of it count as evidence. ``generalise`` maps a lower-case
    term to a broader one, or to null.
    """

    entities: Sequence[SpanPattern] = IDENTIFIER_PATTERNS
    max_disclosure: float = 0.9
    min_contexts: int = 2
    generalise: Callable[[Column], Column] = truncated


def _terms(text: Column) -> Column:
    return F.array_remove(
        F.array_distinct(F.split(F.lower(text), _NON_ALNUM_REGEX)), ""
    )


def _add_broader_terms(terms: Column, policy: SanitisationPolicy) -> Column:
    broader = F.transform(terms, lambda term: policy.generalise(term))
    return F.array_union(terms, F.array_compact(broader))


def _find_entity_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Find the spans of protected entities, keyed by a hash of their kind and normalised value."""
    kind, value = F.col("kind"), F.col("value")
    normalised = F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        F.lower(value)
    )
    spans = find_spans(texts, policy.entities)
    return materialize(
        spans.withColumn("entity", F.xxhash64(kind, normalised)).drop("value")
    )


def _find_frequent_entities(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``entity`` and ``row`` pairs for entities in at least ``min_contexts`` distinct texts.

    Entities that occur in exactly the same rows have the same disclosure score for every term, so
    they are deduplicated to one representative.
    """
    mentioned = mentions.select("entity", "row").distinct()
    entities = mentioned.groupBy("entity").agg(
        F.count_distinct("row.digest").alias("texts"),
        F.bit_xor(F.xxhash64("row")).alias("rows"),
    )
    entities = entities.filter(F.col("texts") >= policy.min_contexts)
    representatives = (
        entities.groupBy("rows").agg(F.min("entity").alias("entity")).drop("rows")
    )
    return materialize(skewed_join(mentioned, representatives, ["entity"]))


def _collect_entities_and_terms(
    texts: DataFrame, mentioned: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the entities and the terms of each ``row`` with a mention, with their statistics.

    Each ``entity`` has its document frequency (``with_entity``), its information content
    (``information``) and its row with the most terms (``widest``). Each ``term`` has its document
    frequency (``with_term``), which must be at least ``min_contexts``, and a ``plain`` flag that is
    false for generalised terms. Each row has its number of ``copies``, its term count (``size``)
    and a hash of its terms (``context``).
    """
    terms = F.col("terms")
    tokenized = prevent_inlining(_terms(F.col("text"))).alias("terms")
    rows = lookup_wide(texts, mentioned.select("row").distinct(), "row", "left_semi")
    rows = (
        rows.select("row", tokenized)
        .groupBy("row", "terms")
        .agg(F.count("*").alias("copies"))
    )
    rows = materialize(
        rows.withColumns({"size": F.size(terms), "context": F.xxhash64(terms)})
    )

    mentioned = mentioned.join(rows.drop("terms"), "row")
    entities = mentioned.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.log(texts.count() / F.sum("copies")).alias("information"),
        F.max(F.struct("size", "row", "context")).alias("widest"),
    )
    mentioned = skewed_join(
        mentioned.select("entity", "row", "size"), entities, ["entity"]
    )

    exploded = F.posexplode(_add_broader_terms(terms, policy)).alias("place", "term")
    row_terms = rows.select("row", "copies", "context", "size", exploded)
    row_terms = row_terms.withColumn("plain", F.col("place") < F.col("size")).drop(
        "place", "size"
    )
    all_terms = texts.select(tokenized).select(
        F.explode(_add_broader_terms(terms, policy)).alias("term")
    )
    doc_freq = all_terms.groupBy("term").agg(F.count("*").alias("with_term"))
    doc_freq = doc_freq.filter(F.col("with_term") >= policy.min_contexts)
    doc_freq = materialize(
        lookup(doc_freq, materialize(row_terms.select("term").distinct()), "term")
    )
    return materialize(mentioned), lookup(row_terms, doc_freq, "term")


def _disclosure_score(joint_count: Column) -> Column:
    pmi = F.log(joint_count / F.col("with_term")) + F.col("information")
    return F.try_divide(pmi, F.col("information"))


def _meetings(mentioned: DataFrame, held: DataFrame) -> DataFrame:
    """Cross join each row's entities and terms, salting by tile to split large rows over tasks."""
    tile_count = F.ceil(F.sum("size") / PAIRS_PER_TILE).alias("tiles")
    rows = materialize(mentioned.groupBy("row").agg(tile_count).filter("tiles > 0"))
    entities = lookup(mentioned, rows, "row").withColumn(
        "tile", F.pmod("entity", "tiles")
    )
    terms = lookup(held, rows, "row").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    tasks = task_count(held.sparkSession)
    join_keys = ["row", "tile"]
    left, right = (
        side.drop("tiles").repartition(tasks, *join_keys) for side in (terms, entities)
    )
    return left.join(right.hint("merge"), join_keys)


def _find_risky_pairs(
    mentioned: DataFrame, held: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Find ``entity`` and ``term`` pairs whose ``disclosure`` exceeds the policy's maximum.

    Both plain and generalised terms are scored. A pair that occurs in two texts must occur in one
    other than the entity's ``widest`` row. When ``min_contexts`` is above 1, that row is therefore
    excluded from candidate generation and only checked for candidates from the other rows. This
    keeps the cost linear for a document such as a directory that lists thousands of entities.
    """
    skip_widest = F.lit(policy.min_contexts > 1)
    candidates = _meetings(
        mentioned.filter(~skip_widest | (F.col("row") != F.col("widest.row"))), held
    )
    candidates = candidates.filter(
        _disclosure_score(F.least("with_entity", "with_term")) > policy.max_disclosure
    )
    pairs = candidates.groupBy(
        "entity", "term", "information", "with_term", "widest.row"
    ).agg(
        F.sum("copies").alias("elsewhere"),
        F.count_distinct(F.nullif("context", "widest.context")).alias("contexts"),
    )
    pairs = pairs.filter(F.col("contexts") + 1 >= policy.min_contexts)
    pairs = skewed_join(
        pairs, held.select("row", "term", "copies"), ["row", "term"], "left"
    )
    widest_count = F.coalesce("copies", F.lit(0))
    joint_count = F.col("elsewhere") + F.when(skip_widest, widest_count).otherwise(0)
    pairs = pairs.filter(
        F.col("contexts") + F.sign(widest_count) >= policy.min_contexts
    )
    scored = pairs.select(
        "entity", "term", _disclosure_score(joint_count).alias("disclosure")
    )
    return materialize(scored.filter(F.col("disclosure") > policy.max_disclosure))


def _find_disclosing_terms(
    mentioned: DataFrame,
    held: DataFrame,
    risky_pairs: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return each ``row`` and disclosing ``term``, with ``disclosure`` and ``broader`` (if safe).

    A risky term rarely occurs without its entity, so joining on the term first adds few extra rows.
    """
    candidates = lookup(held.filter("plain").select("row", "term"), risky_pairs, "term")
    disclosing = candidates.join(mentioned, ["row", "entity"], "left_semi")
    disclosing = disclosing.withColumn("broader", policy.generalise(F.col("term")))
    risky_broader = risky_pairs.toDF("entity", "broader", "remaining")
    joined = lookup(disclosing, risky_broader, ["entity", "broader"], "left")
    return joined.groupBy("row", "term").agg(
        F.max("disclosure").alias("disclosure"),
        F.when(F.count("remaining") == 0, F.first("broader")).alias("broader"),
    )


def _find_term_spans(texts: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Find the span of every occurrence of each row's disclosing terms."""
    within_limit = F.count("*") <= MAX_ALTERNATIVES
    pattern = F.when(within_limit, F.array_join(F.collect_list("term"), "|")).otherwise(
        f"{_ALNUM_REGEX}++"
    )
    regex = F.concat(
        F.lit(f"(?iu)(?<!{_ALNUM_REGEX})(?:"), pattern, F.lit(f")(?!{_ALNUM_REGEX})")
    )
    affected = lookup_wide(
        texts, disclosing.groupBy("row").agg(regex.alias("regex")), "row"
    )
    spans = find_spans(affected, [SpanPattern("term", F.col("regex"))])
    return spans.withColumn("term", F.lower("value")).join(disclosing, ["row", "term"])


def _exclude_masked_spans(spans: DataFrame, mentions: DataFrame) -> DataFrame:
    """Drop term spans contained in an entity mention, since the whole mention is masked."""
    all_spans = spans.unionByName(
        mentions.select("row", "start", "end"), allowMissingColumns=True
    )
    is_term = F.col("term").isNotNull()
    window = Window.partitionBy("row").orderBy("start")
    masked_to = F.max(F.when(is_term, 0).otherwise(F.col("end"))).over(window)
    all_spans = all_spans.withColumn("masked_to", masked_to)
    return all_spans.filter(is_term & (F.col("end") > F.col("masked_to"))).drop(
        "masked_to"
    )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return PII spans: ``row``, ``kind``, ``start``, ``end``, ``disclosure`` and ``replacement``.

    Every mention of a protected entity is a span. If a co-occurring term discloses more than the
    policy allows, each occurrence of that term in the document outside the mentions is also a span.
    Its kind is ``generalised`` if the broader term is safe, and ``removed`` otherwise. Documents
    without a mention have no spans.
    """
    texts = select_keyed_texts(docs)
    mentions = _find_entity_mentions(texts, policy)
    mentioned, row_terms = _collect_entities_and_terms(
        texts, _find_frequent_entities(mentions, policy), policy
    )
    risky_pairs = _find_risky_pairs(mentioned, row_terms, policy)
    disclosing = materialize(
        _find_disclosing_terms(mentioned, row_terms, risky_pairs, policy)
    )
    term_spans = _exclude_masked_spans(_find_term_spans(texts, disclosing), mentions)

    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    masked = mentions.select("row", "kind", "start", "end", F.lit(1.0), placeholder)
    sanitised = term_spans.select(
        "row",
        F.nvl2(F.col("broader"), F.lit("generalised"), F.lit("removed")).alias("kind"),
        "start",
        "end",
        "disclosure",
        F.coalesce("broader", F.lit("[REMOVED]")).alias("replacement"),
    )
    return materialize(sanitised).union(masked)


def report_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Build a ``span_report`` of ``find_personal_data``, with ``n_generalised`` and ``n_removed``.

    Null and empty texts have no spans. Duplicate rows and rows with a null id each produce an
    output row and count as separate documents. An entity mentioned in every document has zero
    information content, so no term discloses it. Other columns are ignored, and empty input gives
    no rows.
    """
    kinds = [pattern.kind for pattern in policy.entities]
    count_filters = {
        f"n_{kind}": F.col("kind") == kind for kind in ("generalised", "removed")
    }
    return span_report(docs, find_personal_data(docs, policy), kinds, **count_filters)


def redact_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Replace the spans found by ``find_personal_data``, keeping all rows and columns."""
    return replace_spans(docs, find_personal_data(docs, policy))


def pii_sanitisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII and disclosing terms for each row of the documents table."""
    return report_personal_data(read_table(spark, sf_dir, "documents"))
