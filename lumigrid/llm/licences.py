"""Licence detection by exact matching on digests of canonicalised text.

Canonicalisation removes differences that do not affect a licence: case, punctuation, line breaks,
list numbering, copyright lines, the holder's name and spelling variants. The full text, each
paragraph and each line are hashed in canonical form and joined to the digests of known licences.
Prose that only mentions a licence, or a licence with one word changed, does not match.
"""

from __future__ import annotations

import re
from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup
from lumigrid.llm.corpus import make_text_udf, read_table, row_key
from lumigrid.llm.licence_texts import (
    EQUIVALENT_SPELLINGS,
    HOLDER_CLAUSES,
    known_digests,
    known_licences,
)
from lumigrid.session import materialize

# Categories in ascending precedence, for texts that match several. Unlisted categories rank highest.
# "proprietary" ranks lowest because "All rights reserved" precedes many licences that grant rights.
CATEGORIES = ["proprietary", "permissive", "copyleft", "restricted"]

_LINE_PREFIX_REGEX = r"(?m)^[^\pL\pN\n]*"
_RIGHTS_RESERVED = r"all rights reserved"
_COPYRIGHT_REGEX = (
    r"(?:copyright[ :]*(?:\(c\)|©|[0-9]{4}|[<\[]y)|©|\(c\) *[0-9]{4})[^\n]*"
)
# Applied in order to lowercased text. Copyright lines are stripped, except "all rights reserved".
_NORMALISATION_RULES = [
    (
        rf"{_LINE_PREFIX_REGEX}{_COPYRIGHT_REGEX}{_RIGHTS_RESERVED}[^\n]*",
        _RIGHTS_RESERVED,
    ),
    (rf"{_LINE_PREFIX_REGEX}{_COPYRIGHT_REGEX}", ""),
    (rf"{_LINE_PREFIX_REGEX}(?:[0-9]{{1,2}}[.)]|[a-z]\))[ \t]+", ""),
    (r"&", " and "),
    (r"[^\x00-\x7F\pL\pN\pM]", " "),
]
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else ord(" ")
    for byte in range(256)
)
_VARIANTS = [*EQUIVALENT_SPELLINGS, *(prefix for prefix, _ in HOLDER_CLAUSES)]
_VARIANT_REGEX = r"\b(?:{})\b".format("|".join(_VARIANTS).replace(" ", r"[\W_]+"))
_HOLDER_REPLACEMENTS = {
    rf"{prefix}(?: \S+){{1,12}}? {suffix}": f"{prefix} the holder {suffix}"
    for prefix, suffix in HOLDER_CLAUSES
}
_SPELLING_REPLACEMENTS = [
    (re.compile(rf"(?<!\S){variant}(?!\S)".encode()), canonical.encode())
    for variant, canonical in (EQUIVALENT_SPELLINGS | _HOLDER_REPLACEMENTS).items()
]


def _normalise_spelling(unit: bytes) -> bytes:
    for pattern, canonical in _SPELLING_REPLACEMENTS:
        unit = pattern.sub(canonical, unit)
    return unit


def _split_segments(text: bytes) -> list[bytes]:
    """Return the full text, then each paragraph and each line, as space-separated words."""
    lines = [
        b" ".join(line.split())
        for line in text.translate(_PUNCTUATION_TO_SPACE).split(b"\n")
    ]
    # Exclude "all rights reserved": above a licence body, it is part of the copyright notice.
    body = b"\n".join(
        b"" if line == _RIGHTS_RESERVED.encode() else line for line in lines
    )
    paragraphs = [part.strip().replace(b"\n", b" ") for part in body.split(b"\n\n")]
    full_text = b" ".join(filter(None, paragraphs)) or b" ".join(filter(None, lines))
    return [full_text, *paragraphs, *lines]


def _compute_digests(texts: pa.Array, longest: int) -> pa.Array:
    texts = pc.utf8_lower(texts.fill_null(""))
    for pattern, replacement in _NORMALISATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    variant_mask = pc.match_substring_regex(texts, _VARIANT_REGEX).to_pylist()
    digests = []
    for text, has_variant in zip(
        texts.cast(pa.large_binary()).to_pylist(), variant_mask
    ):
        full_text, *parts = (
            map(_normalise_spelling, _split_segments(text))
            if has_variant
            else _split_segments(text)
        )
        segments = dict.fromkeys(
            [full_text, *(part for part in parts if 0 < len(part) <= longest)]
        )
        digests.append([sha256(segment).digest() for segment in segments if segment])
    return pa.array(digests, pa.list_(pa.binary()))


def canonical_digests(text: Column | str, max_segment_bytes: int = 0) -> Column:
    """Return distinct SHA-256 digests of the canonical full text, then its paragraphs and lines.

    Paragraphs and lines longer than ``max_segment_bytes`` are skipped. A text with no words
    produces no digests.
    """
    return make_text_udf(
        partial(_compute_digests, longest=max_segment_bytes), "array<binary>"
    )(text)


def standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue of common licences, headers and notices.

    Each row has ``licence``, ``category`` and either ``text`` or ``digest``.
    """
    rows = [(*entry, None) for entry in known_licences()]
    rows += [
        (licence, category, None, digest)
        for licence, category, digest in known_digests()
    ]
    columns = [list(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, ["licence", "category", "text", "digest"])
    )


def find_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each match's ``row`` key, ``licence``, ``category`` and ``entire_text`` flag."""
    precomputed_digest = (
        F.unhex("digest") if "digest" in catalogue.columns else F.lit(None)
    )
    digest = F.coalesce(F.get(canonical_digests("text"), 0), precomputed_digest).alias(
        "digest"
    )
    lookup_df = materialize(
        catalogue.select(digest, "licence", "category").dropna().distinct()
    )
    # Expanding "&" to " and " is the worst-case growth of a text during canonicalisation.
    max_segment_bytes = len(" and ") * (
        catalogue.agg(F.max(F.octet_length("text"))).first()[0] or 0
    )
    segments_df = docs.select(
        row_key().alias("row"),
        F.posexplode_outer(canonical_digests("text", max_segment_bytes)).alias(
            "place", "digest"
        ),
    )
    is_full_text = (F.col("place") == 0).alias("entire_text")
    return lookup(segments_df, lookup_df, "digest").select(
        "row", "licence", "category", is_full_text
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``licences``, the highest-precedence ``category`` and ``entire_text``.

    If the full text matches a licence, paragraph and line matches are omitted from ``licences``.

    ``catalogue`` defaults to ``standard_catalogue``; incomplete catalogue rows are ignored. A text
    with no match, including a null or empty one, gets an empty list and a null category. Every
    input row produces one output row, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input produces an empty result.
    """
    catalogue = (
        standard_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    matches_df = materialize(find_licences(docs, catalogue))
    precedence = F.array_position(
        F.array(*map(F.lit, CATEGORIES), "category"), F.col("category")
    )
    full_text_licences = F.collect_set(F.when(F.col("entire_text"), F.col("licence")))
    licences = F.when(F.max("entire_text"), full_text_licences).otherwise(
        F.collect_set("licence")
    )
    summary_df = matches_df.groupBy("row").agg(
        F.sort_array(licences).alias("licences"),
        F.max(F.struct(precedence, "category")).category.alias("category"),
        F.max("entire_text").alias("entire_text"),
    )
    doc_keys_df = docs.select("doc_id", row_key().alias("row"))
    return lookup(doc_keys_df, summary_df, "row", "left").select(
        "doc_id",
        F.coalesce("licences", F.array()).alias("licences"),
        "category",
        F.coalesce("entire_text", F.lit(False)).alias("entire_text"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan the ``documents`` table for known licences and licence notices."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
