"""Find, report and replace text spans using only built-in Spark functions.

Offsets are in code points, and ends are exclusive. Span tables reference their document by its
``row_key``, in the ``row`` column, so duplicate rows share the same spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide
from lumigrid.llm.corpus import (
    prevent_inlining,
    row_key,
    unique_column_name,
    text_or_empty,
)
from lumigrid.session import materialize


@dataclass(frozen=True)
class SpanPattern:
    """A kind of span: the leftmost non-overlapping matches of a Java regex that pass ``valid``.

    ``needs`` is an optional prefilter. Every match must contain one of its substrings, so texts
    that contain none are skipped.
    """

    kind: str
    regex: str | Column
    needs: Sequence[str] = ()
    valid: Callable[[Column], Column] = F.isnotnull

    def matches(self, text: Column) -> Column:
        """Return the text of every match, valid or not."""
        all_matches = F.regexp_extract_all(text, F.lit(self.regex), 0)
        return (
            F.when(reduce(or_, map(text.contains, self.needs)), all_matches)
            if self.needs
            else all_matches
        )

    def steps(self, text: Column, matches: Column) -> Column:
        """Return each match's end offset relative to the previous match's, and its value if valid.

        The result is null if no match is valid.
        """

        def build_step(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                F.when(self.valid(match), match).alias("value"),
                (F.length(gap) + F.length(match)).alias("step"),
            )

        gaps = F.slice(F.split(text, F.lit(self.regex)), 1, F.size(matches))
        any_valid = F.exists(matches, lambda match: self.valid(match))
        return F.when(any_valid, F.zip_with(matches, gaps, build_step))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and ``text``, replacing null text with an empty string."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def find_spans(
    texts: DataFrame,
    patterns: Sequence[SpanPattern],
    secondary_patterns: Sequence[SpanPattern] = (),
) -> DataFrame:
    """Return ``row``, ``kind``, ``start``, ``end`` and ``value`` for each valid match.

    ``texts`` is the output of ``select_keyed_texts``. ``secondary_patterns`` are applied only to
    texts that match one of ``patterns``.

    Spark's regex functions do not return match offsets. Splitting on the same regex gives the gaps
    between matches, and a running sum of gap and match lengths recovers the offsets in linear time.
    """

    def apply_patterns(
        df: DataFrame, span_patterns: Sequence[SpanPattern], prior_steps: list[Column]
    ) -> DataFrame:
        text, values = F.col("text"), F.col("values")
        df = df.withColumn(
            "values",
            prevent_inlining(F.array(*(p.matches(text) for p in span_patterns))),
        )
        steps = F.array(
            *(pattern.steps(text, values[i]) for i, pattern in enumerate(span_patterns))
        )
        return df.withColumn(
            "found", prevent_inlining(F.concat(*prior_steps, F.array_compact(steps)))
        )

    matched_df = apply_patterns(texts, patterns, []).filter(F.size("found") > 0)
    if secondary_patterns:
        matched_df = apply_patterns(matched_df, secondary_patterns, [F.col("found")])
    # The search is a very large expression. Materialize its result to keep it out of downstream
    # plans, where adaptive query execution would re-optimize it at every shuffle.
    matches = materialize(matched_df.select("row", F.explode("found").alias("steps")))
    matches = (
        matches.select("row", F.posexplode("steps"))
        .select("row", "pos", "col.*")
        .distinct()
    )
    running_window = Window.partitionBy("row", "kind").orderBy("pos")
    offsets_df = matches.withColumn(
        "end", F.sum("step").over(running_window).cast("int")
    )
    start = (F.col("end") - F.length("value")).alias("start")
    return offsets_df.filter(F.col("value").isNotNull()).select(
        "row", "kind", start, "end", "value"
    )


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that ``cut`` can slice it without a linear scan."""
    return F.encode(text, "UTF-32")


def cut(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the substring from ``start`` up to ``end`` of a ``to_code_points`` column."""
    byte_slice = F.substring(
        code_points, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the text of each span with its ``replacement``, keeping all rows and columns.

    Overlapping spans are merged and use the replacement of the earliest span, longest first on
    ties. Texts without spans, including nulls, are unchanged. If present, ``n_chars`` is updated
    for changed texts.
    """
    window = Window.partitionBy("row").orderBy("start", F.desc("end"), "replacement")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    edits_df = spans.withColumn("resume", F.coalesce(max_prior_end, F.lit(0)))
    replacement = F.when(
        F.col("start") >= F.col("resume"), F.col("replacement")
    ).otherwise("")
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "resume", replacement.alias("put")))
    )
    key_col, edits_col, points_col = (
        unique_column_name(docs, name) for name in ("row", "edits", "points")
    )
    edits_by_row = edits_df.groupBy(F.col("row").alias(key_col)).agg(
        F.struct(sorted_edits.alias("each"), F.max("end").alias("last")).alias(
            edits_col
        )
    )
    keyed_df = docs.withColumn(key_col, row_key())
    df = lookup_wide(keyed_df, edits_by_row, key_col, "left")

    edits = F.col(edits_col)
    code_points = F.col(points_col)
    text = F.col("text")
    df = df.withColumn(
        points_col, prevent_inlining(F.when(edits.isNotNull(), to_code_points(text)))
    )
    parts = F.transform(
        edits.each,
        lambda edit: F.concat(cut(code_points, edit.resume, edit.start), edit.put),
    )
    edited_text = F.concat(
        F.array_join(parts, ""), cut(code_points, edits.last, F.length(text))
    )
    df = df.withColumn("text", F.when(edits.isNotNull(), edited_text).otherwise(text))
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        df = df.withColumn("n_chars", F.nvl2(edits, length, F.col("n_chars")))
    return df.drop(key_col, edits_col, points_col)


def span_report(
    docs: DataFrame, spans: DataFrame, base_kinds: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Return ``doc_id``, ``n_<kind>`` for each base kind, ``base_sha256`` and ``spans`` per row.

    ``spans`` is a comma-separated list of ``kind:start:end``, sorted by start and then by the order
    of ``base_kinds``. ``base_sha256`` is the digest of that list restricted to the base kinds. Each
    entry in ``extra_counts`` adds a column counting the spans that meet its condition.
    """
    kind = F.col("kind")
    rank = F.array_position(F.array(*map(F.lit, base_kinds), kind), kind)
    entry = F.struct(
        "start", rank, F.concat_ws(":", kind, "start", "end").alias("label")
    )

    def concat_labels(entries: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(entries)).label, ",")

    base_counts = {f"n_{name}": kind == name for name in base_kinds}
    summary_df = spans.groupBy("row").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in (base_counts | extra_counts).items()
        ),
        concat_labels(F.when(kind.isin(*base_kinds), entry)).alias("base"),
        concat_labels(entry).alias("spans"),
    )
    keyed_df = docs.select("doc_id", row_key().alias("row"))
    return lookup(keyed_df, summary_df, "row", "left").select(
        "doc_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in base_counts),
        F.sha2(text_or_empty("base"), 256).alias("base_sha256"),
        text_or_empty("spans").alias("spans"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in extra_counts),
    )
