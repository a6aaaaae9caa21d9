"""Maximum-likelihood position reconstruction by matching PMT charges to light table patterns.

*Events* have a ``charges`` array with no null or negative values. *Patterns* have ``x``, ``y`` and
a ``pattern`` array of positive light values for the same sensors. A pattern's score is the
multinomial log-likelihood ``sum(charge * ln(share))``; ties are broken by smallest x, then y.
Each block of events is scored with one matrix product, which avoids an event-cell cross join.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import spread
from lumigrid.functions.binning import Grid
from lumigrid.session import materialize
from lumigrid.sources.schemas import EVENT_KEY

# Number of patterns, or of events, that a task holds in memory at once (about 30 MB).
MAX_ROWS_PER_PART = 100_000

_SCORES_PER_BLOCK = 100_000
# Relative tolerance for ties. Smaller differences come from floating-point summation order.
_TIE_TOLERANCE = 1e-14
_MATCH_SCHEMA = "struct<score: double, x: double, y: double>"

# A sensor is an outlier in an event if its charge is above or below the value predicted from the
# other sensors by more than this factor.
_OUTLIER_FACTOR = 1.5
_REFINEMENT_STEPS = 2

# Takes charges (one row per event), then shares and x-y centres (one row per pattern). Returns the
# score, x and y of each event.
_SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def best_match(events: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add each event's best ``match`` (``score``, ``x``, ``y``). Empty if ``patterns`` is empty."""
    pattern_count = patterns.count()
    if 0 < pattern_count <= MAX_ROWS_PER_PART:
        return _match_broadcast(events, patterns.toArrow(), _find_best_cell)
    return _match_in_chunks(materialize(events), patterns, pattern_count)


def robust_match(events: DataFrame, patterns: DataFrame, grid: Grid) -> DataFrame:
    """Match like ``best_match``, but exclude sensors that have zero charge or are outliers.

    The patterns must belong to cells of ``grid``, which bounds their number. The position is
    interpolated between the best cell and its neighbours. If ``patterns`` is empty, every
    ``match`` is null.
    """
    if grid.size > MAX_ROWS_PER_PART:
        raise ValueError(
            f"a search grid has at most {MAX_ROWS_PER_PART} cells, not {grid.size}"
        )
    pattern_table = patterns.toArrow()
    if pattern_table.num_rows == 0:
        return events.withColumn("match", F.lit(None).cast(_MATCH_SCHEMA))
    return _match_broadcast(
        events,
        pattern_table,
        partial(_interpolate_best_point, (grid.x.width, grid.y.width)),
    )


def _match_broadcast(
    events: DataFrame, patterns: pa.Table, search_fn: _SearchFn
) -> DataFrame:
    broadcast_patterns = events.sparkSession.sparkContext.broadcast(patterns)

    @F.arrow_udf(_MATCH_SCHEMA)
    def match(charges: pa.Array) -> pa.Array:
        return _match_batch(charges, broadcast_patterns.value, search_fn)

    return spread(events, *EVENT_KEY).withColumn("match", match("charges"))


def _match_in_chunks(
    events: DataFrame, patterns: DataFrame, pattern_count: int
) -> DataFrame:
    """Search a table too large to broadcast in chunks, keeping the best match for each event."""

    def group_by_chunk_pair(
        df: DataFrame, chunk_col: str, keys: list[str], other_chunk_col: str
    ):
        other_chunk_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_chunks[other_chunk_col] - 1))
        )
        chunked = df.withColumn(chunk_col, F.pmod(F.hash(*keys), num_chunks[chunk_col]))
        return chunked.withColumn(other_chunk_col, other_chunk_ids).groupBy(*num_chunks)

    def match_chunk(event_chunk: pa.Table, pattern_chunk: pa.Table) -> pa.Table:
        batch = event_chunk if pattern_chunk.num_rows else event_chunk.slice(0, 0)
        matches = _match_batch(
            batch["charges"].combine_chunks(), pattern_chunk, _find_best_cell
        )
        return batch.select(EVENT_KEY).append_column("match", matches)

    row_counts = {"event_part": events.count(), "pattern_part": pattern_count}
    num_chunks = {
        name: max(1, math.ceil(size / MAX_ROWS_PER_PART))
        for name, size in row_counts.items()
    }
    best_matches = (
        group_by_chunk_pair(
            events.select(*EVENT_KEY, "charges"),
            "event_part",
            EVENT_KEY,
            "pattern_part",
        )
        .cogroup(
            group_by_chunk_pair(patterns, "pattern_part", ["x", "y"], "event_part")
        )
        .applyInArrow(
            match_chunk, f"file_id long, event_id long, match {_MATCH_SCHEMA}"
        )
        .groupBy(EVENT_KEY)
        .agg(F.expr("min_by(match, struct(-match.score, match.x, match.y)) AS match"))
    )
    return events.join(best_matches, EVENT_KEY)


def _match_batch(
    charges: pa.Array, patterns: pa.Table, search_fn: _SearchFn
) -> pa.Array:
    def to_matrix(list_array: pa.Array) -> np.ndarray:
        return (
            list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)
        )

    match_fields = [np.empty(0)] * 3
    if len(charges):
        patterns = patterns.sort_by([("x", "ascending"), ("y", "ascending")])
        light = to_matrix(patterns["pattern"].combine_chunks())
        centres = np.column_stack([patterns["x"], patterns["y"]])
        match_fields = search_fn(
            to_matrix(charges), light / light.sum(axis=1, keepdims=True), centres
        )
    return pa.StructArray.from_arrays(match_fields, ["score", "x", "y"])


def _find_max_likelihood(
    charges: np.ndarray, shares: np.ndarray, ignore_dark: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    log_shares = np.log(shares.T)
    best_indices, best_scores = [], []
    block_size = max(1, _SCORES_PER_BLOCK // len(shares))
    for start in range(0, len(charges), block_size):
        block = charges[start : start + block_size]
        scores = block @ log_shares
        if ignore_dark:
            active_share = np.maximum(np.sign(block) @ shares.T, np.finfo(float).tiny)
            scores -= block.sum(axis=1, keepdims=True) * np.log(active_share)
        max_score = scores.max(axis=1, keepdims=True)
        best_indices.append(
            np.argmax(scores >= max_score - _TIE_TOLERANCE * np.abs(max_score), axis=1)
        )
        best_scores.append(max_score[:, 0])
    return np.concatenate(best_indices), np.concatenate(best_scores)


def _find_best_cell(
    charges: np.ndarray, shares: np.ndarray, centres: np.ndarray
) -> list[np.ndarray]:
    best_idx, score = _find_max_likelihood(charges, shares)
    return [score, centres[best_idx, 0], centres[best_idx, 1]]


def _interpolate_best_point(
    widths: tuple[float, float],
    charges: np.ndarray,
    shares: np.ndarray,
    centres: np.ndarray,
) -> list[np.ndarray]:
    """Reject outliers, then refine the best cell by parabolic interpolation along each axis."""
    best_idx, score = _find_max_likelihood(charges, shares, ignore_dark=True)
    for _ in range(_REFINEMENT_STEPS):
        log_ratio = np.ma.log(charges / shares[best_idx])
        median = np.ma.median(log_ratio, axis=1, keepdims=True)
        inliers = charges * (
            abs(log_ratio - median) <= math.log(_OUTLIER_FACTOR)
        ).filled(False)
        best_idx, score = _find_max_likelihood(inliers, shares, ignore_dark=True)

    cells = np.rint((centres - centres[0]) / widths).astype(int)
    row_by_cell = {tuple(cell): row for row, cell in enumerate(cells.tolist())}

    def score_neighbour(offset: np.ndarray) -> np.ndarray:
        rows = np.array(
            [
                row_by_cell.get(tuple(cell), -1)
                for cell in (cells[best_idx] + offset).tolist()
            ]
        )
        active_share = np.maximum(
            (np.sign(inliers) * shares[rows]).sum(axis=1), np.finfo(float).tiny
        )
        scores = (inliers * np.log(shares[rows] / active_share[:, None])).sum(axis=1)
        return np.where(rows < 0, np.nan, scores)

    match_fields = [score]
    for axis, offset in enumerate(np.eye(2, dtype=int)):
        prev_score = score_neighbour(-offset)
        next_score = score_neighbour(offset)
        curvature = 2 * score - prev_score - next_score
        shift = np.divide(
            next_score - prev_score,
            2 * curvature,
            out=np.zeros(len(curvature)),
            where=curvature > 0,
        )
        match_fields.append(
            centres[best_idx, axis] + widths[axis] * np.clip(shift, -0.5, 0.5)
        )
    return match_fields
