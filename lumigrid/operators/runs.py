"""Run parameter parsing, and filtering and joining tables by run file."""

from collections.abc import Callable, Iterable
from functools import cached_property, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.distribution import build_bloom_filter, is_broadcastable, lookup
from lumigrid.functions.text import parse_unsigned_int

# Config keys under which the simulator records a run's settings.
PHOTONS_KEY = "/Generator/ScintGenerator/nphotons"
EVENTS_KEY = "num_events"
SEED_KEY = "random_seed"

# Limits on the ids collected to the driver for gap detection, and on the ids inlined in a filter.
MAX_FETCHED_FILES = 100_000
MAX_NAMED_FILES = 10
# Scans skip only gaps wider than this fraction of the id range, which bounds the interval count.
_WIDE_GAP_FRACTION = 1 / 32


class _FileSetStats(NamedTuple):
    size: int
    digest: int
    # A small number of closed intervals that cover all the ids.
    intervals: list[tuple[int, int]]


def _id_intervals(ids: list[int]) -> list[tuple[int, int]]:
    if len(ids) <= MAX_NAMED_FILES:
        return list(zip(ids, ids))
    gap_threshold = max((ids[-1] - ids[0]) * _WIDE_GAP_FRACTION, 1)
    gaps = [
        (prev_id, next_id)
        for prev_id, next_id in pairwise(ids)
        if next_id - prev_id > gap_threshold
    ]
    bounds = [ids[0], *chain.from_iterable(gaps), ids[-1]]
    return list(zip(bounds[0::2], bounds[1::2]))


class FileSet:
    """A set of run files, backed by a DataFrame with one row per ``file_id``.

    Statistics are computed once and cached. The id intervals let Parquet skip the row groups of
    other runs, and the size determines whether per-file tables are broadcast or shuffled.
    """

    def __init__(self, files: DataFrame) -> None:
        self.files = files

    @cached_property
    def _extent(self) -> _FileSetStats:
        hashed_ids = self.files.select("file_id", F.xxhash64("file_id").alias("digest"))
        collected = hashed_ids.limit(MAX_FETCHED_FILES + 1).toArrow()
        if collected.num_rows <= MAX_FETCHED_FILES:
            digest = int(np.bitwise_xor.reduce(collected["digest"].to_numpy()))
            return _FileSetStats(
                len(collected),
                digest,
                _id_intervals(sorted(collected["file_id"].to_pylist())),
            )
        agg_exprs = (
            F.count("*"),
            F.bit_xor("digest"),
            F.min("file_id"),
            F.max("file_id"),
        )
        size, digest, min_id, max_id = hashed_ids.agg(*agg_exprs).first()
        return _FileSetStats(size, digest, [(min_id, max_id)])

    @cached_property
    def _likely(self) -> Callable[[DataFrame], DataFrame]:
        return build_bloom_filter(self.files, "file_id", self.size)

    @property
    def size(self) -> int:
        """The number of files."""
        return self._extent.size

    @property
    def fingerprint(self) -> str:
        """A string that changes when a file is added to or removed from the set."""
        return f"{self._extent.size}:{self._extent.digest}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these files with a semi-join."""
        return self._join(rows, self.files, "left_semi")

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Drop as many rows from other files as possible without a shuffle."""
        return (
            self.keep(rows)
            if is_broadcastable(self.size)
            else self._likely(self.nearby(rows))
        )

    def reduce(
        self, rows: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate these files' rows of a large table. ``agg_fn`` must preserve ``file_id``.

        If the exact file filter needs a shuffle, it runs after the aggregation to move less data.
        It uses an inner join because the optimiser may push a semi-join below the aggregation.
        """
        aggregated = agg_fn(self.prefilter(rows))
        return aggregated if is_broadcastable(self.size) else self.label(aggregated)

    def reduce_labelled(
        self, rows: DataFrame, label: str, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``reduce``, for an aggregation that needs the low-cardinality file column ``label``.

        If joining that column would shuffle the rows, each value's files are aggregated separately.
        """
        if is_broadcastable(self.size):
            return agg_fn(self.label(rows, label))

        def aggregate_subset(value: str) -> DataFrame:
            subset = FileSet(self.files.filter(F.col(label) == value))
            return subset.reduce(rows.withColumn(label, F.lit(value)), agg_fn)

        return union_tables(
            aggregate_subset(row[0])
            for row in self.files.select(label).distinct().collect()
        )

    def attach(self, rows: DataFrame, per_file_df: DataFrame) -> DataFrame:
        """Inner-join ``rows`` to ``per_file_df``, which has at most one row per file in the set."""
        return self._join(rows, per_file_df, "inner")

    def label(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Filter ``rows`` to these files and add the given file-level columns."""
        return self.attach(rows, self.files.select("file_id", *columns))

    def nearby(self, rows: DataFrame, margin: int = 0) -> DataFrame:
        """Apply a pushdown filter that keeps at least the ids within ``margin`` of the set's ids."""
        intervals = [
            (start - margin, end + margin) for start, end in self._extent.intervals
        ]
        predicates = [
            f"file_id >= {low} AND file_id <= {high}"
            for low, high in intervals
            if low < high
        ]
        if single_ids := [str(low) for low, high in intervals if low == high]:
            predicates.append(f"file_id IN ({', '.join(single_ids)})")
        return rows.filter(" OR ".join(predicates) or "false")

    def _join(self, rows: DataFrame, per_file_df: DataFrame, how: str) -> DataFrame:
        return lookup(self.nearby(rows), per_file_df, "file_id", how, at_most=self.size)


def _parse_setting(key: str) -> Column:
    return F.when(F.col("param_key") == key, parse_unsigned_int(F.trim("param_value")))


def numeric_setting(run_config: DataFrame, key: str, name: str) -> DataFrame:
    """Return each file's maximum unsigned integer value for ``key``, omitting files without one."""
    return (
        run_config.filter(F.col("param_key") == key)
        .groupBy("file_id")
        .agg(F.max(_parse_setting(key)).alias(name))
        .filter(F.col(name).isNotNull())
    )


def photon_counts(run_config: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``nphotons`` where the count is positive, so charge can be normalised."""
    return numeric_setting(run_config, PHOTONS_KEY, "nphotons").filter(
        F.col("nphotons") > 0
    )


def parse_run_params(run_config: DataFrame) -> DataFrame:
    """Parse each file's ``nphotons`` and ``num_events``, and flag conflicting values for either."""
    photons = _parse_setting(PHOTONS_KEY)
    events = _parse_setting(EVENTS_KEY)
    has_conflict = (F.min(photons) < F.max(photons)) | (F.min(events) < F.max(events))
    return run_config.groupBy("file_id").agg(
        F.when(F.max(photons) > 0, F.max(photons)).alias("nphotons"),
        F.max(events).alias("num_events"),
        F.coalesce(has_conflict, F.lit(False)).alias("conflicting"),
    )


def first_files(run_files: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` files of each production, ordered by path.

    Spark applies a small rank limit before the shuffle, so no task sorts a whole production.
    """
    window = Window.partitionBy("production").orderBy("file_path", "file_id")
    ranked = run_files.withColumn("place", F.row_number().over(window))
    return ranked.filter(F.col("place") <= count).drop("place")


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
