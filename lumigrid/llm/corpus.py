"""Shared operator utilities: reading corpus tables, row keys, and running kernels over texts."""

import ctypes
import math
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm.words import SLICE_BYTES, slices
from lumigrid.session import materialize, unless_set

Batches = Iterator[pa.RecordBatch]

# Number of partial sums that one task combines in a tree aggregation.
FAN_IN = 64
NARROW_ROWS_PER_TASK = 250_000

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Not a power of two, because batches slightly overshoot this size and Arrow's buffers double.
BATCH_BYTES = 6 * SLICE_BYTES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key() -> Column:
    """Build a non-null key shared only by rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias("digest"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive column expression so the optimiser will not inline it into filters."""
    return F.explode_outer(F.array(value))


def materialize_narrow(rows: DataFrame, at_most: int | None) -> DataFrame:
    """Materialize rows of a few numeric columns and coalesce them to the partitions they need.

    A shuffle sized for texts leaves such rows in many tiny partitions. ``at_most`` is an
    approximate upper bound on the row count, if known.
    """
    if at_most is None:
        return materialize(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(rows).coalesce(
        max(math.ceil(at_most / NARROW_ROWS_PER_TASK), cores)
    )


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by content hash, independently of partitioning.

    Rows are prefiltered to about twice that many, so the task that ranks them has a small input.
    """
    row_hash = F.xxhash64(*rows.columns)
    candidates = rows.filter(F.pmod(row_hash, F.lit(max(rows.count(), 1))) < 2 * size)
    return candidates.distinct().orderBy(row_hash).limit(size)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``BATCH_BYTES``.

    Spark's default batch holds tens of MB of texts or arrays, and every running task keeps several
    off-heap copies of it. A limit already set on the session takes precedence.
    """
    return unless_set(spark, {ARROW_BATCH_BYTES_KEY: str(BATCH_BYTES)})


def with_memory_release(
    kernel: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a kernel so that freed memory is returned to the operating system when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain it through all later jobs.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(ctypes.c_size_t(0))

    return wrapper


def slice_text_batches(batches: Batches, size: int = SLICE_BYTES) -> Batches:
    """Split batches into slices that each hold about ``size`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices(batch["text"], size):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that returns one value for each text in a slice."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts):
                yield kernel(texts[row_slice])

    return F.arrow_udf(apply_to_slices, data_type)


def tree_sum(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    finalize: Callable[[np.ndarray], Any] = np.asarray,
) -> Any:
    """Sum one fixed-size array per batch, first within partitions and then by tree aggregation.

    The last task applies ``finalize`` to the sum, and only that result is collected.
    """

    def sum_partitions(
        df: DataFrame, value: Callable, postprocess: Callable = np.asarray
    ) -> DataFrame:
        def partial_sum(batches: Batches) -> Batches:
            total = sum(value(batch) for batch in batches)
            if np.any(total):
                yield pa.record_batch({"total": [pickle.dumps(postprocess(total))]})

        return df.mapInArrow(partial_sum, "total binary")

    def merge_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        return sum(pickle.loads(total.as_buffer()) for total in batch["total"])

    sums = sum_partitions(rows, map_batch)
    num_partitions = rows.rdd.getNumPartitions()
    while (num_partitions := math.ceil(num_partitions / FAN_IN)) > 1:
        sums = sum_partitions(sums.repartition(num_partitions), merge_partial_sums)
    with small_arrow_batches(rows.sparkSession):
        collected = sum_partitions(
            sums.repartition(1), merge_partial_sums, finalize
        ).collect()
    return pickle.loads(collected[0].total) if collected else finalize(np.zeros(shape))
