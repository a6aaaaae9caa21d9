"""Candidate generation: route each document block to earlier blocks that may share a window.

Streaming every document through every reference shard would be quadratic in corpus size. Window
hashes identify the candidate shards for a block, but do not confirm or locate a match.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lumigrid.distribution import task_count
from lumigrid.llm.corpus import Batches, slice_text_batches
from lumigrid.llm.words import (
    TokenizedTexts,
    binary_array,
    mix64,
    run_start_mask,
    slices,
    utf8_buffers,
)

# Windows per block. Consecutive blocks overlap by the window size minus one word.
BLOCK_WINDOWS = 64
ROUTE_COLUMNS = ["doc_id", "block", "source_id", "source_block"]

# Bytes of input text per map-side combine and per shuffle bucket, respectively.
COMBINED_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20
# With at least this many buckets, a hash is identified by its bucket and its lower seven bytes.
MIN_BUCKETS = 256
# Cap the fan-out of one shuffle so that each payload still holds dozens of windows. Larger bucket
# counts use a two-stage shuffle.
MAX_FAN_OUT = 8_192
# Bytes of input text whose windows are sent to one task.
TASK_BYTES = 32 << 20

_PAYLOAD_SCHEMA = (
    "bucket long, doc_id long, block long, varying long, windows binary, routes binary"
)
# One bit for each byte of a window's hash, id and block.
_BYTE_BITMASKS = 1 << np.arange(24)
_HASH_BYTES_MASK = 0x7F
# 2^56 divided by the golden ratio, rounded to an odd number.
_HASH_MULTIPLIER = 0x9E3779B97F4A7D


def pack_payloads(
    windows: np.ndarray,
    routes: np.ndarray,
    buckets: int,
    parent_bucket: int | None = None,
) -> pa.RecordBatch:
    """Partition (hash, id, block) windows, sorted by hash, into one payload per non-empty bucket.

    Id and block bytes that are constant across all windows are stored once per payload. The cost
    depends only on the number of windows, not of buckets. ``routes`` are attached to one payload.
    Windows unpacked from ``parent_bucket`` are partitioned into its sub-buckets.
    """
    hash_range, base_bucket = (
        (2**64, 0) if parent_bucket is None else (2**56, parent_bucket * buckets)
    )
    bucket_ids = base_bucket + (
        windows[0].view(np.uint64) // np.uint64(-(-hash_range // buckets))
    ).view(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    byte_varies = (
        np.bitwise_or.reduce(windows[1:] ^ windows[1:, :1], axis=1).view(np.uint8) > 0
    )
    varying_mask = _HASH_BYTES_MASK | _BYTE_BITMASKS[8:] @ byte_varies
    records = (
        windows.T.copy().view(np.uint8).compress(_BYTE_BITMASKS & varying_mask, axis=1)
    )
    offsets = np.append(bucket_starts, len(bucket_ids)) * records.shape[1]

    route_bytes = routes.T.flatten().view(np.uint8)
    route_payload_index = int(mix64(windows[0, :1] + routes.size)[0]) % len(
        bucket_starts
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "doc_id": np.full(len(bucket_starts), windows[1, 0]),
            "block": np.full(len(bucket_starts), windows[2, 0]),
            "varying": np.full(len(bucket_starts), varying_mask),
            "windows": binary_array(records.ravel(), offsets),
            "routes": binary_array(
                route_bytes,
                len(route_bytes) * (np.arange(len(offsets)) > route_payload_index),
            ),
        }
    )


def unpack_payloads(payloads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one bucket's payloads into windows and routes. The top byte of each hash is 0."""
    parts = []
    for varying_mask in payloads["varying"].unique().to_pylist():
        group = payloads.filter(payloads["varying"].to_numpy() == varying_mask)
        byte_indices = np.flatnonzero(_BYTE_BITMASKS & varying_mask)
        data, offsets = utf8_buffers(group["windows"].combine_chunks())
        base_values = np.column_stack(
            [np.zeros(len(group), np.int64), group["doc_id"], group["block"]]
        )
        windows = np.repeat(base_values, np.diff(offsets) // len(byte_indices), axis=0)
        windows.view(np.uint8)[:, byte_indices] = data.reshape(-1, len(byte_indices))
        parts.append(windows.T)
    routes = utf8_buffers(payloads["routes"].combine_chunks())[0].view(np.int64)
    return np.hstack(parts), routes.reshape(-1, len(ROUTE_COLUMNS)).T


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the (hash, id, block) windows of each hash's first document and route later ones to it.

    Any earlier occurrence proves that a window is a duplicate, so this can run as a map-side
    combine. Even a window found in a third of the corpus is then shuffled only once per batch. All
    blocks of the first document are kept, since another batch may contain an earlier document.
    """
    windows = windows[:, np.argsort(windows[0])]
    keep_mask = run_start_mask(windows[0])
    duplicate_indices = np.flatnonzero(~keep_mask | np.append(~keep_mask[1:], False))
    duplicates = windows[:, duplicate_indices]
    windows[:, duplicate_indices] = duplicates = duplicates[
        :, np.lexsort(duplicates[::-1])
    ]
    sources = duplicates[:, keep_mask[duplicate_indices]][
        :, np.cumsum(keep_mask[duplicate_indices]) - 1
    ]
    is_later_doc = duplicates[1] > sources[1]
    routes = np.vstack([duplicates[1:], sources[1:]])[:, is_later_doc]
    routes = routes[:, np.lexsort(routes)]
    keep_mask[duplicate_indices] = ~is_later_doc & run_start_mask(*duplicates)
    return windows[:, keep_mask], routes[:, run_start_mask(*routes)]


def _hash_windows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    parts = []
    for row_slice in slices(batch["text"]):
        words = TokenizedTexts.of(batch["text"][row_slice])
        text_indices, window_starts, hashes = words.windows(size)
        blocks = (window_starts - words.bounds[text_indices]) // BLOCK_WINDOWS
        parts.append(
            [
                hashes.view(np.int64),
                batch["doc_id"][row_slice].to_numpy()[text_indices],
                blocks,
            ]
        )
    return np.hstack(parts)


def compute_fan_outs(buckets: int) -> tuple[int, int]:
    """Return the number of first-stage buckets and the number of sub-buckets in each."""
    if buckets <= MAX_FAN_OUT:
        return max(buckets, MIN_BUCKETS), 1
    coarse_buckets = max(math.isqrt(buckets), MIN_BUCKETS)
    return coarse_buckets, math.ceil(buckets / coarse_buckets)


def route_blocks(docs: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``ROUTE_COLUMNS`` linking each duplicate window's block to an earlier source.

    Hashes are 64-bit. A collision adds a spurious route and can hide only the colliding window.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / TASK_BYTES), task_count(docs.sparkSession)
    )
    coarse_buckets, sub_buckets = compute_fan_outs(
        max(math.ceil(text_bytes / BUCKET_BYTES), num_partitions)
    )

    def emit_payloads(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, COMBINED_BYTES):
            first_windows, routes = _deduplicate_windows(
                _hash_windows(batch, window_words)
            )
            if first_windows.size:
                yield pack_payloads(first_windows, routes, coarse_buckets)

    def merge_payloads(payloads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        windows, upstream_routes = unpack_payloads(payloads)
        first_windows, routes = _deduplicate_windows(windows)
        return first_windows, np.hstack([routes, upstream_routes])

    def split_bucket(payloads: pa.Table) -> pa.Table:
        first_windows, routes = merge_payloads(payloads)
        # A bucket's hashes fall in a narrow range, so redistribute them with a bijective rehash.
        first_windows[0] = first_windows[0] * _HASH_MULTIPLIER & 2**56 - 1
        first_windows = first_windows[:, np.argsort(first_windows[0])]
        packed = pack_payloads(
            first_windows, routes, sub_buckets, payloads["bucket"][0].as_py()
        )
        return pa.table(packed).cast(payloads.drop_columns("lane").schema)

    def emit_routes(payloads: pa.Table) -> pa.Table:
        return pa.table(
            dict(zip(ROUTE_COLUMNS, np.ascontiguousarray(merge_payloads(payloads)[1])))
        )

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(num_partitions, *keys).groupBy(*keys)

    payloads_df = docs.select("doc_id", "text").mapInArrow(
        emit_payloads, _PAYLOAD_SCHEMA
    )
    if sub_buckets > 1:
        payloads_df = payloads_df.withColumn(
            "lane", F.pmod(F.xxhash64("doc_id", "windows"), F.lit(sub_buckets))
        )
        payloads_df = repartition_and_group(payloads_df, "bucket", "lane").applyInArrow(
            split_bucket, _PAYLOAD_SCHEMA
        )
    route_schema = ", ".join(f"{name} long" for name in ROUTE_COLUMNS)
    return (
        repartition_and_group(payloads_df, "bucket")
        .applyInArrow(emit_routes, route_schema)
        .distinct()
    )
