"""Maintain running totals of partial sums, with retractions, from streams of batches and rows.

State keyed by task tracks each task's current batch and turns the batch stream into a changelog:
a batch becomes current, is superseded, or is already stale on arrival. A stream-stream join buffers
rows and changes, so each row matches each change to its batch exactly once, in either arrival
order. The joined rows are signed deltas, which are added to the stored totals as reversible sums.

There is no watermark, so join state is never evicted. Unless the session configures another state
store, RocksDB is used to keep it on disk.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lumigrid.distribution import SHUFFLE_PARTITIONS, task_count
from lumigrid.functions.numeric import finite_or_zero
from lumigrid.functions.reversible import (
    FIXED_POINT_TYPE,
    exponent_band,
    sum_of_bands,
    to_fixed_point,
)
from lumigrid.operators.moments import mean_light
from lumigrid.session import unless_set
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import DraftVersion, VersionedFolder
from lumigrid.streaming.deliveries import process_available_batches

# Salt the join key with this many shards so that a large batch does not skew a single task.
# A voxel's rows share a shard, so they compress well. Existing checkpoints depend on this value.
NUM_STATE_SHARDS = 16

_VOXEL_COLUMNS = ["x", "y", "z"]
_ENTRY_KEY = ["signal_type", "sensor_id", *_VOXEL_COLUMNS]
_SUM_COLUMNS = ["sum_q", "sum_q2"]
_MEASURE_COLUMNS = ["n", *_SUM_COLUMNS, "replaced_n"]
_STATE_SCHEMA = "written long, batch_id long, signal_type string"
_CHANGE_SCHEMA = "batch_id long, signal_type string, counted int, replaced int"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects a join after custom state because a watermark could drop rows. None is set here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def _update_batch_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current = tuple(state.get) if state.exists else None
    for batches in arrivals:
        rows = batches[["written", "batch_id", "signal_type"]].itertuples(
            index=False, name=None
        )
        changes = []
        for batch in sorted(rows, reverse=True):
            if current and batch < current:
                changes.append((*batch[1:], 0, 1))
            elif batch != current:
                changes += [(*current[1:], -1, 1)] if current else []
                changes.append((*batch[1:], 1, 0))
                current = batch
        yield pd.DataFrame(
            changes, columns=["batch_id", "signal_type", "counted", "replaced"]
        )
    state.update(current)


def stream_batch_changes(batches: DataFrame) -> DataFrame:
    """Return a changelog stream of ``counted`` and ``replaced`` weights for each batch's rows."""
    tasks = batches.withColumn("written", F.unix_micros("written_at"))
    tasks = tasks.select("task_id", "written", "batch_id", "signal_type").groupBy(
        "task_id"
    )
    return tasks.applyInPandasWithState(
        _update_batch_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _signed_terms(df: DataFrame) -> DataFrame:
    """Compute signed deltas, one row per entry, sum and ``band``. Counts go with the first sum.

    Both sums are aggregated in one row and unpivoted afterwards, which halves the rows shuffled.
    """
    band_columns = {name: f"{name}_band" for name in _SUM_COLUMNS}
    df = df.withColumns(
        {
            band: exponent_band(finite_or_zero(name))
            for name, band in band_columns.items()
        }
    )

    def to_signed_fixed_point(name: str) -> Column:
        return to_fixed_point(
            F.col("counted") * finite_or_zero(name), F.col(band_columns[name])
        )

    aggregated = df.groupBy(*_ENTRY_KEY, *band_columns.values()).agg(
        F.sum(F.col("n") * F.col("counted")).alias("n"),
        *(F.sum(to_signed_fixed_point(name)).alias(name) for name in _SUM_COLUMNS),
        F.sum(F.col("n") * F.col("replaced")).alias("replaced_n"),
    )

    def build_delta(name: str) -> Column:
        is_first = int(name == _SUM_COLUMNS[0])
        sums = dict.fromkeys(_SUM_COLUMNS, F.lit(0).cast(FIXED_POINT_TYPE)) | {
            name: F.col(name)
        }
        return F.struct(
            F.col(band_columns[name]).alias("band"),
            (F.col("n") * is_first).alias("n"),
            *(column.alias(sum_name) for sum_name, column in sums.items()),
            (F.col("replaced_n") * is_first).alias("replaced_n"),
        )

    return aggregated.select(
        *_ENTRY_KEY, F.inline(F.array(*map(build_delta, _SUM_COLUMNS)))
    )


def _merge_bands(terms: DataFrame) -> DataFrame:
    """Aggregate to one row per entry and ``band``, with the entry's ``totals`` on its lowest band.

    Both aggregations share one shuffle and one sort. ``terms`` must be pre-aggregated so that each
    entry has only a few rows. Partitioning by voxel makes the entries compress well.
    """
    # A band can appear in both the stored table and the micro-batch, so double the partitions.
    num_partitions = 2 * task_count(terms.sparkSession)
    terms = terms.withColumn("voxel", F.hash(*_VOXEL_COLUMNS)).repartition(
        num_partitions, "voxel"
    )
    entry_window = Window.partitionBy("voxel", *_ENTRY_KEY)
    ordered_window = entry_window.orderBy("band")
    band_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    bands = terms.withColumns(
        {name: F.sum(name).over(band_window) for name in _MEASURE_COLUMNS}
        | {"band_before": F.lag("band").over(ordered_window)}
    ).where("band_before IS DISTINCT FROM band")

    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = F.struct(
        F.sum("n").over(full_window).alias("n"),
        *(sum_of_bands(name, over=entry_window).alias(name) for name in _SUM_COLUMNS),
        F.sum("replaced_n").over(full_window).alias("replaced_n"),
    )
    is_lowest = F.col("band_before").isNull()
    return bands.select(
        *_ENTRY_KEY,
        "band",
        *_MEASURE_COLUMNS,
        F.when(is_lowest, totals).alias("totals"),
    )


def follow_redone_tasks(
    moment_batches: DataFrame, moment_rows: DataFrame, tables: Tables, path: str
) -> DataFrame:
    """Maintain totals over each task's latest batch in ``path``, and return them with their means.

    Each batch is listed once; its rows may arrive before or after it, across micro-batches. A newer
    batch for the same task retracts them, and their events are then counted in ``replaced_n``. The
    result is bitwise identical for any arrival order and any split into micro-batches.
    """
    spark = tables.spark
    folder = VersionedFolder(tables.spark, path)
    shards = F.explode(F.sequence(F.lit(0), F.lit(NUM_STATE_SHARDS - 1)))
    changes = stream_batch_changes(moment_batches).withColumn("lane", shards)
    salted_rows = moment_rows.withColumn(
        "lane", F.pmod(F.hash(*_VOXEL_COLUMNS), F.lit(NUM_STATE_SHARDS))
    )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.write(
            "bands", _merge_bands(folder.with_latest("bands", _signed_terms(batch_df)))
        )
        totals = (
            draft.read("bands")
            .where("totals IS NOT NULL")
            .select(*_ENTRY_KEY, "totals.*")
        )
        draft.write("table", totals.select("*", mean_light()))

    with unless_set(
        spark, {**_ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS: str(task_count(spark))}
    ):
        process_available_batches(
            salted_rows.join(changes, ["batch_id", "lane"]), folder, write_batch
        )
    return folder.read("table")
