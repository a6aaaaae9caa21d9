"""Maintain running totals from a stream of partial sums."""

from pyspark.sql import DataFrame

from lumigrid.distribution import lookup
from lumigrid.operators.moments import (
    MOMENT_COLUMNS,
    current_batches,
    mean_light,
    merge_moments,
)
from lumigrid.session import materialize
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import DraftVersion, VersionedFolder
from lumigrid.streaming.deliveries import process_available_batches

_ENTRY_KEY = ["signal_type", "sensor_id", "x", "y", "z"]


def follow_moments(moment_rows: DataFrame, tables: Tables, path: str) -> DataFrame:
    """Merge a stream of partial sums into the totals and means in ``path``, and return them.

    The totals have one row per signal, sensor and voxel, so late data is never dropped. Which
    batches are current is decided when their rows arrive. If tasks can be rerun later, use
    ``follow_redone_tasks``, which retracts the superseded rows.
    """
    batches = current_batches(tables["moment_batches"]).select(
        "batch_id", "signal_type"
    )
    batches = materialize(batches)
    batch_count = batches.count()
    folder = VersionedFolder(tables.spark, path)

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        moments = lookup(batch_df, batches, "batch_id", at_most=batch_count).select(
            *_ENTRY_KEY, *MOMENT_COLUMNS
        )
        totals = merge_moments(folder.with_latest("table", moments), _ENTRY_KEY)
        draft.write("table", totals.select("*", mean_light()))

    process_available_batches(moment_rows, folder, write_batch)
    return folder.read("table")
