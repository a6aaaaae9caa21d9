"""Read files as a stream and merge each micro-batch into versioned tables exactly once."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lumigrid.sources.schemas import SCHEMAS
from lumigrid.sources.versions import DraftVersion, VersionedFolder


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir``, recursively, using the given table's schema.

    Files must be immutable once written. Each micro-batch contains all new files, or at most
    ``max_files_per_trigger`` of them. Files are read regardless of their modification time.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def process_available_batches(
    stream: DataFrame,
    folder: VersionedFolder,
    write_batch: Callable[[DataFrame, DraftVersion], None],
    **metadata: Any,
) -> None:
    """Write a new version of ``folder`` per available micro-batch via ``write_batch``, then return.

    The checkpoint is stored in the folder, so the next call resumes from it. Spark may replay the
    last micro-batch after a restart. To keep writes idempotent, each version records its batch ID
    and batches that are already committed are skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= folder.notes().get("delivery", -1):
            # Consume the batch anyway: stateful operators only save state when their rows are read.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = folder.draft()
        write_batch(batch_df, draft)
        draft.commit(delivery=batch_id, **metadata)

    query = (
        stream.writeStream.option("checkpointLocation", f"{folder.path}/_progress")
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not folder.versions():
        raise FileNotFoundError(
            f"no delivery has arrived yet, so {folder.path} holds no table"
        )
