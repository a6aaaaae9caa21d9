"""Read the simulator's HDF5 run files and export products. Requires the optional ``h5py``.

Files are opened by local path, so they must be on storage that is mounted on every executor.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumigrid.distribution import spread
from lumigrid.sources.schemas import SCHEMAS

# HDF5 dataset paths for each run table and product member.
RUN_DATASETS = {
    "run_config": "MC/configuration",
    "particles": "MC/particles",
    "hits": "MC/hits",
    "sns_response": "MC/sns_response",
    "sns_positions": "MC/sns_positions",
}
PRODUCT_DATASETS = {"table": "LightTable", "config": "Config", "error": "Error"}

# Large tables are read in slices of this many rows, distributed across tasks.
ROWS_PER_SLICE = 1_000_000
# HDF5 files are written on the driver. A product's size is set by its grid and is far below this.
MAX_EXPORTED_ROWS = 2_000_000

FileOpener = Callable[[str, str], AbstractContextManager]


def require_h5py() -> ModuleType:
    """Import and return ``h5py``, or raise ImportError with installation instructions."""
    try:
        import h5py
    except ImportError as error:
        raise ImportError(
            "HDF5 files need h5py: install lumigrid[hdf5] on all nodes"
        ) from error
    return h5py


def open_hdf5(path: str, mode: str) -> AbstractContextManager:
    """Open a file with ``h5py``."""
    return require_h5py().File(path, mode)


def read_run_table(
    run_files: DataFrame, table: str, opener: FileOpener = open_hdf5
) -> DataFrame:
    """Read a table from all listed run files, with its declared schema and each row's ``file_id``.

    Files without the table are skipped, and missing columns are filled with nulls.
    """
    dataset = RUN_DATASETS[table]
    slice_size = ROWS_PER_SLICE
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))

    def add_row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts = []
            for path in batch["file_path"].to_pylist():
                with opener(path, "r") as run_file:
                    row_counts.append(
                        len(run_file[dataset]) if dataset in run_file else 0
                    )
            yield batch.append_column("length", pa.array(row_counts, pa.int64()))

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_slice in batch.to_pylist():
                with opener(file_slice["file_path"], "r") as run_file:
                    records = run_file[dataset][
                        file_slice["start"] : file_slice["start"] + slice_size
                    ]
                yield _to_record_batch(records, file_slice["file_id"], schema)

    slices = (
        spread(run_files.select("file_id", "file_path"), "file_id")
        .mapInArrow(add_row_counts, "file_id long, file_path string, length long")
        .where(F.col("length") > 0)
        .withColumn("start", F.expr(f"explode(sequence(0L, length - 1, {slice_size}))"))
    )
    return spread(slices, "file_id", "start").mapInArrow(read_slices, SCHEMAS[table])


def _to_record_batch(
    records: np.ndarray, file_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    arrays = {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    arrays["file_id"] = np.full(len(records), file_id)
    columns = [
        pa.array(arrays[name]) if name in arrays else pa.nulls(len(records))
        for name in schema.names
    ]
    return pa.record_batch(columns, names=schema.names).cast(schema)


def write_product_file(
    members: Mapping[str, DataFrame],
    group: str,
    path: str,
    opener: FileOpener = open_hdf5,
) -> None:
    """Write a product's members under ``group`` in a new file. Numeric nulls become NaN."""
    tables = {
        name: df.limit(MAX_EXPORTED_ROWS + 1).toArrow() for name, df in members.items()
    }
    if any(table.num_rows > MAX_EXPORTED_ROWS for table in tables.values()):
        raise ValueError(
            f"a product of more than {MAX_EXPORTED_ROWS} rows is not exported"
        )
    with opener(path, "x") as product_file:
        for name, table in tables.items():
            product_file[f"{group}/{PRODUCT_DATASETS[name]}"] = _to_record_array(table)


def _to_record_array(table: pa.Table) -> np.ndarray:
    def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_string(column.type):
            return np.array([text.encode() for text in column.to_pylist()], dtype=bytes)
        return column.to_numpy()

    return np.rec.fromarrays(
        [to_numpy(column) for column in table.columns], names=table.column_names
    )
