"""Tests for converting run files from HDF5 and exporting products to HDF5.

NumPy archives stand in for HDF5 files here: both map names to structured arrays. The last test
uses real HDF5 files and is skipped unless ``h5py`` is installed.
"""

from contextlib import nullcontext

import numpy as np
import pytest

from lumigrid.plans.conversion import convert_hdf5_runs, export_product
from lumigrid.sources import hdf5
from lumigrid.sources.products import Product, write_product
from lumigrid.sources.tables import Tables
from tests.comparing import make_df

# A synthetic run with narrow types, one column that is not in the schema and one missing column.
RUN_RECORDS = {
    "MC/configuration": np.array(
        [(b"comment", "réglé".encode())], [("param_key", "S30"), ("param_value", "S30")]
    ),
    "MC/particles": np.array(
        [(4, 1.5, -2.0, 9)],
        [("event_id", "i4"), ("initial_x", "f4"), ("initial_y", "f4"), ("extra", "u1")],
    ),
    "MC/sns_response": np.array(
        [(4, 7, time_bin, 3) for time_bin in range(5)],
        [("event_id", "i4"), ("sensor_id", "u4"), ("time_bin", "u8"), ("charge", "u4")],
    ),
}


def assert_converted(tables):
    assert tables["run_config"].collect() == [(1, "comment", "réglé")]
    assert tables["particles"].collect() == [(1, 4, None, None, 1.5, -2, None)]
    assert sorted(tables["sns_response"].collect()) == [
        (1, 4, 7, t, 3) for t in range(5)
    ]
    assert tables["hits"].isEmpty()


def test_converts_run_files_to_declared_schemas_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hdf5, "ROWS_PER_SLICE", 2)
    np.savez(tmp_path / "run.npz", **RUN_RECORDS)
    run_files = make_df(spark, file_id=[1], file_path=[str(tmp_path / "run.npz")])
    counts = convert_hdf5_runs(
        run_files, str(tmp_path), lambda path, mode: np.load(path)
    )
    assert sum(row.row_count for row in counts.collect()) == 7
    assert_converted(Tables(spark, str(tmp_path)))


def test_exports_product_as_structured_arrays(spark, tmp_path):
    df = make_df(spark, x=[3.0, 1.0], pmt_0=[None, 0.5])
    datasets = {}
    write_product(
        spark, str(tmp_path), Product({"table": df}, ["x"], {"EL_GAP": "10.0"})
    )
    export_product(
        spark, str(tmp_path), "unused", lambda path, mode: nullcontext(datasets)
    )
    assert sorted(datasets) == ["LT/Config", "LT/LightTable"]
    assert datasets["LT/Config"].tolist() == [(b"EL_GAP", b"10.0")]
    np.testing.assert_equal(datasets["LT/LightTable"].tolist(), [(1, 0.5), (3, np.nan)])


def test_converts_and_exports_real_hdf5_files(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    with h5py.File(tmp_path / "run.h5", "x") as run_file:
        run_file.update(RUN_RECORDS)
    run_files = make_df(spark, file_id=[1], file_path=[str(tmp_path / "run.h5")])
    convert_hdf5_runs(run_files, str(tmp_path))
    assert_converted(Tables(spark, str(tmp_path)))

    df = make_df(spark, dist_xy=[0.0], z_m1=[0.5])
    write_product(
        spark, str(tmp_path / "psf"), Product({"table": df}, ["dist_xy"], {"k": "v"})
    )
    export_product(spark, str(tmp_path / "psf"), str(tmp_path / "psf.h5"))
    with h5py.File(tmp_path / "psf.h5") as product_file:
        assert product_file["PSF/LightTable"][:].tolist() == [(0, 0.5)]
