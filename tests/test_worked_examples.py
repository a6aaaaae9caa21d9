"""Tests that compare products built from a few events with hand-calculated values."""

from dataclasses import replace

import pytest

from lumigrid.functions.binning import Axis, Grid
from lumigrid.plans.light_tables import publish_light_table
from lumigrid.plans.point_spread import publish_psf
from lumigrid.plans.production import Production
from lumigrid.plans.two_step import (
    RunMomentStore,
    merge_cell_moments,
    build_dense_product,
)
from lumigrid.settings import LARGE, LARGE_PSF, LARGE_S1
from lumigrid.sources.products import read_product
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder
from tests.toy_data import ToyData

VOXEL_GRID = Grid.square(Axis.covering(0, 20, 10), Axis.covering(0, 10, 10))
S1 = replace(LARGE_S1, detector=replace(LARGE, pmt_ids=(0, 1)), grid=VOXEL_GRID)
S2 = replace(S1, signal="S2", grid=VOXEL_GRID.plane)
PSF = replace(LARGE_PSF, distance=Axis(0, 2, 2), depth=Axis(0, 1, 1, include_low=False))


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def listed(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def pmt_runs(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.sensor(1)
    data.sensor(1000, "SIPM")
    data.run(0, "large_s1", nphotons=100)
    data.run(1, "large_s1", nphotons=200)
    data.run(2, "large_s1", nphotons="1e+06", path="unusable.h5")
    data.event(0, 1, (0, 0, 0), [(0, 4), (0, 6), (1000, 7)])
    data.event(0, 2, (10, 10, 10), [(0, 30), (1, 50)])
    data.event(0, 3, (15, 5, 5), [(1, 20)])
    data.event(0, 4, (25, 5, 5), [(0, 99)])
    data.event(0, 9, None, [(0, 5)])
    data.event(1, 1, (5, 5, 5), [(0, 40)])
    data.event(1, 2, (5, 5, 50), [(0, 120)])
    data.event(2, 1, (5, 5, 5), [(0, 77)])
    return Tables(spark, data.write(tmp_path / "in"))


def test_s1_product(spark, pmt_runs, tmp_path):
    path = str(tmp_path / "product")
    publish_light_table(Production.of(pmt_runs, S1), S1, path)

    table_df = read_product(spark, path)
    assert table_df.columns == ["x", "y", "z", "pmt_0", "pmt_1", "pmt_total"]
    assert listed(table_df) == approx_rows(
        (5, 5, 5, 0.2, 0.5, 0.7), (15, 5, 5, None, 0.2, 0.2)
    )
    assert listed(read_product(spark, path, "error")) == approx_rows(
        (5, 5, 5, 50, None, 50)
    )
    assert listed(read_product(spark, path, "skipped")) == [
        (2, "unusable.h5", "no_photons")
    ]
    assert dict(listed(read_product(spark, path, "config"))) == S1.config


def test_s2_product_ignores_z(spark, pmt_runs, tmp_path):
    path = str(tmp_path / "product")
    publish_light_table(Production.of(pmt_runs, S2), S2, path)

    table_df = read_product(spark, path)
    error_df = read_product(spark, path, "error")
    assert listed(table_df) == approx_rows(
        (5, 5, 0.3, 0.5, 0.8), (15, 5, None, 0.2, 0.2)
    )
    assert listed(error_df) == approx_rows((5, 5, 72.008230, None, 72.008230))


def test_two_step_s2_tables_are_dense_and_use_population_variance(
    spark, pmt_runs, tmp_path
):
    settings = replace(S2, grid=VOXEL_GRID)
    store = RunMomentStore(spark, str(tmp_path / "sums"), settings)
    store.update(pmt_runs)
    tables = build_dense_product(
        merge_cell_moments(store.read(), settings), settings, {}
    ).tables

    assert sorted(listed(tables["table"])) == approx_rows(
        (5, 5, 0.2, 0.5, 0.7), (5, 15, 0, 0, 0), (15, 5, 0, 0.2, 0.2), (15, 15, 0, 0, 0)
    )
    assert sorted(listed(tables["error"])) == approx_rows(
        (5, 5, 40.824829, 0, 40.824829),
        (5, 15, 0, 0, 0),
        (15, 5, 0, 0, 0),
        (15, 15, 0, 0, 0),
    )


def make_sipm_runs() -> ToyData:
    data = ToyData()
    for sensor_id, position in ((1000, (0, 0)), (1001, (2, 0)), (1002, (0, 3))):
        data.sensor(sensor_id, "SIPM", position)
    data.run(0, "large_psf", nphotons=10)
    data.event(0, 1, (1, 0, -0.5), [(1000, 4), (1001, 6)])
    data.event(0, 2, (0, 0, -1), [(1000, 8), (1002, 2)])
    data.event(0, 3, (0, 0, 0), [(1000, 99)])
    data.event(0, 4, (0, 0, -1), [(1000, 99)])
    data.event(0, 4, (1, 1, -1))
    return data


def build_psf(spark, data, settings, input_dir, path):
    return publish_psf(
        Production.of(Tables(spark, data.write(input_dir)), settings), settings, path
    )


def test_psf_counts_equidistant_sensors_as_one_entry(spark, tmp_path):
    path = str(tmp_path / "psf")
    result = build_psf(spark, make_sipm_runs(), PSF, tmp_path / "in", path)

    assert result.refusal is None
    assert listed(read_product(spark, path)) == approx_rows(
        (0, 18 / 3 / 10), (2, 2 / 2 / 10)
    )
    assert listed(VersionedFolder(spark, f"{path}_report").read("skipped_events")) == [
        (0, 4, 2)
    ]


def test_psf_with_an_empty_cell_is_returned_but_not_published(spark, tmp_path):
    path = str(tmp_path / "psf")
    extended_settings = replace(PSF, distance=Axis(0, 2, 3))
    result = build_psf(
        spark, make_sipm_runs(), extended_settings, tmp_path / "in", path
    )

    assert result.refusal == "cells without entries: 1"
    assert listed(result.table) == approx_rows((0, 0.6), (2, 0.1), (4, None))
    with pytest.raises(FileNotFoundError):
        read_product(spark, path)


def test_mixed_photon_counts_leave_the_published_psf_untouched(spark, tmp_path):
    path = str(tmp_path / "psf")
    data = make_sipm_runs()
    build_psf(spark, data, PSF, tmp_path / "first", path)
    data.run(1, "large_psf", nphotons=20)
    result = build_psf(spark, data, PSF, tmp_path / "second", path)

    assert result.refusal == "photon counts range from 10 to 20"
    assert listed(result.table) == [(0, None), (2, None)]
    assert listed(read_product(spark, path)) == approx_rows((0, 0.6), (2, 0.1))
