"""Tests for the command-line interface."""

import json
import logging

import pytest

from lumigrid.cli import batch_jobs, main
from lumigrid.sources.products import Product, read_product, write_product
from lumigrid.sources.run_archive import RunArchive
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.versions import VersionedFolder
from tests.toy_data import ToyData, write_rows, write_run

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data():
    data = ToyData()
    data.sensor(0)
    data.run(1, "large_s2")
    data.event(1, 1, (1.0, 1.0, -1.0), [(0, 25)])
    return data


@pytest.fixture
def folders(data, tmp_path):
    return ["--input", data.write(tmp_path / "in"), "--output", str(tmp_path / "out")]


def test_jobs_lists_all_batch_jobs(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(batch_jobs())
    assert "light_table_s1" in batch_jobs()


def test_command_preserves_log_level(caplog):
    caplog.set_level(logging.ERROR, "lumigrid")
    assert main(["jobs"]) == 0
    assert logging.getLogger("lumigrid").level == logging.ERROR


def test_run_writes_report_when_output_is_set(spark, folders, tmp_path):
    assert main(["run", "run_params", *folders]) == 0
    report = VersionedFolder(spark, str(tmp_path / "out/run_params")).read("table")
    assert report.collect() == [(1, 100, None, False)]


def test_builds_product_from_ingested_runs(spark, data, folders, tmp_path):
    for table in RUN_TABLES:
        write_rows(tmp_path / "runs" / table / "1.parquet", table, data.rows[table])
    warehouse = str(tmp_path / "warehouse")
    assert (
        main(["ingest", str(tmp_path / "runs"), *folders[:2], "--output", warehouse])
        == 0
    )
    product_args = ["--detector", "large", "--signal", "S2", "--warehouse", warehouse]
    assert main(["build", *product_args, *folders]) == 0
    assert (
        read_product(spark, str(tmp_path / "out/light_table_s2")).first().pmt_total
        == 0.25
    )


def test_jobs_read_runs_from_warehouse(spark, data, folders, tmp_path):
    # This second event is written only to the warehouse.
    data.event(1, 2, (1.0, 1.0, -1.0), [(0, 75)])
    for table in RUN_TABLES:
        write_rows(tmp_path / "runs" / table / "1.parquet", table, data.rows[table])
    warehouse = str(tmp_path / "warehouse")
    assert (
        main(["ingest", str(tmp_path / "runs"), *folders[:2], "--output", warehouse])
        == 0
    )
    for job in ("light_table_s2", "sensor_occupancy", "compact_runs"):
        assert main(["run", job, "--warehouse", warehouse, *folders]) == 0
    assert (
        read_product(spark, str(tmp_path / "out/light_table_s2")).first().pmt_total
        == 0.5
    )
    occupancy = VersionedFolder(spark, str(tmp_path / "out/sensor_occupancy")).read(
        "table"
    )
    assert occupancy.select("event_count", "charge").collect() == [(2, 100)]


def test_set_option_passes_job_parameters(spark, data, tmp_path):
    data.run(2, "large_s1")
    data.event(2, 1, (1.0, 1.0, 170.0), [(0, 10)])
    data.event(2, 2, (1.0, 1.0, 500.0), [(0, 20)])
    command = [
        "run",
        "sensor_slice",
        "--input",
        data.write(tmp_path),
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--set", "sensor_id=0", "--set", "height=null"]) == 0
    actual = VersionedFolder(spark, str(tmp_path / "sensor_slice")).read("table")
    assert sorted(actual.select("z", "mean_light").collect()) == [
        (165, 0.1),
        (505, 0.2),
    ]
    assert main([*command, "--set", "colour=red"]) == 2


def test_builds_products_from_settings_and_inspects_them_by_path(
    spark, folders, tmp_path, capsys
):
    wide = {
        "detector": "large",
        "signal": "S2",
        "product": "wide",
        "axes": {"x": [0, 90, 50]},
    }
    deep = {
        "detector": "large",
        "signal": "S1",
        "product": "deep",
        "production": "large_s2",
    }
    (tmp_path / "settings.json").write_text(
        json.dumps([wide | {"config": {"EL_GAP": 7}}, deep])
    )
    assert main(["build", "--settings", str(tmp_path / "settings.json"), *folders]) == 0
    wide = str(tmp_path / "out/wide")
    deep = str(tmp_path / "out/deep")
    assert read_product(spark, wide).select("x", "y", "pmt_0").collect() == [
        (25, 10, 0.25)
    ]
    assert dict(read_product(spark, wide, "config").collect())["EL_GAP"] == "7"

    for command in (["check", wide], ["compare", deep, deep]):
        capsys.readouterr()
        assert main(command) == 0 and "pmt_total" in capsys.readouterr().out
    for height, is_shown in (("15", True), ("15.1", False)):
        assert main(["maps", deep, *folders[:2], "--pmt", "0", "--height", height]) == 0
        assert ("0.25" in capsys.readouterr().out) == is_shown
    assert main(["compare", wide, deep]) == 2
    assert main(["maps", wide, *folders[:2], "--height", "1"]) == 2


@pytest.mark.parametrize(
    "change",
    [
        {"colour": "red"},
        {"signal": "S3"},
        {"product": "../elsewhere"},
        {"axes": {"depth": [0, 10, 1]}},
        {"axes": {"x": [0, 10, 0]}},
        {"axes": {"x": [10, 0, 1]}},
        {"axes": {"x": [0, float("inf"), 1]}},
        {"axes": {"x": [0, 10]}},
        {"signal": "PSF", "axes": {"depth": [0, 10, 0.25]}},
    ],
)
def test_invalid_settings_write_no_output(folders, tmp_path, change):
    valid = {"detector": "small", "signal": "S1"}
    base = {"detector": "large", "signal": "S2"}
    (tmp_path / "settings.json").write_text(json.dumps([valid, base | change]))
    assert main(["build", "--settings", str(tmp_path / "settings.json"), *folders]) == 2
    assert not (tmp_path / "out").exists()


def test_rejected_product_fails_build(folders):
    assert main(["build", "--detector", "large", "--signal", "PSF", *folders]) == 1


def test_unknown_detector_writes_no_output(folders, tmp_path):
    with pytest.raises(SystemExit):
        main(["build", "--detector", "medium", *folders])
    assert not (tmp_path / "out").exists()


def test_missing_input_is_reported_on_stderr(tmp_path, capsys):
    assert main(["run", "run_params", "--input", str(tmp_path)]) == 2
    assert "Path does not exist" in capsys.readouterr().err


def test_follow_processes_inbox_files(data, folders, tmp_path, capsys):
    write_rows(tmp_path / "inbox/1.parquet", "run_files", data.rows["run_files"])
    inbox_args = ["--inbox", str(tmp_path / "inbox")]
    assert main(["follow", "production_progress", *inbox_args, *folders]) == 0
    assert "2025-03-03" in capsys.readouterr().out


def test_files_loaded_by_path_can_be_bucketed_and_built(
    spark, data, folders, tmp_path, capsys
):
    # This second event is written only to the per-run files.
    data.event(1, 2, (1.0, 1.0, -1.0), [(0, 75)])
    write_run(data, 1, f"{tmp_path}/files/store/large_s2_7_1.h5.{{}}.parquet")
    archive = str(tmp_path / "archive")
    buckets = str(tmp_path / "buckets")
    inputs = folders[:2]
    assert main(["load", str(tmp_path / "files"), *inputs, "--output", archive]) == 0
    assert "store/large_s2_7_1.h5" in capsys.readouterr().out
    assert (
        main(["bucket", "large_s2", "--archive", archive, *inputs, "--output", buckets])
        == 0
    )
    assert main(["run", "light_table_s2", "--buckets", buckets, *folders]) == 0
    assert (
        read_product(spark, str(tmp_path / "out/light_table_s2")).first().pmt_total
        == 0.5
    )
    assert main(["archive", *inputs, "--output", archive]) == 2


def test_job_reads_selected_runs_from_archive(spark, data, tmp_path):
    data.run(2, "large_s2")
    data.event(2, 1, (1.0, 1.0, -1.0), [(0, 75)])
    inputs = ["--input", data.write(tmp_path)]
    archive = str(tmp_path / "archive")
    assert main(["archive", *inputs, "--output", archive]) == 0
    command = [
        "run",
        "light_table_s2",
        *inputs,
        "--output",
        str(tmp_path),
        "--runs",
        "2",
    ]
    assert main(command) == 2 and main([*command, "--archive", archive]) == 0
    assert (
        read_product(spark, str(tmp_path / "light_table_s2")).first().pmt_total == 0.75
    )


def test_archived_runs_are_withdrawn_reprocessed_and_compacted(
    spark, folders, tmp_path, capsys
):
    path = str(tmp_path / "out")
    archive = RunArchive(spark, path)
    withdraw_cmd = ["withdraw", path, "store/large_s2_7_1.h5"]
    assert main(["archive", *folders]) == 0
    assert main([*withdraw_cmd, "another.h5"]) == 2 and archive.withdrawn().isEmpty()
    assert main(withdraw_cmd) == 0 and archive.runs().isEmpty()
    assert main(["archive", *folders, "--redo", "1"]) == 0
    assert main(["compact", path, "--everything"]) == 0 and archive.runs().count() == 1
    assert f"{path}/sns_response/version=1\n" in capsys.readouterr().out


def test_compact_requires_only_store_path(folders, tmp_path, capsys):
    assert main(["run", "write_partial_moments", *folders]) == 0
    capsys.readouterr()
    assert main(["compact", str(tmp_path / "out/large_s2_moments")]) == 0
    assert (
        f"{tmp_path}/out/large_s2_moments/rows/version=1\n" in capsys.readouterr().out
    )
    assert main(["compact", str(tmp_path / "in")]) == 2
    assert main(["retire", str(tmp_path / "out/large_s2_moments"), "--keep", "1"]) == 2


def test_versions_are_listed_pinned_shown_and_retired(spark, tmp_path, capsys):
    def run_cli(*command):
        assert main([command[0], str(tmp_path), *command[1:]]) == 0
        return capsys.readouterr().out.split()

    for row_id in (701, 702, 703):
        df = spark.range(row_id, row_id + 1)
        write_product(spark, str(tmp_path), Product({"table": df}, ["id"], {"k": "v"}))
    assert run_cli("versions", "--pin", "1") == [
        "1",
        "pinned",
        "2",
        "kept",
        "3",
        "current",
    ]
    assert f"{tmp_path}/table/version=2" in run_cli("retire", "--keep", "1")
    assert run_cli("versions", "--unpin", "1") == [
        "1",
        "kept",
        "2",
        "removed",
        "3",
        "current",
    ]
    assert "|701|" in run_cli("show", "--version", "1") and "|703|" in run_cli("show")
    assert main(["show", str(tmp_path), "--version", "2"]) == 2
