"""Tests for incremental loads and skew handling in the bucketed event store."""

import pyarrow.parquet as pq
import pytest

from lumigrid.plans.light_tables import table_statistics
from lumigrid.settings import LARGE_S2
from lumigrid.sources.event_buckets import EventBuckets
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows
from tests.faults import stop_at_commit
from tests.toy_data import ToyData


def test_incremental_loads_are_idempotent_and_can_be_compacted(
    spark, odd_dir, tmp_path
):
    folder = tmp_path / "a copy, 50%"
    tables = Tables(spark, odd_dir)
    store = EventBuckets(spark, str(folder))
    run_files = tables["run_files"].filter("production = 'large_s2'")

    def assert_complete(*table_names):
        stored = store.as_tables(tables)
        for name in table_names:
            assert_same_rows(
                stored[name], tables[name].join(run_files, "file_id", "left_semi"), 0
            )

    store.add(
        tables.replace(run_files=run_files.filter("file_id < 25")),
        "large_s2",
        buckets=3,
    )
    with stop_at_commit(1):
        store.add(tables, "large_s2")
    for _ in range(2):
        store.add(tables, "large_s2")
    assert sorted(marker.stem for marker in (folder / "_versions").glob("*.json")) == [
        "1",
        "3",
    ]
    assert_complete(*RUN_TABLES, "run_files")

    for override in ({"production": "large_s1"}, {"buckets": 4}, {"summed": True}):
        with pytest.raises(ValueError, match=f"has {next(iter(override))}"):
            store.add(tables, **{"production": "large_s2"} | override)

    store.write(store.as_tables(tables), "large_s2", 2)
    assert_complete("sns_response")
    assert len(store.as_tables(tables)["sns_response"].inputFiles()) == 2


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="for a pattern"):
        EventBuckets(spark, str(tmp_path / "{copy} [1]"))


def test_summed_buckets_stay_balanced_with_skewed_event(spark, tmp_path):
    data = ToyData()
    data.sensor(0)
    data.sensor(1)
    data.run(1, "large_s2")
    data.event(1, 0, (1.0, 1.0, -1.0), [(0, 3), (1, None)] * 5_000)
    for event_id in range(1, 200):
        data.event(1, event_id, (1.0, 1.0, -1.0), [(0, event_id), (1, 2), (1, 5)])
    tables = Tables(spark, data.write(tmp_path / "in"))
    store = EventBuckets(spark, str(tmp_path))
    store.write(tables, "large_s2", 4, summed=True)

    sizes = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("sns_response/*/*.parquet")
    ]
    assert sum(sizes) == 400 and max(sizes) < 140
    expected = table_statistics(tables, LARGE_S2)
    assert_same_rows(table_statistics(store.as_tables(tables), LARGE_S2), expected)
