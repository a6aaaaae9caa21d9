"""Tests for repeated upserts, layer merging and compaction in keyed stores."""

import random
from datetime import date, timedelta
from pathlib import Path

from lumigrid.plans import compaction_sql, two_step_sql
from lumigrid.plans.compaction import batch_store, compact_moment_store
from lumigrid.plans.two_step import RunMomentStore
from lumigrid.settings import TWO_STEP_S2
from lumigrid.sources import keyed_store
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.faults import stop_at_commit
from tests.toy_data import MONDAY, NAN, ToyData


def put(store, key, *values):
    spark = store.folder.spark
    df = make_df(spark, owner=[key] * (len(values) + 1), value=[*values, -1]).where(
        "value >= 0"
    )
    store.put(make_df(spark, owner=[key]), df.coalesce(1))


def folders_read(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def test_read_amplification_stays_bounded_after_many_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_store, "LAYERS_PER_MERGE", 4)
    store = KeyedStore(spark, str(tmp_path), "owner")
    rng = random.Random(0)
    expected = {}
    for revision in range(50):
        key = rng.randrange(12)
        expected[key] = [revision] * rng.randrange(3)
        put(store, key, *expected[key])
        assert len(store.layers()) <= 8
    expected_rows = sorted(
        (key, value) for key, values in expected.items() for value in values
    )
    assert (
        sorted(store.rows().collect()) == expected_rows
        and len(folders_read(store.rows())) == 5
    )

    KeyedStore.open(spark, str(tmp_path)).compact()
    assert sorted(store.folder.read("rows").collect()) == expected_rows
    assert (
        sorted(store.rows().collect()) == expected_rows
        and len(folders_read(store.rows())) == 1
    )
    assert sorted(row.owner for row in store.entries().collect()) == sorted(expected)


def test_interrupted_compaction_preserves_data_and_reader_isolation(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "owner")
    for key, value in ((1, 10), (2, 20), (1, 11)):
        put(store, key, value)
    pre_compaction_df = store.rows()
    with stop_at_commit(1):
        store.compact()
    assert (
        sorted(store.rows().collect()) == [(1, 11), (2, 20)]
        and not store.unused_folders()
    )
    with stop_at_commit(1, after=True):
        store.compact()
    store.compact()
    assert store.layers() == [(5, 1)] and len(store.unused_folders()) == 6

    put(store, 2, 21)
    assert sorted(store.rows().collect()) == [(1, 11), (2, 21)]
    assert folders_read(store.rows()) == {"version=5", "version=6"}
    assert sorted(pre_compaction_df.collect()) == [(1, 11), (2, 20)]


def test_replaying_superseded_or_current_batch_is_idempotent(spark, tmp_path):
    store = batch_store(spark, str(tmp_path))

    def load_batch(batch_id, day):
        keys = {"task_id": [1], "batch_id": [batch_id]}
        store.put(make_df(spark, **keys, written_at=[day]), make_df(spark, **keys))
        return [row.batch_id for row in store.rows().collect()]

    assert [load_batch(7, 1), load_batch(5, 2)] == [[7], [5]]
    KeyedStore.open(spark, str(tmp_path)).compact()
    assert [load_batch(7, 1), load_batch(5, 2), load_batch(6, 2)] == [[5], [5], [6]]


def test_compaction_allows_reprocessing_and_preserves_withdrawals(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store = RunMomentStore(spark, str(tmp_path), TWO_STEP_S2)
    expected = run_sql(two_step_sql.S2_SUMS_PER_RUN, odd_dir).to_pandas()
    reprocessed_id, withdrawn_id = expected.file_id.unique()[:2].tolist()
    store.update(tables)
    filtered = tables.replace(
        run_files=tables["run_files"].where(f"file_id != {withdrawn_id}")
    )
    store.update(filtered)
    KeyedStore.open(spark, str(tmp_path)).compact()

    store = RunMomentStore(spark, str(tmp_path), TWO_STEP_S2)
    store.update(filtered, redo=[reprocessed_id])
    assert_same_rows(store.read(), expected[expected.file_id != withdrawn_id])
    assert len(folders_read(store.read())) == 2


def test_snapshot_drops_each_superseded_row_once(spark, tmp_path):
    data = ToyData()
    for batch_id, signal, task_id, day in (
        (1, "S1", 1, 0),
        (2, "S2", 2, 6),
        (3, "S2", 2, 6),
    ):
        data.add(
            "moment_batches", (batch_id, signal, task_id, None, MONDAY + timedelta(day))
        )
    data.add("moment_batches", (4, "S2", 1, None, MONDAY + timedelta(7)))
    data.add("moment_batches", (5, "S2", 3, None, MONDAY + timedelta(21)))
    for batch_id, row_count in ((1, 1), (2, 2), (3, 4), (5, 1), (99, 8)):
        data.add(
            "moment_rows", *[(batch_id, 0, 12.5, 10.0, 0.0, 3, 0.5, NAN)] * row_count
        )
    assert sorted(compact_moment_store(spark, data.write(tmp_path)).collect()) == [
        (date(2025, 3, 3), "S1", 1, 1, 0, 3, 0.5, 0),
        (date(2025, 3, 3), "S2", 1, 4, 2, 12, 2, 0),
        (date(2025, 3, 10), "S1", 0, 0, 1, 0, 0, 0),
        (date(2025, 3, 10), "S2", 2, 4, 0, 12, 2, 0),
        (date(2025, 3, 24), "S1", 0, 0, 0, 0, 0, 0),
        (date(2025, 3, 24), "S2", 3, 5, 0, 15, 2.5, 0),
    ]


def test_daily_loads_resume_after_interrupted_load_or_snapshot(
    spark, odd_dir, tmp_path
):
    for commit in (2, 3):
        with stop_at_commit(commit):
            compact_moment_store(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        snapshots = compact_moment_store(spark, odd_dir, str(tmp_path))
    assert_same_rows(snapshots, run_sql(compaction_sql.WEEKLY_SNAPSHOTS, odd_dir))
    assert (
        len(batch_store(spark, str(tmp_path / "delivered_batches")).folder.versions())
        == 4
    )
