"""Tests for physical query plans and code paths used only for large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumigrid import distribution
from lumigrid.operators import id_ranges, matching, runs, sensors
from lumigrid.plans import anomalies, intake, psf_studies, reading_audits
from lumigrid.plans.light_tables import light_table_s2, table_statistics
from lumigrid.plans.point_spread import ring_sums
from lumigrid.plans.production import Production
from lumigrid.settings import LARGE_PSF, LARGE_S2
from lumigrid.sources.event_buckets import EventBuckets
from lumigrid.sources.tables import Tables
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.test_against_sql import JOBS_WITH_SQL

SQL_BY_NAME = {job.__name__: (job, sql) for job, sql in JOBS_WITH_SQL}
JOBS_WITH_SKEWED_KEYS = {
    "adaptive_grid",
    "error_table_s2",
    "event_range_overlaps",
    "slim_response",
    "spread_breakdown",
    "table_closure_by_run",
    "write_partial_moments",
}
JOBS_WITH_LARGE_INPUT_PATH = {
    "best_matching_cell",
    "certify_runs",
    "charge_accounting",
    "compact_moment_store",
    "error_table_s1",
    "event_range_overlaps",
    "interpolated_lookup",
    "merged_light_table_s2",
    "point_spread_function",
    "psf_cell_statistics",
    "repeated_seed_runs",
    "slim_response",
}


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(runs, "MAX_FETCHED_FILES", 1)
    monkeypatch.setattr(sensors, "MAX_LOCAL_SENSORS", 1)
    monkeypatch.setattr(sensors, "MAX_INLINE_SENSORS", 1)
    monkeypatch.setattr(matching, "MAX_ROWS_PER_PART", 8)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_scan(plan, table):
    [scan] = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return scan


def operators_before_shuffle(df, table):
    """Return the operators between each scan of a table and its first downstream shuffle."""

    def walk_plan(node, ancestors):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            if f"/{table}.parquet" in node.relation().location().rootPaths().toString():
                yield ancestors
        operators = "" if name == "Exchange" else f"{name} {ancestors}"
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), operators)

    operator_chains = list(
        walk_plan(df._jdf.queryExecution().executedPlan().initialPlan(), "")
    )
    assert operator_chains
    return operator_chains


def test_light_table_pushes_down_filters_prunes_columns_and_avoids_udfs(
    spark, tiny_dir, plan_of
):
    plan = plan_of(table_statistics(Tables(spark, tiny_dir), LARGE_S2))
    readings_scan = find_scan(plan, "sns_response")
    particles_scan = find_scan(plan, "particles")
    assert (
        "LessThanOrEqual(sensor_id,35)" in readings_scan
        and "In(file_id" in readings_scan
    )
    assert "time_bin" not in readings_scan
    assert (
        "LessThanOrEqual(initial_x,500.0)" in particles_scan
        and "initial_z" not in particles_scan
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_light_table_product_triggers_at_most_20_spark_jobs(spark, tiny_dir):
    sc = spark.sparkContext
    sc.setJobGroup("one product", "counted by the test")
    light_table_s2(spark, tiny_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one product")) <= 20


def test_psf_does_not_shuffle_pairs_or_readings(spark, tiny_dir, plan_of):
    plan = plan_of(
        ring_sums(Production.of(Tables(spark, tiny_dir), LARGE_PSF), LARGE_PSF)
    )
    assert not re.search(
        r"hashpartitioning\(.*sensor_id|SortMergeJoin|Cartesian|NestedLoop", plan
    )


def test_large_file_set_is_broadcast_only_as_bloom_filter(
    spark, tiny_dir, plan_of, nothing_is_small
):
    tables = Tables(spark, tiny_dir)
    psf_df = ring_sums(Production.of(tables, LARGE_PSF), LARGE_PSF)
    for df in (table_statistics(tables, LARGE_S2), psf_df):
        broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan_of(df))
        assert broadcasts and all("bloom_bits" in columns for columns in broadcasts)
        assert all(
            "BroadcastHashJoin" in ops
            for ops in operators_before_shuffle(df, "sns_response")
        )


def test_large_file_set_prefilter_has_low_false_positive_rate(spark, nothing_is_small):
    df = spark.range(-20_000, 20_000).toDF("file_id")
    filtered_df = runs.FileSet(df.where("file_id % 5 = 0")).prefilter(df)
    matches, false_positives = filtered_df.agg(
        F.expr("count_if(file_id % 5 = 0)"), F.count("*") - 8000
    ).first()
    assert matches == 8000 and false_positives < 320


def test_audits_aggregate_readings_before_joining_large_file_set(
    spark, odd_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)

    def build_audits():
        events_df = anomalies.compute_event_features(
            tables, runs.FileSet(tables["run_files"])
        )
        sketches_df = reading_audits.build_weekly_sketches(tables)
        return events_df, sketches_df.withColumn(
            "events", F.hll_sketch_estimate("events")
        )

    expected = build_audits()
    monkeypatch.setattr(runs.FileSet, "size", distribution.MAX_BROADCAST_ROWS + 1)
    for actual_df, expected_df in zip(build_audits(), expected):
        assert all(
            "Aggregate" in ops
            for ops in operators_before_shuffle(actual_df, "sns_response")
        )
        assert_same_rows(actual_df, expected_df)


def test_position_audit_aggregates_before_joining_large_file_set(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(runs.FileSet, "size", distribution.MAX_BROADCAST_ROWS + 1)
    job, sql = SQL_BY_NAME["sensor_position_audit"]
    audit_df = job(spark, odd_dir)
    assert all(
        "Aggregate" in ops
        for ops in operators_before_shuffle(audit_df, "sns_positions")
    )
    assert_same_rows(audit_df, run_sql(sql, odd_dir))


def test_bucketed_tables_join_without_shuffle(spark, odd_dir, tmp_path, plan_of):
    tables = Tables(spark, odd_dir)
    path = str(tmp_path / "run's buckets")
    initial_tables = tables.replace(run_files=tables["run_files"].where("file_id < 25"))
    for num_buckets in (2, 5):
        EventBuckets(spark, path).write(
            initial_tables, LARGE_S2.production, num_buckets
        )
    EventBuckets(spark, path).add(tables, LARGE_S2.production)
    assert spark.catalog.listTables() == []
    stats_df = table_statistics(EventBuckets(spark, path).as_tables(tables), LARGE_S2)
    plan = plan_of(stats_df)
    assert "SortMergeJoin" in plan and plan.count("Bucketed: true") == 2
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)#\w+, (\w+)", plan)
    assert shuffle_keys == [("sensor_id", "cell")]
    assert_same_rows(stats_df, table_statistics(tables, LARGE_S2))


def test_ingest_shuffles_readings_at_most_once(spark, odd_dir, plan_of, request):
    tables = Tables(spark, odd_dir)
    run_files_df = tables["run_files"].selectExpr(
        "file_id", "production", "1 AS nphotons"
    )

    def validate_and_count_shuffles(name="sns_response"):
        df = intake.with_status(name, tables[name], run_files_df, tables["particles"])
        return df, len(re.findall(r"\) Exchange\nInput.*time_bin", plan_of(df)))

    expected_df, num_shuffles = validate_and_count_shuffles()
    assert num_shuffles == 0
    request.getfixturevalue("nothing_is_small")
    actual_df, num_shuffles = validate_and_count_shuffles()
    assert num_shuffles == 1
    assert_same_rows(actual_df, expected_df)


def test_outlier_file_id_does_not_widen_pushed_range_filter(spark, tiny_dir, plan_of):
    file_set = runs.FileSet(make_df(spark, file_id=[3, *range(9000, 9100)]))
    scan = find_scan(
        plan_of(file_set.keep(Tables(spark, tiny_dir)["sns_response"])), "sns_response"
    )
    assert "GreaterThanOrEqual(file_id,9000)" in scan and "EqualTo(file_id,3)" in scan


def test_brightest_event_response_pushes_down_file_id_filter(spark, tiny_dir, plan_of):
    plan = plan_of(reading_audits.brightest_event_response(spark, tiny_dir))
    assert "In(file_id" in find_scan(plan, "sns_response")


def test_shape_fit_does_not_shuffle_pairs(spark, tiny_dir, plan_of):
    plan = plan_of(psf_studies.psf_shape_fit(spark, tiny_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "distance" in columns for columns in shuffle_inputs
    )


def test_overlap_join_distributes_identical_ranges_across_partitions(spark):
    ranges_df = make_df(
        spark, first_id=[0] * 400, last_id=[63] * 400, id=range(400), kind=["p"] * 400
    )
    pairs_df = id_ranges.find_overlapping_ranges(ranges_df, "kind")
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 400 * 399 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = (
        session.range(2000).selectExpr("int(id % 1000) AS key").groupBy("key").count()
    )

    sums_df = (
        distribution.skewed_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert sum(row[2] for row in sums_df.collect()) == 180_000
    assert "skew=true" in plan_of(sums_df)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_LARGE_INPUT_PATH))
def test_results_match_sql_on_large_input_path(spark, odd_dir, nothing_is_small, name):
    job, sql = SQL_BY_NAME[name]
    assert_same_rows(job(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SKEWED_KEYS))
def test_results_match_sql_with_skewed_cell_and_event_keys(spark, crowded_dir, name):
    job, sql = SQL_BY_NAME[name]
    assert_same_rows(job(spark, crowded_dir), run_sql(sql, crowded_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", ["MAX_BROADCAST_ROWS", "MAX_FILTER_WORDS", "MAX_FILTERED_IDS"]
)
def test_lookup_wide_matches_join_at_any_bloom_filter_saturation(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(distribution, limit, 1)
    keys = [None, 4, 4, *range(200)]
    df = make_df(spark, key=keys, bloom_bits=list(range(len(keys))))
    lookup_keys = [None, 4, *range(-8, 200, 4)]
    lookup_df = make_df(spark, key=lookup_keys, found=lookup_keys).withColumn(
        "key", F.col("key").cast("int")
    )
    joined_df = distribution.lookup_wide(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("join", [distribution.lookup, distribution.lookup_wide])
@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', {})",
        "sequence(1, {})",
        "struct(array(space({})))",
        "map(1, space({}))",
    ],
)
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, plan_of, join, value
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(30).toDF("key")
    for size, should_broadcast in ((3, True), (3000, False)):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"if(id > 0, {value.format(size)}, NULL) v"
        )
        joined_df = join(df, lookup_df, "key", "left", at_most=10)
        assert (
            bool(re.search(r"\) BroadcastExchange\nInput.* v#", plan_of(joined_df)))
            == should_broadcast
        )
        assert joined_df.agg(F.count("*"), F.count("v")).first() == (30, 9)
